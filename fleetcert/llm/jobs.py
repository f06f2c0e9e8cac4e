"""The operators applied to the stored tables.

Each function takes ``(spark, location)``, reads whole tables and returns one
row per document, page or conversation with countable results: sizes, verdicts,
offsets, and SHA-256 digests that let two runs be compared without the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcert.llm import (
    chat_format,
    chat_repair,
    decontaminate,
    language_id,
    main_text,
    near_duplicates,
    personal_data,
    piece_encoding,
    quality_rules,
    shared_passages,
    source_mix,
    text_likelihood,
    token_alignment,
)
from fleetcert.llm.columns import bound, read, remainder


def rule_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Counts and the quality verdict for every document."""

    def judged(counts: Column) -> Column:
        return F.struct(
            *(counts[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
            quality_rules.base_failed(counts).alias("base_failed"),
            quality_rules.verdict(counts).alias("kept"),
        )

    docs = read(spark, location, "documents")
    return docs.select("doc_id", bound(quality_rules.measures(F.col("text")), judged).alias("found")).select("doc_id", "found.*")


def source_shares(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document the weighted mix takes."""
    mixed = source_mix.mix(read(spark, location, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", *(f"mix.{name}" for name in ("size", "source_size", "target", "taken")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted text."""
    chats = chat_format.format_chats(turns)
    said = F.transform(
        chat_format.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    learned = chat_format.masked_text(F.col("formatted"), F.col("loss"))
    return chats.withColumn("said", said).withColumn("learned", learned).select(
        "conv_id",
        F.size("said").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "intact",
    )


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    marked = decontaminate.mark(docs, read(spark, location, "benchmark"))
    return marked.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of them."""
    docs = read(spark, location, "documents").select("doc_id", "text", "lang")
    held_out = remainder(F.col("doc_id"), 4) == 2
    profiles = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), profiles)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document: counts and places, never the data itself."""
    found = personal_data.detect(read(spark, location, "documents").select("doc_id", "text"))
    order = F.array(*map(F.lit, personal_data.KINDS))

    def places(spans: Column) -> Column:
        keyed = F.transform(
            spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("place"), s["end"], s["kind"])
        )
        written = F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(written, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal.base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(places(F.col("personal.base")), 256).alias("base_sha256"),
        places(F.concat("personal.base", "personal.added")).alias("spans"),
    )


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract(read(spark, location, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate class of every document and how many documents it is linked to."""
    return near_duplicates.classes(read(spark, location, "documents")).drop("digest", "first")


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return shared_passages.find(read(spark, location, "documents"))


def text_scores(spark: SparkSession, location: str) -> DataFrame:
    """How probable every document is by a byte model of six sevenths of them, and by word counts."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    scored = text_likelihood.score(docs.withColumn("learn", remainder(F.col("doc_id"), 7) != 2), "learn")
    return scored.withColumn("learn", ~F.col("learn")).withColumnRenamed("learn", "held_out")


def piece_digests(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    found = piece_encoding.encode(read(spark, location, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.size("pieces.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
        "pieces.agrees",
    )


def aligned_tokens(spark: SparkSession, location: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document."""
    return token_alignment.align(read(spark, location, "documents").select("doc_id", "text")).select("doc_id", "alignment.*")


def repaired_chats(turns: DataFrame, chats: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns for each ``conv_id`` of ``chats``, also without rows."""
    repaired = chat_repair.repair(turns)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (
        chats.select("conv_id")
        .distinct()
        .join(repaired, "conv_id", "left")
        .select(
            "conv_id",
            *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.sha2(F.coalesce(said, F.lit("")), 256).alias("repaired_sha256"),
        )
    )
