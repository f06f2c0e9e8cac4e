"""How two tokenizers cut the same texts, and which of their tokens go together.

Copies of a text are brought together by a shuffle on the full text, so every
distinct text is encoded and aligned once. Both tokenizers' tokens are laid out
in bytes; wherever one of each ends, the text is cut into a group and the two
tokens that end there are linked. How often a pair of tokens is linked in the
corpus counts every copy of a text. The measures then go back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcert.llm.columns import fresh, slices
from fleetcert.sinks.storage import new_folder

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
# What byte-level merging may not cross: English endings, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts with more than this share of all documents' copies are at most a thousand.
COMMON_SHARE = 1000
# A link of two token ids as one number.
B_IDS = 1 << 31
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Side:
    """The bytes of every token of one vocabulary, and its ids as text with a mark behind them."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.marked = np.array([f"{i}{mark}" for mark in ("", ",", "|", ";") for i in range(len(tokens))], object)

    def written(self, ids: np.ndarray, ends_group: np.ndarray, mark: int) -> np.ndarray:
        """Ids as text: ``mark`` (2 for ``|``, 3 for ``;``) behind the last of a group, a comma behind the others."""
        return self.marked[np.where(ends_group, mark, 1) * len(self.tokens) + ids]


class Aligner:
    """Both tokenizers, and the alignment of single texts."""

    def __init__(self, byte_level: str, pieces: bytes):
        letters, content = _byte_letters(), json.loads(byte_level)
        special = {token["content"] for token in content["added_tokens"]}
        vocabulary = {name: i for name, i in content["model"]["vocab"].items() if name not in special}
        # Ids follow the order of merges. Names of special tokens inside a text are ordinary text.
        ranks = {bytes(letters[c] for c in name): i for name, i in vocabulary.items()}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.side_a = Side([token for token, _ in sorted(ranks.items(), key=lambda item: item[1])])
        library = self.b
        self.side_b = Side(
            [
                bytes([int(name[3:5], 16)]) if library.is_byte(i) else name.replace("▁", " ").encode()
                for i, name in enumerate(map(library.id_to_piece, range(library.get_piece_size())))
            ]
        )

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Per text: tokens of A and of B, groups, the groups' digest, and the links as numbers."""
        for text, ids_b in zip(texts, self.b.encode(texts, num_threads=1)):
            ids_a, data = self.a.encode_ordinary(f" {text}"), f" {text}".encode()
            same = text and all(
                b"".join(map(side.tokens.__getitem__, ids)) == data for side, ids in ((self.side_a, ids_a), (self.side_b, ids_b))
            )
            yield self._groups(np.array(ids_a), np.array(ids_b)) if same else (0, 0, 0, "", np.empty(0, np.int64))

    def _groups(self, a: np.ndarray, b: np.ndarray) -> tuple[int, int, int, str, np.ndarray]:
        # Every token has a byte, so at most one token of each side ends at a place.
        ends_a, ends_b = np.cumsum(self.side_a.sizes[a]), np.cumsum(self.side_b.sizes[b])
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        closing_a, closing_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        closing_a[last_a], closing_b[last_b] = True, True
        group_a, group_b = np.cumsum(closing_a) - closing_a, np.cumsum(closing_b) - closing_b
        out = np.empty(len(a) + len(b), object)
        # A token of A stands behind all of B's earlier groups, one of B behind A's groups up to its own.
        out[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = self.side_a.written(a, closing_a, 2)
        out[np.arange(len(b)) + (last_a + 1)[group_b]] = self.side_b.written(b, closing_b, 3)
        text = "".join(out.tolist())[:-1]
        return len(a), len(b), len(last_a), hashlib.sha256(text.encode()).hexdigest(), a[last_a] * B_IDS + b[last_b]


@lru_cache(maxsize=2)
def aligner_of(byte_level: str, pieces: bytes) -> Aligner:
    """The tokenizers of two files' contents, built once per worker process."""
    return Aligner(byte_level, pieces)


def _aligned(texts: Column, shared) -> Column:
    """The alignment of every text of a column."""

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = aligner_of(*shared.value)
        for batch in batches:
            for part in slices(batch):
                yield pd.DataFrame(own.align(part), columns=["n_a", "n_b", "n_groups", "groups_sha256", "links"])

    scan.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    shape = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<bigint>"
    return F.pandas_udf(scan, shape)(texts)


def distinct_texts(docs: DataFrame, text: str, folder: str | None = None) -> DataFrame:
    """Every distinct text's digest, alignment and number of copies, stored in the tokenizers' own words.

    ``folder`` names the folder of the tokenizer files, by default that of TOKENIZER_DIR.
    """
    spark, files = docs.sparkSession, Path(folder or os.environ["TOKENIZER_DIR"])
    shared = spark.sparkContext.broadcast(((files / BYTE_LEVEL).read_text(), (files / PIECES).read_bytes()))
    texts = docs.groupBy(F.coalesce(F.col(text), F.lit("")).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    found = texts.select(_digest(F.col("text")).alias("digest"), "copies", _aligned(F.col("text"), shared).alias("found"))
    # Later steps read the stored table, so no text is encoded again, also not for a lost executor.
    table = new_folder(spark, "token-alignment")
    found.select("digest", "copies", "found.*").write.parquet(table)
    return spark.read.schema(STORED).parquet(table)


STORED = "digest binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<bigint>"


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def pair_counts(texts: DataFrame) -> DataFrame:
    """``link``, ``times``, ``best``: how often two tokens are linked, and whether that is the most for the token of B.

    Of two linked tokens one ends with the other, so a token has no more
    partners than bytes and the table is bounded by the vocabularies.
    """
    links = texts.select("copies", F.explode("links").alias("link")).groupBy("link").agg(F.sum("copies").alias("times"))
    most = links.groupBy((F.col("link") % B_IDS).alias("b")).agg(F.max("times").alias("most"))
    named = links.withColumn("b", F.col("link") % B_IDS).join(F.broadcast(most), "b")
    return named.select("link", "times", (F.col("times") == F.col("most")).alias("best"))


def align(docs: DataFrame, text: str = "text", into: str = "alignment", folder: str | None = None) -> DataFrame:
    """Add the struct ``into``: n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``n_a`` and ``n_b`` count the tokens of the byte-level and of the piece
    vocabulary, ``n_best`` the links whose pair is the most frequent one of its
    piece, ``count_sum`` adds up the pairs' counts. A text that is null, empty,
    or not given back byte by byte by both tokenizers has zeros and no digest.
    Repeated rows each get the measures of their text.
    """
    docs = docs.drop(into)
    texts = distinct_texts(docs, text, folder)
    pairs = F.broadcast(pair_counts(texts))
    # All links of a text lie in one task, so they are added up before the shuffle.
    sums = (
        texts.select("digest", F.explode("links").alias("link"))
        .join(pairs, "link")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n_links"), F.count_if("best").alias("n_best"), F.sum("times").alias("count_sum"))
    )
    digest, measured = fresh(docs, "digest", into)
    whole = F.struct(*(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in MEASURES), "groups_sha256")
    measures = texts.join(sums, "digest", "left").select(F.col("digest").alias(digest), "copies", whole.alias(measured)).checkpoint()
    return _spread(docs.withColumn(digest, _digest(F.col(text))), measures, digest).drop(digest)


def _spread(docs: DataFrame, measures: DataFrame, digest: str) -> DataFrame:
    """Join the measures of distinct texts to documents; those of very common texts without a shuffle."""
    total = measures.agg(F.sum("copies")).first()[0] or 0
    common = F.col("copies") * COMMON_SHARE > total
    few, rest = measures.where(common).drop("copies"), measures.where(~common).drop("copies")
    known = docs.join(F.broadcast(few), digest)
    others = docs.join(F.broadcast(few.select(digest)), digest, "left_anti").join(rest, digest)
    return known.unionByName(others)
