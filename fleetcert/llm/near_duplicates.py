"""N-gram Jaccard join with banded MinHash signatures.

Texts are sets of five-word shingles. Every text has ``TREES`` signatures of up
to ``DEPTH`` MinHash values. Texts meet where the first values of any signature
agree; how many is set once, as the most with which texts of the wanted
similarity meet with the target recall (``matching_depth``). Texts that meet are
compared exactly.

No pair of documents is ever a row. Exact copies are one text. The texts under
one prefix are compared as a block matrix inside a task; a prefix with more than
``BLOCK`` texts is dealt into blocks, and each two blocks are a task's work.
Prefixes that gather the very same texts are compared once, and two texts that
meet under several prefixes count under the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcert.llm.arrow_words import lists, mixed, pieces, runs, shingles, word_hashes
from fleetcert.llm.columns import fresh
from fleetcert.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES, DEPTH = 20, 10
RECALL = 0.999
BLOCK = 1024

_VOCABULARY = 4096


def matching_depth(similarity: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix under which texts of this similarity still meet with the target recall."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def prefixes(codes: np.ndarray, first: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """One number per text and signature that stands for the first ``depth`` MinHash values there.

    ``first`` must not have a text without shingles.
    """
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2**31, (trees, depth), np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, (trees, depth), np.uint32)
    short = (codes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first) - 1, trees), np.uint64)
    for t in range(trees):
        label = np.full(len(first) - 1, t + 1, np.uint64)
        for factor, shift in zip(factors[t], shifts[t]):
            least = np.minimum.reduceat((short ^ shift) * factor, first[:-1])
            label = mixed(label * np.uint64(0x9E3779B97F4A7C15) + least)
        out[:, t] = label
    return out


def common(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many codes each two rows share; the codes of a row are distinct."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    _, place, times = np.unique(codes, return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    shared = times[place] > 1
    owner, place = owner[shared], number[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    total = np.zeros((n, n), np.float32)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, _VOCABULARY):
        a, b = np.searchsorted(place, [low, low + _VOCABULARY])
        has = np.zeros((n, min(_VOCABULARY, int(place[b - 1]) - low + 1)), np.float32)
        has[owner[a:b], place[a:b] - low] = 1
        total += has @ has.T
    return total


def _links(cells: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Per text of each cell: the copies it is linked to, and a text that stands for its group there."""
    for cell in runs(cells, ["bucket", "low", "high"]):
        side = cell.column("side").to_numpy()
        codes, first = lists(cell.column("shingles"))
        shared, sizes = common(codes, first), np.diff(first)
        near = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
        np.fill_diagonal(near, False)
        if cell.column("low")[0].as_py() != cell.column("high")[0].as_py():
            near &= side[:, None] != side[None, :]
        if not near.any():
            continue
        met, owned = lists(cell.column("buckets"))
        earlier = met < cell.column("bucket")[0].as_py()
        counts = np.concatenate([[0], np.cumsum(earlier)])[owned]
        fresh_links = near & (common(met[earlier], counts) == 0)
        links = fresh_links @ cell.column("copies").to_numpy()
        root = np.arange(len(side))
        while True:
            least = np.minimum(root, np.where(near, root[None, :], len(side)).min(axis=1))
            if (least == root).all():
                break
            root = least
        rows = np.flatnonzero(near.any(axis=1))
        names = cell.column("digest")
        yield pa.RecordBatch.from_pydict({"digest": names.take(rows), "links": links[rows], "root": names.take(root[rows])})


def _digest(text: Column) -> Column:
    """MD5 of a text with a word, else null."""
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.md5(text.cast("binary")))


def classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``digest``, ``class_id``, ``copy_id``, ``n_links`` and ``first``.

    ``n_links`` counts the other documents whose shingle sets have at least the
    given Jaccard similarity, exact copies included. ``class_id`` is the least
    key among all documents connected by such links, ``copy_id`` among those of
    the same text. White space and the case of A-Z do not matter for similarity.
    A text of fewer than five words is one shingle; null, empty and blank texts
    are alone and have no ``digest``. ``first`` marks the one text of each class
    to keep, where it stands under the least key.
    """
    depth = matching_depth(similarity, recall)
    named = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    digest = _digest(F.col("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                labels = prefixes(*shingles(*word_hashes(piece.column("text")), SHINGLE_WORDS), TREES, depth)
                flat = pa.array(labels.ravel().view(np.int64))
                rows = pa.ListArray.from_arrays(np.arange(0, labels.size + 1, TREES, dtype=np.int32), flat)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("digest"), rows], ["doc_id", "digest", "labels"])

    id_type = dict(named.dtypes)["doc_id"]
    signed = named.withColumn("digest", digest).where("digest is not null")
    signed = signed.mapInArrow(sign, f"doc_id {id_type}, digest string, labels array<bigint>")
    texts = (
        signed.groupBy("digest")
        .agg(F.min("doc_id").alias("copy_id"), F.count("*").alias("copies"), F.first("labels").alias("labels"))
        .checkpoint()
    )
    met = texts.select("digest", F.explode("labels").alias("bucket"))
    one, two = F.xxhash64("digest"), F.xxhash64(F.lit(1), "digest")
    gathered = met.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(one).alias("one"), F.bit_xor(two).alias("two"))
    kept = gathered.where("n > 1").groupBy("n", "one", "two").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    members = met.join(kept, "bucket").groupBy("digest").agg(F.collect_set(F.struct("bucket", "n")).alias("met"))
    wanted = texts.select("digest", "copy_id", "copies").join(members, "digest")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                codes, first = shingles(*word_hashes(piece.column("text")), SHINGLE_WORDS)
                sets = [np.unique(codes[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
                names = ["digest", "copies", "met"]
                yield pa.RecordBatch.from_arrays([*map(piece.column, names), pa.array(sets, pa.list_(pa.int64()))], [*names, "shingles"])

    # Of several rows with one key and one text, any serves.
    source = named.withColumn("digest", digest).withColumnRenamed("doc_id", "copy_id")
    once = source.join(wanted, ["copy_id", "digest"]).dropDuplicates(["digest"]).select("digest", "copies", "met", "text")
    cells = (
        once.mapInArrow(cut, "digest string, copies bigint, met array<struct<bucket:bigint,n:bigint>>, shingles array<bigint>")
        .withColumn("buckets", F.array_sort(F.transform("met", lambda m: m["bucket"])))
        .withColumn("own", F.explode("met"))
        .withColumn("blocks", F.ceil(F.col("own.n") / BLOCK))
        .withColumn("side", F.pmod(F.xxhash64("digest"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select(
            F.col("own.bucket").alias("bucket"),
            F.least("side", "other").alias("low"),
            F.greatest("side", "other").alias("high"),
            *("side", "digest", "copies", "buckets", "shingles"),
        )
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
    )
    linked = cells.mapInArrow(lambda b: _links(b, similarity), "digest string, links bigint, root string").checkpoint()
    components = connected_components(linked.where("digest != root").select("digest", "root"))
    counts = linked.groupBy("digest").agg(F.sum("links").alias("links"))
    found = texts.select("digest", "copy_id", "copies").join(components.withColumnRenamed("node", "digest"), "digest")
    least = found.groupBy("component").agg(F.min(F.struct("copy_id", "digest")).alias("least"))
    groups = found.join(least, "component").join(counts, "digest").select("digest", "least", "links")
    about = texts.select("digest", "copy_id", "copies").join(groups, "digest", "left")
    return (
        named.select("doc_id", digest.alias("digest"))
        .join(about, "digest", "left")
        .select(
            "doc_id",
            "digest",
            F.coalesce("least.copy_id", "copy_id", "doc_id").alias("class_id"),
            F.coalesce("copy_id", "doc_id").alias("copy_id"),
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            (
                F.col("doc_id").eqNullSafe(F.coalesce("copy_id", "doc_id"))
                & F.coalesce("least.digest", "digest").eqNullSafe(F.col("digest"))
            ).alias("first"),
        )
    )


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, with the columns of ``docs`` unchanged; rows of the same key and text are one."""
    (row,) = fresh(docs, "row")
    first = classes(docs, key, text).where("first").select(F.struct("doc_id", "digest").alias(row)).distinct()
    own = F.struct(F.col(key).alias("doc_id"), _digest(F.col(text)).alias("digest"))
    return docs.withColumn(row, own).join(first, row).dropDuplicates([row]).drop(row)
