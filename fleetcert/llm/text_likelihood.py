"""Scores texts by a context tree trained on a corpus, on Spark.

The tree grows with the corpus, so no task ever holds all of it:

1. ``survey``: documents are dealt into blocks of about ``BLOCK_BYTES``. Each
   block lists its distinct byte windows (a context and the byte after it) and
   words, with how often the training texts among them have each.
2. ``model``: the lists of all blocks are added up per branch of the tree, that
   is per pair of bytes before the predicted one; words per range of hashes.
   For a small corpus several branches or ranges share a pool of ``POOL_BYTES``.
3. ``answers``: each pool evaluates the windows that each block asked for.
4. The texts of a block are scored with the block's own answers.

Only the nodes above the branches go through the driver: at most 256 x 512 sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcert.llm.arrow_words import pieces, runs, utf8, word_hashes
from fleetcert.llm.context_tree import DEPTH, KIND_BITS, KINDS, SPLIT, Branch, Top, branches, summed
from fleetcert.sinks.storage import new_folder

BLOCK_BYTES = 12_000_000
POOL_BYTES = 1_000_000

BYTES, WORDS = 0, 1
# The end of a text counts as a word; no real word has this hash but by chance.
_END = np.uint64(0)
_WORD_RANGES = 12
# Lists are added up when this many entries have gathered.
_GATHER = 4_000_000
# Texts whose windows are worked out together; their arrays fit a processor's cache.
_CACHED = 1 << 17


def byte_windows(column: pa.Array, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """A code per byte of each text and per end: the byte below, before it its context, nearest first.

    Also where the codes of each text begin (one more for the end). Texts begin and end with byte 0.
    """
    data, places = utf8(column)
    data, places = data[places[0] : places[-1]], places - places[0]
    begin = places + depth * np.arange(len(places))
    room = np.zeros(len(data) + depth * len(places), np.int64)
    owner = np.repeat(np.arange(len(places) - 1), np.diff(places))
    room[np.arange(len(data)) + depth * (owner + 1)] = data
    codes = room[depth:].copy()
    for k in range(1, depth + 1):
        before = room[depth - k : len(room) - k]
        if k > SPLIT:
            codes |= KINDS[before] << (8 + KIND_BITS * (depth - k))
        else:
            codes |= before << (8 + KIND_BITS * (depth - SPLIT) + 8 * (SPLIT - k))
    # Of the zeros between two texts only the first is an end.
    lengths = np.diff(places) + 1
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths) + np.repeat(begin[:-1], lengths)
    return codes[at], bounds


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text, each text followed by an end, and where the texts begin."""
    words, first = word_hashes(column)
    bounds = first + np.arange(len(first))
    out = np.full(bounds[-1], _END, np.uint64)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out[np.arange(len(words)) + owner] = words
    return out, bounds


def _pool(kind: int, codes: np.ndarray, depth: int, pools: int) -> np.ndarray:
    """The pool of each window's branch, or of each word's hash range."""
    part = branches(codes, depth) if kind == BYTES else (codes >> np.uint64(64 - _WORD_RANGES)).astype(np.int64)
    return (part % pools).astype(np.uint16)


def folded(values: np.ndarray) -> bytes:
    """Numbers compressed with their lowest bytes first, then the next ones, and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unfolded(data: pa.BinaryScalar, size: int, kind: type) -> np.ndarray:
    """The ``size`` numbers that ``folded`` compressed."""
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data.as_buffer(), size * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _packed(kind: int, codes: np.ndarray, counts: np.ndarray, depth: int, pools: int, **more: int) -> pa.RecordBatch:
    """Sorted codes and their counts as one row per pool; codes are kept as steps from one to the next."""
    keys = _pool(kind, codes, depth, pools)
    order = np.argsort(keys, kind="stable")
    keys, codes, counts = keys[order].astype(np.int64), codes[order], counts[order]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1])
    ends = np.append(cuts[1:], len(codes))
    whole = counts.astype(np.int64)
    columns = {name: np.full(len(cuts), value) for name, value in more.items()}
    columns |= {"kind": np.full(len(cuts), kind), "key": keys[cuts], "size": ends - cuts, "total": np.add.reduceat(whole, cuts)}
    columns["codes"] = pa.array([folded(np.diff(codes[a:b], prepend=codes.dtype.type(0))) for a, b in zip(cuts, ends)], pa.binary())
    columns["counts"] = pa.array([folded(whole[a:b]) for a, b in zip(cuts, ends)], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def counted(taught: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of both arrays in order, and how often each is in ``taught``. Sorts both arrays."""
    starts = []
    for codes in (taught, others):
        codes.sort()
        starts.append(np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)]))
    counts = np.diff(starts[0], append=len(taught)).astype(np.float64)
    return summed(np.concatenate([taught[starts[0]], others[starts[1]]]), np.concatenate([counts, np.zeros(len(starts[1]))]))


class _Sum:
    """Adds up lists of codes and counts as they come."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((codes, counts))
        self.size += len(codes)
        if self.size > _GATHER and len(self.parts) > 1:
            self.parts = [self.result()]
            # A sum that stays large is not added up again for every new list.
            self.size = len(self.parts[0][0]) // 2

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        return summed(*(np.concatenate(x) for x in zip(*self.parts)))


def _codes(batch: pa.RecordBatch, row: int) -> np.ndarray:
    kind = np.int64 if batch.column("kind")[row].as_py() == BYTES else np.uint64
    return np.cumsum(unfolded(batch.column("codes")[row], batch.column("size")[row].as_py(), kind), dtype=kind)


def _values(batch: pa.RecordBatch, column: str, row: int, kind: type) -> np.ndarray:
    return unfolded(batch.column(column)[row], batch.column("size")[row].as_py(), kind).astype(np.float64)


def score(docs: DataFrame, learn: str, key: str = "doc_id", text: str = "text", depth: int = DEPTH) -> DataFrame:
    """One row per row of ``docs``: its key, ``learn`` and the scores of its text.

    Rows where the boolean column ``learn`` is true train the tree. ``score`` is
    the log10 probability of the text and its end. ``n_tokens`` counts words and
    the end, ``n_known`` those seen in training, ``train_tokens`` all of them
    there, and ``base_score`` is the log10 probability by add-one word counts
    (ignoring the case of A-Z). Null texts are empty; a null ``learn`` is false.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = named.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    # Odd, so that pairs with the same nearer byte are spread too; 65,536 pools hold one branch each.
    pools = min(max(9, size // POOL_BYTES | 1), 1 << 16)
    dealt = named.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["block"]):
            for kind, codes_of in ((BYTES, lambda c: byte_windows(c, depth)), (WORDS, tokens)):
                lists: dict[bool, list[np.ndarray]] = {True: [], False: []}
                for piece in pieces(group, "text", _CACHED):
                    codes, first = codes_of(piece.column("text"))
                    taught = np.repeat(piece.column("learn").to_numpy(zero_copy_only=False), np.diff(first))
                    lists[True].append(codes[taught])
                    lists[False].append(codes[~taught])
                yield _packed(kind, *counted(*(np.concatenate(lists.pop(x)) for x in (True, False))), depth, pools, block=group.column("block")[0].as_py())

    lists = "kind bigint, key bigint, size bigint, total bigint, codes binary, counts binary"
    folder = new_folder(spark, "windows")
    by_block = dealt.repartition(blocks, "block").sortWithinPartitions("block")
    by_block.select("block", "learn", "text").mapInArrow(survey, f"block bigint, {lists}").write.parquet(folder)
    surveyed = spark.read.parquet(folder)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, _Sum()
        for batch in batches:
            for row, own in enumerate(zip(batch.column("kind").to_pylist(), batch.column("key").to_pylist())):
                if own != last and total.parts:
                    yield _packed(last[0], *total.result(), depth, pools)
                    total = _Sum()
                last, counts = own, _values(batch, "counts", row, np.int64)
                seen = counts > 0
                total.add(_codes(batch, row)[seen], counts[seen])
        if total.parts:
            yield _packed(last[0], *total.result(), depth, pools)

    folder = new_folder(spark, "tree")
    taught = surveyed.where(F.col("total") > 0).drop("block")
    taught.repartition("kind", "key").sortWithinPartitions("kind", "key").mapInArrow(gather, lists).write.parquet(folder)
    model = spark.read.parquet(folder)

    def crown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((256, 512))
        for batch in batches:
            for row in range(batch.num_rows):
                codes, counts = _codes(batch, row), _values(batch, "counts", row, np.int64)
                top = Branch(codes, counts, depth, predicts=False).levels[-1]
                np.add.at(sums, (top.nodes >> 8 * SPLIT, top.nodes & 255), top.total)
                np.add.at(sums, (branches(codes, depth) >> 8, 256 + (codes & 255)), counts)
        last, place = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"last": last, "place": place, "value": sums[last, place]})

    trees = model.where(F.col("kind") == BYTES)
    crowns = trees.mapInArrow(crown, "last bigint, place bigint, value double").groupBy("last", "place").agg(F.sum("value").alias("value")).toPandas()
    sums = np.zeros((256, 512))
    sums[crowns["last"], crowns["place"]] = crowns["value"]
    known = model.where(F.col("kind") == WORDS)
    n, v = known.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    shared = spark.sparkContext.broadcast(Top(sums[:, 256:], sums[:, :256]))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tree = None, None
        for batch in batches:
            kinds, keys, asked = (batch.column(c).to_pylist() for c in ("kind", "key", "block"))
            answers = []
            for row, (kind, pool, block) in enumerate(zip(kinds, keys, asked)):
                if (kind, pool) != own:
                    own, tree = (kind, pool), None
                codes = _codes(batch, row)
                if block is None:
                    counts = _values(batch, "counts", row, np.int64)
                    tree = Branch(codes, counts, depth) if kind == BYTES else (codes, counts)
                elif kind == BYTES:
                    tree = tree or Branch(codes[:0], np.empty(0), depth)
                    answers.append((row, tree.look_up(codes, shared.value)))
                else:
                    answers.append((row, _count(tree, codes)))
            if answers:
                rows = pa.array([row for row, _ in answers])
                values = pa.array([folded(x.astype(np.float32)) for _, x in answers], pa.binary())
                asking = ["block", "kind", "size", "codes"]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in asking), values], [*asking, "answers"])

    asked = model.withColumn("block", F.lit(None).cast("bigint")).unionByName(surveyed.withColumn("counts", F.lit(None).cast("binary")))
    answers = (
        asked.repartition("kind", "key")
        .sortWithinPartitions("kind", "key", F.col("block").asc_nulls_first())
        .mapInArrow(answer, "block bigint, kind bigint, size bigint, codes binary, answers binary")
    )

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, found = None, {}
        for batch in batches:
            blocks_of = batch.column("block").to_numpy()
            kinds = batch.column("kind").to_pylist()
            start = 0
            for cut in [*(np.flatnonzero(np.diff(blocks_of)) + 1).tolist(), batch.num_rows]:
                if blocks_of[start:cut].size and blocks_of[start] != own:
                    own, found = blocks_of[start], {BYTES: _Answers(), WORDS: _Answers()}
                text_from = start
                while text_from < cut and kinds[text_from] is not None:
                    row = text_from
                    found[kinds[row]].add(_codes(batch, row), _values(batch, "answers", row, np.float32))
                    text_from += 1
                for piece in pieces(batch.slice(text_from, cut - text_from), "text"):
                    yield _rated(piece, found)
                start = cut

    def _rated(piece: pa.RecordBatch, found: dict[int, _Answers]) -> pa.RecordBatch:
        codes, first = byte_windows(piece.column("text"), depth)
        total = np.add.reduceat(found[BYTES].of(codes), first[:-1])
        words, start = tokens(piece.column("text"))
        counts = found[WORDS].of(words)
        base = np.add.reduceat(np.log10((counts + 1) / (n + v + 1)), start[:-1])
        known_words = np.add.reduceat((counts > 0).astype(np.int64), start[:-1])
        values = [piece.column("id"), piece.column("learn"), np.diff(start), known_words, np.full(len(total), int(n)), base, total]
        return pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v) for v in values], names)

    names = ["id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    id_type = dict(named.dtypes)["id"]
    both = answers.unionByName(dealt, allowMissingColumns=True)
    scored = (
        both.repartition(blocks, "block")
        .sortWithinPartitions("block", F.col("kind").asc_nulls_last())
        .mapInArrow(rate, f"id {id_type}, learn boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    )
    return scored.withColumnRenamed("id", key).withColumnRenamed("learn", learn)


def _count(known: tuple[np.ndarray, np.ndarray] | None, codes: np.ndarray) -> np.ndarray:
    """How often each word was seen in training."""
    if known is None:
        return np.zeros(len(codes))
    at = np.minimum(np.searchsorted(known[0], codes), len(known[0]) - 1)
    return np.where(known[0][at] == codes, known[1][at], 0.0)


class _Answers:
    """The answers to one block's codes, gathered first and then looked up."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, codes: np.ndarray, values: np.ndarray) -> None:
        self.parts.append((codes, values))

    def of(self, codes: np.ndarray) -> np.ndarray:
        if len(self.parts) > 1:
            asked, values = (np.concatenate(x) for x in zip(*self.parts))
            order = np.argsort(asked, kind="stable")
            self.parts = [(asked[order], values[order])]
        asked, values = self.parts[0]
        # Codes that begin alike are looked up together: their answers lie close to each other.
        order = np.argsort((codes >> codes.dtype.type(48)).astype(np.uint16), kind="stable")
        out = np.empty(len(codes))
        out[order] = values[np.searchsorted(asked, codes[order])]
        return out
