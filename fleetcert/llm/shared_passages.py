"""Passages that repeat across documents, exactly or nearly, by collinear chaining.

1. Seeds: of every ``WINDOW`` neighbouring runs of ``SEED_WORDS`` words, the one
   with the least hash. Any two texts that share ``WINDOW + SEED_WORDS - 1``
   words in a row share a seed.
2. Matches: every seed, and every run of ``RUN`` seeds in a row, is matched to its
   first occurrence over all documents, so a passage that occurs n times gives n
   matches per seed and never n * n. The runs find a passage whose lines occur
   one by one in still earlier documents.
3. Chains: the matches of two documents are chained in the order of both, with a
   cost for gaps; a Fenwick tree finds the best predecessor of each match.
4. Alignment: along each chain the words themselves are compared, stepping over
   up to ``SKIP`` differing words, and the alignment is cut to its best-scoring
   stretches, which are the passages.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcert.llm.arrow_words import lists, mixed, pieces, runs, shingles, whole_runs, word_hashes
from fleetcert.sinks.storage import passing_shuffles

SEED_WORDS, WINDOW = 4, 6
RUN = 3
MIN_WORDS = 50
MIN_SAME = 0.8
SKIP, RESUME = 10, 2
GAP_COST = 0.06

# Words travel to the alignment in blocks; a passage may reach this far beyond its outer seeds.
_BLOCK, _MARGIN = 64, 64
_BATCH = 10_000
# Words compared at a time.
_COMPARE = 256
# Chains looked at together.
_TOGETHER = 4096


def seeds(codes: np.ndarray) -> np.ndarray:
    """Places of the least code in every window, each once."""
    if len(codes) < WINDOW:
        return np.arange(len(codes))
    windows = np.lib.stride_tricks.sliding_window_view(codes, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def seed_runs(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for each ``RUN`` seeds in a row of one owner, and the place of the first of them."""
    first = np.arange(max(len(codes) - RUN + 1, 0))
    first = first[owner[first] == owner[first + RUN - 1]]
    total = codes[first]
    for i in range(1, RUN):
        total = mixed(total) + codes[first + i]
    return mixed(total), first


class _PrefixMax:
    """Fenwick tree over ranks: the best (score, item) among all ranks below a bound."""

    def __init__(self, size: int):
        self.best: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)

    def add(self, rank: int, score: float, item: int) -> None:
        rank += 1
        while rank < len(self.best):
            self.best[rank] = max(self.best[rank], (score, item))
            rank += rank & -rank

    def below(self, rank: int) -> tuple[float, int]:
        found = (-np.inf, -1)
        while rank:
            found = max(found, self.best[rank])
            rank -= rank & -rank
        return found


def chains(x: np.ndarray, y: np.ndarray, words: np.ndarray | int = SEED_WORDS) -> list[list[tuple[int, int, int]]]:
    """Chains of matching stretches (x, y, words) between two texts, given their matches and the words of each.

    Matches on one diagonal that touch or overlap are one stretch.
    """
    order = np.lexsort((x, x - y))
    ends = (x + words)[order]
    x, y = x[order], y[order]
    cut = np.flatnonzero((np.diff(x - y) != 0) | (np.diff(x) > WINDOW + SEED_WORDS)) + 1
    first = np.concatenate([[0], cut])
    parts = sorted(zip(x[first].tolist(), y[first].tolist(), (np.maximum.reduceat(ends, first) - x[first]).tolist()))
    if len(parts) == 1:
        return [parts]
    ends = sorted(range(len(parts)), key=lambda i: parts[i][0] + parts[i][2])
    ranks = sorted({b + n for _, b, n in parts})
    tree, score, before, done = _PrefixMax(len(ranks)), [0.0] * len(parts), [-1] * len(parts), 0
    for i, (a, b, n) in enumerate(parts):
        while done < len(ends) and sum(parts[ends[done]][::2]) <= a:
            j = ends[done]
            c, d, m = parts[j]
            tree.add(bisect_left(ranks, d + m), score[j] + GAP_COST * (c + d + 2 * m), j)
            done += 1
        reach, j = tree.below(bisect_left(ranks, b + 1))
        gain = reach - GAP_COST * (a + b)
        score[i] = n + max(gain, 0.0)
        before[i] = j if gain > 0 else -1
    found, used = [], set()
    for i in sorted(range(len(parts)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(parts[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def stretch(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Equal runs (place, other place, words) of two word lists that agree from their beginnings."""
    i = j = 0
    found = []
    while True:
        n = min(len(a) - i, len(b) - j, _COMPARE)
        differ = np.flatnonzero(a[i : i + n] != b[j : j + n])
        run = int(differ[0]) if len(differ) else n
        if run:
            found.append((i, j, run))
        i, j = i + run, j + run
        if run < _COMPARE:
            step = _resumes(a[i : i + SKIP + RESUME], b[j : j + SKIP + RESUME])
            if step is None:
                return found
            if step[0] == step[1]:
                # Single words that agree between two changed ones.
                found += [(i + k, j + k, 1) for k in np.flatnonzero(a[i : i + step[0]] == b[j : j + step[1]]).tolist()]
            i, j = i + step[0], j + step[1]


def _resumes(a: np.ndarray, b: np.ndarray) -> tuple[int, int] | None:
    """The fewest words to leave out of both lists so that ``RESUME`` words agree."""
    if min(len(a), len(b)) < RESUME:
        return None
    same = a[:, None] == b
    rows, columns = len(a) - RESUME + 1, len(b) - RESUME + 1
    agree = np.logical_and.reduce([same[k : k + rows, k : k + columns] for k in range(RESUME)])
    p, q = np.nonzero(agree)
    if not len(p):
        return None
    best = np.lexsort((abs(p - q), np.maximum(p, q)))[0]
    return int(p[best]), int(q[best])


def cut(runs: np.ndarray, min_words: int) -> Iterator[tuple[int, int]]:
    """The passages in an alignment, as ranges of its equal runs (place, other place, words).

    A passage is the stretch with the most equal less differing words. If too
    few of its words are equal, differing words weigh more; if that leaves too
    few words, it is the longest stretch with enough equal ones. What lies
    before and after a passage is searched again.
    """
    todo = [(0, len(runs))]
    while todo:
        low, high = todo.pop()
        x, y, n = runs[low:high].T
        if n.sum() < MIN_SAME * min_words:
            continue
        gaps = np.maximum(np.diff(x) - n[:-1], np.diff(y) - n[:-1])
        equal, differ = np.cumsum(n), np.concatenate([[0], np.cumsum(gaps)])
        for weight, longest in ((1, False), (MIN_SAME / (1 - MIN_SAME), False), (MIN_SAME / (1 - MIN_SAME), True)):
            # The sum before each run, and the least of them so far, against the sum after each run.
            after = equal - weight * differ
            least = np.minimum.accumulate(after - n)
            begin = np.searchsorted(-least, -(after + 1e-6 if longest else least))
            last = int(np.argmax(x + n - x[begin] if longest else after - least))
            first = int(begin[last])
            words = x[last] + n[last] - x[first]
            same, other = n[first : last + 1].sum(), y[last] + n[last] - y[first]
            if words >= min_words and same >= MIN_SAME * max(words, other):
                yield low + first, low + last + 1
                todo += [(low, low + first), (low + last + 1, high)]
                break


def passages(
    a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]], min_words: int = MIN_WORDS
) -> Iterator[tuple[int, int, int, int, int]]:
    """Passages (start, end, other start, other end, equal words) along a chain of matching places."""
    end = 0
    for x, y in chain:
        if x < end:
            continue
        before = [(x - i - n, y - j - n, n) for i, j, n in stretch(a[:x][::-1], b[:y][::-1])]
        equal = np.array(before[::-1] + [(x + i, y + j, n) for i, j, n in stretch(a[x:], b[y:])]).reshape(-1, 3)
        end = max(x, int(equal[-1, 0] + equal[-1, 2])) if len(equal) else x
        for first, last in cut(equal, min_words):
            (h, k, _), (i, j, n) = equal[first].tolist(), equal[last - 1].tolist()
            yield h, i + n, k, j + n, int(equal[first:last, 2].sum())


def covering(starts: list[int], ends: list[int]) -> list[int]:
    """The fewest ranges that cover the same words as all, given in order of start and falling end."""
    kept, covered, best = [], -1, 0
    for i, (start, end) in enumerate(zip(starts, ends)):
        if start > covered and ends[best] > covered:
            kept.append(best)
            covered = ends[best]
        if end > ends[best]:
            best = i
    return kept + [best] if ends[best] > covered else kept


def _outline(found: list[list[tuple[int, int, int]]]) -> tuple[list[int], ...]:
    """Of the chains of two documents the places, how many each has, where they end, and the blocks of words around them."""
    ends = [(c[-1][0] + c[-1][2], c[-1][1] + c[-1][2]) for c in found]
    own, other = set(), set()
    for c, (x_to, y_to) in zip(found, ends):
        own.update(range(max((c[0][0] - _MARGIN) // _BLOCK, 0), (x_to + _MARGIN) // _BLOCK + 1))
        other.update(range(max((c[0][1] - _MARGIN) // _BLOCK, 0), (y_to + _MARGIN) // _BLOCK + 1))
    x, y, _ = zip(*(part for c in found for part in c))
    return list(x), list(y), [len(c) for c in found], *map(list, zip(*ends)), sorted(own), sorted(other)


def reach(words: np.ndarray, x: np.ndarray, y: np.ndarray, x_room: np.ndarray, y_room: np.ndarray, step: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For many pairs of places at once: the equal words from there on, up to ``most``, and whether ``stretch`` finds more after them.

    ``step`` is 1 or -1, the direction; the rooms say how many words there are that way.
    """
    k = np.arange(most)
    inside = k < np.minimum(x_room, y_room)[:, None]
    a, b = (words[np.where(inside, at[:, None] + step * k, 0)] for at in (x, y))
    same = np.column_stack([inside & (a == b), np.zeros(len(x), bool)])
    run = same.argmin(axis=1)
    # Neighbouring words in one number each.
    k = np.arange(SKIP + 1)
    sides = []
    for at, room in ((x, x_room), (y, y_room)):
        inside = (run[:, None] + k + 1) < room[:, None]
        at = np.where(inside, at[:, None] + step * (run[:, None] + k), 0)
        after = np.where(inside, at + step, 0)
        sides.append((words[at].astype(np.int64) << 32 | words[after].astype(np.int64) & 0xFFFFFFFF, inside))
    (a, a_inside), (b, b_inside) = sides
    more = ((a[:, :, None] == b[:, None, :]) & a_inside[:, :, None] & b_inside[:, None, :]).any(axis=(1, 2))
    return run, more


def _order(side: np.ndarray, block: np.ndarray) -> np.ndarray:
    """One number per row of whole pairs of documents that rises with pair, side and block."""
    return (np.cumsum(side < 0) * 3 + side) << 40 | block


def _alignable(batch: pa.RecordBatch, min_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int, int, list[tuple[int, int]]]]:
    """The chains in whole pairs of documents that may hold a passage.

    Each with the row that heads its pair, the words around it on both sides,
    the places where these begin, and its own places counted from there.
    """
    side, block = (batch.column(c).to_numpy() for c in ("side", "block"))
    words, first = lists(batch.column("words"))
    (heads,) = np.nonzero(side < 0)
    order = _order(side, block)
    listed = {c: lists(batch.column(c).take(pa.array(heads))) for c in ("x", "y", "points", "x_to", "y_to")}
    points, of = listed["points"]
    owner = np.repeat(np.arange(len(heads)), np.diff(of))
    begin = np.cumsum(points) - points
    spots, bounds = [], []
    for number, (at, to) in enumerate((("x", "x_to"), ("y", "y_to"))):
        places, ends = listed[at][0], listed[to][0]
        low = np.maximum((places[begin] - _MARGIN) // _BLOCK, 0)
        group = ((owner + 1) * 3 + number) << 40
        rows = np.searchsorted(order, group | low), np.searchsorted(order, group | (ends + _MARGIN) // _BLOCK, "right")
        spots.append((places, low * _BLOCK))
        bounds.append((first[rows[0]], first[rows[1]]))
    (x, x0), (y, y0) = spots
    (a, a_end), (b, b_end) = bounds
    # Most chains are one place with few equal words around it.
    hopeful = points > 1
    least = int(np.ceil(MIN_SAME * min_words))
    single = np.flatnonzero(~hopeful)
    for i in range(0, len(single), _TOGETHER):
        c = single[i : i + _TOGETHER]
        p, q = np.minimum(x[begin[c]] - x0[c] + a[c], a_end[c]), np.minimum(y[begin[c]] - y0[c] + b[c], b_end[c])
        after, on = reach(words, p, q, a_end[c] - p, b_end[c] - q, 1, least)
        before, back = reach(words, p - 1, q - 1, p - a[c], q - b[c], -1, least)
        hopeful[c] = on | back | (after + before >= least)
    for c in np.flatnonzero(hopeful).tolist():
        own = slice(begin[c], begin[c] + points[c])
        chain = list(zip((x[own] - x0[c]).tolist(), (y[own] - y0[c]).tolist()))
        yield int(heads[owner[c]]), words[a[c] : a_end[c]], words[b[c] : b_end[c]], int(x0[c]), int(y0[c]), chain


def find(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage of at least ``min_words`` words that an earlier document has too.

    Columns: ``doc_id``, ``start`` and ``end`` in words, ``of_doc_id``,
    ``of_start``, ``of_end`` and ``same`` (equal words, at least 80 percent).
    The earlier document is the one with the least key that holds the passage's
    seeds. Case of A-Z and white space do not matter. Null texts have no words;
    rows without a key cannot be named and are left out; rows of one key are one
    document, whose repeats within itself are not reported. Where passages of the
    same two documents overlap, as in text that repeats one line, only as many are
    given as cover all their words.
    """
    named = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).dropna()
    kind = dict(named.dtypes)["doc"]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, first = word_hashes(piece.column("text"))
                codes, bounds = shingles(words, first, SEED_WORDS)
                at = seeds(codes)
                owner = np.searchsorted(bounds, at, "right") - 1
                joint, begin = seed_runs(codes[at], owner)
                # The last bit tells runs from single seeds.
                seed = np.concatenate([codes[at] & ~np.uint64(1), joint | np.uint64(1)])
                at, owner = np.concatenate([at, at[begin]]), np.concatenate([owner, owner[begin]])
                place = (at - bounds[owner]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"seed": seed.view(np.int64), "doc": piece.column("doc").take(pa.array(owner)), "at": place})

    # A seed's places are read in order and travel once: nothing but its first place is kept in mind.
    places = Window.partitionBy("seed").orderBy("doc", "at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    planted = named.mapInArrow(plant, f"seed bigint, doc {kind}, at int").select(
        "seed", "doc", "at", *(F.first(c).over(places).alias(name) for c, name in (("doc", "other"), ("at", "other_at")))
    )
    # The seeds of a run begin at different words.
    words = F.lit(SEED_WORDS) + F.col("seed").bitwiseAND(F.lit(1)) * (RUN - 1)
    matches = planted.where("doc != other").select("doc", "other", "at", "other_at", words.alias("words"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for pair in runs(batches, ["doc", "other"]):
            x, y, n = (pair.column(c).to_numpy().astype(np.int64) for c in ("at", "other_at", "words"))
            # A single seed may agree by chance.
            if len(x) == 1 and n[0] == SEED_WORDS:
                continue
            found = [c for c in chains(x, y, n) if len(c) > 1 or c[0][2] > SEED_WORDS]
            if found:
                rows.append((pair.column("doc")[0], pair.column("other")[0], *_outline(found)))
            if len(rows) >= _BATCH:
                yield pa.RecordBatch.from_pydict(dict(zip(outline, map(list, zip(*rows)))))
                rows = []
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(outline, map(list, zip(*rows)))))

    pair = ["doc", "other"]
    parts = ["x", "y", "points", "x_to", "y_to"]
    outline = [*pair, *parts, "own_blocks", "other_blocks"]
    shape = f"doc {kind}, other {kind}, " + ", ".join(f"{c} array<bigint>" for c in outline[2:])
    with passing_shuffles(docs.sparkSession):
        linked = matches.repartition(*pair).sortWithinPartitions(*pair).mapInArrow(link, shape).checkpoint()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, first = word_hashes(piece.column("text"))
                counts = -(-np.diff(first) // _BLOCK)
                owner = np.repeat(np.arange(len(counts)), counts)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = np.append(first[owner] + number * _BLOCK, len(words)).astype(np.int32)
                held = pa.ListArray.from_arrays(starts, pa.array((words >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays([piece.column("doc").take(pa.array(owner)), pa.array(number), held], ["owner", "block", "words"])

    def needs(side: int, owner: str, wanted: str) -> DataFrame:
        return linked.select(*pair, F.lit(side).alias("side"), F.col(owner).alias("owner"), F.explode(wanted).alias("block"))

    wanted = needs(0, "doc", "own_blocks").unionByName(needs(1, "other", "other_blocks"))
    worded = wanted.join(named.mapInArrow(blocks, f"owner {kind}, block bigint, words array<int>"), ["owner", "block"]).drop("owner")
    # The chains of two documents come before their words.
    headed = linked.select(*pair, F.lit(-1).alias("side"), F.lit(0).cast("bigint").alias("block"), *parts)
    gathered = headed.unionByName(worded, allowMissingColumns=True).repartition(*pair).sortWithinPartitions(*pair, "side", "block")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, pair):
            # Repeated rows of a document bring its blocks more than once.
            distinct = np.unique(_order(*(batch.column(c).to_numpy() for c in ("side", "block"))), return_index=True)[1]
            batch = batch if len(distinct) == batch.num_rows else batch.take(pa.array(distinct))
            rows: dict[int, list[tuple]] = {}
            for head, a, b, x0, y0, chain in _alignable(batch, min_words):
                found = [(h + x0, i + x0, k + y0, j + y0, same) for h, i, k, j, same in passages(a, b, chain, min_words)]
                if found:
                    rows.setdefault(head, []).extend(found)
            if rows:
                heads, kept = [], []
                for head, found in rows.items():
                    found.sort(key=lambda r: (r[0], -r[1], r[2], r[3], -r[4]))
                    chosen = covering([r[0] for r in found], [r[1] for r in found])
                    heads += [head] * len(chosen)
                    kept += [found[i] for i in chosen]
                doc, other = (batch.column(c).take(pa.array(heads)) for c in pair)
                start, end, of_start, of_end, same = (pa.array(c, pa.int64()) for c in zip(*kept))
                names = ["doc_id", "start", "end", "of_doc_id", "of_start", "of_end", "same"]
                yield pa.RecordBatch.from_arrays([doc, start, end, other, of_start, of_end, same], names)

    out = f"doc_id {kind}, start bigint, end bigint, of_doc_id {kind}, of_start bigint, of_end bigint, same bigint"
    return gathered.mapInArrow(align, out)
