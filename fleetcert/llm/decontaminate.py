"""Benchmark decontamination with one Aho-Corasick automaton.

Test items are cut into windows of ``WINDOW`` consecutive words (an item of
fewer words is one window). The automaton over all windows reads each document
once, word by word; the ends of its matches are mapped back to word numbers,
and from there to character offsets of the original text.

The automaton works on word numbers: words that no item has all become 0. It is
built in every task from the broadcast items. Their volume is checked first: a
benchmark of more than ``SHARD_CHARS`` characters is dealt into shards of at
most about that size, which read the documents one after the other.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcert.llm.columns import fresh

WINDOW = 13
SHARD_CHARS = 20_000_000
MIN_HIT_PERCENT = 5

# Digits, lower-case letters and everything beyond ASCII, on UTF-8 bytes.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case; none for null."""
    return _WORD.findall((text or "").encode().lower())


class Matcher:
    """Finds the windows of test items in word lists."""

    def __init__(self, items: Iterable[tuple[int | None, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set] = {}
        for item, text in items:
            found = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text))
            for i in range(max(1, len(found) - window + 1) if found else 0):
                windows.setdefault(found[i : i + window], set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, owners in windows.items():
            self.automaton.add_word(key, (len(key), owners))
        if windows:
            self.automaton.make_automaton()
        self.empty = not windows

    def find(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged hit ranges in word numbers (end exclusive), and the items behind them."""
        spans: list[tuple[int, int]] = []
        items: set = set()
        if found and not self.empty:
            number = self.numbers.get
            for end, (length, owners) in self.automaton.iter(tuple([number(w, 0) for w in found])):
                spans.append((end + 1 - length, end + 1))
                items |= owners
        return merge(spans), items


def merge(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def offsets(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word ranges as code-point ranges of the original text."""
    if not spans:
        return []
    raw = text.encode()
    places = [m.span() for m in _WORD.finditer(raw.lower())]
    return [(len(raw[: places[a][0]].decode()), len(raw[: places[b - 1][1]].decode())) for a, b in spans]


def mark(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    into: str = "overlap",
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Add the struct ``into``: n_words, n_hit, starts, ends, items.

    ``n_hit`` counts the words inside an occurring window; ``starts`` and
    ``ends`` are the code-point offsets of those stretches in the original text
    and ``items`` the items behind them, sorted as strings. A null or empty text
    has no words; an item without a number still marks documents but is not
    listed; repeated items count once.
    """
    docs = docs.drop(into)
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    shards = max(1, math.ceil(chars / shard_chars))
    (found,) = fresh(docs, "found")
    ranges = ", ".join(f"{name} array<int>" for name in ("first", "last", "starts", "ends"))
    shape = f"n_words bigint, n_hit bigint, {ranges}, items array<string>"
    none = F.array().cast("array<int>")
    earlier = [none, none, F.array().cast("array<string>")]
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard)
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in own.collect()])
        docs = docs.withColumn(found, F.pandas_udf(_scanner(shared), shape)(F.col(text), *earlier))
        earlier = [F.col(f"{found}.{name}") for name in ("first", "last", "items")]
    kept = F.struct(*(F.col(f"{found}.{name}").alias(name) for name in ("n_words", "n_hit", "starts", "ends", "items")))
    return docs.withColumn(into, kept).drop(found)


def _scanner(shared):
    """A function that adds one shard's matches to those of the shards before."""

    def scan(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(shared.value)
        for batch in batches:
            rows = []
            for text, first, last, known in zip(*batch):
                found = words(text)
                spans, items = matcher.find(found)
                spans = merge([*spans, *zip(first, last)])
                places = offsets(text, spans)
                rows.append(
                    (
                        len(found),
                        sum(b - a for a, b in spans),
                        [a for a, _ in spans],
                        [b for _, b in spans],
                        [a for a, _ in places],
                        [b for _, b in places],
                        sorted({str(i) for i in items if i is not None}.union(known)),
                    )
                )
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "first", "last", "starts", "ends", "items"])

    scan.__annotations__ = {"batches": Iterator[tuple[pd.Series, ...]], "return": Iterator[pd.DataFrame]}
    return scan


def contaminated(overlap: str = "overlap") -> Column:
    """True where at least ``MIN_HIT_PERCENT`` of the words occur in test items."""
    n, hit = F.col(f"{overlap}.n_words"), F.col(f"{overlap}.n_hit")
    return (hit > 0) & (100 * hit >= MIN_HIT_PERCENT * n)


def keep_clean(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows that are not contaminated, with the columns of ``docs`` unchanged."""
    (overlap,) = fresh(docs, "overlap")
    return mark(docs, benchmark, text, into=overlap).where(~contaminated(overlap)).drop(overlap)
