"""Helpers that keep operators safe on tables with arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
# Texts are handled together up to about this many characters.
SLICE_CHARS = 1 << 20


def fresh(df: DataFrame, *names: str) -> list[str]:
    """One column name per given name, changed until ``df`` has no such column (ignoring case)."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text column; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def word_count(text: Column) -> Column:
    """How many words a text column has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def remainder(key: Column, of: int) -> Column:
    """A repeatable split of the rows: crc32 of the key as text, modulo ``of``."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(of))


def read(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One stored table as it lies at ``{location}/{name}.parquet``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in lists of limited size, so that few lists of ids are held at a time; null is empty."""
    held, chars = [], 0
    for text in texts:
        held.append(text or "")
        chars += len(held[-1])
        if chars >= SLICE_CHARS:
            yield held
            held, chars = [], 0
    if held:
        yield held
