"""Language identification by rank-order profiles.

A profile is the list of the ``PROFILE`` most frequent letter n-grams (one to
three letters, words padded with blanks), most frequent first. A document gets
the language whose profile is nearest by out-of-place distance: the sum, over
the document's own profile, of how far each n-gram's rank is from its rank in
the language, with ``PROFILE`` for n-grams that the language's profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcert.llm.columns import fresh

PROFILE = 400
UNKNOWN = "und"

# Digits, fractions and Roman numerals of any script are word characters but no letters.
_NO_LETTERS = regex.compile(r"\P{L}+")
# N-grams are counted in pieces of this many characters, so that memory stays small for any text.
_PIECE = 1 << 20


def _letters(text: str) -> str:
    """Words of lower-case letters with one blank on either side; empty without letters."""
    words = _NO_LETTERS.sub(" ", text.lower()).strip()
    return f" {words} " if words else ""


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text as numbers (21 bits a letter), and their counts."""
    letters = np.frombuffer(_letters(text).encode("utf-32-le"), np.uint32).astype(np.int64)
    if len(letters) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    parts = []
    for at in range(0, len(letters), _PIECE):
        one = letters[at : at + _PIECE + 2]
        two = one[:-1] << 21 | one[1:]
        three = two[:-1] << 21 | one[2:]
        # Every n-gram counts where it begins; the last two letters begin the next piece.
        parts.append(np.unique(np.concatenate([one[:_PIECE], two[:_PIECE], three[:_PIECE]]), return_counts=True))
    if len(parts) == 1:
        codes, counts = parts[0]
    else:
        codes, counts = _add_up(parts)
    real = codes != ord(" ")
    return codes[real], counts[real]


def _add_up(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, counts = (np.concatenate(x) for x in zip(*parts))
    distinct, where = np.unique(codes, return_inverse=True)
    return distinct, np.bincount(where, counts).astype(np.int64)


def ranked(codes: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by number."""
    return codes[np.lexsort((codes, -counts))[:size]]


def train(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE) -> dict[str, np.ndarray]:
    """A profile per language of all labelled texts; rows without text or language teach nothing.

    N-grams are counted per batch of rows, added up by Spark and ranked there;
    ``size`` numbers per language come to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list] = {}
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang.setdefault(name, []).append(grams(value))
            for name, parts in by_lang.items():
                codes, counts = _add_up(parts)
                yield pa.RecordBatch.from_pydict({"lang": [name] * len(codes), "gram": codes, "n": counts})

    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counted = known.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("rank", place).where(F.col("rank") <= size).select("lang", "rank", "gram").toPandas()
    return {name: own.sort_values("rank")["gram"].to_numpy() for name, own in sorted(top.groupby("lang"))}


class Profiles:
    """The rank of every profile n-gram in every language, ready for lookups."""

    def __init__(self, by_lang: dict[str, np.ndarray], size: int = PROFILE):
        self.names, self.size = list(by_lang), size
        self.codes = np.unique(np.concatenate([np.empty(0, np.int64), *by_lang.values()]))
        # The last row serves n-grams that no language has.
        self.ranks = np.full((len(self.codes) + 1, len(self.names)), -1, np.int64)
        for i, own in enumerate(by_lang.values()):
            self.ranks[np.searchsorted(self.codes, own), i] = np.arange(len(own))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is: 1 for the same ranks, 0 for nothing in common."""
        own = ranked(*grams(text or ""), self.size)
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, own)
        at[at == len(self.codes)] = 0
        at[self.codes[at] != own] = len(self.codes)
        ranks = self.ranks[at]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return self.names[best], 1 - float(away[best]) / (self.size * len(own))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", into: str = "language") -> DataFrame:
    """Add the struct ``into`` with ``lang`` and ``score`` (0 to 1).

    A text that is null or has no letter gets ``und`` and 0; between equally
    near languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = Profiles(shared.value)
        for batch in batches:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang", "score"])

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    (name,) = fresh(docs.drop(into), into)
    return docs.drop(into).withColumn(name, F.pandas_udf(predict, "lang string, score double")(F.col(text)))
