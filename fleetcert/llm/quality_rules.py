"""Rule-based quality filter: one table of thresholds, one Spark projection.

``measures`` computes counts over each whole text (words, symbols, stop words,
repeated lines, repeated eight-word windows). ``verdict`` compiles a table of
``Rule`` thresholds on ratios of those counts into a single boolean column.
Everything is built from Spark SQL expressions, so the filter is a narrow,
shuffle-free projection over the table; ``bound`` makes each step run once.

Repeated windows are found by hashing every window of the text to 64 bits and
sorting the hashes together with their positions, which stays ``n log n`` for
very long texts. The sort only happens for texts that have a repeated window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcert.llm.columns import bound, words_of

WINDOW_WORDS = 8
SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from has in is it of on or that the this to was with "
    "au avec ce dans de des du elle est et il la le les pas pour que qui sur un une "
    "auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "con del el en las los no por se su una y"
).split()
# A letter that none of these languages has: the stop words say nothing about such a text.
FOREIGN_LETTER = r"[^\x00-\x7FªºßàâäæçèéêëîïñôöùûüÿœáíóúÀÂÄÆÇÈÉÊËÎÏÑÔÖÙÛÜŸŒÁÍÓÚ\P{L}]"


@dataclass(frozen=True)
class Rule:
    """Keep a text when ``low <= count / per <= high``; a text without ``per`` passes.

    One with ``low`` or more of ``instead`` passes the lower limit too.
    """

    name: str
    count: str
    per: str
    low: float = 0.0
    high: float = float("inf")
    instead: str | None = None


RULES = (
    Rule("mean word length", "word_chars", "n_words", low=2.0, high=15.0),
    Rule("symbols per word", "n_symbols", "n_words", high=0.2),
    Rule("share of stop words", "n_stop_words", "n_words", low=0.02, instead="n_foreign_letters"),
    Rule("share of repeated lines", "n_dup_lines", "n_lines", high=0.5),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_foreign_letters", "n_lines")


def _repeated_words(windows: Column) -> Column:
    """Words inside a window whose hash occurs at least twice in ``windows``."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Neighbours in hash order that agree are two occurrences of one window.
    twice = F.zip_with(
        ordered,
        F.slice(ordered, 2, F.size(ordered)),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
    )
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull()))))
    # Each window covers its words up to the start of the next one.
    covered = F.zip_with(
        starts,
        F.slice(starts, 2, F.size(starts)),
        lambda a, b: F.least(F.lit(WINDOW_WORDS), F.coalesce(b - a, F.lit(WINDOW_WORDS))),
    )
    return F.aggregate(covered, F.lit(0), lambda total, n: total + n)


def _windows(words: Column) -> Column:
    """A hash per window of eight words, built from those of one, two and four; none for shorter texts."""

    def doubled(hashes: Column, step: int) -> Column:
        return F.zip_with(hashes, F.slice(hashes, step + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))

    hashed = bound(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda one: bound(doubled(one, 1), lambda two: bound(doubled(two, 2), lambda four: doubled(four, 4))),
    )
    return F.slice(hashed, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))


def _counts(body: Column, words: Column, lines: Column) -> Column:
    def repeats(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _repeated_words(windows)).otherwise(0)

    counts = {
        "n_words": F.size(words),
        "word_chars": F.aggregate(words, F.lit(0), lambda total, w: total + F.length(w)),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": bound(_windows(words), repeats),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_foreign_letters": F.when(F.octet_length(body) > F.length(body), F.regexp_count(body, F.lit(FOREIGN_LETTER))).otherwise(0),
        "n_lines": F.size(lines),
    }
    return F.struct(*(counts[m].cast("bigint").alias(m) for m in MEASURES))


def measures(text: Column) -> Column:
    """The counts named in ``MEASURES`` as a struct; zero everywhere for a null or empty text."""
    body = F.coalesce(text, F.lit(""))

    def count(words: Column) -> Column:
        lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return bound(lines, lambda found: _counts(body, words, found))

    return bound(words_of(text), count)


def base_failed(counts: Column) -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    n, repeated = counts["n_words"], counts["n_repeat_words"]
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)


def verdict(counts: Column, rules: Sequence[Rule] = RULES) -> Column:
    """True for texts that pass the base limits and every rule of the table."""
    passed = ~base_failed(counts)
    for rule in rules:
        count, per = counts[rule.count], counts[rule.per]
        if rule.low > 0:
            most = F.greatest(count, counts[rule.instead]) if rule.instead else count
            passed &= most >= rule.low * per
        if rule.high < float("inf"):
            passed &= count <= rule.high * per
    return passed


def keep_good(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows whose text passes, unchanged; repeated rows are judged alike."""
    return docs.where(bound(measures(F.col(text)), lambda counts: verdict(counts, rules)))
