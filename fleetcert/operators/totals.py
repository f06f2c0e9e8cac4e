"""Grand totals and report ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_LABEL = "Total"


def with_total_row(df: DataFrame, label_col: str, measures: Sequence[str], label: str = TOTAL_LABEL) -> DataFrame:
    """The groups followed by one ``label`` row summing each measure.

    A global aggregate always yields one row, so empty input still gets a
    Total row, with NULL sums (``rollup`` would yield nothing). The sums run
    on the grouped rows, which are already tiny.
    """
    total = df.agg(*[F.sum(m).alias(m) for m in measures]).select(
        F.lit(label).alias(label_col), *[F.col(m).cast(df.schema[m].dataType).alias(m) for m in measures]
    )
    return df.select(label_col, *measures).unionByName(total)


def pinned_order(label_col: str, first: str | None, last: str | None) -> Column:
    """Sort key putting ``first`` before and ``last`` after all other labels."""
    c = F.col(label_col)
    key = F.lit(1)
    if first is not None and last is not None:
        key = F.when(c == first, 0).when(c == last, 2).otherwise(1)
    elif first is not None:
        key = F.when(c == first, 0).otherwise(1)
    elif last is not None:
        key = F.when(c == last, 2).otherwise(1)
    return key


def sort_pinned(df: DataFrame, label_col: str, measure: str, first: str | None = None, last: str | None = TOTAL_LABEL) -> DataFrame:
    """One label first, one last, the rest by ``measure`` descending, then label."""
    return df.orderBy(
        pinned_order(label_col, first, last),
        F.col(measure).desc_nulls_last(),
        F.col(label_col).asc_nulls_last(),
    )
