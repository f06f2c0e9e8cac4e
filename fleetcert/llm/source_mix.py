"""Mixing sources to target weights by capped water-filling.

Every source asks for a share of all words in proportion to its weight, but may
be read at most ``epochs`` times. What capped sources cannot take is shared
among the others by weight, until no source is above its cap. That level has a
closed form over the sources ordered by how soon they fill up, so one row per
source suffices.

A target of 2.4 times a source's size takes every document twice and the first
0.4 of the source, in seeded order, a third time. The running sum behind that
is split into ``BUCKETS`` parts per source, so a source holding most of all
rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcert.llm.columns import fresh, word_count

BUCKETS = 4096


def targets(sources: DataFrame, weights: Sequence[int] = (1, 2, 3), epochs: int = 3) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources ordered by name, null last, get the ``weights`` in turn. The targets
    add up to all words; without words every target is 0.
    """
    every = Window.partitionBy()
    by_name = every.orderBy(F.col("source").asc_nulls_last())
    filling = every.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    cap = F.col("source_size") * epochs
    # Were all sources before this one full, the rest would rise to this level; the highest is the right one.
    level = (F.col("total") - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1))
        .withColumn("total", F.sum("source_size").over(every))
        .withColumn("fills_at", cap / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size", F.least(cap.cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[int] = (1, 2, 3),
    epochs: int = 3,
    seed: int = 17,
    into: str = "mix",
) -> DataFrame:
    """Add the struct ``into``: size, source_size, target, copies and taken.

    ``size`` counts the words of a text (0 for null), ``copies`` says how often
    the mix reads the document and ``taken`` is their product. A source's taken
    words differ from its target by at most half its longest document. Null is
    a source like any other, repeated rows are documents of their own, and the
    same rows and seed give the same mix.
    """
    docs = docs.drop(into)
    size, place, bucket = fresh(docs, "size", "place", "bucket")
    sized = (
        docs.withColumn(size, word_count(F.col(text)).cast("bigint"))
        .withColumn(place, F.xxhash64(F.lit(seed), F.col(key)))
        .withColumn(bucket, F.pmod(F.col(place), F.lit(BUCKETS)).cast("int"))
    )
    parts = sized.groupBy(F.col(source).alias("source"), F.col(bucket).alias("bucket")).agg(F.sum(size).alias("words"))
    goals = targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, epochs)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col("source").alias("part_source"),
        F.col("bucket").alias("part_bucket"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("part_start"),
    )
    plan = starts.join(goals, F.col("part_source").eqNullSafe(F.col("source"))).select(
        F.struct("part_source", "part_bucket").alias("part"),
        F.struct("part_start", "source_size", "target").alias("goal"),
    )
    part, goal = fresh(sized, "part", "goal")
    plan = plan.toDF(part, goal)
    inside = (
        Window.partitionBy(source, bucket).orderBy(place, key, size).rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col(f"{goal}.part_start") + F.coalesce(F.sum(size).over(inside), F.lit(0))
    rate = F.when(F.col(f"{goal}.source_size") > 0, F.col(f"{goal}.target") / F.col(f"{goal}.source_size")).otherwise(0)
    # A document belongs to the extra part when its middle lies within it.
    extra = start + F.col(size) / 2 < (rate - F.floor(rate)) * F.col(f"{goal}.source_size")
    copies = F.floor(rate) + extra.cast("bigint")
    same = F.col(source).eqNullSafe(F.col(f"{part}.part_source")) & (F.col(bucket) == F.col(f"{part}.part_bucket"))
    return sized.join(plan, same).select(
        *(F.col(f"`{c}`") for c in docs.columns),
        F.struct(
            F.col(size).alias("size"),
            F.col(f"{goal}.source_size").alias("source_size"),
            F.col(f"{goal}.target").alias("target"),
            copies.alias("copies"),
            (copies * F.col(size)).alias("taken"),
        ).alias(into),
    )


def repeat(mixed: DataFrame, into: str = "mix") -> DataFrame:
    """The rows of the mix itself: each document as often as its ``copies`` say, without ``into``."""
    (copy,) = fresh(mixed, "copy")
    times = F.col(f"{into}.copies")
    taken = mixed.where(times > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), times)))
    return taken.drop(copy, into)
