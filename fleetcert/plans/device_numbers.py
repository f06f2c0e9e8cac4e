"""Device numbers that look like one number typed differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcert.functions.labels import normalise_device_number
from fleetcert.sources.tables import Tables

# Characters left out together when numbers are first compared; of digits, 100,000 numbers at most agree in the rest.
STRETCH = 5


def _near_another(numbers: DataFrame, owner: tuple[str, ...]) -> DataFrame:
    """``number, start, gap`` where the number agrees with another one outside the stretch after ``start``.

    An edit lies inside one stretch, so a pair agrees in all the rest. A number
    goes out once per stretch as it is, and once (``gap`` 1) as one that lacks a
    character there, to meet numbers that are one longer.
    """
    size, start, gap = F.col("size"), F.col("start"), F.col("gap")
    rest = F.concat(F.substring("number", F.lit(1), start), F.substring("number", start + STRETCH + 1 - gap, size))
    cut = (
        numbers.withColumn("gap", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("size", F.length("number") + gap)
        .withColumn("start", F.explode(F.sequence(F.lit(0), size - 1, F.lit(STRETCH))))
        .withColumn("rest", rest)
    )
    alike = Window.partitionBy(*owner, "size", "start", "rest")
    return cut.withColumn("alike", F.count(F.lit(1)).over(alike)).where("alike > 1").select(*owner, "number", "start", "gap")


def one_edit_apart(numbers: DataFrame, owner: tuple[str, ...] = ()) -> DataFrame:
    """``a, b``: pairs of distinct ``number`` texts one inserted, deleted or replaced character apart, ``a`` first.

    Two numbers differ by a replaced character exactly if they are equal once
    the character at the same place is taken out of both, and by an inserted one
    if one of them turns into the other by taking a character out. So numbers
    meet on what is left of them, never all with all, and a group holds no more
    numbers than one character can make. Only numbers that agree with another
    one outside a short stretch are taken apart, and only there. With ``owner``
    columns only numbers of the same known owner are paired. ``numbers`` must
    have no repeated rows and no empty texts.
    """
    place = F.col("place")
    # Place 0 takes nothing out: the number waits there for those that are one longer.
    places = F.when(F.col("gap") == 1, F.array(F.lit(0))).otherwise(
        F.sequence(F.col("start") + 1, F.least(F.col("start") + STRETCH, F.length("number")))
    )
    left = F.concat(F.substring("number", F.lit(1), place - 1), F.substring("number", place + 1, F.length("number")))
    near = _near_another(numbers.dropna(subset=[*owner, "number"]), owner)
    taken = near.select(*owner, "number", F.explode(places).alias("place")).withColumn("left", left)
    same_left = Window.partitionBy(*owner, "left").orderBy("place", "number")
    same_place = Window.partitionBy(*owner, "left", "place").orderBy("number")
    # Taking out either of two equal neighbours leaves the same text; the first of them counts.
    repeated = (place > 1) & (F.substring("number", place, F.lit(1)) == F.substring("number", place - 1, F.lit(1)))
    shorter = F.when((F.first("place").over(same_left) == 0) & ~repeated, F.array("left")).otherwise(F.array().cast("array<string>"))
    replaced = F.collect_list("number").over(same_place.rowsBetween(Window.unboundedPreceding, -1))
    return (
        taken.withColumn("others", F.concat(replaced, shorter))
        .where(place > 0)
        .withColumn("other", F.explode("others"))
        .select(*owner, F.least("number", "other").alias("a"), F.greatest("number", "other").alias("b"))
    )


def mistyped_device_numbers(t: Tables) -> DataFrame:
    """Pairs of normalised device numbers one typed character apart, with the users of each and of both.

    Users of both numbers are found among each user's own numbers, so a number
    with very many users is never joined to its look-alikes' users.
    """
    held = (
        t.device.select("user_id", normalise_device_number("device_number").alias("number"))
        .where(F.col("number").isNotNull())
        .distinct()
    )
    users = held.groupBy("number").agg(F.count("user_id").alias("users"))
    both = one_edit_apart(held.where(F.col("user_id").isNotNull()), ("user_id",)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
    return (
        one_edit_apart(users.select("number"))
        .join(users.select(F.col("number").alias("a"), F.col("users").alias("users_a")).hint("merge"), "a")
        .join(users.select(F.col("number").alias("b"), F.col("users").alias("users_b")).hint("merge"), "b")
        .join(both.hint("merge"), ["a", "b"], "left")
        .select(
            F.col("a").alias("device_number_a"),
            F.col("b").alias("device_number_b"),
            "users_a",
            "users_b",
            F.coalesce("both", F.lit(0)).cast("bigint").alias("shared_users"),
        )
    )
