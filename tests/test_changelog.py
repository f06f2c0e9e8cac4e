"""The keyed changelog sink: newest row per key, replay safety and folding of the log."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcert.sinks.storage import new_folder
from fleetcert.streaming.changelog import Compaction, changelog_writer, compact, compacted_folder, read_current

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])

# Rows each micro-batch changed: (key, value); a later batch overrides a key.
BATCHES = [
    [(1, "a0"), (2, "b0"), (3, "c0")],
    [(1, "a1"), (4, "d1")],
    [(2, "b2"), (5, "e2"), (5, "e2")],
    [(1, "a3"), (6, "f3")],
    [(6, "f4")],
]


def newest_by_hand(batches):
    current = {}
    for rows in batches:
        for key, value in rows:
            current[key] = value
    return current


def as_dict(df):
    return {r.k: r.v for r in df.collect()}


def test_folded_log_reads_the_same_and_prunes_old_batches(spark):
    path = new_folder(spark, "test-changelog")
    write = changelog_writer(path, compaction=Compaction(SCHEMA, "k", every=2))
    for batch_id, rows in enumerate(BATCHES):
        write(spark.createDataFrame(rows, SCHEMA), batch_id)
    current = read_current(spark, path, SCHEMA, "k")
    assert as_dict(current) == newest_by_hand(BATCHES)
    assert current.count() == len(newest_by_hand(BATCHES))
    # Folded after batches 2 and 4: readers scan the snapshot of batch 4 and no older batch.
    folded = spark.read.parquet(compacted_folder(path))
    assert sorted(r.through for r in folded.select("through").distinct().collect()) == [2, 4]
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\(batch_id#\d+L > 4\)", plan)
    assert re.search(r"PartitionFilters: \[[^\]]*\(through#\d+L = 4\)", plan)


def test_reading_up_to_a_batch_uses_an_older_snapshot(spark):
    path = new_folder(spark, "test-changelog")
    write = changelog_writer(path, compaction=Compaction(SCHEMA, "k", every=2))
    for batch_id, rows in enumerate(BATCHES):
        write(spark.createDataFrame(rows, SCHEMA), batch_id)
    assert as_dict(read_current(spark, path, SCHEMA, "k", through=3)) == newest_by_hand(BATCHES[:4])
    assert as_dict(read_current(spark, path, SCHEMA, "k", through=1)) == newest_by_hand(BATCHES[:2])


def test_replayed_batch_and_repeated_folding_change_nothing(spark):
    path = new_folder(spark, "test-changelog")
    write = changelog_writer(path, compaction=Compaction(SCHEMA, "k", every=2))
    for batch_id, rows in enumerate(BATCHES[:3]):
        write(spark.createDataFrame(rows, SCHEMA), batch_id)
    # Batch 2 runs again after a stop: its partition and its snapshot are replaced, not added to.
    write(spark.createDataFrame(BATCHES[2], SCHEMA), 2)
    assert compact(spark, path, SCHEMA, "k") == 2
    assert compact(spark, path, SCHEMA, "k") == 2
    current = read_current(spark, path, SCHEMA, "k")
    assert as_dict(current) == newest_by_hand(BATCHES[:3])
    assert current.count() == len(newest_by_hand(BATCHES[:3]))


def test_log_without_folding(spark):
    path = new_folder(spark, "test-changelog")
    write = changelog_writer(path)
    for batch_id, rows in enumerate(BATCHES):
        write(spark.createDataFrame(rows, SCHEMA), batch_id)
    assert as_dict(read_current(spark, path, SCHEMA, "k")) == newest_by_hand(BATCHES)


def test_merged_rows_are_the_same_with_and_without_folding(spark):
    """The greatest value of a key stays, also when a later batch brings a smaller one."""

    def greatest(log):
        return log.groupBy("k").agg(F.max("v").alias("v"))

    batches = [[(1, "b"), (2, "a")], [(1, "a")], [(2, "c"), (3, "a")], [(2, "b")]]
    for every in (2, 50):
        path = new_folder(spark, "test-changelog")
        write = changelog_writer(path, compaction=Compaction(SCHEMA, "k", every, greatest))
        for batch_id, rows in enumerate(batches):
            write(spark.createDataFrame(rows, SCHEMA), batch_id)
        assert as_dict(read_current(spark, path, SCHEMA, "k", merge=greatest)) == {1: "b", 2: "c", 3: "a"}
