"""A keyed table maintained from a stream's micro-batches.

Every micro-batch writes the rows it changed into the partition of its batch
id, replacing that partition if the batch is replayed after a stop, so a
replay never duplicates anything. The current table is the newest version of
each key across batches (a grouped maximum, so no key is ever sorted in one
task). A table may name another way to ``merge`` the rows of a key, for example
the greatest timestamp or a sum of parts. Batches then need no state besides the
log: each writes what its own rows say, and what it costs does not depend on how
many keys came before it.

So that reading the current table does not grow with the stream's age, the log
is folded from time to time: ``compact`` writes the current table as of the
newest batch into a sibling ``<table>_compacted`` folder, partitioned by the
batch it covers (``through``). Readers take the newest snapshot and only the
batches after it, which partition pruning keeps off the scan. Folding is
idempotent: folding the same batch again overwrites the same partition.

Together with the stream's checkpoint (offsets and commit log) this gives an
upsert table with exactly-once effect on plain Parquet.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcert.operators.latest import latest_per_key

BATCH_COLUMN = "batch_id"
THROUGH_COLUMN = "through"


# Makes one row per key from all rows of the log; folding some of them first must not change the outcome.
Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Compaction:
    """Fold the log after every ``every`` batches, for a table of ``schema`` keyed by ``key``."""

    schema: T.StructType
    key: str | Sequence[str]
    every: int = 50
    merge: Merge | None = None


def compacted_folder(path: str) -> str:
    """The folder holding the folded snapshots of the log at ``path``."""
    return f"{path.rstrip('/')}_compacted"


def changelog_writer(
    path: str, transform: Callable[[DataFrame], DataFrame] | None = None, compaction: Compaction | None = None
):
    """A ``foreachBatch`` function writing each micro-batch's rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform is not None else batch
        (
            rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )
        if compaction is not None and batch_id > 0 and batch_id % compaction.every == 0:
            compact(batch.sparkSession, path, compaction.schema, compaction.key, compaction.merge)

    return write


def _with_column(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(name, T.LongType(), True)])


def _newest_partition(
    spark: SparkSession, path: str, schema: T.StructType, column: str, at_most: int | None = None
) -> int | None:
    """The largest ``column=<n>`` partition under ``path`` (not above ``at_most``), from the file listing."""
    try:
        files = spark.read.schema(_with_column(schema, column)).parquet(path).inputFiles()
    except AnalysisException:
        return None
    marks = {int(m.group(1)) for f in files if (m := re.search(rf"/{column}=(\d+)/", f))}
    return max((n for n in marks if at_most is None or n <= at_most), default=None)


def _log_rows(spark: SparkSession, path: str, schema: T.StructType, through: int | None) -> DataFrame:
    """Newest snapshot (as rows of its batch) plus the batches after it, up to ``through``."""
    names = [f.name for f in schema.fields]
    log = spark.read.schema(_with_column(schema, BATCH_COLUMN)).parquet(path)
    if through is not None:
        log = log.where(F.col(BATCH_COLUMN) <= through)
    folded = compacted_folder(path)
    base = _newest_partition(spark, folded, schema, THROUGH_COLUMN, at_most=through)
    if base is None:
        return log
    snapshot = (
        spark.read.schema(_with_column(schema, THROUGH_COLUMN))
        .parquet(folded)
        .where(F.col(THROUGH_COLUMN) == base)
        .select(*names, F.col(THROUGH_COLUMN).alias(BATCH_COLUMN))
    )
    return snapshot.unionByName(log.where(F.col(BATCH_COLUMN) > base))


def read_current(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    key: str | Sequence[str],
    through: int | None = None,
    merge: Merge | None = None,
) -> DataFrame:
    """One row per key across all batches (or those up to ``through``), with the columns of ``schema``.

    That is the row of the newest batch, or what ``merge`` makes of the key's rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    log = _log_rows(spark, path, schema, through)
    if merge is not None:
        return merge(log).select(*[f.name for f in schema.fields])
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = latest_per_key(log, keys, [BATCH_COLUMN], values)
    return latest.select(*[f.name for f in schema.fields])


def compact(
    spark: SparkSession, path: str, schema: T.StructType, key: str | Sequence[str], merge: Merge | None = None
) -> int | None:
    """Fold the log through its newest batch into ``compacted_folder(path)``; returns that batch id.

    Nothing is written when the log is empty or already folded through its
    newest batch. Earlier snapshots and batches are left in place; readers no
    longer scan them.
    """
    newest = _newest_partition(spark, path, schema, BATCH_COLUMN)
    if newest is None or newest == _newest_partition(spark, compacted_folder(path), schema, THROUGH_COLUMN):
        return newest
    current = read_current(spark, path, schema, key, through=newest, merge=merge)
    (
        current.withColumn(THROUGH_COLUMN, F.lit(newest).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(THROUGH_COLUMN)
        .parquet(compacted_folder(path))
    )
    return newest
