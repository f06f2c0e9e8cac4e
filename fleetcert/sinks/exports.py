"""CSV exports and dated snapshot tables.

``export_csv`` writes a report as CSV text with a header and ISO dates into a
folder; rerunning replaces the folder. ``publish_snapshot`` keeps one copy of a
report per run date in a Parquet table partitioned by that date. A run writes
straight to its date's partition, so an empty report empties it, other dates
are never touched, and a rerun after a stop leaves the date's rows exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetcert.functions.dates import DateLike, parse_date


def export_csv(df: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header into ``folder``, replacing what was there.

    ``single_file`` gathers the rows into one file in their current order; use it
    only for reports whose size is bounded (one row per day or per country).
    NULL is written as an empty field.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(folder)
    )


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared schema (never inferred)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(folder)
    )


def dated_folder(root: str, run_date: DateLike) -> str:
    """``root/yyyy-mm-dd``: the folder of one run's export."""
    return f"{root.rstrip('/')}/{parse_date(run_date).isoformat()}"


SNAPSHOT_COLUMN = "snapshot_date"


def publish_snapshot(df: DataFrame, table: str, snapshot_date: DateLike, column: str = SNAPSHOT_COLUMN) -> None:
    """Store ``df`` under ``snapshot_date`` in a table partitioned by that date.

    Only that date's partition is replaced, also by a report without rows.
    """
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{column}={parse_date(snapshot_date).isoformat()}")


def read_snapshots(spark: SparkSession, table: str, schema: T.StructType, column: str = SNAPSHOT_COLUMN) -> DataFrame:
    """All snapshots of a table, with the partition date as a ``DateType`` column first."""
    full = T.StructType([T.StructField(column, T.DateType(), True), *schema.fields])
    df = spark.read.schema(full).parquet(table)
    return df.select(column, *[f.name for f in schema.fields])


def run_dates(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every day from ``first`` to ``last`` inclusive, for backfills."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
