"""Reading a raw table from the relational replica in parallel id ranges.

Spark's JDBC source splits the read on a numeric column into ``num_partitions``
ranges between two bounds; the first and last ranges are open-ended, so ids
below or above the bounds are still read, each row exactly once. The bounds
come from one ``min``/``max`` query pushed to the database, and timestamps are
read without a zone so no session time zone can shift them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcert.sources.schemas import SCHEMAS


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple[int, int]:
    """Smallest and largest ``column`` value, computed by the database."""
    row = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .options(**properties)
        .load()
        .first()
    )
    lo, hi = (row[0], row[1]) if row is not None else (None, None)
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def read_replica_table(
    spark: SparkSession,
    url: str,
    name: str,
    num_partitions: int = 64,
    id_column: str = "id",
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read raw table ``name`` from the replica at ``url`` in ``num_partitions`` id ranges.

    The result has the table's declared schema, so the same reports run on it
    as on the Parquet copies.
    """
    props = dict(properties or {})
    lo, hi = id_bounds(spark, url, name, id_column, props)
    raw = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", name)
        .option("partitionColumn", id_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(max(1, num_partitions)))
        .option("fetchsize", str(fetch_size))
        .option("preferTimestampNTZ", "true")
        .options(**props)
        .load()
    )
    schema = SCHEMAS[name]
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def land_table(df: DataFrame, path: str) -> None:
    """Store a table read from the replica as Parquet, replacing an earlier copy."""
    df.write.mode("overwrite").parquet(path)
