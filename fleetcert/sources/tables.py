"""The bundle of raw tables that every report reads.

``load_tables`` binds a location to the raw tables without reading them:
each table is scanned lazily, with its declared schema, the first time a report
uses it. Catalyst then prunes the columns and pushes the filters of each report
into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetcert.sources.schemas import SCHEMAS


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one raw table stored as Parquet at ``{location}/{name}.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{location.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """Lazily scanned raw tables, addressed by attribute (``t.users``)."""

    spark: SparkSession
    location: str | None = None
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name!r}")
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            if self.location is None:
                raise KeyError(f"table {name!r} was neither given nor located")
            self._cache[name] = scan_table(self.spark, self.location, name)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A bundle that reads ``name`` from ``df`` and everything else as before."""
        return Tables(self.spark, self.location, {**self.overrides, name: df})

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def country(self) -> DataFrame:
        return self.table("country")

    @property
    def user_certificates(self) -> DataFrame:
        return self.table("user_certificates")

    @property
    def certificate_log(self) -> DataFrame:
        return self.table("certificate_log")

    @property
    def app_util_info(self) -> DataFrame:
        return self.table("app_util_info")

    @property
    def device(self) -> DataFrame:
        return self.table("device")

    @property
    def device_sync(self) -> DataFrame:
        return self.table("device_sync")

    @property
    def photo_metadata(self) -> DataFrame:
        return self.table("photo_metadata")

    @property
    def photo_measures(self) -> DataFrame:
        return self.table("photo_measures")

    @property
    def measure_arrival(self) -> DataFrame:
        return self.table("measure_arrival")

    @property
    def measure_procedure(self) -> DataFrame:
        return self.table("measure_procedure")


def load_tables(spark: SparkSession, location: str) -> Tables:
    """Bind the raw tables stored under ``location``; nothing is read yet."""
    return Tables(spark, location)


def tables_from_frames(spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
    """A bundle over DataFrames already in hand (tests, other sources)."""
    return Tables(spark, None, dict(frames))
