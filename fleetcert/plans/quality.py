"""Data quality of the raw tables: rule counts, quarantine, orphans, duplicates.

Quality checks never stop a load: they count or set aside offending rows so
the reports can run on clean data and the source owners can follow up.

Each table is read once: every rule is a conditional count per referenced id,
and these counts meet the ids of the referenced table, so an account with a
tenth of all rows is one row in that join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike, parse_date, to_day
from fleetcert.functions.versions import is_parseable
from fleetcert.sources.tables import Tables


def _rules(
    t: Tables, table: str, reference: str, owner: str, unknown: str, missing: str | None = None, duplicates: bool = False, **failing: Column
) -> DataFrame:
    """``table_name, rule, failing_rows, rows_checked`` of one table.

    ``unknown`` and ``missing`` name the rules on ``reference``, the column that
    holds an id of ``owner``; ``failing`` holds a condition per further rule.
    Rows are counted per referenced id before that meets the owners.
    """
    df = t.table(table)
    rows = F.count(F.lit(1))
    counts = {"rows_checked": rows, **{rule: F.count_if(condition) for rule, condition in failing.items()}}
    if duplicates:
        counts["duplicate_row"] = rows - F.count_distinct(F.struct(*df.columns))
    per_id = df.groupBy(F.col(reference).alias("_id")).agg(*(count.alias(name) for name, count in counts.items()))
    owners = t.table(owner).select(F.col("id").alias("_id"), F.lit(True).alias("_known")).distinct()
    sums = {name: F.sum(name) for name in counts}
    sums[unknown] = F.sum(F.when(F.col("_id").isNotNull() & F.col("_known").isNull(), F.col("rows_checked")))
    if missing:
        sums[missing] = F.sum(F.when(F.col("_id").isNull(), F.col("rows_checked")))
    totals = per_id.join(owners, "_id", "left").agg(*(F.coalesce(total, F.lit(0)).alias(name) for name, total in sums.items()))
    found = totals.unpivot("rows_checked", [name for name in sums if name != "rows_checked"], "rule", "failing_rows")
    return found.select(F.lit(table).alias("table_name"), "rule", "failing_rows", "rows_checked")


def source_quality_report(t: Tables, as_of: DateLike) -> DataFrame:
    """Rows breaking each data rule in every raw table, with the table's row count."""
    day = F.lit(parse_date(as_of))
    parts = [
        _rules(t, "users", "country_id", "country", "unknown_country", unparseable_firmware=~is_parseable("firmware_version")),
        _rules(
            t,
            "user_certificates",
            "user_id",
            "users",
            "unknown_user",
            "null_user",
            duplicates=True,
            null_time=F.col("created_at").isNull(),
            future_time=to_day("created_at") > day,
        ),
        _rules(
            t,
            "app_util_info",
            "user_id",
            "users",
            "unknown_user",
            unparseable_version=~is_parseable("app_version"),
            null_time=F.col("ts").isNull(),
            future_time=to_day("ts") > day,
        ),
        _rules(t, "device", "user_id", "users", "unknown_user", null_device_number=F.col("device_number").isNull()),
        _rules(t, "photo_metadata", "user_id", "users", "unknown_user", "null_user", future_time=to_day("create_ts") > day),
        _rules(
            t,
            "photo_measures",
            "photo_metadata_id",
            "photo_metadata",
            "unknown_photo",
            duplicates=True,
            null_value=F.col("value").isNull(),
        ),
        _rules(t, "measure_procedure", "user_id", "users", "unknown_user", duplicates=True, null_time=F.col("procedure_date").isNull()),
    ]
    return reduce(DataFrame.unionByName, parts)


def quarantine_unparseable_versions(t: Tables) -> DataFrame:
    """Users and app reports whose non-NULL version text cannot be parsed."""
    users = t.users.where(F.col("firmware_version").isNotNull() & ~is_parseable("firmware_version")).select(
        F.lit("users").alias("source"),
        F.col("id").alias("row_id"),
        F.col("id").alias("user_id"),
        F.col("firmware_version").alias("version"),
    )
    reports = t.app_util_info.where(F.col("app_version").isNotNull() & ~is_parseable("app_version")).select(
        F.lit("app_util_info").alias("source"),
        F.col("id").alias("row_id"),
        "user_id",
        F.col("app_version").alias("version"),
    )
    return users.unionByName(reports)


def clean_app_reports(t: Tables) -> DataFrame:
    """App reports with a NULL or parseable version: what the reports run on after quarantine."""
    return t.app_util_info.where(F.col("app_version").isNull() | is_parseable("app_version"))


def clean_users(t: Tables) -> DataFrame:
    """Users with a NULL or parseable firmware version."""
    return t.users.where(F.col("firmware_version").isNull() | is_parseable("firmware_version"))


def without_unparseable(t: Tables) -> Tables:
    """The same tables without the quarantined users and app reports, for any report."""
    return t.with_table("users", clean_users(t)).with_table("app_util_info", clean_app_reports(t))


def _orphans(table: str, df: DataFrame, ref_col: str, keys: DataFrame) -> DataFrame:
    refs = df.select(F.col(ref_col).alias("missing_id")).where(F.col("missing_id").isNotNull())
    counted = refs.groupBy("missing_id").agg(F.count(F.lit(1)).alias("rows"))
    known = keys.select(F.col(keys.columns[0]).alias("missing_id"))
    return counted.join(known, "missing_id", "left_anti").select(F.lit(table).alias("table_name"), "missing_id", "rows")


def orphan_reference_rows(t: Tables) -> DataFrame:
    """Fact rows whose user or photo reference points nowhere, counted per table and value.

    References are counted per value before the anti join, so the join carries
    one row per distinct reference.
    """
    user_ids = t.users.select("id")
    parts = [
        _orphans("user_certificates", t.user_certificates, "user_id", user_ids),
        _orphans("app_util_info", t.app_util_info, "user_id", user_ids),
        _orphans("device", t.device, "user_id", user_ids),
        _orphans("photo_metadata", t.photo_metadata, "user_id", user_ids),
        _orphans("measure_procedure", t.measure_procedure, "user_id", user_ids),
        _orphans("photo_measures", t.photo_measures, "photo_metadata_id", t.photo_metadata.select("id")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dedupe_certificates(t: Tables) -> DataFrame:
    """Distinct ``(user_id, created_at)`` pairs with how many copies arrived (NULLs grouped)."""
    return t.user_certificates.groupBy("user_id", "created_at").agg(F.count(F.lit(1)).alias("copies"))
