"""Erasing deleted users from every table that holds data about people."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike, midnight, parse_date, ts_literal
from fleetcert.operators.cohorts import key_set
from fleetcert.sources.tables import Tables

# Tables that name the user in ``user_id``.
OF_USERS = ("user_certificates", "certificate_log", "app_util_info", "device", "photo_metadata", "measure_procedure")


def without_deleted_users(t: Tables, as_of: DateLike) -> dict[str, DataFrame]:
    """Every personal table without the rows of users deleted by the end of ``as_of``.

    Syncs go with their device and readings with their photo. Rows whose
    reference is NULL or points nowhere stay.
    """
    tomorrow = ts_literal(midnight(parse_date(as_of) + dt.timedelta(days=1)))
    deleted = F.coalesce(F.col("delete_date") < tomorrow, F.lit(False))
    gone = key_set(t.users.where(deleted), "id", "user_id")

    def without(table: str, reference: str, owners: DataFrame) -> DataFrame:
        return t.table(table).join(owners, reference, "left_anti").select(*t.table(table).columns)

    def owned(table: str, reference: str) -> DataFrame:
        return key_set(t.table(table).join(gone, "user_id", "left_semi"), "id", reference)

    photos = owned("photo_metadata", "photo_metadata_id")
    return {
        "users": t.users.where(~deleted),
        **{table: without(table, "user_id", gone) for table in OF_USERS},
        "device_sync": without("device_sync", "device_id", owned("device", "device_id")),
        "photo_measures": without("photo_measures", "photo_metadata_id", photos),
        "measure_arrival": without("measure_arrival", "photo_metadata_id", photos),
    }
