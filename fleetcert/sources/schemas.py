"""Declared schemas of the raw tables.

Schemas are never inferred: a dotted version such as ``1.10`` must stay text,
and timestamps carry no zone (``TIMESTAMP_NTZ``), so no session time zone can
shift them.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(
    ("id", T.LongType()),
    ("common_id", T.StringType()),
    ("country_id", T.LongType()),
    ("delete_date", T.TimestampNTZType()),
    ("firmware_version", T.StringType()),
)

COUNTRY = _schema(
    ("id", T.LongType()),
    ("name", T.StringType()),
)

USER_CERTIFICATES = _schema(
    ("user_id", T.LongType()),
    ("created_at", T.TimestampNTZType()),
)

CERTIFICATE_LOG = _schema(
    ("id", T.LongType()),
    ("certificate_id", T.LongType()),
    ("user_id", T.LongType()),
    ("status", T.StringType()),
    ("ts", T.TimestampNTZType()),
)

APP_UTIL_INFO = _schema(
    ("id", T.LongType()),
    ("user_id", T.LongType()),
    ("app_version", T.StringType()),
    ("os", T.StringType()),
    ("ts", T.TimestampNTZType()),
)

DEVICE = _schema(
    ("id", T.LongType()),
    ("user_id", T.LongType()),
    ("device_number", T.StringType()),
    ("update_ts", T.TimestampNTZType()),
)

DEVICE_SYNC = _schema(
    ("id", T.LongType()),
    ("device_id", T.LongType()),
    ("firmware_version", T.StringType()),
    ("sync_ts", T.TimestampNTZType()),
)

PHOTO_METADATA = _schema(
    ("id", T.LongType()),
    ("user_id", T.LongType()),
    ("create_ts", T.TimestampNTZType()),
    ("procedure_id", T.LongType()),
    ("upload_ts", T.TimestampNTZType()),
)

PHOTO_MEASURES = _schema(
    ("photo_metadata_id", T.LongType()),
    ("measure_type", T.StringType()),
    ("value", T.DoubleType()),
)

MEASURE_ARRIVAL = _schema(
    ("photo_metadata_id", T.LongType()),
    ("arrive_ts", T.TimestampNTZType()),
)

MEASURE_PROCEDURE = _schema(
    ("user_id", T.LongType()),
    ("procedure_date", T.TimestampNTZType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "country": COUNTRY,
    "user_certificates": USER_CERTIFICATES,
    "certificate_log": CERTIFICATE_LOG,
    "app_util_info": APP_UTIL_INFO,
    "device": DEVICE,
    "device_sync": DEVICE_SYNC,
    "photo_metadata": PHOTO_METADATA,
    "photo_measures": PHOTO_MEASURES,
    "measure_arrival": MEASURE_ARRIVAL,
    "measure_procedure": MEASURE_PROCEDURE,
}
