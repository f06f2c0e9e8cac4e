"""Column expressions shared by the reports; all are Spark built-ins."""

from fleetcert.functions.dates import date_spine, optional_date, parse_date, to_day
from fleetcert.functions.labels import (
    classify_platform,
    country_group,
    country_group_long,
    country_group_or_null,
    merge_categories,
)
from fleetcert.functions.versions import (
    FOUR_PART_POLICY,
    STRICT_POLICY,
    VersionPolicy,
    is_numeric_version,
    is_parseable,
    version_key,
    version_major,
)

__all__ = [
    "FOUR_PART_POLICY",
    "STRICT_POLICY",
    "VersionPolicy",
    "classify_platform",
    "country_group",
    "country_group_long",
    "country_group_or_null",
    "date_spine",
    "is_numeric_version",
    "is_parseable",
    "merge_categories",
    "optional_date",
    "parse_date",
    "to_day",
    "version_key",
    "version_major",
]
