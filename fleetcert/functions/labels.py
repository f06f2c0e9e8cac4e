"""Label columns: country groups and platform classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Countries reported together as one group.
DACH = ("Germany", "Austria", "Switzerland")


def merge_categories(
    value: Column | str,
    members: Sequence[str],
    label: str,
    missing: str | None = None,
) -> Column:
    """Fold the exact texts in ``members`` into ``label``; NULL becomes ``missing``."""
    v = F.col(value) if isinstance(value, str) else value
    merged = F.when(v.isin(*members), F.lit(label)).otherwise(v)
    return merged if missing is None else F.coalesce(merged, F.lit(missing))


def country_group(name: Column | str) -> Column:
    """'Germany' for the DACH countries, 'Unknown' when there is no name."""
    return merge_categories(name, DACH, "Germany", missing="Unknown")


def country_group_or_null(name: Column | str) -> Column:
    """'Germany' for the DACH countries; no name stays NULL."""
    return merge_categories(name, DACH, "Germany")


def country_group_long(name: Column | str) -> Column:
    """'Germany + Austria + Switzerland' for the DACH countries; no name stays NULL."""
    return merge_categories(name, DACH, "Germany + Austria + Switzerland")


def classify_platform(os: Column | str) -> Column:
    """Platform class from free-text OS, ignoring case, first rule that holds.

    Contains 'ios' or 'apple' gives 'iOS' (so 'KaiOS' too); contains 'android'
    gives 'Android'; anything else, '' and NULL give 'Unknown'.
    """
    o = F.lower(F.col(os) if isinstance(os, str) else os)
    return (
        F.when(o.contains("ios") | o.contains("apple"), F.lit("iOS"))
        .when(o.contains("android"), F.lit("Android"))
        .otherwise(F.lit("Unknown"))
    )


def normalise_device_number(number: Column | str) -> Column:
    """Trimmed, upper-cased device number; NULL for NULL or blank text."""
    n = F.upper(F.btrim(F.col(number) if isinstance(number, str) else number, F.lit(" \t\n\r\f\u000b")))
    return F.when(n != "", n)


def normalise_account(common_id: Column | str) -> Column:
    """Account number trimmed, without leading zeros; NULL for blank or all-zero text."""
    c = F.btrim(F.col(common_id) if isinstance(common_id, str) else common_id, F.lit(" \t\n\r\f\u000b"))
    stripped = F.regexp_replace(c, r"^0+", "")
    return F.when(stripped != "", stripped)
