"""Reusable DataFrame-in, DataFrame-out transforms the reports are built from."""

from fleetcert.operators.cohorts import (
    active_cohort,
    active_users,
    live_users,
    live_users_with_country,
    measured_photos,
    with_certificate,
    with_country,
    without_certificate,
)
from fleetcert.operators.latest import latest_per_key
from fleetcert.operators.roles import account_roles
from fleetcert.operators.series import counts_with_opening_balance, fill_calendar, running_total
from fleetcert.operators.totals import sort_pinned, with_total_row

__all__ = [
    "account_roles",
    "active_cohort",
    "active_users",
    "counts_with_opening_balance",
    "fill_calendar",
    "latest_per_key",
    "live_users",
    "live_users_with_country",
    "measured_photos",
    "running_total",
    "sort_pinned",
    "with_certificate",
    "with_country",
    "with_total_row",
    "without_certificate",
]
