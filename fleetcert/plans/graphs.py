"""Groups of users linked through shared devices and shared accounts.

A device passed on to another user, or an account number reused across a
family, links users; chains of such links form groups. Groups are the
connected components of the link graph (``operators.components``); links are
built as stars around each shared number, never as all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcert.functions.labels import normalise_account, normalise_device_number
from fleetcert.operators.components import connected_components, star_edges
from fleetcert.sources.tables import Tables


def _device_holdings(device: DataFrame) -> DataFrame:
    return device.select("user_id", normalise_device_number("device_number").alias("number")).where(
        F.col("number").isNotNull()
    )


def device_sharing_groups(t: Tables) -> DataFrame:
    """Users connected through shared normalised device numbers, with group size and devices."""
    holdings = _device_holdings(t.device)
    labels = connected_components(star_edges(holdings, "user_id", "number"))
    members = labels.select(F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    devices = (
        holdings.join(members, "user_id")
        .groupBy("group_id")
        .agg(F.count_distinct("number").alias("devices"))
    )
    return members.join(sizes, "group_id").join(devices, "group_id").select("user_id", "group_id", "group_size", "devices")


def household_components(t: Tables) -> DataFrame:
    """Households: users joined by normalised account number or by a shared device, transitively."""
    users = t.users.select("id", normalise_account("common_id").alias("account"))
    known = users.select(F.col("id").alias("user_id"))
    holdings = _device_holdings(t.device).join(known, "user_id", "left_semi")
    edges = star_edges(users, "id", "account").unionByName(star_edges(holdings, "user_id", "number"))
    labels = connected_components(edges)
    members = labels.select(F.col("node").alias("user_id"), F.col("component").alias("household_id"))
    with_account = members.join(users, members["user_id"] == users["id"], "inner")
    stats = with_account.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("members"), F.count_distinct("account").alias("accounts")
    )
    return members.join(stats, "household_id").select("user_id", "household_id", "members", "accounts")
