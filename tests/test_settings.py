"""Session settings sized from the input volume."""

from __future__ import annotations

from fleetcert.settings import MIN_SHUFFLE_PARTITIONS, cluster_settings

GIB = 2**30
TIB = 2**40


def partitions(input_bytes):
    return int(cluster_settings(input_bytes, "/shared/checkpoints")["spark.sql.shuffle.partitions"])


def test_shuffle_partitions_follow_the_input_without_a_ceiling():
    assert partitions(1 * GIB) == MIN_SHUFFLE_PARTITIONS
    assert partitions(1 * TIB) == 4096
    assert partitions(100 * TIB) == 409_600


def test_settings_keep_adaptive_execution_and_the_shared_folder():
    settings = cluster_settings(100 * TIB, "/shared/checkpoints")
    assert settings["spark.sql.adaptive.enabled"] == "true"
    assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert settings["spark.checkpoint.dir"] == "/shared/checkpoints"
    assert settings["spark.ui.enabled"] == "false"
