"""Version parsing edge cases, evaluated as Spark expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetcert.functions.labels import classify_platform, normalise_account, normalise_device_number
from fleetcert.functions.versions import FOUR_PART_POLICY, STRICT_POLICY, is_numeric_version, version_key, version_major

CASES = [
    ("6.3.2", 6, 6003002000),
    ("6.3.2.0.1", 6, 6003002000),
    ("3.5.3", 3, 3005003000),
    ("3.5.0.3", 3, 3005000003),
    ("7", 7, 7000000000),
    ("6..3", 6, 6000003000),
    ("", 0, 0),
    ("1.1000", 1, 2000000000),
    (" 3.5.3", 3, 3005003000),
    ("3.5.3 ", 3, 3005003000),
    ("6.3.3\n", 6, 6003003000),
    ("3..5", 3, 3000005000),
    ("999999999.0", 999999999, 999999999000000000),
    ("6.3.2-beta", None, None),
    ("v6.3.3", None, None),
    ("3.5.3-rc1", None, None),
    ("1.2.3.4.x y", 1, 1002003004),
    ("1.2.3x.4", None, None),
    ("1234567890", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("text,major,key", CASES)
def test_version_key(spark, text, major, key):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(version_major("v").alias("m"), version_key("v").alias("k")).first()
    assert (row.m, row.k) == (major, key)


@pytest.mark.parametrize(
    "text,numeric",
    [("6.3.2", True), ("10", True), ("6..3", False), ("6.3.3\n", False), (" 6.3", False), ("1x2", False), ("", False), ("6.3.", False)],
)
def test_numeric_versions(spark, text, numeric):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(is_numeric_version("v")).first()[0] is numeric


def test_policies_disagree_between_minimums(spark):
    df = spark.createDataFrame([("3.5.0.3",), ("3.5.3",), ("4.0.0",), (None,), ("",), ("2.5.0.3",)], "v string")
    got = [
        tuple(r)
        for r in df.select(
            "v", STRICT_POLICY.firmware_meeting("v"), FOUR_PART_POLICY.firmware_meeting("v")
        ).collect()
    ]
    assert got == [
        ("3.5.0.3", False, True),
        ("3.5.3", True, True),
        ("4.0.0", False, False),
        (None, False, False),
        ("", False, False),
        ("2.5.0.3", False, True),
    ]


def test_platform_rules(spark):
    texts = ["iOS 18.1", "iPadOS 17.4", "Apple iPhone15,3", "ANDROID 12", "android 15", "KaiOS 3.1", "HarmonyOS 4.0", "", None]
    df = spark.createDataFrame([(x,) for x in texts], "os string")
    got = [r[0] for r in df.select(classify_platform("os")).collect()]
    # 'ipados' holds no 'ios' substring, so the substring rules leave iPadOS unknown.
    assert got == ["iOS", "Unknown", "iOS", "Android", "Android", "iOS", "Unknown", "Unknown", "Unknown"]


def test_normalisers(spark):
    df = spark.createDataFrame([(" bpx3-abc ", "00100345"), ("", " 100345"), (None, "000"), ("X", "")], "d string, c string")
    got = [tuple(r) for r in df.select(normalise_device_number("d"), normalise_account("c")).collect()]
    assert got == [("BPX3-ABC", "100345"), (None, "100345"), (None, None), ("X", None)]
