"""Column functions on small made-up values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scholarlake.functions import format_count, lenient_int, snapshot_file_name, snapshot_time, truncate_label

NUMBERS = [("12.7", 12), ("-3.9", -3), (" 7 ", 7), ("1e3", 1000), ("1.2e3", 1200), ("2023.0", 2023),
           ("abc", 0), ("", 0), (None, 0), ("n/a", 0), ("NaN", 0), ("Infinity", 0), ("1d", 0),
           ("true", 1), ("false", 0), ("99999999999999999999", 0), ("1e30", 0), ("-0.5", 0), ("+42", 42),
           ("2.99999999999999999999e0", 2), ("9007199254740993e0", 9007199254740993), ("-12345e-2", -123), (".5e1", 5),
           ("0.0000123e7", 123), ("1e-400", 0), ("1e99999999999", 0), ("0e99999999999", 0), ("9223372036854775807.9", 2**63 - 1),
           ("9.3e18", 0), ("-9.223372036854775808e18", -2**63), ("5.", 5)]


@pytest.mark.parametrize("text,value", NUMBERS)
def test_lenient_int(spark, text, value):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(lenient_int("v")).first()[0] == value


def test_truncate_label(spark):
    fifty, fifty_one = "x" * 50, "y" * 51
    df = spark.createDataFrame([(fifty,), (fifty_one,), ("é" * 30,)], "v string")
    got = [r[0] for r in df.select(truncate_label(F.col("v"))).collect()]
    assert got == [fifty, "y" * 50 + "...", "é" * 25 + "..."]


def test_format_count(spark):
    df = spark.createDataFrame([(1234567,), (0,), (999,)], "v bigint")
    assert [r[0] for r in df.select(format_count(F.col("v"))).collect()] == ["1,234,567", "0", "999"]


def test_snapshot_file_name_and_time(spark):
    at = dt.datetime(2026, 1, 16, 0, 33, 31, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("artificial intelligence ", at)], "t string, at timestamp")
    name = df.select(snapshot_file_name(F.col("t"), F.col("at"), F.lit("0abc1234")).alias("n")).first().n
    assert name == "works_artificial_intelligence__20260116_003331_0abc1234.json"
    back = spark.createDataFrame([("bronze/" + name,)], "p string").select(snapshot_time(F.col("p"))).first()[0]
    assert back.replace(tzinfo=None) == at.replace(tzinfo=None)


def test_stamps_ignore_session_time_zone(spark):
    at = dt.datetime(2026, 1, 16, 0, 33, 31, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("x", at)], "t string, at timestamp")
        name = df.select(snapshot_file_name(F.col("t"), F.col("at"), F.lit("00000000")).alias("n")).first().n
        assert name == "works_x_20260116_003331_00000000.json"
        back = df.select(F.unix_timestamp(snapshot_time(F.lit("bronze/" + name))).alias("u")).first().u
        assert back == int(at.timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
