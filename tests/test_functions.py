import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberlake.functions import  iso_instant, key_date, parse_measure, utc_date


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


# Measure texts, junk spellings included, made up for the test.
@pytest.mark.parametrize(
    "text,decimals,expected",
    [
        ("82.5", 2, 82.5),
        (" 82.5 ", 2, 82.5),
        ("1.5e2", 2, 150.0),
        ("-999", 2, -999.0),
        ("100.004", 2, 100.0),
        ("100.005", 2, 100.01),
        ("82.125", 2, 82.13),
        ("-82.125", 2, -82.13),
        ("90.55", 1, 90.6),
        ("", 2, None),
        ("ERR", 2, None),
        ("82.5d", 2, None),
        ("0x1p3", 2, None),
        (None, 2, None),
    ],
)
def test_parse_measure_rounds_half_away_on_written_value(spark, text, decimals, expected):
    assert _one(spark, parse_measure(F.col("v"), decimals), text) == expected


def test_parse_measure_keeps_nan_and_infinity(spark):
    import math

    assert math.isnan(_one(spark, parse_measure(F.col("v"), 2), "NaN"))
    assert _one(spark, parse_measure(F.col("v"), 2), "-Infinity") == float("-inf")


def test_parse_measure_strict_fails_on_junk(spark):
    with pytest.raises(Exception, match="unparseable measure"):
        _one(spark, parse_measure(F.col("v"), 2, strict=True), "ERR")
    assert _one(spark, parse_measure(F.col("v"), 2, strict=True), None) is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-05-01T17:00:00-07:00", dt.datetime(2026, 5, 2, 0, 0)),
        ("2026-05-01T00:00:00Z", dt.datetime(2026, 5, 1, 0, 0)),
        ("2026-05-01T00:00:00+00:00", dt.datetime(2026, 5, 1, 0, 0)),
        ("2026-05-01T00:00:00", dt.datetime(2026, 5, 1, 0, 0)),
        ("2026-05-01T00:00:00.250Z", dt.datetime(2026, 5, 1, 0, 0, 0, 250000)),
        ("2026-05-01 00:00:00", None),
        ("2026-05-01", None),
        ("not-a-time", None),
        (None, None),
    ],
)
def test_iso_instant(spark, text, expected):
    assert _one(spark, iso_instant(F.col("v")), text) == expected


def test_iso_instant_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark.createDataFrame([("2026-05-01T00:00:00",)], "v string").select(F.unix_seconds(iso_instant("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc).timestamp())


def test_iso_instant_strict_fails(spark):
    with pytest.raises(Exception, match="unparseable reading time"):
        _one(spark, iso_instant(F.col("v"), strict=True), "junk")


def test_utc_date_and_key_date(spark):
    assert _one(spark, utc_date(iso_instant(F.col("v"))), "2026-07-01T23:30:00-05:00") == dt.date(2026, 7, 2)
    assert _one(spark, key_date(F.col("v")), "lake/net/bronze/2026/07/01/readings_20260701_000000.json") == dt.date(2026, 7, 1)
    assert _one(spark, key_date(F.col("v")), "file:/x/year=2026/month=07/day=01/part.json") is None
