import datetime as dt

from emberlake.operators import health, quality as q
from emberlake.operators.calendar import network_days
from tests.lake_fixtures import reading, silver_rows

D1, D2, D3 = dt.date(2026, 7, 1), dt.date(2026, 7, 2), dt.date(2026, 7, 3)


def _days(spark, first=D1, last=D3):
    nets = spark.createDataFrame([(1, 2, 43200)], "network_id bigint, expected_sensor_count bigint, fetch_interval_seconds bigint")
    return network_days(nets, first, last)


def _at(day, hour):
    return dt.datetime(day.year, day.month, day.day, hour)


def test_sensor_silence(spark):
    rows = [
        reading("A", _at(D1, 8), logical_date=D1),
        reading("A", _at(D1, 20), logical_date=D1),
        reading("B", _at(D1, 9), logical_date=D1),
        reading("B", _at(D2, 9), logical_date=D2),
        reading("A", _at(D3, 9), logical_date=D3),
    ]
    got = sorted((r["logical_date"], r["sensor_id"], r["last_seen"]) for r in health.sensor_silence(silver_rows(spark, rows), _days(spark)).collect())
    # A is silent on D2 (last seen D1 20:00); B on D3; nothing is reported past the calendar.
    assert got == [(D2, "A", _at(D1, 20)), (D3, "B", _at(D2, 9))]


def test_quality_trend(spark):
    rows = [reading("A", _at(D1, 8), logical_date=D1, temperature_f=None), reading("B", _at(D1, 9), logical_date=D1)]
    rows += [reading("A", _at(D2, 8), logical_date=D2, humidity_pct=101.0)]
    profile = q.quality_profile(silver_rows(spark, rows), _days(spark))
    got = {r["logical_date"]: r for r in health.quality_trend(profile).collect()}
    assert got[D1]["null_share"] == 0.1 and got[D1]["trailing_null_share"] is None
    assert got[D2]["bad_share"] == 0.2 and got[D2]["trailing_null_share"] == 0.1 and got[D2]["trailing_bad_share"] == 0.0
    assert got[D3]["null_share"] is None and abs(got[D3]["trailing_bad_share"] - 1 / 15) < 1e-12
