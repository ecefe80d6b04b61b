import datetime as dt
import os
from dataclasses import replace

import pytest
from emberlake.operators.quality import QualityGateError
from emberlake.plans import backfill
from emberlake.plans.backfill import backfill_range
from emberlake.functions import utc_date
from pyspark.sql import functions as F
from tests.lake_fixtures import envelope, item, lake

D1, D2, D3 = dt.date(2026, 7, 1), dt.date(2026, 7, 2), dt.date(2026, 7, 3)
UTC = dt.timezone.utc


def _day_items(envelope_id, day, sensors=2, bad=False):
    rows = []
    for s in range(sensors):
        for h in range(2):
            ts = f"{day:%Y-%m-%d}T{8 + h:02d}:00:00Z"
            rows.append(item(envelope_id, f"SNS-{s:03d}", ts, temp="-999" if bad and s == 0 and h == 0 else "80.0"))
    return rows


def _lake(spark, runs=None):
    # Two sensors reporting twice a day: 2 x (86400 / 43200) = 4 expected readings.
    networks = [(1, "net-a", "Net A", 2, 43200)]
    envs = [envelope(1, 1, D1), envelope(2, 1, D2), envelope(3, 1, D3)]
    items = _day_items(1, D1) + _day_items(2, D2, bad=True) + _day_items(3, D3)
    return lake(spark, envs, items, networks=networks, runs=runs)


def test_a_stopped_backfill_publishes_no_finished_day_again(spark, scratch, monkeypatch):
    t = _lake(spark, [(10, 1, "backfill", "2026-07-01", "2026-07-03", None, dt.datetime(2026, 7, 5, tzinfo=UTC))])
    publish, ran = backfill.publish_days, []

    def counted(tables, root, days, **more):
        dates = [r["logical_date"] for r in days.collect()]
        if dates == [D3] and D3 not in ran:
            ran.append(D3)
            raise KeyboardInterrupt
        ran.extend(dates)
        return publish(tables, root, days, **more)

    monkeypatch.setattr(backfill, "publish_days", counted)
    with pytest.raises(KeyboardInterrupt):
        backfill_range(t, scratch, days_per_step=1)
    assert {r["logical_date"]: r["status"] for r in backfill_range(t, scratch, days_per_step=1).collect()} == {D1: "published", D2: "blocked", D3: "published"}
    assert ran == [D1, D2, D3, D3]


def test_days_of_a_strict_backfill_that_failed_are_noted(spark, scratch, monkeypatch):
    t = _lake(spark, [(10, 1, "backfill", "2026-07-01", "2026-07-03", None, dt.datetime(2026, 7, 5, tzinfo=UTC))])
    with pytest.raises(QualityGateError):
        backfill_range(t, scratch, strict=True)
    monkeypatch.setattr(backfill, "publish_days", lambda *_, **__: pytest.fail("published again"))
    assert {r["logical_date"]: r["status"] for r in backfill_range(t, scratch, strict=True).collect()} == {D1: "published", D2: "blocked", D3: "published"}


def test_a_new_backfill_request_runs_finished_days_again(spark, scratch):
    request = lambda run: (run, 1, "backfill", "2026-07-02", "2026-07-02", None, dt.datetime(2026, 7, 5, tzinfo=UTC))
    assert backfill_range(_lake(spark, [request(10)]), scratch).first()["status"] == "blocked"
    mended = lake(spark, [envelope(2, 1, D2)], _day_items(2, D2), networks=[(1, "net-a", "Net A", 2, 43200)], runs=[request(10), request(11)])
    assert {r["run_id"]: r["status"] for r in backfill_range(mended, scratch).collect()} == {10: "blocked", 11: "published"}


def indented_response(code: str, start: str, end: str, interval: int) -> str:
    """A response over several lines, made up for the test."""
    reading = '{"sensor_id": "%s", "zone_id": "z", "zone_name": "Z", "timestamp": "' + start[:10] + 'T%02d:00:00Z", "temperature_f": 70.5, "humidity_pct": 50, "wind_speed_mph": 5, "pm25_ugm3": 7, "battery_pct": 80, "wildfire_risk": "LOW"}'
    readings = ",\n    ".join(reading % (s, h) for s in "AB" for h in (1, 2))
    return '{\n  "sensor_count": 2,\n  "readings": [\n    ' + readings + "\n  ]\n}\n"


def test_days_before_1970_round_down(spark):
    day = spark.sql("SELECT TIMESTAMP '1969-12-31 12:00:00' AS t").select(utc_date("t")).first()[0]
    assert day == dt.date(1969, 12, 31)
