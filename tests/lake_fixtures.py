"""Small hand-built lake tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emberlake.operators.quality import default_rules
from emberlake.sources.tables import LakeTables

UTC = dt.timezone.utc

ITEM_SCHEMA = (
    "envelope_id bigint, sensor_id string, zone_id string, zone_name string, timestamp string, "
    "temperature_f string, humidity_pct string, wind_speed_mph string, pm25_ugm3 string, battery_pct string, "
    "latitude double, longitude double, wildfire_risk string, firmware string"
)
ENVELOPE_SCHEMA = (
    "envelope_id bigint, network_id bigint, run_id bigint, bronze_key string, fetched_at timestamp, "
    "sensor_count bigint, reading_count bigint, start string, `end` string, interval_seconds bigint"
)
NETWORK_SCHEMA = "network_id bigint, network_code string, network_name string, expected_sensor_count bigint, fetch_interval_seconds bigint"
RUN_SCHEMA = "run_id bigint, network_id bigint, run_kind string, execution_date string, end_date string, interval_seconds bigint, requested_at timestamp"
RULE_SCHEMA = "rule_id bigint, position int, rule_kind string, subject string, lo double, hi double, violation string"
SILVER_DDL = (
    "network_id bigint, logical_date date, sensor_id string, zone_id string, zone_name string, timestamp timestamp, "
    "temperature_f double, humidity_pct double, wind_speed_mph double, pm25_ugm3 double, battery_pct double, "
    "latitude double, longitude double, wildfire_risk string, is_alert boolean, ingested_at timestamp"
)


def key(code: str, day: dt.date, hhmmss: str = "000000") -> str:
    return f"lake/{code}/bronze/{day:%Y/%m/%d}/readings_{day:%Y%m%d}_{hhmmss}.json"


def item(envelope_id, sensor, ts, temp="71.3", hum="52.0", wind="6.5", pm="9.0", bat="77.0", risk="LOW", zone="zone-a", zone_name="Quarry Hill", lat=44.2, lon=-121.7, firmware=None):
    return (envelope_id, sensor, zone, zone_name, ts, temp, hum, wind, pm, bat, lat, lon, risk, firmware)


def envelope(envelope_id, network_id, day, code="net-a", run_id=None, fetched=None, hhmmss="000000", interval=300):
    fetched = fetched or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0, 5), tzinfo=UTC)
    start = f"{day:%Y-%m-%d}T00:00:00+00:00"
    end = f"{day + dt.timedelta(days=1):%Y-%m-%d}T00:00:00+00:00"
    return (envelope_id, network_id, run_id or envelope_id, key(code, day, hhmmss), fetched, 12, None, start, end, interval)


def rules_frame(spark: SparkSession) -> DataFrame:
    rows = [(r.position, r.position, r.kind, r.subject, r.lo, r.hi, r.violation) for r in default_rules()]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def lake(spark, envelopes, items, networks=None, runs=None) -> LakeTables:
    networks = networks or [(1, "net-a", "Net A", 12, 300)]
    return LakeTables(
        networks=spark.createDataFrame(networks, NETWORK_SCHEMA),
        envelopes=spark.createDataFrame(envelopes, ENVELOPE_SCHEMA),
        reading_items=spark.createDataFrame(items, ITEM_SCHEMA),
        run_requests=spark.createDataFrame(runs or [], RUN_SCHEMA),
        quality_rules=rules_frame(spark),
    )


def silver_rows(spark, rows) -> DataFrame:
    """Silver frame from dicts; missing columns are NULL."""
    cols = [c.split()[0] for c in SILVER_DDL.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SILVER_DDL)


def reading(sensor="SNS-001", ts=None, **kw) -> dict:
    base = {
        "network_id": 1,
        "logical_date": dt.date(2026, 7, 1),
        "sensor_id": sensor,
        "zone_id": "zone-a",
        "zone_name": "Quarry Hill",
        "timestamp": ts or dt.datetime(2026, 7, 1, 8, 0),
        "temperature_f": 71.3,
        "humidity_pct": 52.0,
        "wind_speed_mph": 6.5,
        "pm25_ugm3": 9.0,
        "battery_pct": 77.0,
        "latitude": 44.2,
        "longitude": -121.7,
        "wildfire_risk": "LOW",
        "is_alert": False,
    }
    base.update(kw)
    return base
