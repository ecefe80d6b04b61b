import datetime as dt

from pyspark.sql import functions as F
from emberlake.plans.backfill import backfill_requests

UTC = dt.timezone.utc
D1, D2, D3 = dt.date(2026, 7, 1), dt.date(2026, 7, 2), dt.date(2026, 7, 3)


def _body(day, temp):
    """A made-up API response: two sensors, two readings each; ``temp`` None gives an empty one."""
    reading = '{{"sensor_id": "S{0}", "zone_id": "z", "zone_name": "Z", "timestamp": "{1}T0{2}:00:00Z", "temperature_f": "{3}", "humidity_pct": "40", "wind_speed_mph": "3", "pm25_ugm3": "8", "battery_pct": "90"}}'
    rows = [] if temp is None else [reading.format(s, day, h, temp) for s in (1, 2) for h in (1, 2)]
    return '{\n  "reading_count": 4,\n  "readings": [' + ",\n".join(rows) + "]\n}"


def _run(run_id, kind, execution, end=None):
    return (run_id, 1, kind, execution, end, None, dt.datetime(2026, 7, 4, tzinfo=UTC))


def test_ranges_become_requests(spark):
    ranges = spark.createDataFrame([(1, D1, D3)], "network_id long, first_day date, last_day date")
    row = backfill_requests(ranges, dt.datetime(2026, 7, 5, tzinfo=UTC)).first()
    assert (row["network_id"], row["run_kind"], row["execution_date"], row["end_date"], row["interval_seconds"]) == (1, "backfill", "2026-07-01", "2026-07-03", None)
