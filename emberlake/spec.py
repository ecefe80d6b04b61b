"""The sensor-telemetry preset: schemas, measure decimals, alert labels, keys.

Operators take all of these as arguments; this module holds the defaults that
describe the daily sensor pipeline.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Measure columns and the decimals each is rounded to in Silver.
MEASURE_DECIMALS: dict[str, int] = {
    "temperature_f": 2,
    "humidity_pct": 2,
    "wind_speed_mph": 2,
    "pm25_ugm3": 2,
    "battery_pct": 1,
}

# Upstream risk labels that raise an alert (exact, case-sensitive match).
ALERT_LEVELS: tuple[str, ...] = ("HIGH", "CRITICAL")

# Columns that must never be NULL in Silver, in report order.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "sensor_id",
    "zone_id",
    "timestamp",
    "temperature_f",
    "humidity_pct",
    "wind_speed_mph",
    "pm25_ugm3",
    "battery_pct",
)

# Inclusive physical ranges of the measures, in report order; None means unbounded.
MEASURE_RANGES: dict[str, tuple[float | None, float | None]] = {
    "temperature_f": (-60.0, 160.0),
    "humidity_pct": (0.0, 100.0),
    "wind_speed_mph": (0.0, 200.0),
    "pm25_ugm3": (0.0, None),
    "battery_pct": (0.0, 100.0),
}

# A reading is identified by its sensor and time within a network-day.
READING_KEY: tuple[str, ...] = ("sensor_id", "timestamp")
# Silver is checked and partitioned per network and logical day.
DAY_KEY: tuple[str, ...] = ("network_id", "logical_date")

SECONDS_PER_DAY = 86_400

# One reading as delivered by the bulk API; measures are declared as text so
# that quoted numbers survive and junk can be counted.
READING_FIELDS = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("zone_id", StringType()),
        StructField("zone_name", StringType()),
        StructField("timestamp", StringType()),
        StructField("temperature_f", StringType()),
        StructField("humidity_pct", StringType()),
        StructField("wind_speed_mph", StringType()),
        StructField("pm25_ugm3", StringType()),
        StructField("battery_pct", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("wildfire_risk", StringType()),
    ]
)

# A landed Bronze document: the API envelope plus the landing metadata.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("bronze_key", StringType()),
        StructField("envelope_id", LongType()),
        StructField("network_id", LongType()),
        StructField("run_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("sensor_count", LongType()),
        StructField("reading_count", LongType()),
        StructField("start", StringType()),
        StructField("end", StringType()),
        StructField("interval_seconds", LongType()),
        StructField("readings", ArrayType(READING_FIELDS)),
    ]
)

SILVER_SCHEMA = StructType(
    [
        StructField("network_id", LongType()),
        StructField("logical_date", DateType()),
        StructField("sensor_id", StringType()),
        StructField("zone_id", StringType()),
        StructField("zone_name", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("temperature_f", DoubleType()),
        StructField("humidity_pct", DoubleType()),
        StructField("wind_speed_mph", DoubleType()),
        StructField("pm25_ugm3", DoubleType()),
        StructField("battery_pct", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("wildfire_risk", StringType()),
        StructField("is_alert", BooleanType()),
        StructField("ingested_at", TimestampType()),
    ]
)

SILVER_COLUMNS: tuple[str, ...] = tuple(f.name for f in SILVER_SCHEMA.fields)
ITEM_COLUMNS: tuple[str, ...] = tuple(f.name for f in READING_FIELDS.fields)
