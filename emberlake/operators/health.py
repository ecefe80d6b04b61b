"""Network health views over Silver: silent sensors and quality trends.

Both work on per-sensor-day or per-network-day aggregates, which are
map-side combined from Silver, so the joins and windows below only see
sensors x days or networks x days rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake import spec

TREND_DAYS = 7


def sensor_silence(silver: DataFrame, days: DataFrame) -> DataFrame:
    """Sensors that reported on the previous logical day of their network but not on this one.

    ``days`` lists the (network_id, logical_date) pairs to report on. Each row
    carries the sensor's last reading time on the previous day.
    """
    keys = ["network_id", "logical_date", "sensor_id"]
    present = (
        silver.where(F.col("sensor_id").isNotNull())
        .groupBy(*keys)
        .agg(F.max("timestamp").alias("last_seen"))
    )
    next_day = present.withColumn("logical_date", F.date_add("logical_date", 1))
    silent = next_day.join(present.select(*keys), keys, "left_anti")
    return silent.join(days.select("network_id", "logical_date"), ["network_id", "logical_date"], "left_semi").select(
        *keys, "last_seen"
    )


def quality_trend(profile: DataFrame, measures=tuple(spec.MEASURE_DECIMALS), window_days: int = TREND_DAYS) -> DataFrame:
    """Per network-day share of NULL and out-of-range measure values, and the same over the trailing days.

    ``profile`` is ``quality_profile`` output. Shares are values over rows x
    measures; the trailing shares pool the previous ``window_days`` calendar
    days of the network (NULL when they hold no rows).
    """
    cells = F.col("row_count") * F.lit(len(measures))
    nulls = sum((F.col(f"null_{c}") for c in measures), F.lit(0))
    bad = sum((F.col(f"bad_{c}") for c in measures), F.lit(0))
    base = profile.select("network_id", "logical_date", "row_count", cells.alias("cells"), nulls.alias("nulls"), bad.alias("bad"))
    trailing = Window.partitionBy("network_id").orderBy(F.unix_date("logical_date")).rangeBetween(-window_days, -1)

    def share(num, den):
        return F.when(den > 0, num / den)

    return base.select(
        "network_id",
        "logical_date",
        "row_count",
        share(F.col("nulls"), F.col("cells")).alias("null_share"),
        share(F.col("bad"), F.col("cells")).alias("bad_share"),
        share(F.sum("nulls").over(trailing), F.sum("cells").over(trailing)).alias("trailing_null_share"),
        share(F.sum("bad").over(trailing), F.sum("cells").over(trailing)).alias("trailing_bad_share"),
    )
