"""Physical-plan checks: map-side aggregation, broadcast semi joins, no Python in the hot path."""

import datetime as dt
import os

from emberlake import spec
from emberlake.operators.calendar import network_days


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _days(spark):
    nets = spark.createDataFrame([(1, 12, 300)], "network_id bigint, expected_sensor_count bigint, fetch_interval_seconds bigint")
    return network_days(nets, dt.date(2026, 7, 1), dt.date(2026, 7, 1))


def test_broadcast_only_under_the_bound(spark):
    from emberlake.operators.sizing import bounded_broadcast

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(5).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(big.join(bounded_broadcast(small, max_rows=10), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(bounded_broadcast(small, max_rows=3), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
