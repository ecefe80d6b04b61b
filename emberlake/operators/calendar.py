"""Calendars of logical days: run windows, covered periods and missing days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions import day_start, iso_instant, utc_date
from emberlake.operators.documents import with_logical_date


def covered_period(envelopes: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last logical day over all landed documents (one scalar aggregate)."""
    row = with_logical_date(envelopes).agg(F.min("logical_date"), F.max("logical_date")).first()
    return (row[0], row[1]) if row else (None, None)


def dates_between(first, last):
    """Array of every date from ``first`` to ``last`` inclusive; empty when ``last`` is before ``first``."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))


def network_days(networks: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """One row per network and date of ``[first, last]``, with the network's settings.

    Each network row expands to its own dates, so the calendar is built without
    a join and grows only with networks x days.
    """
    if first is None or last is None:
        first = last = dt.date(1970, 1, 1)
        networks = networks.where(F.lit(False))
    return networks.select(
        "network_id",
        "expected_sensor_count",
        "fetch_interval_seconds",
        F.explode(dates_between(F.lit(first), F.lit(last))).alias("logical_date"),
    )


def request_days(run_requests: DataFrame) -> DataFrame:
    """One row per (run_id, logical_date) a run request asks for.

    Scheduled and manual runs: the UTC date of ``execution_date`` (no offset
    means UTC). Backfill runs: every date from ``execution_date`` to ``end_date``.
    """
    backfill = F.col("run_kind") == "backfill"
    first = F.try_to_date(F.col("execution_date"), "yyyy-MM-dd")
    last = F.coalesce(F.try_to_date(F.col("end_date"), "yyyy-MM-dd"), first)
    single = F.array(utc_date(iso_instant("execution_date")))
    days = F.when(backfill, dates_between(first, last)).otherwise(
        F.filter(single, lambda d: d.isNotNull())
    )
    return run_requests.select("run_id", "network_id", "run_kind", "execution_date", "interval_seconds", F.explode(days).alias("logical_date"))


def day_windows(run_requests: DataFrame, networks: DataFrame) -> DataFrame:
    """One UTC day window per (run_id, logical_date) with the interval to ask the API for.

    The interval is the run's override when above zero, else the network's setting.
    """
    days = request_days(run_requests)
    settings = networks.select("network_id", "fetch_interval_seconds")
    return days.join(settings, "network_id", "left").select(
        "run_id",
        "network_id",
        "logical_date",
        day_start("logical_date").alias("window_start"),
        day_start(F.date_add("logical_date", 1)).alias("window_end"),
        F.when(F.col("interval_seconds") > 0, F.col("interval_seconds"))
        .otherwise(F.col("fetch_interval_seconds"))
        .cast("long")
        .alias("interval_seconds"),
    )


def missing_days(networks: DataFrame, envelopes: DataFrame, run_requests: DataFrame) -> DataFrame:
    """Network-days of the covered period with no landed document, and whether a run asked for them."""
    first, last = covered_period(envelopes)
    calendar = network_days(networks, first, last).select("network_id", "logical_date")
    landed = with_logical_date(envelopes).select("network_id", "logical_date").distinct()
    missing = calendar.join(landed, ["network_id", "logical_date"], "left_anti")
    asked = request_days(run_requests).select("network_id", "logical_date").distinct().withColumn("requested", F.lit(True))
    return missing.join(asked, ["network_id", "logical_date"], "left").select(
        "network_id", "logical_date", F.coalesce(F.col("requested"), F.lit(False)).alias("requested")
    )
