"""Backfill: rerun requested date ranges, each day refined, gated and published on its own.

All requested network-days run in one plan through ``publish_days``; each day
replaces only its own Silver and report partitions, and a failing day blocks
only its own Gold. A ledger of the finished days of each request is kept under the
lake root, so a restarted backfill runs only the days that did not finish, and a
new request for the same days runs them again.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StructField, StructType

from emberlake.operators.calendar import request_days
from emberlake.plans.publish import publish_days
from emberlake.session import join_path
from emberlake.sources.days import read_days_or_empty, write_groups
from emberlake.sources.staging import stage
from emberlake.sources.tables import LakeTables

LEDGER_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("network_id", LongType()),
        StructField("logical_date", DateType()),
        StructField("silver_rows", LongType()),
        StructField("passed", BooleanType()),
        StructField("issue_count", IntegerType()),
    ]
)


def _status():
    return (
        F.when(F.col("passed"), "published").when(F.col("silver_rows") == 0, "empty").otherwise("blocked")
    )


def _read_ledger(spark, path: str) -> DataFrame:
    return read_days_or_empty(spark, path, LEDGER_SCHEMA)


def _note_finished(asked: DataFrame, path: str, outcome: DataFrame) -> None:
    """Add the outcome of the days asked for to the ledger."""
    rows = asked.join(outcome, ["network_id", "logical_date"])
    write_groups(stage(rows.select(*[f.name for f in LEDGER_SCHEMA.fields]), "finished-days"), path, groups=("run_id",))


def backfill_range(tables: LakeTables, root: str, requests: DataFrame | None = None, strict: bool = False, days_per_step: int = 31) -> DataFrame:
    """Run every backfill request's days; one status row per (run_id, logical_date).

    ``status`` is ``published`` when the day passed, else ``empty`` when it had
    no Silver rows, else ``blocked``. The range runs in steps of ``days_per_step``
    dates. Its days are noted as soon as their Gold stands, so a run that is stopped
    later, or that strict mode ends, does not publish them again; a step of one date
    loses the least work.
    """
    spark = tables.networks.sparkSession
    ledger_path = join_path(root, "backfill_ledger")
    runs = tables.run_requests if requests is None else requests
    asked = request_days(runs.where(F.col("run_kind") == "backfill")).select("run_id", "network_id", "logical_date")
    keys = ["network_id", "logical_date"]
    settings = tables.networks.select("network_id", "expected_sensor_count", "fetch_interval_seconds")
    todo = stage(asked.join(_read_ledger(spark, ledger_path).select("run_id", "logical_date"), ["run_id", "logical_date"], "left_anti"), "backfill-days")
    first, last = todo.agg(F.min("logical_date"), F.max("logical_date")).first()
    while first is not None and first <= last:
        until = first + dt.timedelta(days=days_per_step - 1)
        part = todo.where(F.col("logical_date").between(F.lit(first), F.lit(until)))
        days = part.select(*keys).distinct().join(settings, "network_id")
        if days.limit(1).count():
            publish_days(tables, root, days, strict=strict, finished=partial(_note_finished, part, ledger_path))
        first = until + dt.timedelta(days=1)
    done = _read_ledger(spark, ledger_path).drop("network_id")
    return asked.join(done, ["run_id", "logical_date"], "left").select(
        "run_id",
        "network_id",
        "logical_date",
        F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
        "passed",
        "issue_count",
        _status().alias("status"),
    )


def plan_backfills(scored: DataFrame, documents: DataFrame) -> DataFrame:
    """Unbroken date ranges per network whose days hold too few readings, or none.

    ``scored`` has a row per network-day with ``row_count`` and the ``results`` of its checks; a day is short
    when its ``volume_min`` check fails. ``documents`` lists the network-days that have a document.
    """
    keys = ["network_id", "logical_date"]
    short = scored.where(F.exists("results", lambda r: (r["check_name"] == "volume_min") & ~r["passed"])).select(*keys, "row_count")
    delivered = documents.select(*keys).distinct().withColumn("delivered", F.lit(True))
    nth = F.row_number().over(Window.partitionBy("network_id").orderBy("logical_date"))
    runs = short.join(delivered, keys, "left").withColumn("run_start", F.date_sub("logical_date", nth))
    return runs.groupBy("network_id", "run_start").agg(
        F.min("logical_date").alias("first_day"),
        F.max("logical_date").alias("last_day"),
        F.count("*").alias("days"),
        F.count_if(F.col("delivered").isNull()).alias("undelivered_days"),
        F.sum("row_count").alias("silver_rows"),
    ).drop("run_start")


def backfill_requests(ranges: DataFrame, requested_at: dt.datetime) -> DataFrame:
    """``ranges`` as backfill requests that ``backfill_range`` and ``daily_run`` accept."""
    at = F.lit(requested_at).cast("timestamp")
    return ranges.select(
        F.xxhash64("network_id", "first_day", at).alias("run_id"),
        "network_id",
        F.lit("backfill").alias("run_kind"),
        F.date_format("first_day", "yyyy-MM-dd").alias("execution_date"),
        F.date_format("last_day", "yyyy-MM-dd").alias("end_date"),
        F.lit(None).cast("long").alias("interval_seconds"),
        at.alias("requested_at"),
    )
