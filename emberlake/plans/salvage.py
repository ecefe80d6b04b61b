"""Rescue network-days that the quality gate blocked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake import spec
from emberlake.operators import quality as q
from emberlake.operators.salvage import sort_out
from emberlake.operators.sizing import bounded_broadcast
from emberlake.plans.publish import REPORT_SCHEMA, LakePaths, days_span, publish_gold, read_silver
from emberlake.sources.days import read_days_or_empty, write_groups
from emberlake.sources.staging import stage


def salvage_days(root: str, days: DataFrame, rules: list[q.Rule]) -> DataFrame:
    """Quarantine the broken readings of blocked days, check the rest and publish the days that now pass.

    ``days`` has the columns that ``publish_days`` takes; those of them whose stored quality report
    has a failed rule are treated. Their quarantined readings replace earlier ones in
    ``<root>/quarantine``, with the rules they break. Stored Silver and its report stay as they are,
    so the job can be repeated. Missing readings are not made up: a day with too few stays blocked.

    Returns a row for each treated day: ``silver_rows`` = ``quarantined`` + ``repeats`` + ``kept``,
    and how many rules the kept readings fail (``issue_count``, ``passed``).
    """
    spark, keys, paths = days.sparkSession, list(spec.DAY_KEY), LakePaths(root)
    first, last = days_span(days)
    report = read_days_or_empty(spark, paths.report, REPORT_SCHEMA, first=first, last=last)
    failed = report.where(~F.col("passed")).select(*keys).distinct()
    blocked = stage(days.join(failed, keys, "left_semi"), "blocked-days")
    wanted = bounded_broadcast(blocked.select(*keys))
    readings = stage(sort_out(read_silver(spark, root, first, last).join(wanted, keys, "left_semi"), rules), "sorted-out-readings")

    write_groups(readings.where(F.size("broken") > 0).drop("kept"), paths.quarantine, days=blocked)
    kept = readings.where("kept").drop("kept", "broken", "copies")
    gate = stage(q.quality_gate(kept, blocked, rules), "salvage-gate")
    if not blocked.isEmpty():
        publish_gold(q.gated(kept, gate), blocked, root)

    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("copies"))), F.lit(0))
    counts = readings.groupBy(*keys).agg(
        F.sum("copies").alias("silver_rows"), total(F.size("broken") > 0).alias("quarantined"), F.count_if("kept").alias("kept")
    )
    known = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    repeats = known("silver_rows") - known("quarantined") - known("kept")
    return gate.join(counts, keys, "left").select(
        *keys, known("silver_rows").alias("silver_rows"), known("quarantined").alias("quarantined"), repeats.alias("repeats"), known("kept").alias("kept"), "issue_count", "passed"
    )
