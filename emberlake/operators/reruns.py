"""What reruns and backfills changed: each document against the one that it replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake import spec
from emberlake.operators.documents import with_logical_date
from emberlake.operators.refine import refine_documents
from emberlake.operators.sizing import bounded_broadcast

_CONTENT = ("zone_id", *spec.MEASURE_DECIMALS, "wildfire_risk")


def rerun_changes(envelopes: DataFrame, items: DataFrame) -> DataFrame:
    """Readings added, removed, changed and kept by each document that replaced another of its network-day.

    A reading is a sensor and time; its content is the set of different rows that it has, so repeats
    change nothing. Both documents' rows meet in one grouping per reading instead of a join.
    """
    order = Window.partitionBy("network_id", "logical_date").orderBy("fetched_at", "envelope_id")
    docs = with_logical_date(envelopes).select(
        "envelope_id",
        "network_id",
        "logical_date",
        F.lag("envelope_id").over(order).alias("replaced_id"),
        F.lead("envelope_id").over(order).alias("next_id"),
    )
    pairs = docs.where(F.col("replaced_id").isNotNull())
    # A document is the new one of its own pair and the replaced one of the next.
    roles = docs.select(
        F.col("envelope_id").alias("doc_id"),
        F.inline(
            F.array(
                F.struct(F.when(F.col("replaced_id").isNotNull(), F.col("envelope_id")).alias("pair_id"), F.lit(True).alias("is_new")),
                F.struct(F.col("next_id").alias("pair_id"), F.lit(False).alias("is_new")),
            )
        ),
    ).where(F.col("pair_id").isNotNull())
    compared = docs.where(F.col("replaced_id").isNotNull() | F.col("next_id").isNotNull())
    rows = refine_documents(items, compared, keep=("envelope_id",))
    sided = rows.join(bounded_broadcast(roles), F.col("envelope_id") == F.col("doc_id"))
    reading = ["pair_id", *spec.READING_KEY]

    alert = F.coalesce("is_alert", F.lit(False))
    contents = sided.groupBy(*reading, *_CONTENT).agg(
        F.bool_or("is_new").alias("after"),
        F.bool_or(~F.col("is_new")).alias("before"),
        F.bool_or(F.col("is_new") & alert).alias("alert_after"),
        F.bool_or(~F.col("is_new") & alert).alias("alert_before"),
    )
    readings = contents.groupBy(*reading).agg(
        F.bool_or("after").alias("after"),
        F.bool_or("before").alias("before"),
        F.bool_and(F.col("after") & F.col("before")).alias("same"),
        F.bool_or("alert_after").alias("alert_after"),
        F.bool_or("alert_before").alias("alert_before"),
    )
    both = F.col("after") & F.col("before")
    counts = {
        "added": ~F.col("before"),
        "removed": ~F.col("after"),
        "changed": both & ~F.col("same"),
        "unchanged": F.col("same"),
        "alerts_before": F.col("alert_before"),
        "alerts_after": F.col("alert_after"),
    }
    totals = readings.groupBy(F.col("pair_id").alias("envelope_id")).agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    return pairs.join(totals, "envelope_id", "left").select(
        "envelope_id", "replaced_id", "network_id", "logical_date", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts]
    )
