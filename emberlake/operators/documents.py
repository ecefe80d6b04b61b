"""Bronze document bookkeeping: logical days, the current document, reconciliation.

Per-document figures are computed by pre-aggregating ``reading_items`` per
``envelope_id`` first, so the large item table is never joined row by row when
only counts are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from emberlake.functions import key_date


def with_logical_date(envelopes: DataFrame, key_col: str = "bronze_key") -> DataFrame:
    """Add ``logical_date``, the day named by the key's ``YYYY/MM/DD`` folders."""
    return envelopes.withColumn("logical_date", key_date(key_col))


def current_documents(envelopes: DataFrame) -> DataFrame:
    """The current document of each (network_id, logical_date): latest ``fetched_at``, ties to the larger id.

    A window over the document table (one row per landed document), partitioned
    by network-day; reruns of one day are few, so no window partition is large.
    """
    dated = with_logical_date(envelopes)
    newest = Window.partitionBy("network_id", "logical_date").orderBy(F.col("fetched_at").desc(), F.col("envelope_id").desc())
    return dated.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")


def latest_envelope_per_day(envelopes: DataFrame) -> DataFrame:
    """Current document per network and logical day, with how many documents and keys landed."""
    counts = with_logical_date(envelopes).groupBy("network_id", "logical_date").agg(
        F.count("*").alias("documents"), F.count_distinct("bronze_key").alias("keys")
    )
    current = current_documents(envelopes).select("network_id", "logical_date", "envelope_id", "bronze_key", "fetched_at")
    return current.join(counts, ["network_id", "logical_date"]).select(
        "network_id", "logical_date", "envelope_id", "bronze_key", "fetched_at", "documents", "keys"
    )


def items_per_document(items: DataFrame) -> DataFrame:
    """Delivered element count and distinct non-NULL sensors per document."""
    return items.groupBy("envelope_id").agg(
        F.count("*").alias("actual_readings"),
        F.count_distinct("sensor_id").alias("actual_sensors"),
    )


def envelope_reconciliation(envelopes: DataFrame, items: DataFrame, networks: DataFrame) -> DataFrame:
    """Compare each document's claimed header counts and interval with what it delivered.

    A report only: mismatches never fail a run.
    """
    delivered = items_per_document(items)
    settings = networks.select("network_id", "fetch_interval_seconds")
    joined = envelopes.join(delivered, "envelope_id", "left").join(settings, "network_id", "left")
    actual = F.coalesce(F.col("actual_readings"), F.lit(0)).cast("long")
    return joined.select(
        "envelope_id",
        "network_id",
        F.col("reading_count").alias("claimed_readings"),
        actual.alias("actual_readings"),
        (F.col("reading_count") == actual).alias("count_matches"),
        F.col("sensor_count").alias("claimed_sensors"),
        F.coalesce(F.col("actual_sensors"), F.lit(0)).cast("long").alias("actual_sensors"),
        (F.col("interval_seconds") == F.col("fetch_interval_seconds")).alias("interval_matches"),
    )
