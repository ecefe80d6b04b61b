"""The lake's relational inputs, one Parquet table each under a folder.

``reading_items`` holds one row per element of a landed document's ``readings``
array, ``envelopes`` one row per landed document (its header), ``networks`` the
per-network settings, ``run_requests`` the requested runs and ``quality_rules``
the declarative checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from emberlake.session import join_path, use_utc

TABLE_NAMES = ("networks", "envelopes", "reading_items", "run_requests", "quality_rules")


@dataclass(frozen=True)
class LakeTables:
    networks: DataFrame
    envelopes: DataFrame
    reading_items: DataFrame
    run_requests: DataFrame
    quality_rules: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def load_tables(spark: SparkSession, folder: str) -> LakeTables:
    """Lazily open every lake table under ``folder`` (nothing is scanned yet)."""
    use_utc(spark)
    return LakeTables(**{name: read_table(spark, folder, name) for name in TABLE_NAMES})
