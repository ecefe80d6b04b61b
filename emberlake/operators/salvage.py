"""Tell the sound readings of a blocked network-day from those that keep it blocked.

Equal readings are counted together before any shuffle of single rows, so an element that an
API repeats endlessly costs no more than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake import spec
from emberlake.operators.quality import Rule, range_violation


def broken_rules(rules: list[Rule]) -> Column:
    """The ``required`` and ``range`` rules that a reading breaks by itself, as texts like ``range humidity_pct``."""
    tests = {"required": lambda r: F.col(r.subject).isNull(), "range": range_violation}
    found = [F.when(tests[r.kind](r), F.lit(f"{r.kind} {r.subject}")) for r in rules if r.kind in tests]
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")


def sort_out(silver: DataFrame, rules: list[Rule], by=spec.DAY_KEY, key=spec.READING_KEY) -> DataFrame:
    """Distinct readings of ``silver`` with ``broken``, ``copies`` and ``kept``.

    ``broken`` lists the rules for which a reading is quarantined, with all its ``copies``.
    Readings that are sound by themselves, but whose ``key`` has others with another zone or
    other measures, break ``unique``, since none of them can be trusted. Where all agree, one is
    ``kept``: the one with a risk label and a position, if there is any. Ingestion times are left out.
    """
    columns = [c for c in silver.columns if c != "ingested_at"]
    counted = silver.groupBy(*columns).agg(F.count("*").alias("copies")).withColumn("broken", broken_rules(rules))
    # Broken readings meet nobody, so those without a sensor or time don't gather in one task.
    alone = F.when(F.size("broken") > 0, F.xxhash64(*columns))
    same = Window.partitionBy(*by, *key, alone)
    claim = F.struct("zone_id", *spec.MEASURE_DECIMALS)
    agree = F.min(claim).over(same).eqNullSafe(F.max(claim).over(same))
    others = [F.col(c).asc_nulls_last() for c in ("wildfire_risk", "latitude", "longitude", "zone_name")]
    placed = counted.withColumns({"agree": agree, "place": F.row_number().over(same.orderBy(*others))})
    broken = F.when(F.col("agree") | (F.size("broken") > 0), F.col("broken")).otherwise(F.array(F.lit(f"unique {','.join(key)}")))
    return placed.withColumn("broken", broken).withColumn("kept", (F.size("broken") == 0) & (F.col("place") == 1)).drop("agree", "place")
