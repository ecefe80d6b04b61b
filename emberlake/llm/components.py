"""Connected components of a link table, by alternating star contractions.

Each step joins every node to the smallest id around it, using grouped minima and joins
only, so that a node with very many links is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.sources.staging import stage


def _to_smallest(links: DataFrame) -> DataFrame:
    """For links (u, v) with v possibly on either side of u: the smallest id of u and around u."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def component_ids(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) of every id that has a link.

    ``links`` holds one row per undirected link, in any direction; repeats, links of an id
    with itself and nulls have no effect.
    """
    u, v = F.greatest(a, b), F.least(a, b)
    now = stage(links.where(F.col(a) != F.col(b)).select(u.alias("u"), v.alias("v")).distinct(), "links")
    last = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == last:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(now.select("v", "v").distinct())
        last = mark
        both = now.union(now.select("v", "u"))
        large = both.join(_to_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = large.join(_to_smallest(large), "u")
        now = stage(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", "m")).distinct(), "links")
