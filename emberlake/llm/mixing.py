"""Mix documents from a tree of sources to target weights.

A token budget flows down the tree (say domain, language, source). Each node shares its
budget among its children by weight; a child never gets more than its documents can give in
``max_epochs`` readings, and what it cannot use goes to its siblings. A node whose children
are all full asks for no more in the first place, so a shortage reaches the relatives of an
ancestor only when no sibling can take it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.sources.staging import stage

#: Documents of a leaf that are put in order together.
_ORDERED = 4096


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    on = F.lit(True)
    for c in columns:
        on &= left[c].eqNullSafe(right[f"of_{c}"])
    return on


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: float, max_epochs: float) -> DataFrame:
    """``leaves`` (the level columns and ``supply``, in tokens) with a ``budget`` for each.

    ``weights`` gives the weight of a node by level and name; others weigh 1, and a null name
    is a node like any other. ``total`` is a share of the whole supply. Budgets add up to
    that, or to what all leaves can give if this is less.
    """
    budgets = leaves.agg((F.sum("supply") * F.least(F.lit(float(total)), F.lit(float(max_epochs)))).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[: depth - 1])
        named = weights.get(path[-1], {})
        weight = F.lit(1.0)
        for name, value in named.items():
            weight = F.when(F.col(path[-1]) == name, float(value)).otherwise(weight)
        nodes = leaves.groupBy(*path).agg((F.sum("supply") * float(max_epochs)).alias("most")).withColumn("weight", weight)
        above = budgets.select(*[F.col(c).alias(f"of_{c}") for c in parent], "budget")
        nodes = nodes.join(above, _same(nodes, above, parent)) if parent else nodes.withColumn("one", F.lit(1)).join(above.withColumn("one", F.lit(1)), "one")
        family = Window.partitionBy(*[F.col(c) for c in parent] or [F.lit(1)])
        order = family.orderBy(F.col("most") / F.col("weight"), path[-1])
        # In this order, a child is full if the budget still covers it when all later ones get as much by weight.
        before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        later = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("full", before + F.col("most") / F.col("weight") * later <= F.col("budget"))
        rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(family)
        open_ = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
        budgets = nodes.select(*path, F.when(F.col("full"), F.col("most")).otherwise(rest * F.col("weight") / open_).alias("budget"))
    budgets = budgets.select(*[F.col(c).alias(f"of_{c}") for c in levels], "budget")
    return leaves.join(budgets, _same(leaves, budgets, levels)).select(*leaves.columns, "budget")


def mix_sources(docs: DataFrame, levels: Sequence[str], tokens: Column, weights: Mapping[str, Mapping[str, float]], total: float = 1.0, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Rows of ``docs`` chosen to the weights, once for each ``epoch`` (from 0) that reads them.

    A leaf is read whole as often as its budget allows. The rest is the start of one more
    epoch, in an order given by ``seed``, the epoch and ``doc_id``, up to the last document
    that fits. Documents without tokens are never chosen. Adds ``n_tokens`` and ``epoch``;
    existing columns of these names are replaced.
    """
    key = [F.col(c).alias(f"of_{c}") for c in levels]
    sized = stage(docs.select("doc_id", *levels, tokens.cast("long").alias("n_tokens")).where("n_tokens > 0"), "document-sizes")
    leaves = stage(sized.groupBy(*levels).agg(F.sum("n_tokens").alias("supply"), F.count("*").alias("n_docs")), "leaves")
    plan = leaf_budgets(leaves, levels, weights, total, max_epochs)
    plan = plan.withColumn("whole", F.floor(F.col("budget") / F.col("supply") + 1e-9)).withColumn("left", F.greatest(F.lit(0), F.round(F.col("budget") - F.col("whole") * F.col("supply")))).withColumn("parts", F.ceil(F.col("n_docs") / _ORDERED))
    plan = stage(plan.select(*key, "whole", "left", "parts"), "leaf-plan")

    placed = sized.join(plan, _same(sized, plan, levels)).withColumn("place", F.xxhash64(F.lit(seed), "whole", "doc_id"))
    placed = placed.withColumn("part", F.floor((F.col("place") / 2.0**64 + 0.5) * F.col("parts")))
    leaf = [f"of_{c}" for c in levels]
    parts = placed.groupBy(*leaf, "part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.partitionBy(*leaf).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*[F.col(c).alias(f"p_{c}") for c in leaf], F.col("part").alias("p_part"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    on = F.col("part") == F.col("p_part")
    for c in leaf:
        on &= F.col(c).eqNullSafe(F.col(f"p_{c}"))
    upto = Window.partitionBy(*leaf, "part").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    chosen = placed.join(parts, on).withColumn("readings", (F.col("whole") + (F.col("before") + F.sum("n_tokens").over(upto) <= F.col("left")).cast("int")).cast("int"))
    chosen = chosen.where("readings > 0").groupBy(F.col("doc_id").alias("of_doc")).agg(F.first("n_tokens").alias("n_tokens"), F.max("readings").alias("readings"))
    kept = docs.drop("n_tokens", "epoch")
    return kept.join(chosen, kept["doc_id"] == chosen["of_doc"]).select(*[kept[c] for c in kept.columns], chosen["n_tokens"], F.explode(F.sequence(F.lit(0), chosen["readings"] - 1)).alias("epoch"))
