"""A Merkle manifest of a table: one digest for all rows, and a short proof for each.

The rows of each group, such as a language, are the leaves of a tree in which every FAN
consecutive nodes have one parent, whose digest is that of their digests. The roots of the
groups are the leaves of one more tree. What is stored are records of a digest and the
digests below it. A proof is found by descending from the root through these records: the
digits of a leaf's rank, in base FAN, name the child to take at each level, and the children
not taken are its siblings. Requests with the same leading digits descend together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.operators.sizing import bounded_broadcast
from emberlake.sources.staging import stage

#: Children of a node.
FAN = 8
_SEGMENTS = "array<struct<left: string, right: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (lower-case hex) of a row: each value's length in bytes, a colon and the value; ``-`` if null."""
    text = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text)), 256)


@dataclass(frozen=True)
class Manifest:
    """``leaves``: the rows given, with ``tree`` and ``rank`` in it; ``trees``: the digest and
    number of levels of each; ``records``: for each level from the leaves up, digests and their
    ``children``; ``root``: the digest of all."""

    leaves: DataFrame
    trees: DataFrame
    records: list[DataFrame]
    upper: list[DataFrame]
    root: str | None


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Records of each level over ``nodes`` (tree, size, rank, digest), and the root of each tree."""
    records, roots = [], None
    while True:
        done = nodes.where("size = 1").select("tree", "digest", F.lit(len(records)).alias("levels"))
        roots = done if roots is None else roots.union(done)
        above = nodes.where("size > 1").groupBy("tree", "size", F.expr(f"rank div {FAN}").alias("place"))
        above = above.agg(F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"))
        level = stage(above.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "manifest-level")
        if level.isEmpty():
            return records, stage(roots, "manifest-roots")
        records.append(level.select("digest", "children").dropDuplicates(["digest"]))
        nodes = level.select("tree", F.expr(f"(size + {FAN - 1}) div {FAN}").alias("size"), F.col("place").alias("rank"), "digest")


def build_manifest(rows: DataFrame, group: str, order: str, digest: str = "digest") -> Manifest:
    """The manifest of ``rows``, whose leaves ascend by ``order`` in each value of ``group``.

    Groups ascend too, null first. Rows of equal order ascend by digest, and equal rows are
    leaves of their own. A group of one row is its leaf. An empty table has no root (null).
    Other columns stay with the leaves; ``tree``, ``rank`` and ``size`` are replaced.
    """
    rows = rows.drop("tree", "rank", "size", "at_")
    # Equal rows, however many, are told apart by their place, so that they too spread over all tasks.
    keys = [F.col(group), F.col(order), F.col(digest), F.col("at_")]
    ordered = rows.withColumn("at_", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = stage(ordered.withColumn("at_", F.monotonically_increasing_id()), "manifest-leaves")
    # The ids rise by one within a task, so ranks need only the counts of the tasks before.
    part = F.shiftright("at_", 33)
    counts = stage(ordered.groupBy(F.col(group).alias("of_"), part.alias("part_")).agg(F.min("at_").alias("first_"), F.count("*").alias("n_")), "manifest-counts")
    groups = Window.orderBy("of_")
    before = Window.partitionBy("of_").orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    trees = counts.groupBy("of_").agg(F.sum("n_").alias("size")).withColumn("tree", F.row_number().over(groups).cast("long") - 1)
    starts = counts.withColumn("start_", F.coalesce(F.sum("n_").over(before), F.lit(0)) - F.col("first_"))
    starts = starts.select("of_", "part_", "start_").join(trees.withColumnRenamed("of_", "name_"), F.col("of_").eqNullSafe(F.col("name_"))).drop("name_")
    leaves = ordered.join(bounded_broadcast(stage(starts, "manifest-starts")), F.col(group).eqNullSafe(F.col("of_")) & (part == F.col("part_")))
    leaves = leaves.select(*rows.columns, "tree", "size", (F.col("at_") + F.col("start_")).alias("rank"))

    records, roots = _grow(leaves.select("tree", "size", "rank", F.col(digest).alias("digest")))
    tops = roots.select(F.lit(0).alias("tree"), F.lit(roots.count()).alias("size"), F.col("tree").alias("rank"), "digest")
    upper, top = _grow(tops)
    root = top.first()
    return Manifest(leaves, roots, records, upper, root["digest"] if root else None)


def _segment(children: Column, digit: Column) -> Column:
    """The children not taken, on the left and on the right of the one that is."""
    return F.struct(F.array_join(F.slice(children, F.lit(1), digit), "").alias("left"), F.array_join(F.slice(children, digit + 2, F.lit(FAN)), "").alias("right"))


def _descend(at: DataFrame, records: DataFrame, wanted: DataFrame | None, level: int) -> DataFrame:
    """Go from nodes (tree, levels, place, digest, path) of this level to their children; others stay."""
    here = at.withColumn("key", F.when(F.col("levels") >= level, F.col("digest"))).join(records.select(F.col("digest").alias("key"), "children"), "key", "left")
    here = here.select("tree", "levels", "place", "path", "children", F.posexplode(F.coalesce("children", F.array("digest"))).alias("digit", "digest"))
    moved = F.col("children").isNotNull()
    path = F.when(moved, F.concat("path", F.array(_segment(F.col("children"), F.col("digit"))))).otherwise(F.col("path"))
    here = here.select("tree", "levels", F.when(moved, FAN * F.col("place") + F.col("digit")).otherwise(F.col("place")).alias("place"), "digest", path.alias("path"))
    return here if wanted is None else here.join(wanted, ["tree", "place"], "left_semi")


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """``requests`` (rows of the manifest's leaves; default: all) with ``proof``.

    A proof lists, from the leaf to the root, the digests of the siblings on its left and on
    its right at each level, joined. It is empty for the only row of a table.
    """
    requests = manifest.leaves if requests is None else requests
    start = requests.sparkSession.range(1).select(F.lit(manifest.root).alias("digest"), F.lit(0).cast("long").alias("tree"), F.lit(0).cast("long").alias("place"))
    at = start.select("tree", F.lit(len(manifest.upper)).alias("levels"), "place", "digest", F.array().cast(_SEGMENTS).alias("path"))
    for level in range(len(manifest.upper), 0, -1):
        at = _descend(at, manifest.upper[level - 1], None, level)
    at = at.select(F.col("place").alias("tree"), "path").join(manifest.trees, "tree").select("tree", "levels", F.lit(0).cast("long").alias("place"), "digest", "path")

    parents = stage(requests.select("tree", F.expr(f"rank div {FAN}").alias("place")).distinct(), "manifest-requests")
    for level in range(len(manifest.records), 1, -1):
        # A tree that is lower than this level has its root at place 0, which every request of it shares.
        wanted = parents.select("tree", F.expr(f"place div {FAN ** (level - 2)}").alias("place")).distinct()
        at = stage(_descend(at, manifest.records[level - 1], wanted, level), "manifest-descent")
    if manifest.records:
        at = at.withColumn("key", F.when(F.col("levels") > 0, F.col("digest"))).join(manifest.records[0].select(F.col("digest").alias("key"), "children"), "key", "left")
    else:
        at = at.withColumn("children", F.lit(None).cast("array<string>"))
    at = at.select(F.col("tree").alias("of_tree"), F.col("place").alias("of_place"), "children", "path")
    found = requests.join(at, (F.col("tree") == F.col("of_tree")) & (F.expr(f"rank div {FAN}") == F.col("of_place")))
    last = F.when(F.col("children").isNull(), F.array().cast(_SEGMENTS)).otherwise(F.array(_segment(F.col("children"), (F.col("rank") % FAN).cast("int"))))
    return found.select(*(requests[c] for c in requests.columns if c != "proof"), F.concat(last, F.reverse("path")).alias("proof"))


def fold(digest: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf's digest and its proof give."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest, lambda below, x: F.sha2(F.concat(x["left"], below, x["right"]), 256))


def proof_digest(proof: str | Column = "proof") -> Column:
    """SHA-256 of all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(x["left"], x["right"])), ""), 256)
