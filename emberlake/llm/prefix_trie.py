"""The trie of conversations that begin alike, with totals of every subtree.

A node stands for the conversations that share their first turns. Totals go from the leaves
to the root by time-forward processing: nodes are sorted from the deepest level up, and each
one leaves its totals in a priority queue, under its parent, which takes them out when its
turn comes. The queue spills to a temporary file, so a task holds a bounded part of it.

Nodes with many conversations are few. They make the top of the trie, and what hangs below
each is a shard of its own, which one task handles together with others. The totals of shard
roots are then summed by parent and carried through the top in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.sources.staging import stage

#: Most nodes at the top of the trie.
TOP_NODES = 100_000
#: Messages that a queue holds in memory.
QUEUE = 100_000
ROOT = bytes(16)
_PREFIX = "conv_id long, depth int, node binary, parent binary, n_chars long, last boolean"
_NODE = ["depth", "node", "parent", "conv_id", "n_convs", "n_chars", "ends"]
_TOTALS = "depth int, node binary, parent binary, conv_id long, n_convs long, ends string, n_children long, n_leaves long, saved long, parent_conv_id long"


class SpillingQueue:
    """A priority queue of tuples that writes sorted runs to a temporary file when it grows."""

    def __init__(self, most: int = QUEUE):
        self._most, self._heap = most, []
        self._runs: list[tuple] = []

    def push(self, item: tuple) -> None:
        heapq.heappush(self._heap, item)
        if len(self._heap) > self._most:
            run = self._read(sorted(self._heap))
            self._heap = []
            heapq.heappush(self._runs, (next(run), len(self._runs), run))

    @staticmethod
    def _read(items: list[tuple]) -> Iterator[tuple]:
        with tempfile.TemporaryFile() as file:
            for low in range(0, len(items), 1000):
                pickle.dump(items[low : low + 1000], file)
            end = file.tell()
            del items
            file.seek(0)
            while file.tell() < end:
                yield from pickle.load(file)

    def pop_until(self, key: tuple) -> Iterator[tuple]:
        """Take out, in order, the items that start with ``key`` or a smaller one."""
        while True:
            spilled = bool(self._runs) and (not self._heap or self._runs[0][0] < self._heap[0])
            if not spilled and not self._heap:
                return
            item = self._runs[0][0] if spilled else self._heap[0]
            if item[: len(key)] > key:
                return
            if spilled:
                _, k, run = self._runs[0]
                following = next(run, None)
                if following is None:
                    heapq.heappop(self._runs)
                else:
                    heapq.heapreplace(self._runs, (following, k, run))
            else:
                heapq.heappop(self._heap)
            yield item


def _prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn of conversations that come in order: the digest of all up to it."""
    names = ["conv_id", "depth", "node", "parent", "n_chars", "last"]
    rows: list[tuple] = []
    now = None
    for batch in batches:
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            begins = now is None or now[0] != conv_id
            if now:
                rows.append((*now, begins))
            depth, parent = (1, ROOT) if begins else (now[1] + 1, now[2])
            said = role.encode("utf-8", "replace")
            node = hashlib.blake2b(b"%b%d:%b%b" % (parent, len(said), said, text.encode("utf-8", "replace")), digest_size=16).digest()
            now = (conv_id, depth, node, parent, len(text))
        if len(rows) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], names)
            rows = []
    if now:
        rows.append((*now, True))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], names)


_TYPES = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
_TOTAL_TYPES = [pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 4]


def _totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of nodes that come from the deepest level up, by node within a level.

    Rows have _NODE's columns, and ``below``: the number of children, the leaves and the
    saved characters that came from other shards. A node is returned when its parent takes
    its totals; if the parent is elsewhere, without the parent's conversation.
    """
    names = [f.split()[0] for f in _TOTALS.split(", ")]
    queue = SpillingQueue()
    out: list[tuple] = []

    def returned(up_to: tuple, to: tuple | None = None) -> tuple[int, int, int]:
        children = leaves = saved = 0
        for level, parent, node, *rest in queue.pop_until(up_to):
            mine = to is not None and (level, parent) == to[0]
            out.append((1 - level, node, parent, *rest, to[1] if mine else None))
            if mine:
                children, leaves, saved = children + 1, leaves + rest[-2], saved + rest[-1]
        return children, leaves, saved

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _TOTAL_TYPES, strict=True)], names)

    for batch in batches:
        for depth, node, parent, conv_id, n_convs, n_chars, ends, below in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            children, leaves, saved = returned((-depth, node), ((-depth, node), conv_id))
            if below:
                children, leaves, saved = children + below["n_children"], leaves + below["n_leaves"], saved + below["saved"]
            queue.push((1 - depth, parent, node, conv_id, n_convs, ends, children, leaves or 1, saved + (n_convs - 1) * n_chars))
            if len(out) > 10_000:
                yield packed()
                out.clear()
    while True:
        for item in queue.pop_until((2,)):
            level, parent, node, *rest = item
            out.append((1 - level, node, parent, *rest, None))
            if len(out) > 10_000:
                break
        else:
            break
        yield packed()
        out.clear()
    if out:
        yield packed()


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decimal ids of each node's rows, which come in order, in pieces of bounded length."""
    now, first, ids = None, 0, []
    for batch in batches:
        for node, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if ids and (node != now or len(ids) == 50_000):
                yield pa.RecordBatch.from_pydict({"node": [now], "first": [first], "ids": [",".join(map(str, ids))]})
                ids = []
            if not ids:
                now, first = node, conv_id
            ids.append(conv_id)
    if ids:
        yield pa.RecordBatch.from_pydict({"node": [now], "first": [first], "ids": [",".join(map(str, ids))]})


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which come in order, joined by commas."""
    now, digest = None, None
    out: list[tuple] = []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.binary(), pa.string()), strict=True)], ["of_node", "ends"])

    for batch in batches:
        for node, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node != now:
                if digest:
                    out.append((now, digest.hexdigest()))
                now, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        if len(out) > 10_000:
            yield packed()
            out = []
    if digest:
        out.append((now, digest.hexdigest()))
        yield packed()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_convs: int = 1000) -> DataFrame:
    """Every node of the trie of ``turns`` (conv_id, turn, role, text).

    Conversations follow ``turn``, null first, and then role and text; null roles and texts
    count as empty, and rows without a conv_id are left out. ``conversations`` (conv_id) may
    name further ones, which have no turns and end at the root. Each node is known by its
    ``depth`` and ``conv_id``, its smallest conversation. Also returned are
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` of its
    subtree, ``saved`` (characters of its subtree that a cache of shared beginnings saves) and ``ends``, the SHA-256 of
    the ids that end here, ascending and joined by commas. No conversations give no rows.

    A node with more than ``shard_convs`` conversations belongs to the top, or with more than it takes to keep
    TOP_NODES there. One conversation is read by one task, turn by turn.
    """
    order = ("conv_id", "turn", "role", "text")
    said = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    said = said.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text")
    said = stage(said.mapInArrow(_prefixes, _PREFIX), "prefixes")
    root = F.lit(ROOT).alias("node")
    ends = said.where("last").select("node", "conv_id")
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ends = ends.union(named.join(said.where("last"), "conv_id", "left_anti").select(root, "conv_id"))
    ends = stage(ends, "conversation-ends")

    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_joined_ids, "node binary, first long, ids string")
    digests = pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "of_node binary, ends string")
    nodes = said.groupBy("node", "depth", "parent", "n_chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    whole = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = nodes.unionByName(whole.select(root, F.lit(0).alias("depth"), F.lit(b"").alias("parent"), F.lit(0).cast("long").alias("n_chars"), "conv_id", "n_convs"))
    nodes = stage(nodes.join(digests, F.col("node") == F.col("of_node"), "left").select(*_NODE), "trie-nodes")

    # Each conversation is in at most as many nodes as it has turns, so there are few nodes above the limit.
    limit = max(shard_convs, -(-said.count() // TOP_NODES))
    at_top = (F.col("n_convs") > limit) | (F.col("depth") == 0)
    top = nodes.where(at_top)
    shards = said.join(F.broadcast(top.select("node")), "node", "left_anti").groupBy("conv_id").agg(F.min_by(F.xxhash64("node"), "depth").alias("shard"))
    below = "struct<n_children: long, n_leaves: long, saved: long>"
    upward = (F.desc("depth"), F.asc("node"))
    low = nodes.where(~at_top).join(shards, "conv_id").repartition("shard").sortWithinPartitions(*upward)
    low = stage(low.select(*_NODE, F.lit(None).cast(below).alias("below")).mapInArrow(_totals, _TOTALS), "shard-totals")
    passed = low.where("parent_conv_id IS NULL").groupBy(F.col("parent").alias("of_parent")).agg(F.struct(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")).alias("below"))
    high = top.join(passed, F.col("node") == F.col("of_parent"), "left").coalesce(1).sortWithinPartitions(*upward)
    high = stage(high.select(*_NODE, F.col("below").cast(below).alias("below")).mapInArrow(_totals, _TOTALS), "top-totals")
    parents = high.select(F.col("node").alias("top_node"), F.col("conv_id").alias("top_conv_id"))
    low = low.join(F.broadcast(parents), F.col("parent_conv_id").isNull() & (F.col("parent") == F.col("top_node")), "left")
    low = low.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id")).select(*high.columns)
    none = hashlib.sha256().hexdigest()
    return low.union(high).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", F.coalesce("ends", F.lit(none)).alias("ends"))
