"""Near-duplicate documents: links between texts whose 5-word shingle sets are alike.

Texts with equal sets are taken together first. Of every remaining set, KEYS groups of
ROWS minimum hashes place it in tiles; two sets of Jaccard similarity s share no tile with
probability (1 - s**ROWS)**KEYS, which is below 1e-12 at 0.8. Within a tile, parity bitmaps
bound the overlap of two sets from above: each differing shingle flips one bit, so the sets
differ in at least as many shingles as bits. Only pairs that the sizes and the bit counts
allow have their sorted shingle arrays intersected, which alone decides a link.

A family of thousands of near copies would give millions of links, but its component needs
few. So two passes check the likeliest links that would join separate components, and a
last pass checks every allowed pair that still lies in different components. Tiles with
very many members are cut into blocks that meet in pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.components import component_ids
from emberlake.llm.shingles import mix, seeds, shingle_sets
from emberlake.llm.sorted_runs import runs
from emberlake.operators.sizing import bounded_broadcast
from emberlake.sources.staging import stage

KEYS, ROWS = 40, 3
#: Similarity from which documents link, in percent.
SIMILAR = 80
#: Most members of a tile that are compared in one piece.
BLOCK = 1024

_HASHES = seeds(KEYS * ROWS, 5000)
_JOIN = seeds(ROWS, 6000)
_SALT = seeds(KEYS, 7000)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Parities of the shingles that fall on each bit; wider for larger sets.

    The narrower bitmap of a set is its wider one folded in half by exclusive or.
    """
    width = max(1024, 1 << int(2 * len(shingles)).bit_length())
    bits = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.uint64)


def tile_keys(shingles: np.ndarray) -> np.ndarray:
    least = np.full(KEYS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[k : k + 4096, None] * _HASHES).min(0))
    return mix((least.reshape(KEYS, ROWS) * _JOIN).sum(1, dtype=np.uint64) + _SALT).view(np.int64)


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity, by exact intersection."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= SIMILAR * (len(both) - shared) and shared > 0


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 1000):
            part = batch.slice(low, 1000)
            rows: list[tuple] = []
            for s in shingle_sets(part["text"]):
                some = len(s) > 0
                rows.append((len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), bitmap(s).tobytes() if some else b"", tile_keys(s) if some else []))
            n, digest, bits, keys = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(bits, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bits", "keys"])


def _bounds(sizes: np.ndarray, bits: list[bytes]) -> np.ndarray:
    """For each pair of a tile, the largest overlap that sizes and bit counts allow; -1 if too small."""
    n = len(sizes)
    best = np.full((n, n), -1, np.int32)
    widths = np.array([len(b) for b in bits])
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        near = np.flatnonzero((widths == width) | (widths == 2 * width))
        maps = np.empty((len(near), width // 8), np.uint64)
        for row, k in enumerate(near):
            whole = np.frombuffer(bits[k], np.uint64)
            maps[row] = whole if widths[k] == width else whole[: width // 8] ^ whole[width // 8 :]
        mine = maps[np.searchsorted(near, own)]
        step = max(1, (1 << 19) // maps.size)
        for low in range(0, len(own), step):
            rows = own[low : low + step]
            differ = np.bitwise_count(mine[low : low + step, None] ^ maps).sum(2, dtype=np.int64)
            total = sizes[rows, None] + sizes[near]
            most = np.minimum((total - differ) // 2, np.minimum(sizes[rows, None], sizes[near]))
            most = np.where(100 * most >= SIMILAR * (total - most), most, -1)
            best[np.ix_(rows, near)] = most
            best[np.ix_(near, rows)] = most.T
    return best


def _likeliest(best: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that would join the groups of a tile, largest allowed overlap first."""
    group, pairs = group.copy(), []
    while True:
        open_ = np.where(group[:, None] == group, -1, best)
        to = open_.argmax(1)
        value = open_[np.arange(len(group)), to]
        order = np.argsort(-value, kind="stable")
        order = order[value[order] >= 0]
        if not len(order):
            return pairs
        for i in order[np.unique(group[order], return_index=True)[1]]:
            a, b = group[i], group[to[i]]
            if a != b:
                group[group == a] = b
                pairs.append((int(i), int(to[i])))


def _compare(every: bool):
    """A function over tile rows in tile order that returns the pairs worth an exact check."""

    def pairs_of(ids: list, sizes: list, groups: list, bits: list) -> list[tuple[int, int]]:
        if len(set(groups)) < 2:
            return []
        group = np.array(groups)
        best = _bounds(np.array(sizes), bits)
        if every:
            i, j = np.nonzero(np.triu(np.where(group[:, None] == group, -1, best) >= 0, 1))
            pairs = zip(i.tolist(), j.tolist(), strict=True)
        else:
            pairs = _likeliest(best, group)
        return [(min(ids[i], ids[j]), max(ids[i], ids[j])) for i, j in pairs]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[int, int]] = set()
        for _, rows in runs(batches, 1):
            found.update(pairs_of(*rows))
            if len(found) > 50_000:
                yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found])
                found = set()
        if found:
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found])

    return run


def _linked(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for low in range(0, len(a), 500):
        out += [alike(x, y) for x, y in zip(shingle_sets(a.slice(low, 500)), shingle_sets(b.slice(low, 500)), strict=True)]
    return pa.array(out, pa.bool_())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``n_shingles`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    Documents link when at least 80 percent of their joint shingles are shared. Texts without
    words, null ones among them, have no shingles and link with nothing; ``component_id`` is
    the smallest doc_id reachable by links, the document's own if there are none. An empty
    table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = stage(docs.mapInArrow(_measure, "doc_id long, n_shingles long, digest binary, bits binary, keys array<long>"), "shingle-sets")
    sets = measured.where("n_shingles > 0")
    first = sets.groupBy("digest").agg(F.min("doc_id").alias("id"))
    distinct = sets.withColumnRenamed("doc_id", "id").join(first.select("id"), "id", "left_semi")

    placed = stage(distinct.select("id", F.explode("keys").alias("tile")), "tiles")
    crowded = placed.groupBy("tile").agg(F.count("*").alias("members")).where("members > 1")
    tiled = stage(placed.join(crowded, "tile"), "shared-tiles")
    involved = stage(tiled.select("id").distinct(), "tiled-ids")
    traits = stage(distinct.select("id", "n_shingles", "bits").join(bounded_broadcast(involved), "id"), "tiled-sets")
    texts = stage(docs.withColumnRenamed("doc_id", "id").join(bounded_broadcast(involved), "id"), "tiled-texts")

    # Members of a tile in several blocks go to each pair of blocks that has theirs.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    pairs = F.when(blocks == 1, F.array(F.lit(0))).otherwise(F.transform(F.filter(F.sequence(F.lit(0), blocks - 1), lambda j: j != block), lambda j: F.least(j, block) * blocks + F.greatest(j, block)))
    tiled = tiled.select("id", "tile", F.explode(pairs).alias("part")).select("id", F.xxhash64("tile", "part").alias("tile"))

    links = groups = None
    for every in (False, False, True):
        rows = tiled.join(traits, "id")
        rows = rows.withColumn("g", F.col("id")) if groups is None else rows.join(groups.select("id", F.col("component_id").alias("c")), "id", "left").withColumn("g", F.coalesce("c", "id"))
        if groups is not None:
            mixed = rows.groupBy("tile").agg(F.min("g").alias("low"), F.max("g").alias("high")).where("low != high")
            rows = rows.join(mixed, "tile", "left_semi")
        rows = rows.select("tile", "id", "n_shingles", "g", "bits").repartition("tile").sortWithinPartitions("tile")
        candidates = stage(rows.mapInArrow(_compare(every), "a long, b long").distinct(), "candidate-pairs")
        checked = candidates.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        new = stage(checked.where(F.arrow_udf(_linked, "boolean")("text_a", "text_b")).select("a", "b"), "new-links")
        links = new if links is None else links.union(new)
        groups = stage(component_ids(links), "components")

    return (
        measured.select("doc_id", "n_shingles", "digest")
        .join(first, "digest", "left")
        .join(groups, "id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "id", "doc_id").alias("component_id"))
    )
