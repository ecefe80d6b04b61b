"""Exact search for the largest inner products, by MaxScore over vector components.

Components are taken as the terms of a query. Within a shard, a term can add no more to a
score than the shard's range of that component allows. A row that takes the least value in
every essential term cannot reach the scores found so far, whatever the other terms add. The
essential terms are therefore the fewest, largest bounds first, for which this holds; their
postings are summed for every row. The others are probed group by group, only for rows that
can still compete.

Queries in blocks meet rows in shards; each meeting is one group of bounded size, and the
best rows of all shards are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a shard and queries in a block.
SHARD, BLOCK = 32_768, 2_048


def max_score(query: np.ndarray, terms: np.ndarray, ranges: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may be among the ``k`` best for ``query``, ties included, and their scores.

    ``terms`` holds one line of postings for each component, ``ranges`` their smallest and
    largest values.
    """
    ends = np.stack([query * ranges[0], query * ranges[1]])
    low, gain = ends.min(0), ends.max(0) - ends.min(0)
    order = np.argsort(-gain, kind="stable")
    n = terms.shape[1]
    first = query @ terms[:, : min(n, 8 * k)]
    least = np.partition(first, len(first) - k)[len(first) - k] if len(first) >= k else -np.inf
    # Bounds of what all terms from some place on can add, on top of their least values.
    later = np.append(np.cumsum((low + gain)[order][::-1])[::-1], 0.0)
    reach = np.append(0.0, np.cumsum(low[order])) + later
    rows, done = np.arange(n), min(len(order), max(1, int((reach >= least).sum())))
    score = query[order[:done]] @ terms[order[:done]]
    while True:
        if len(rows) > k and done < len(order):
            sure = score + later[done] - gain[order[done:]].sum()
            least = max(least, np.partition(sure, len(sure) - k)[len(sure) - k])
        alive = score + later[done] >= least
        rows, score = rows[alive], score[alive]
        if done == len(order):
            return rows, score
        group = order[done : done + 8]
        score = score + query[group] @ terms[np.ix_(group, rows)]
        done += len(group)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both have ``vec_id`` and ``vector`` (an array of longs). A query is not compared with the
    row of its own vec_id, nor with vectors of another length; null and empty vectors take no
    part. Returns query_id, rank (from 1), vec_id and score; equal scores go to the smaller
    vec_id. Scores must stay below 2**53.
    """
    vectors, queries = (x.where(F.size("vector") > 0).select(F.col("vec_id").cast("long").alias("vec_id"), "vector") for x in (vectors, queries))
    shards = max(1, -(-vectors.count() // SHARD))
    blocks = max(1, -(-queries.count() // BLOCK))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("vector").alias("length")
    rows = vectors.select("vec_id", "vector", length, own(shards).alias("shard"), every(blocks).alias("block"), F.lit(False).alias("asks"))
    asked = queries.select("vec_id", "vector", length, every(shards).alias("shard"), own(blocks).alias("block"), F.lit(True).alias("asks"))

    def search(table: pa.Table) -> pa.Table:
        length = table["length"][0].as_py()
        ids = table["vec_id"].to_numpy()
        asks = table["asks"].to_numpy()
        values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, length)
        there, terms = ids[~asks], np.ascontiguousarray(values[~asks].T)
        out: tuple[list, ...] = ([], [], [])
        if len(there):
            ranges = terms.min(1), terms.max(1)
            for query_id, query in zip(ids[asks], values[asks], strict=True):
                found, score = max_score(query, terms, ranges, k + 1)
                other = there[found] != query_id
                found, score = there[found][other], score[other]
                best = np.lexsort((found, -score))[:k]
                for column, part in zip(out, (np.full(len(best), query_id), found[best], score[best].astype(np.int64)), strict=True):
                    column.append(part)
        columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in out]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    best = rows.union(asked).groupBy("shard", "block", "length").applyInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
