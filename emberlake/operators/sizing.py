"""Join strategy behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a small side that may be broadcast to every task. A row of the
# document or day tables joined this way is a few dozen bytes, so the bound
# keeps a broadcast well under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast only when it is proven to hold at most ``max_rows``.

    The proof is a count of ``small``; pass a materialized table (see
    ``emberlake.sources.staging.stage``) when it is expensive to compute. Beyond
    the bound the side is returned as is and Spark plans a shuffle join.
    """
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small
