"""The daily sensor pipeline's calendar over the lake tables.

``reading_items`` with ``envelopes`` is Bronze in relational form: each
network-day's current document is refined into Silver and every network of
the covered period is checked for every date, so days without documents are
reported too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from emberlake.operators.calendar import covered_period, network_days
from emberlake.sources.tables import LakeTables


def checked_days(tables: LakeTables, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Every network x every date of the covered period (or of ``[first, last]``), with settings."""
    if first is None or last is None:
        f, l = covered_period(tables.envelopes)
        first, last = first or f, last or l
    return network_days(tables.networks, first, last)
