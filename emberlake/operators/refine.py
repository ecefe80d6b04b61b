"""Bronze to Silver: unnest, keep to the logical day, type, round, flag, stamp.

Everything here is a projection or a filter, so the whole refinement runs in
one whole-stage-codegen pipeline with no shuffle. Strict mode turns any
unparseable time or measure into a task failure that names the value.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake import spec
from emberlake.functions import is_iso_instant_text, is_number_text, iso_instant, parse_measure, utc_date
from emberlake.operators.documents import current_documents, with_logical_date
from emberlake.operators.sizing import bounded_broadcast

log = logging.getLogger(__name__)


def unnest_records(envelopes: DataFrame, array_col: str = "readings", keep=("envelope_id",), as_col: str = "rec") -> DataFrame:
    """One row per element of ``array_col``; only ``keep`` envelope columns survive.

    A NULL or empty array gives no rows.
    """
    return envelopes.select(*keep, F.explode(array_col).alias(as_col))


def flatten_record(df: DataFrame, struct_col: str = "rec") -> DataFrame:
    """Turn every field of ``struct_col`` into a column, including fields no schema declares."""
    others = [c for c in df.columns if c != struct_col]
    return df.select(*others, f"{struct_col}.*")


def parse_event_time(df: DataFrame, time_col: str = "timestamp", out_col: str | None = None, strict: bool = False) -> DataFrame:
    """Parse ISO-8601 reading times with an offset into instants (``out_col`` defaults to ``time_col``)."""
    return df.withColumn(out_col or time_col, iso_instant(time_col, strict=strict))


def keep_in_window(df: DataFrame, instant: Column | str, day_col: str = "logical_date") -> DataFrame:
    """Keep rows whose instant falls in ``[day 00:00, next day 00:00)`` UTC of their own ``day_col``.

    NULL instants (missing or unparseable times) are dropped.
    """
    inst = F.col(instant) if isinstance(instant, str) else instant
    return df.where(utc_date(inst) == F.col(day_col))


def normalize_measures(df: DataFrame, decimals: dict[str, int] | None = None, strict: bool = False) -> DataFrame:
    """Cast measure text to doubles rounded half away from zero on the written value."""
    decimals = spec.MEASURE_DECIMALS if decimals is None else decimals
    return df.withColumns({c: parse_measure(c, n, strict=strict) for c, n in decimals.items()})


def flag_alerts(df: DataFrame, label_col: str = "wildfire_risk", levels=spec.ALERT_LEVELS, out_col: str = "is_alert") -> DataFrame:
    """``out_col`` is true for an exact label in ``levels``, false for other text, NULL for NULL."""
    return df.withColumn(out_col, F.col(label_col).isin(*levels))


def stamp_ingestion(df: DataFrame, at: dt.datetime | None = None, col: str = "ingested_at") -> DataFrame:
    """Stamp every row with one ingestion time: ``at`` when given, else the query's start time.

    ``current_timestamp`` is evaluated once per query, so all rows of one write
    carry the same value.
    """
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(col, stamp)


def refine_records(
    dated_items: DataFrame,
    strict: bool = False,
    at: dt.datetime | None = None,
    decimals: dict[str, int] | None = None,
    levels=spec.ALERT_LEVELS,
) -> DataFrame:
    """Flat delivered readings with ``network_id`` and ``logical_date`` -> Silver rows.

    Times are parsed first and the day filter runs on the UTC instant, so a
    reading spelled with a non-UTC offset is judged by the day it falls on.
    """
    parsed = parse_event_time(dated_items, "timestamp", strict=strict)
    kept = keep_in_window(parsed, "timestamp")
    typed = normalize_measures(kept, decimals, strict=strict)
    flagged = flag_alerts(typed, levels=levels)
    return stamp_ingestion(flagged, at).select(*spec.SILVER_COLUMNS)


def refine_documents(
    items: DataFrame,
    docs: DataFrame,
    strict: bool = False,
    at: dt.datetime | None = None,
    decimals: dict[str, int] | None = None,
    levels=spec.ALERT_LEVELS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Silver rows from the items of ``docs`` (``envelope_id``, ``network_id``, ``logical_date``).

    ``keep`` names item columns to return before those of Silver, such as ``envelope_id``.

    Items of other documents go first, so nothing of theirs is parsed. Then reading
    times are parsed and their UTC day becomes a second join key, so the day filter
    runs inside the (broadcast) hash join and every time is parsed exactly once.
    """
    docs = docs.where(F.col("logical_date").isNotNull()).select(
        F.col("envelope_id").alias("doc_id"), "network_id", "logical_date"
    )
    small = bounded_broadcast(docs)
    items = items.join(small, items["envelope_id"] == small["doc_id"], "left_semi")
    parsed = items.withColumn("timestamp", iso_instant("timestamp", strict=strict)).withColumn("reading_day", utc_date("timestamp"))
    # Null-safe keys keep the optimizer from copying the parse into an inferred
    # not-null filter on the scan; documents never have a NULL day here.
    on = (parsed["envelope_id"] == small["doc_id"]) & parsed["reading_day"].eqNullSafe(small["logical_date"])
    kept = parsed.join(small, on).drop("doc_id", "reading_day")
    typed = normalize_measures(kept, decimals, strict=strict)
    return stamp_ingestion(flag_alerts(typed, levels=levels), at).select(*keep, *spec.SILVER_COLUMNS)


def refine_readings(
    envelopes: DataFrame,
    items: DataFrame,
    strict: bool = False,
    at: dt.datetime | None = None,
    decimals: dict[str, int] | None = None,
    levels=spec.ALERT_LEVELS,
) -> DataFrame:
    """Silver rows: each network-day's current document unnested, kept to its day, typed and flagged."""
    docs = current_documents(envelopes).select("envelope_id", "network_id", "logical_date")
    return refine_documents(items, docs, strict=strict, at=at, decimals=decimals, levels=levels)


def keep_items_in_window(envelopes: DataFrame, items: DataFrame) -> DataFrame:
    """Items of every document kept to that document's own logical day, columns unchanged."""
    docs = with_logical_date(envelopes).select("envelope_id", "logical_date")
    joined = items.join(bounded_broadcast(docs), "envelope_id")
    kept = keep_in_window(joined, iso_instant("timestamp"))
    return kept.select("envelope_id", "logical_date", *[c for c in items.columns if c != "envelope_id"])


def window_audit(envelopes: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: readings received, kept on its logical day, and dropped (unparseable or outside).

    Items are first counted per (document, UTC day of the reading), which is a
    map-side-combined aggregate, and only that small table meets the documents.
    """
    per_day = items.groupBy("envelope_id", utc_date(iso_instant("timestamp")).alias("reading_day")).agg(
        F.count("*").alias("n")
    )
    docs = with_logical_date(envelopes).select("envelope_id", "network_id", "logical_date")
    joined = docs.join(per_day, "envelope_id", "left")
    audit = joined.groupBy("envelope_id", "network_id", "logical_date").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("received"),
        F.coalesce(F.sum(F.when(F.col("reading_day") == F.col("logical_date"), F.col("n"))), F.lit(0)).cast("long").alias("kept"),
        F.coalesce(F.sum(F.when(F.col("n").isNotNull() & F.col("reading_day").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("unparseable"),
    )
    return audit.select(
        "envelope_id",
        "network_id",
        "logical_date",
        "received",
        "kept",
        (F.col("received") - F.col("kept")).alias("dropped"),
        "unparseable",
        (F.col("received") - F.col("kept") - F.col("unparseable")).alias("outside"),
    )


def drop_log(docs: DataFrame, items: DataFrame, silver_rows: DataFrame) -> DataFrame:
    """Received, kept and dropped readings of each refined (current) document.

    ``docs`` has ``envelope_id``, ``network_id`` and ``logical_date`` of the
    documents refined; ``silver_rows`` has the Silver row count of each
    network-day. With one current document per network-day, kept is that
    count, so only the item count per document is computed (one column).
    """
    received = items.join(docs.select("envelope_id"), "envelope_id", "left_semi").groupBy("envelope_id").agg(
        F.count("*").alias("received")
    )
    joined = docs.join(received, "envelope_id", "left").join(silver_rows, ["network_id", "logical_date"], "left")
    got = F.coalesce(F.col("received"), F.lit(0)).cast("long")
    kept = F.coalesce(F.col("silver_rows"), F.lit(0)).cast("long")
    return joined.select("envelope_id", "network_id", "logical_date", got.alias("received"), kept.alias("kept"), (got - kept).alias("dropped"))


def warn_on_drops(audit: DataFrame) -> int:
    """Log a warning when documents dropped readings; returns how many did. Never raises.

    ``audit`` has a row for every document, such as a stored ``drop_log``.
    """
    dropping = audit.where(F.col("dropped") > 0)
    totals = dropping.agg(F.count("*").alias("docs"), F.sum("dropped").alias("rows")).first()
    if totals and totals["docs"]:
        log.warning("%d documents dropped %d out-of-window or unparseable readings", totals["docs"], totals["rows"])
        return int(totals["docs"])
    return 0


def malformed_value_counts(envelopes: DataFrame, items: DataFrame, decimals: dict[str, int] | None = None) -> DataFrame:
    """Per network-day and column: delivered values that lenient parsing turned into NULL.

    Counted on each network-day's current document before the day filter.
    Malformed counts are taken per document first, then joined to the small
    current-document table.
    """
    decimals = spec.MEASURE_DECIMALS if decimals is None else decimals
    checks = {"timestamp": is_iso_instant_text("timestamp") & iso_instant("timestamp").isNotNull()}
    checks.update({c: is_number_text(c) for c in decimals})
    per_doc = items.groupBy("envelope_id").agg(
        *[F.count_if(F.col(c).isNotNull() & ~ok).alias(c) for c, ok in checks.items()]
    )
    docs = current_documents(envelopes).select("envelope_id", "network_id", "logical_date")
    joined = docs.join(per_doc, "envelope_id")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("malformed")) for c in checks])
    return (
        joined.select("network_id", "logical_date", F.inline_outer(cells))
        .where(F.col("malformed") > 0)
    )
