"""Every pipeline query over a folder of lake tables, as ``(spark, folder) -> DataFrame``.

Each function opens the lake tables under ``folder`` and returns the query's
result. Queries that write (landing, Silver, Gold, the report) do so under a
fresh folder inside the session's shared checkpoint root and return what they
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import calendar, documents, health, quality as q, refine, reruns, rollup, upkeep
from emberlake.plans import backfill
from emberlake.plans.backfill import backfill_range as run_backfill
from emberlake.plans.checked import checked_days
from emberlake.plans.publish import LakePaths, read_silver, store_drop_log
from emberlake.plans.publish import gated_publish as run_publish
from emberlake.plans.salvage import salvage_days as run_salvage
from emberlake.session import fresh_folder
from emberlake.sources import bronze
from emberlake.sources.days import write_days
from emberlake.sources.staging import stage
from emberlake.sources.tables import LakeTables, load_tables, read_table


def _silver(t: LakeTables) -> DataFrame:
    """Refined Silver, materialized once because several aggregates read it."""
    return stage(refine.refine_readings(t.envelopes, t.reading_items), "silver")


def _scored(t: LakeTables, silver: DataFrame | None = None, kinds: tuple[str, ...] = ()) -> DataFrame:
    """Quality profile with rule results per network-day.

    Without ``silver`` the refinement is planned inline: the report reads it
    through two narrow aggregates in one job, which costs less than writing
    Silver first. With ``kinds``, only rules of those kinds are computed. The marts pass staged Silver, which they read three times.
    """
    inline = silver is None
    silver = refine.refine_readings(t.envelopes, t.reading_items) if inline else silver
    rules = [r for r in q.rules_from_table(t.quality_rules) if not kinds or r.kind in kinds]
    scored = q.with_results(q.quality_profile(silver, checked_days(t), rules), rules)
    return scored if inline else stage(scored, "scored")


def day_windows(spark: SparkSession, folder: str) -> DataFrame:
    """One UTC day window per run request and logical day, with the interval to ask for."""
    t = load_tables(spark, folder)
    return calendar.day_windows(t.run_requests, t.networks)


def latest_envelope_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The current Bronze document of each network-day."""
    return documents.latest_envelope_per_day(load_tables(spark, folder).envelopes)


def envelope_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Claimed header counts and interval against what each document delivered."""
    t = load_tables(spark, folder)
    return documents.envelope_reconciliation(t.envelopes, t.reading_items, t.networks)


def missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Network-days of the covered period without a landed document."""
    t = load_tables(spark, folder)
    return calendar.missing_days(t.networks, t.envelopes, t.run_requests)


def flag_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert flag of every delivered reading."""
    items = load_tables(spark, folder).reading_items
    return refine.flag_alerts(items).select("envelope_id", "wildfire_risk", "is_alert")


def normalize_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The five measures of every delivered reading as rounded doubles (lenient)."""
    items = load_tables(spark, folder).reading_items
    return refine.normalize_measures(items).select("envelope_id", *refine.spec.MEASURE_DECIMALS)


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """The instant of every delivered reading time (lenient)."""
    items = load_tables(spark, folder).reading_items
    return refine.parse_event_time(items, "timestamp", "event_time").select("envelope_id", "timestamp", "event_time")


def unnest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Documents rebuilt from relational Bronze, one row per element of their readings array."""
    t = load_tables(spark, folder)
    return refine.unnest_records(bronze.documents_from_tables(t.envelopes, t.reading_items))


def flatten_record(spark: SparkSession, folder: str) -> DataFrame:
    """Documents rebuilt from relational Bronze, unnested and flattened back to one column per field."""
    t = load_tables(spark, folder)
    docs = bronze.documents_from_tables(t.envelopes, t.reading_items)
    return refine.flatten_record(refine.unnest_records(docs))


def keep_in_window(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered readings of every document kept to that document's logical day."""
    t = load_tables(spark, folder)
    return refine.keep_items_in_window(t.envelopes, t.reading_items)


def window_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: readings received, kept and dropped (unparseable or outside its day)."""
    t = load_tables(spark, folder)
    audit = stage(refine.window_audit(t.envelopes, t.reading_items), "window-audit")
    refine.warn_on_drops(audit)
    return audit


def malformed_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per network-day and column: delivered values lenient parsing turned into NULL."""
    t = load_tables(spark, folder)
    return refine.malformed_value_counts(t.envelopes, t.reading_items)


def refine_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Silver written by the refinement, read back from its day folders."""
    t = load_tables(spark, folder)
    root = fresh_folder(spark, "lake")
    silver = refine.refine_readings(t.envelopes, t.reading_items)
    write_days(silver, LakePaths(root).silver, prefix=("network_id",), days=checked_days(t))
    stored = read_silver(spark, root)
    docs = documents.current_documents(t.envelopes).select("envelope_id", "network_id", "logical_date")
    counts = stored.groupBy("network_id", "logical_date").agg(F.count("*").alias("silver_rows"))
    store_drop_log(refine.drop_log(docs, t.reading_items, counts), root, checked_days(t))
    return stored


def stamp_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of one write, all stamped with the same ingestion time."""
    t = load_tables(spark, folder)
    return refine.refine_readings(t.envelopes, t.reading_items)


def quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row of quality metrics per network-day."""
    scored = _scored(load_tables(spark, folder))
    return scored.drop("expected_sensor_count", "fetch_interval_seconds", "repeated_sensor_id_timestamp", "results")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 17 rule results of every network-day."""
    return _scored(load_tables(spark, folder)).select("network_id", "logical_date", q.expand_results())


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per network-day: may its Silver be published."""
    return q.gate_from_results(_scored(load_tables(spark, folder)))


def _checks_of(spark: SparkSession, folder: str, *kinds: str) -> DataFrame:
    return _scored(load_tables(spark, folder), kinds=kinds).select("network_id", "logical_date", q.expand_results())


def check_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each network-day against its volume bounds."""
    return _checks_of(spark, folder, "volume_min", "volume_max")


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in the eight required columns of each network-day."""
    return _checks_of(spark, folder, "required")


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Range violations of the five measures of each network-day."""
    return _checks_of(spark, folder, "range")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (sensor_id, timestamp) keys of each network-day."""
    return _checks_of(spark, folder, "unique")


def check_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reporting sensors of each network-day against the expected count."""
    return _checks_of(spark, folder, "coverage")


def duplicate_key_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys of each network-day with their copies and variants."""
    t = load_tables(spark, folder)
    return q.duplicate_key_listing(refine.refine_readings(t.envelopes, t.reading_items))


def _gated_silver(t: LakeTables) -> DataFrame:
    silver = _silver(t)
    gate = q.gate_from_results(_scored(t, silver))
    return q.gated(silver, gate)


def zone_risk_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Gold zone risk mart over gated Silver."""
    return rollup.zone_risk_daily(_gated_silver(load_tables(spark, folder)))


def sensor_ops_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Gold sensor ops mart over gated Silver."""
    return rollup.sensor_ops_daily(_gated_silver(load_tables(spark, folder)))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: gated Silver rows against what both marts account for."""
    t = load_tables(spark, folder)
    gated = stage(_gated_silver(t), "gated")
    return rollup.mart_reconciliation(gated, rollup.zone_risk_daily(gated), rollup.sensor_ops_daily(gated))


def gated_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Run the publish job over the whole covered period; one outcome row per network-day."""
    t = load_tables(spark, folder)
    return run_publish(t, fresh_folder(spark, "lake"))


def backfill_range(spark: SparkSession, folder: str) -> DataFrame:
    """Run every backfill request; one status row per (run, day)."""
    t = load_tables(spark, folder)
    return run_backfill(t, fresh_folder(spark, "lake"))


def land_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Land every document rebuilt from relational Bronze; one row per key written."""
    t = load_tables(spark, folder)
    return bronze.land_raw(_winning_documents(t), fresh_folder(spark, "bronze"), dedupe=False)


def _winning_documents(t: LakeTables) -> DataFrame:
    """Documents of the winning write of each key, chosen on the envelope table before assembling."""
    return bronze.document_texts(bronze.latest_per_key(t.envelopes), t.reading_items)


def read_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Land the documents, then read them back with the declared schema."""
    t = load_tables(spark, folder)
    root = fresh_folder(spark, "bronze")
    bronze.land_raw(_winning_documents(t), root, dedupe=False)
    return bronze.envelope_summary(bronze.read_envelopes(spark, root))


def sensor_silence(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors that went silent: reported on a network's previous day, not on this one."""
    t = load_tables(spark, folder)
    return health.sensor_silence(_silver(t), checked_days(t))


def quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per network-day NULL and out-of-range shares against the trailing seven days."""
    t = load_tables(spark, folder)
    return health.quality_trend(_scored(t))


def zone_alert_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive published days with a zone's alert share at or above 10%."""
    return rollup.alert_streaks(zone_risk_daily(spark, folder), 10.0)


def plan_backfills(spark: SparkSession, folder: str, lag_days: int = 0) -> DataFrame:
    """Date ranges per network whose data is missing or too thin, stored as backfill requests too.

    The last ``lag_days`` dates of the covered period may still be arriving and are left out.
    """
    t = load_tables(spark, folder)
    _, last = calendar.covered_period(t.envelopes)
    scored = _scored(t, kinds=("volume_min",))
    if last is not None:
        scored = scored.where(F.col("logical_date") <= F.lit(last - dt.timedelta(days=lag_days)))
    ranges = stage(backfill.plan_backfills(scored, documents.with_logical_date(t.envelopes)), "backfill-ranges")
    stage(backfill.backfill_requests(ranges, dt.datetime.now(dt.timezone.utc)), "backfill-requests")
    return ranges


def salvage_days(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the covered period, then rescue the network-days that the gate blocked."""
    t = load_tables(spark, folder)
    root = fresh_folder(spark, "lake")
    run_publish(t, root).count()
    return run_salvage(root, checked_days(t), q.rules_from_table(t.quality_rules))


def rerun_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each document changed that replaced another of its network-day."""
    t = load_tables(spark, folder)
    return reruns.rerun_changes(t.envelopes, t.reading_items)


def sensor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Daily deviation of each sensor from the other sensors of its zone."""
    t = load_tables(spark, folder)
    silver = refine.refine_readings(t.envelopes, t.reading_items)
    return upkeep.sensor_drift(silver, read_table(spark, folder, "sensor_service"), q.rules_from_table(t.quality_rules))


def battery_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Days that each sensor's battery has left."""
    return upkeep.battery_forecast(sensor_ops_daily(spark, folder), read_table(spark, folder, "sensor_service"))
