import datetime as dt

import pytest

from emberlake.operators import refine
from tests.lake_fixtures import envelope, item, lake

DAY = dt.date(2026, 7, 1)


def _refined(spark, items, envelopes=None, **kw):
    t = lake(spark, envelopes or [envelope(1, 1, DAY)], items)
    return refine.refine_readings(t.envelopes, t.reading_items, **kw)


def test_two_readings_with_flags_and_stamp(spark):
    rows = _refined(
        spark,
        [
            item(1, "SNS-001", "2026-07-01T00:00:00+00:00"),
            item(1, "SNS-002", "2026-07-01T00:00:00+00:00", temp="112.0", risk="CRITICAL"),
        ],
    ).orderBy("sensor_id").collect()
    assert [r["is_alert"] for r in rows] == [False, True]
    assert rows[0]["ingested_at"] is not None and rows[0]["ingested_at"] == rows[1]["ingested_at"]
    assert rows[1]["temperature_f"] == 112.0 and rows[0]["network_id"] == 1 and rows[0]["logical_date"] == DAY


def test_midnight_boundary_dropped(spark):
    rows = _refined(spark, [item(1, "SNS-001", "2026-07-01T12:00:00+00:00"), item(1, "SNS-001", "2026-07-02T00:00:00+00:00")]).collect()
    assert len(rows) == 1 and rows[0]["timestamp"] == dt.datetime(2026, 7, 1, 12)


def test_offset_is_judged_in_utc(spark):
    rows = _refined(spark, [item(1, "SNS-001", "2026-07-01T23:30:00-05:00"), item(1, "SNS-002", "2026-06-30T20:00:00-07:00")]).collect()
    assert [r["sensor_id"] for r in rows] == ["SNS-002"]


def test_midnight_in_two_documents_kept_once_on_later_day(spark):
    envs = [envelope(1, 1, DAY), envelope(2, 1, DAY + dt.timedelta(days=1))]
    items = [item(1, "SNS-001", "2026-07-02T00:00:00+00:00"), item(2, "SNS-001", "2026-07-02T00:00:00+00:00")]
    rows = _refined(spark, items, envs).collect()
    assert [(r["logical_date"], r["sensor_id"]) for r in rows] == [(DAY + dt.timedelta(days=1), "SNS-001")]


def test_only_current_document_counts(spark):
    early = envelope(1, 1, DAY, fetched=dt.datetime(2026, 7, 2, 1, tzinfo=dt.timezone.utc))
    late = envelope(2, 1, DAY, fetched=dt.datetime(2026, 7, 3, 1, tzinfo=dt.timezone.utc), hhmmss="120000")
    items = [item(1, "OLD", "2026-07-01T08:00:00Z"), item(2, "NEW", "2026-07-01T08:00:00Z")]
    assert [r["sensor_id"] for r in _refined(spark, items, [early, late]).collect()] == ["NEW"]


def test_tie_on_fetch_time_goes_to_larger_id(spark):
    at = dt.datetime(2026, 7, 2, 1, tzinfo=dt.timezone.utc)
    envs = [envelope(7, 1, DAY, fetched=at), envelope(3, 1, DAY, fetched=at, hhmmss="010101")]
    items = [item(7, "SEVEN", "2026-07-01T08:00:00Z"), item(3, "THREE", "2026-07-01T08:00:00Z")]
    assert [r["sensor_id"] for r in _refined(spark, items, envs).collect()] == ["SEVEN"]


def test_lenient_junk_becomes_null_and_strict_fails(spark):
    # Junk measure and time texts, made up for the test.
    items = [item(1, "SNS-001", "2026-07-01T08:00:00Z", temp="junk", hum='"82.5"'), item(1, "SNS-002", "junk")]
    rows = _refined(spark, items).collect()
    assert len(rows) == 1 and rows[0]["temperature_f"] is None and rows[0]["humidity_pct"] is None
    with pytest.raises(Exception, match="unparseable"):
        _refined(spark, items, strict=True).collect()


def test_stamp_with_given_time(spark):
    at = dt.datetime(2026, 7, 2, 3, 4, 5)
    rows = _refined(spark, [item(1, "SNS-001", "2026-07-01T08:00:00Z")], at=at).collect()
    assert rows[0]["ingested_at"] == at


def test_flag_alerts_case_sensitive(spark):
    df = spark.createDataFrame([("HIGH",), ("high",), (" HIGH",), ("CRITICAL",), (None,)], "wildfire_risk string")
    assert [r["is_alert"] for r in refine.flag_alerts(df).collect()] == [True, False, False, True, None]


def test_window_audit_counts(spark):
    envs = [envelope(1, 1, DAY), envelope(2, 1, DAY + dt.timedelta(days=1))]
    items = [
        item(1, "A", "2026-07-01T08:00:00Z"),
        item(1, "A", "2026-07-01T08:00:00Z"),
        item(1, "B", "2026-07-02T00:00:00Z"),
        item(1, "C", None),
        item(1, "D", "bad"),
    ]
    t = lake(spark, envs, items)
    rows = {r["envelope_id"]: r for r in refine.window_audit(t.envelopes, t.reading_items).collect()}
    assert (rows[1]["received"], rows[1]["kept"], rows[1]["dropped"], rows[1]["unparseable"], rows[1]["outside"]) == (5, 2, 3, 2, 1)
    assert (rows[2]["received"], rows[2]["dropped"]) == (0, 0)


def test_malformed_counts_per_column(spark):
    items = [item(1, "A", "bad", temp="", hum="ERR"), item(1, "B", "2026-07-01T08:00:00Z", temp="NaN", hum=None)]
    t = lake(spark, [envelope(1, 1, DAY)], items)
    got = {(r["column_name"], r["malformed"]) for r in refine.malformed_value_counts(t.envelopes, t.reading_items).collect()}
    assert got == {("timestamp", 1), ("temperature_f", 1), ("humidity_pct", 1)}


def test_refine_plan_has_no_python_and_no_shuffle_of_items(spark):
    t = lake(spark, [envelope(1, 1, DAY)], [item(1, "A", "2026-07-01T08:00:00Z")])
    plan = refine.refine_readings(t.envelopes, t.reading_items)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BroadcastHashJoin" in plan
