import datetime as dt

import pytest

from emberlake.operators import quality as q
from emberlake.operators.calendar import network_days
from tests.lake_fixtures import reading, silver_rows

DAY = dt.date(2026, 7, 1)


def _days(spark, expected=12, interval=300, first=DAY, last=DAY):
    nets = spark.createDataFrame([(1, expected, interval)], "network_id bigint, expected_sensor_count bigint, fetch_interval_seconds bigint")
    return network_days(nets, first, last)


def _failed(spark, rows, **kw):
    report = q.quality_report(silver_rows(spark, rows), _days(spark, **kw)).where("not passed")
    return sorted((r["check_name"], r["subject"], r["observed"]) for r in report.collect())


def _twelve(**kw):
    return [reading(f"SNS-{i:03d}", **kw) for i in range(1, 13)]


def test_clean_day_passes_with_loose_volume(spark):
    # 12 sensors x 1 reading with a 86400 s interval expects 12 rows.
    assert _failed(spark, _twelve(), interval=86400) == []


def test_bad_temperature_fails_range_and_coverage(spark):
    got = _failed(spark, [reading(temperature_f=-999.0)], interval=86400)
    assert ("range", "temperature_f", 1) in got and ("coverage", "sensor_id", 1) in got


def test_duplicate_key_counted_once(spark):
    rows = _twelve() + [reading("SNS-001", temperature_f=90.0), reading("SNS-001", temperature_f=91.0)]
    assert _failed(spark, rows, interval=86400) == [("unique", "sensor_id,timestamp", 1)]


def test_volume_bounds_are_truncated(spark):
    def sensors(n):
        return [reading(f"SNS-{i % 12:03d}", ts=dt.datetime(2026, 7, 1) + dt.timedelta(seconds=i)) for i in range(n)]

    for n, ok in [(2763, False), (2764, True), (4147, True), (4148, False)]:
        got = _failed(spark, sensors(n))
        assert (got == []) == ok, (n, got)


def test_rounding_precedes_range_and_nan_always_fails(spark):
    rows = _twelve() + [reading("SNS-001", ts=dt.datetime(2026, 7, 1, 9), humidity_pct=100.0, pm25_ugm3=float("nan"))]
    got = _failed(spark, rows, interval=86400 * 12 // 13)
    assert got == [("range", "pm25_ugm3", 1)]


def test_null_and_empty_values(spark):
    rows = _twelve()[:11] + [reading("", zone_id=None, temperature_f=None)]
    got = _failed(spark, rows, interval=86400)
    assert ("required", "zone_id", 1) in got and ("required", "temperature_f", 1) in got
    assert not any(s == "sensor_id" and c == "required" for c, s, _ in got)


def test_extra_sensor_passes_coverage(spark):
    rows = _twelve() + [reading("SNS-013")]
    assert _failed(spark, rows, interval=86400 * 12 // 13) == []


def test_empty_day_fails_volume_and_coverage(spark):
    report = q.quality_report(silver_rows(spark, _twelve()), _days(spark, interval=86400, last=DAY + dt.timedelta(days=1)))
    failed = sorted((r["logical_date"].day, r["check_name"]) for r in report.where("not passed").collect())
    assert failed == [(2, "coverage"), (2, "volume_min")]
    assert report.count() == 34


def test_gate_lists_messages_in_order_and_strict_raises(spark):
    silver = silver_rows(spark, [reading(temperature_f=-999.0, zone_id=None)])
    gate = q.quality_gate(silver, _days(spark, interval=86400))
    row = gate.first()
    assert row["passed"] is False and row["issue_count"] == 4
    assert row["failures"] == [
        "reading_count: rows 1, allowed at least 9",
        "zone_id: NULLs 1, allowed at most 0",
        "temperature_f: rows with temperature_f < -60 OR temperature_f > 160 1, allowed at most 0",
        "sensor_id: distinct values 1, allowed at least 12",
    ]
    with pytest.raises(q.QualityGateError, match="rules broken: 4"):
        q.enforce_gate(gate)


def test_duplicate_listing_counts_copies_and_variants(spark):
    rows = [reading("A"), reading("A"), reading("A", temperature_f=1.0), reading(None), reading(None), reading("B")]
    got = sorted((r["sensor_id"] or "", r["copies"], r["variants"]) for r in q.duplicate_key_listing(silver_rows(spark, rows)).collect())
    assert got == [("", 2, 1), ("A", 3, 2)]


def test_rules_from_table_round_trip(spark):
    from tests.lake_fixtures import rules_frame

    assert q.rules_from_table(rules_frame(spark)) == q.default_rules()


def test_report_does_not_depend_on_partitioning(spark):
    rows = _twelve() + [reading("SNS-001"), reading("SNS-002", temperature_f=None), reading("SNS-003", pm25_ugm3=-1.0)]
    silver = silver_rows(spark, rows)
    days = _days(spark, interval=86400)
    one = sorted(map(tuple, q.quality_report(silver.coalesce(1), days).collect()))
    many = sorted(map(tuple, q.quality_report(silver.repartition(7, "sensor_id"), days).collect()))
    assert one == many and len(one) == 17


def test_volume_bounds_are_exact_for_uneven_intervals(spark):
    rows = [(1, DAY, 95, 1140, 0)]
    day = spark.createDataFrame(rows, "network_id long, logical_date date, expected_sensor_count long, fetch_interval_seconds long, row_count long")
    most = next(r for r in q.default_rules() if r.kind == "volume_max")
    assert day.select(q.rule_result(most).alias("r")).first()["r"]["message"].endswith("at most 8640")


def test_only_a_unique_rule_groups_rows_by_their_key(spark):
    def plan(*kinds):
        rules = [r for r in q.default_rules() if r.kind in kinds]
        return q.day_metrics(silver_rows(spark, _twelve()), rules)._jdf.queryExecution().optimizedPlan().toString()

    assert "copies" in plan("unique") and "copies" not in plan("volume_min", "required", "range", "coverage")
