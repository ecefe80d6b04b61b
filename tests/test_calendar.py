import datetime as dt

from emberlake.operators import calendar
from tests.lake_fixtures import envelope, lake

UTC = dt.timezone.utc
AT = dt.datetime(2026, 5, 6, tzinfo=UTC)


def test_day_windows_follow_run_kind_and_interval(spark):
    runs = [
        (1, 1, "scheduled", "2026-05-01T00:00:00+00:00", None, None, AT),
        (2, 1, "manual", "2026-05-01T21:30:00-05:00", None, 0, AT),
        (3, 1, "manual", "2026-05-03T10:00:00", None, 600, AT),
        (4, 1, "backfill", "2026-05-02", "2026-05-04", None, AT),
        (5, 1, "backfill", "2026-05-05", "2026-05-04", None, AT),
    ]
    t = lake(spark, [envelope(1, 1, dt.date(2026, 5, 1))], [], runs=runs)
    got = sorted(
        (r["run_id"], r["logical_date"].day, r["window_start"], r["window_end"] - r["window_start"], r["interval_seconds"])
        for r in calendar.day_windows(t.run_requests, t.networks).collect()
    )
    day = dt.timedelta(days=1)
    assert got == [
        (1, 1, dt.datetime(2026, 5, 1), day, 300),
        (2, 2, dt.datetime(2026, 5, 2), day, 300),
        (3, 3, dt.datetime(2026, 5, 3), day, 600),
        (4, 2, dt.datetime(2026, 5, 2), day, 300),
        (4, 3, dt.datetime(2026, 5, 3), day, 300),
        (4, 4, dt.datetime(2026, 5, 4), day, 300),
    ]


def test_missing_days_and_whether_requested(spark):
    envs = [envelope(1, 1, dt.date(2026, 5, 1)), envelope(2, 1, dt.date(2026, 5, 4))]
    runs = [(1, 1, "backfill", "2026-05-03", "2026-05-03", None, AT)]
    t = lake(spark, envs, [], runs=runs)
    got = sorted((r["logical_date"].day, r["requested"]) for r in calendar.missing_days(t.networks, t.envelopes, t.run_requests).collect())
    assert got == [(2, False), (3, True)]
