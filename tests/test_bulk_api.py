import datetime as dt
import json

import pytest

from emberlake.sources.bulk_api import FetchError, fetch_windows


class FakeTransport:
    """Answers windows like the bulk API would (responses are made up for the test)."""

    def __call__(self, network_code, start, end, interval_seconds):
        if network_code == "down":
            raise FetchError("HTTP 503")
        if network_code == "html":
            return "<html>maintenance</html>"
        return json.dumps({"start": start, "end": end, "interval_seconds": interval_seconds, "readings": []})


def _windows(spark, codes):
    rows = [(i, c, dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 2), 300) for i, c in enumerate(codes)]
    return spark.createDataFrame(rows, "run_id bigint, network_code string, window_start timestamp, window_end timestamp, interval_seconds bigint")


def test_each_window_fetched_and_failures_isolated(spark):
    got = {r["network_code"]: r for r in fetch_windows(_windows(spark, ["ok", "down", "html"]), FakeTransport()).collect()}
    assert got["ok"]["ok"] and json.loads(got["ok"]["payload"])["start"] == "2026-07-01T00:00:00+00:00"
    assert got["down"]["ok"] is False and "503" in got["down"]["error"]
    assert got["html"]["ok"] is False and "not JSON" in got["html"]["error"]


def test_strict_fetch_fails_the_job(spark):
    with pytest.raises(Exception, match="HTTP 503"):
        fetch_windows(_windows(spark, ["down"]), FakeTransport(), strict=True).collect()
