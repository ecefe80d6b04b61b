"""The bulk readings API as a source: one request per day window, made on executors.

Windows (from ``day_windows``) are spread over tasks and each task calls the
transport for its windows through ``mapInPandas``, so requests run in parallel
on the executors and responses never pass through the driver. A transport is
any picklable callable ``(network_code, start, end, interval_seconds) -> str``
returning the response body or raising ``FetchError``.
"""

from __future__ import annotations

import json
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

BULK_PATH = "/v1/sensors/readings/bulk"
Transport = Callable[[str, str, str, int], str]


class FetchError(RuntimeError):
    """An HTTP error, a transport failure or a body that is not a JSON object."""


@dataclass(frozen=True)
class HttpTransport:
    """GET ``<base_url>/<network_code>/v1/sensors/readings/bulk?start=&end=&interval_seconds=``.

    ``per_network=False`` drops the network segment, for deployments with one
    API per network. No paging and no authentication.
    """

    base_url: str
    timeout_seconds: float = 120.0
    per_network: bool = True

    def __call__(self, network_code: str, start: str, end: str, interval_seconds: int) -> str:
        base = self.base_url.rstrip("/")
        if self.per_network:
            base = f"{base}/{urllib.parse.quote(network_code)}"
        query = urllib.parse.urlencode({"start": start, "end": end, "interval_seconds": int(interval_seconds)})
        try:
            with urllib.request.urlopen(f"{base}{BULK_PATH}?{query}", timeout=self.timeout_seconds) as resp:
                return resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            raise FetchError(f"HTTP {e.code} for {network_code} {start}") from e
        except (urllib.error.URLError, OSError) as e:
            raise FetchError(f"request failed for {network_code} {start}: {e}") from e


FETCH_FIELDS = [
    StructField("ok", BooleanType()),
    StructField("error", StringType()),
    StructField("payload", StringType()),
]


def check_payload(body: str) -> str:
    """Return ``body`` when it is a JSON object, else raise ``FetchError``."""
    try:
        parsed = json.loads(body)
    except (TypeError, ValueError) as e:
        raise FetchError(f"response is not JSON: {e}") from e
    if not isinstance(parsed, dict):
        raise FetchError("response is not a JSON object")
    return body


def _iso(ts) -> str:
    return pd.Timestamp(ts).tz_localize("UTC").isoformat() if pd.Timestamp(ts).tzinfo is None else pd.Timestamp(ts).isoformat()


def _ship_by_value(transport) -> None:
    """Pickle this module and the transport's module by value, so executors need neither installed."""
    from pyspark import cloudpickle

    for name in {__name__, type(transport).__module__}:
        module = sys.modules.get(name)
        if module is not None and name not in sys.builtin_module_names and not name.startswith(("builtins", "urllib")):
            cloudpickle.register_pickle_by_value(module)


def fetch_windows(windows: DataFrame, transport: Transport, strict: bool = False, tasks: int | None = None) -> DataFrame:
    """Fetch every window; adds ``ok``, ``error`` and ``payload`` (the raw body).

    ``windows`` needs ``network_code``, ``window_start``, ``window_end`` and
    ``interval_seconds``. A failed window yields ``ok = false`` with the error
    and fails only itself; ``strict`` fails the job instead. Windows are
    round-robin spread over ``tasks`` tasks (default: the session parallelism).
    """
    schema = StructType(list(windows.schema.fields) + FETCH_FIELDS)
    n = tasks or windows.sparkSession.sparkContext.defaultParallelism
    _ship_by_value(transport)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, w in enumerate(batch.itertuples(index=False)):
                error = body = None
                try:
                    body = check_payload(transport(w.network_code, _iso(w.window_start), _iso(w.window_end), int(w.interval_seconds)))
                except FetchError as e:
                    if strict:
                        raise
                    error = str(e)
                # One response at a time: a batch of them may not fit in memory.
                yield batch.iloc[k : k + 1].assign(ok=error is None, error=error, payload=body)

    return windows.repartition(n).mapInPandas(fetch, schema)
