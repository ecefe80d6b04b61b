import datetime as dt
import json
import os
from types import SimpleNamespace

import pytest
import zstandard
from pyspark.sql import functions as F

from emberlake import spec
from emberlake.session import checkpoint_root
from emberlake.sources.staging import stage_documents

D1, D2, D3 = dt.date(2026, 7, 1), dt.date(2026, 7, 2), dt.date(2026, 7, 3)


def _days(spark, *days):
    return spark.createDataFrame([(1, d) for d in days], "network_id bigint, logical_date date")


def test_a_cluster_needs_a_shared_working_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_stored_documents_are_read_one_at_a_time(spark, capsys):
    docs = spark.range(300).selectExpr("id", "repeat('x', 100000) AS value")
    stored = stage_documents(docs, "documents")
    stored.explain()
    assert "Batched: false" in capsys.readouterr().out
    assert stored.join(docs, ["id", "value"]).count() == 300
