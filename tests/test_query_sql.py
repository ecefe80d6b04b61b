"""Every table query against its DuckDB restatement, over the sf0.01 tables."""

import os

import pytest

from emberlake.plans import query_sql, table_queries
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

NAMES = sorted(n for n in query_sql.sql_by_query() if hasattr(table_queries, n))


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, folder, con, name):
    df = getattr(table_queries, name)(spark, folder)
    got = rows_of_spark(df, df.columns)
    want = rows_of_duck(con, query_sql.sql_by_query()[name], df.columns)
    assert got == want, diff(got, want)
