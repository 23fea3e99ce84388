"""Test queries against their SQL definitions on realistic, edge-case and empty datasets."""

import inspect

import pytest

from tests.support.comparing import assert_query_matches, connect_duckdb, in_order
from tillhouse.analytics import queries as analytics
from tillhouse.definitions import sql_definitions
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.sources import queries as sources
from tillhouse.streaming import queries as streaming

SQL = sql_definitions()
QUERIES = {
    name: query
    for module in (sources, plans, quality, analytics, streaming)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if name in SQL
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(sessions_by_folder, name):
    assert_query_matches(QUERIES[name], SQL[name], sessions_by_folder)


@pytest.mark.parametrize("name", ["top_products", "mom_growth", "clv", "dq_report"])
def test_ranked_reports_match_sql_row_order(spark, odd, name):
    expected = connect_duckdb(odd).sql(SQL[name]).fetchall()
    assert [row[0] for row in in_order(QUERIES[name](spark, odd))] == [
        row[0] for row in expected
    ]
