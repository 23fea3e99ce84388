"""Tests that compare approximate aggregates with exact counts and ranks."""

import pytest

from tests.support.comparing import connect_duckdb
from tillhouse.analytics import queries

PURCHASES = """
    CREATE VIEW purchases AS
    SELECT *, date_trunc('month', sale_date)::DATE AS month
    FROM gold_transactions WHERE NOT is_return AND sale_date IS NOT NULL
"""


@pytest.fixture(params=["large_sample", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact(folder, sql):
    return connect_duckdb(folder).execute(PURCHASES).execute(sql).fetchall()


def is_within_tolerance(estimate, exact_count):
    return abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_reach_is_within_five_percent_per_store_and_overall(spark, folder):
    actual = {
        row[:3]: row[3:]
        for row in queries.approx_customer_reach(spark, folder).collect()
    }
    exact_counts = query_exact(
        folder,
        """
        SELECT
            if(grouping(store_id), 'all', 'store'), month, store_id,
            count(*), count(DISTINCT customer_id)
        FROM purchases WHERE customer_id IS NOT NULL GROUP BY month, ROLLUP (store_id)
        """,
    )
    assert len(actual) == len(exact_counts)
    for *group_key, purchases, customers in exact_counts:
        assert actual[tuple(group_key)][0] == purchases
        assert is_within_tolerance(actual[tuple(group_key)][1], customers)


def test_daily_active_customers_are_within_five_percent(spark, folder):
    rows = queries.approx_daily_active_customers(spark, folder).collect()
    exact_counts = query_exact(
        folder,
        """
        WITH days AS (
            SELECT
                DATE '2024-01-01' + range::INTEGER AS day, (day - INTERVAL 6 MONTHS)::DATE AS start,
                unnest(['online', 'store', 'all']) AS channel
            FROM range(366)
        ),
        visits AS (
            SELECT DISTINCT
                customer_id, sale_date, unnest(['all', if(store_id = 0, 'online', 'store')]) AS via
            FROM purchases
        )
        SELECT day, channel, start, count(DISTINCT customer_id)
        FROM days LEFT JOIN visits ON via = channel AND sale_date BETWEEN start AND day GROUP BY ALL
        """,
    )
    assert len(rows) == 1098
    for actual, expected in zip(sorted(rows), sorted(exact_counts), strict=True):
        assert actual[:3] == expected[:3]
        assert is_within_tolerance(actual[3], expected[3])


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_sale_quantiles(spark, folder).collect()
    }
    groups = query_exact(
        folder,
        """
        SELECT month, store_id, list(sale_amount ORDER BY sale_amount)
        FROM purchases WHERE sale_amount IS NOT NULL GROUP BY ALL
        """,
    )
    assert len(actual) == len(groups)
    for month, store, amounts in groups:
        count, *quantiles = actual[month, store]
        assert count == len(amounts)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = (
                rank for rank, amount in enumerate(amounts, 1) if amount == quantile
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )
