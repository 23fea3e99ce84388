"""Tests for model outputs on edge-case and empty input, and for leakage of future data."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support.building import make_df, make_sale
from tests.support.comparing import assert_matches_sql, connect_duckdb, rows_of
from tillhouse.definitions import sql_definitions
from tillhouse.models import queries
from tillhouse.models.outlook import forecast_spend, predict_lapses
from tillhouse.models.recommendations import recommend
from tillhouse.models.segments import segment_customers
from tillhouse.models.store_forecast import forecast_store_sales
from tillhouse.periods import AS_OF_DATE, MID_YEAR
from tillhouse.sources.folder import read_table
from tillhouse.tables import GOLD_TRANSACTIONS

PURCHASES = sql_definitions()["customer_purchases"]

# Per query: the prediction column, its upper bound, and reference SQL for the other columns.
EXACT_PARTS = {
    queries.customer_segments: (
        "segment",
        4,
        f"""
        SELECT
            customer_id, (DATE '2025-01-01' - max(sale_date))::INTEGER AS recency_days,
            count(*) AS purchases, sum(coalesce(sale_amount, 0)) AS spend
        FROM ({PURCHASES}) WHERE sale_date < '2025-01-01' GROUP BY ALL
        """,
    ),
    queries.lapse_prediction: (
        "lapse_probability",
        1,
        f"""
        SELECT
            customer_id,
            min((DATE '2024-07-01' - sale_date)::INTEGER) FILTER (sale_date < '2024-07-01')
                AS recency_days,
            NOT bool_or(sale_date BETWEEN '2024-07-01' AND '2024-12-31') AS lapsed
        FROM ({PURCHASES}) GROUP BY ALL HAVING recency_days IS NOT NULL
        """,
    ),
    queries.customer_spend_forecast: (
        "predicted_spend",
        math.inf,
        f"""
        SELECT
            customer_id,
            coalesce(sum(sale_amount) FILTER (sale_date BETWEEN '2024-01-01' AND '2024-06-30'), 0)
                AS past_spend,
            coalesce(sum(sale_amount) FILTER (sale_date BETWEEN '2024-07-01' AND '2024-12-31'), 0)
                AS actual_spend
        FROM ({PURCHASES}) GROUP BY ALL HAVING min(sale_date) < '2024-07-01'
        """,
    ),
    queries.store_sales_forecast: (
        "forecast_amount",
        math.inf,
        """
        WITH sales AS (
            SELECT store_id, sale_date - DATE '2024-10-01' AS day, coalesce(sale_amount, 0) AS paid
            FROM gold_transactions WHERE NOT is_return
        )
        SELECT
            store_id, DATE '2024-10-01' + ahead AS sale_date,
            sum(if(day = ahead, paid, 0)) AS actual_amount,
            sum(if(day = ahead % 7 - 7, paid, 0)) AS naive_amount
        FROM (SELECT DISTINCT store_id, unnest(range(28))::INT AS ahead FROM sales WHERE day < 0)
        JOIN sales USING (store_id) GROUP BY ALL
        """,
    ),
}

PREDICTIONS = {
    predict_lapses: ("customer_id", "lapse_probability"),
    forecast_spend: ("customer_id", "predicted_spend"),
    forecast_store_sales: ("store_id", "sale_date", "forecast_amount"),
    recommend: ("customer_id", "position", "product_id", "score"),
}


@pytest.mark.parametrize("query", EXACT_PARTS)
def test_aggregates_match_sql_and_predictions_are_in_range(spark, odd, query):
    prediction_column, upper_bound, sql = EXACT_PARTS[query]
    result_df = query(spark, odd)
    assert_matches_sql(result_df.drop(prediction_column), sql, odd)
    assert all(
        math.isfinite(x) and 0 <= x <= upper_bound
        for (x,) in rows_of(result_df, prediction_column)
    )


def test_recommends_up_to_five_unpurchased_products_per_customer(spark, odd):
    history_sql = (
        f"FROM ({PURCHASES}) WHERE sale_date < '2024-10-01' AND product_id IS NOT NULL"
    )
    purchase_history = (
        connect_duckdb(odd)
        .sql(f"SELECT customer_id, list(product_id) {history_sql} GROUP BY ALL")
        .fetchall()
    )
    all_products = {product for _, products in purchase_history for product in products}
    recommendations = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, odd).collect()):
        recommendations[row.customer_id].append(row)
    for customer_id, products in purchase_history:
        rows, unpurchased = recommendations.pop(customer_id, []), all_products - set(
            products
        )
        assert [row.position for row in rows] == list(
            range(1, min(len(unpurchased), 5) + 1)
        )
        assert len({row.product_id for row in rows} & unpurchased) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    assert not recommendations


@pytest.mark.parametrize("model", PREDICTIONS)
def test_rows_on_or_after_cutoff_do_not_leak_into_predictions(spark, sample, model):
    transactions_df = read_table(spark, sample, GOLD_TRANSACTIONS)
    full_predictions = rows_of(model(transactions_df, MID_YEAR), *PREDICTIONS[model])
    history_df = transactions_df.filter(F.col("sale_date") < MID_YEAR)
    history_predictions = rows_of(model(history_df, MID_YEAR), *PREDICTIONS[model])
    assert [row[:-1] for row in full_predictions] == [
        row[:-1] for row in history_predictions
    ]
    assert [row[-1] for row in full_predictions] == pytest.approx(
        [row[-1] for row in history_predictions]
    )


@pytest.mark.parametrize("model", [segment_customers, *PREDICTIONS])
def test_handles_empty_and_single_row_input(spark, model):
    assert model(make_df(spark, GOLD_TRANSACTIONS.ddl, []), AS_OF_DATE).isEmpty()
    for row in model(
        make_df(spark, GOLD_TRANSACTIONS.ddl, [make_sale("a")]), AS_OF_DATE
    ).collect():
        assert None not in row
