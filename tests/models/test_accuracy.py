"""Tests comparing each model with a simple baseline on held-out purchases."""

import numpy as np
import pytest

from tests.support.comparing import connect_duckdb
from tillhouse.models import queries


@pytest.fixture(params=["sample", "large_sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(df):
    return df.toArrow().to_pandas()


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def best_kmeans_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(20):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(40):
            centroids = compute_centroids(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_segmentation_cost_is_close_to_best_kmeans_restart(spark, folder):
    customers = table(queries.customer_segments(spark, folder))
    features = customers[["recency_days", "purchases", "spend"]].to_numpy(float)
    log_features = np.log1p(features.clip(min=0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = customers.segment.to_numpy()
    assert set(labels) == set(range(5))
    distances = squared_distances(points, compute_centroids(points, labels))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 1.25 * best_kmeans_cost(
        points
    )


def test_lapse_model_matches_recency_auc_and_beats_constant_baseline(spark, folder):
    predictions = table(queries.lapse_prediction(spark, folder))
    probability = predictions.lapse_probability
    lapsed = predictions.lapsed
    recency_auc = area_under_curve(predictions.recency_days, lapsed)
    assert area_under_curve(probability, lapsed) >= recency_auc - 0.03
    assert ((probability - lapsed) ** 2).mean() < lapsed.var(ddof=0)


def test_spend_forecast_beats_previous_six_months_baseline(spark, folder):
    forecast = table(queries.customer_spend_forecast(spark, folder)).astype(float)
    rank_correlation = forecast.rank().corr().actual_spend
    median_abs_error = forecast.sub(forecast.actual_spend, axis=0).abs().median()
    assert rank_correlation.predicted_spend > rank_correlation.past_spend
    assert median_abs_error.predicted_spend < median_abs_error.past_spend


def test_store_forecast_beats_previous_week_baseline(spark, folder):
    forecast = table(
        queries.store_sales_forecast(spark, folder).drop("sale_date")
    ).astype(float)
    total_abs_error = forecast.sub(forecast.actual_amount, axis=0).abs().sum()
    assert total_abs_error.forecast_amount <= 0.95 * total_abs_error.naive_amount


def test_recommendations_beat_best_seller_baseline(spark, large_sample):
    connection = connect_duckdb(large_sample)
    connection.register(
        "advice", queries.product_recommendations(spark, large_sample).toArrow()
    )
    hits, baseline_hits = connection.execute("""
        WITH purchases AS (FROM gold_transactions WHERE NOT is_return),
        known AS (
            SELECT DISTINCT customer_id, product_id FROM purchases
            WHERE sale_date < '2024-10-01' AND customer_id IS NOT NULL AND product_id IS NOT NULL
        ),
        later AS (FROM purchases WHERE sale_date BETWEEN '2024-10-01' AND '2024-12-31'),
        best_sellers AS (
            FROM (SELECT DISTINCT customer_id FROM known)
            JOIN (SELECT product_id, count(*) AS buyers FROM known GROUP BY ALL) ON true
            ANTI JOIN known USING (customer_id, product_id)
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY -buyers, product_id) <= 5
        )
        SELECT
            (SELECT count(*) FROM advice SEMI JOIN later USING (customer_id, product_id)),
            (SELECT count(*) FROM best_sellers SEMI JOIN later USING (customer_id, product_id))
        """).fetchone()
    assert hits > baseline_hits
