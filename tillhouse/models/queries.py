"""Queries that train and apply each model on the fact table of a folder or snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.outlook import forecast_spend, predict_lapses
from tillhouse.models.recommendations import recommend
from tillhouse.models.segments import segment_customers
from tillhouse.models.store_forecast import forecast_store_sales
from tillhouse.periods import AS_OF_DATE, LAST_QUARTER, MID_YEAR
from tillhouse.sources.folder import TableSource, read_table
from tillhouse.tables import GOLD_TRANSACTIONS


def customer_segments(
    spark: SparkSession, tables: TableSource, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Cluster customers into five marketing segments by purchasing behaviour.

    Uses k-means on recency, number of purchases and spend, so campaigns need no manual
    thresholds. Segment ids are arbitrary.
    """
    return segment_customers(read_table(spark, tables, GOLD_TRANSACTIONS), as_of)


def lapse_prediction(
    spark: SparkSession, tables: TableSource, cutoff: date = MID_YEAR
) -> DataFrame:
    """Predict which customers will lapse after the cut-off, alongside the actual outcome.

    Used to target retention offers. The probability of six months without a purchase is learned
    only from data before the cut-off, so a past cut-off also serves as a backtest.
    """
    return predict_lapses(read_table(spark, tables, GOLD_TRANSACTIONS), cutoff)


def customer_spend_forecast(
    spark: SparkSession, tables: TableSource, cutoff: date = MID_YEAR
) -> DataFrame:
    """Forecast each customer's spend in the six months after the cut-off, alongside actuals.

    This is the predictive part of lifetime value, trained only on data before the cut-off. Spend
    in the previous six months is included as a baseline.
    """
    return forecast_spend(read_table(spark, tables, GOLD_TRANSACTIONS), cutoff)


def store_sales_forecast(
    spark: SparkSession, tables: TableSource, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Forecast each store's daily sales for four weeks from the cut-off, alongside actuals.

    Used to plan staffing and deliveries, and trained only on data before the cut-off. A seasonal
    naive forecast that repeats the last week is included as a baseline.
    """
    return forecast_store_sales(read_table(spark, tables, GOLD_TRANSACTIONS), cutoff)


def product_recommendations(
    spark: SparkSession, tables: TableSource, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Recommend five products per customer that they had not bought before the cut-off.

    Products are ranked by popularity and boosted if unusually popular among customers with the
    same favourite product. A customer gets fewer than five only if no other products remain.
    """
    return recommend(read_table(spark, tables, GOLD_TRANSACTIONS), cutoff)
