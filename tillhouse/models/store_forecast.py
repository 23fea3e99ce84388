"""Daily sales forecast per store over a horizon of several weeks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero, total
from tillhouse.functions.sales import is_purchase
from tillhouse.functions.values import all_not_null
from tillhouse.storage.scratch import checkpoint

_LEVEL_PERIOD = timedelta(weeks=13)
_SEASONALITY_PERIOD = timedelta(weeks=52)


def _weekday_factor(training_df: DataFrame, cutoff: date) -> Column:
    """Return the ratio of sales on ``sale_date``'s weekday to the daily mean, across all stores."""
    weekday_totals = dict(
        training_df.filter(F.col("sale_date") >= cutoff - _SEASONALITY_PERIOD)
        .groupBy(F.weekday("sale_date"))
        .agg(F.greatest(F.sum("amount").cast("double"), F.lit(0.0)))
        .collect()
    )
    grand_total = sum(weekday_totals.values())
    factors = [
        7 * weekday_totals.get(weekday, 0.0) / grand_total if grand_total else 1.0
        for weekday in range(7)
    ]
    return F.get(F.lit(factors), F.weekday("sale_date"))


def forecast_store_sales(facts: DataFrame, cutoff: date, days: int = 28) -> DataFrame:
    """Forecast each store's sales as its recent daily mean times a chain-wide weekday factor.

    Seasonality is pooled because a single store's data is too noisy. The forecast uses only data
    before ``cutoff``. The result also includes actuals and a seasonal naive baseline that repeats
    the last week.
    """
    sale_date = F.col("sale_date")
    end_date = cutoff + timedelta(days=days - 1)
    daily_sales = checkpoint(
        facts.filter(is_purchase() & all_not_null("store_id") & (sale_date <= end_date))
        .groupBy("store_id", "sale_date")
        .agg(total("sale_amount").alias("amount"))
    )
    training_df = daily_sales.filter(sale_date < cutoff)
    recent_sales = total(
        F.when(sale_date >= cutoff - _LEVEL_PERIOD, F.col("amount"))
    ).cast("double")
    days_open = F.least(
        F.datediff(F.lit(cutoff), F.min(sale_date)), F.lit(_LEVEL_PERIOD.days)
    )
    horizon = (
        training_df.groupBy("store_id")
        .agg(F.greatest(recent_sales / days_open, F.lit(0.0)).alias("level"))
        .withColumn("sale_date", F.explode(F.sequence(F.lit(cutoff), F.lit(end_date))))
        .withColumn("weekday", F.weekday(sale_date))
    )
    actuals = daily_sales.filter(sale_date >= cutoff).withColumnRenamed(
        "amount", "actual"
    )
    last_week = training_df.filter(sale_date >= cutoff - timedelta(weeks=1)).select(
        "store_id",
        F.weekday(sale_date).alias("weekday"),
        F.col("amount").alias("naive"),
    )
    return (
        horizon.join(actuals, ["store_id", "sale_date"], "left")
        .join(last_week, ["store_id", "weekday"], "left")
        .select(
            "store_id",
            "sale_date",
            coalesce_zero("actual").alias("actual_amount"),
            coalesce_zero("naive").alias("naive_amount"),
            (F.col("level") * _weekday_factor(training_df, cutoff)).alias(
                "forecast_amount"
            ),
        )
    )
