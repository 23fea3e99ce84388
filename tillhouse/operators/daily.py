"""Operators on daily time series.

Inputs have at most one row per key and day, so window size is bounded by the number of days,
regardless of how many raw rows a key had before daily aggregation.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.money import total


def as_of_join(
    df: DataFrame, states: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to the latest state for its key dated on or before the row's date.

    Both sides are unioned and sorted once, avoiding a range join that would pair each row with
    every earlier state. Keys and dates in ``states`` must not be null. Unmatched rows get nulls.
    """
    state_cols = [name for name in states.columns if name not in (*keys, date_col)]
    combined = union_all(
        [df, states.select(*keys, date_col, F.struct(*state_cols).alias("_state"))]
    )
    is_left_row = F.col("_state").isNull()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        combined.withColumn(
            "_found", F.last("_state", ignorenulls=True).over(running_window)
        )
        .filter(is_left_row)
        .select(*df.columns, "_found.*")
    )


def daily_totals(
    df: DataFrame,
    key: str,
    date_col: str,
    value: Column,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Sum ``value`` into ``total`` per key and day of the inclusive period, filling gaps with 0.

    Every key in ``df`` gets a full series, even if all of its rows fall outside the period.
    """
    in_period = F.col(date_col).between(start_date, end_date)
    totals = df.groupBy(
        key, F.when(in_period, F.col(date_col)).otherwise(start_date).alias("_day")
    ).agg(total(F.when(in_period, value)).alias("total"))
    window = Window.partitionBy(key).orderBy("_day")
    fill_start = F.when(F.lag("_day").over(window).isNull(), start_date).otherwise(
        F.col("_day")
    )
    fill_end = F.coalesce(F.date_sub(F.lead("_day").over(window), 1), F.lit(end_date))
    filled_total = F.when(F.col(date_col) == F.col("_day"), F.col("total")).otherwise(0)
    return (
        totals.withColumn("_days", F.sequence(fill_start, fill_end))
        .withColumn(date_col, F.explode("_days"))
        .select(key, date_col, filled_total.alias("total"))
    )
