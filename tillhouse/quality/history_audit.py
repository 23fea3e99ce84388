"""Audit of the validity intervals in the SCD Type 2 customer history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import all_not_null
from tillhouse.operators.history import END, START
from tillhouse.operators.neighbours import with_next


def _one_if(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def find_invalid_histories(history: DataFrame) -> DataFrame:
    """Find customers without exactly one current row, or with reversed intervals, overlaps or gaps.

    Intervals are compared in order of start, then end. Rows that share a start are counted rather
    than sorted: all but the one that ends last are followed by a row with that same start.
    """
    end, start = F.col(END), F.col(START)
    is_open = end.isNull()
    counts_by_start = (
        history.filter(all_not_null("customer_id"))
        .groupBy("customer_id", START)
        .agg(
            F.count("*").alias("rows"),
            F.count_if("is_current").alias("current"),
            F.count_if(is_open | (end > start)).alias("lasting"),
            F.count_if(end < start).alias("reversed"),
            F.when(~F.bool_or(is_open), F.max(end)).alias(END),
        )
    )
    next_start = F.col("next")[START]
    overlaps = (
        F.col("lasting")
        - _one_if(is_open | (end > start))
        + _one_if(next_start.isNotNull() & (is_open | (end > next_start)))
    )
    gaps = F.col("reversed") - _one_if(end < start) + _one_if(end < next_start)
    return (
        with_next(counts_by_start, ["customer_id"], START)
        .groupBy("customer_id")
        .agg(
            F.sum("rows").alias("version_rows"),
            F.sum("current").alias("current_rows"),
            F.sum("reversed").alias("reversed_rows"),
            F.sum(overlaps).alias("overlap_count"),
            F.sum(gaps).alias("gap_count"),
        )
        .filter("current_rows != 1 OR reversed_rows + overlap_count + gap_count > 0")
    )
