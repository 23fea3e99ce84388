"""Global running totals, ranks and quantile grades without a single-partition window."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.utc import floor_div
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import checkpoint


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named expression in ``totals``.

    ``<name>_overall`` holds the grand total. ``order_by`` must not produce ties.

    Rows are range-partitioned by ``order_by``. Each partition is summed independently, starting
    from an offset row with the sum of all preceding partitions. The partitioned data is
    checkpointed because range boundaries are sampled, and both passes must use the same ones.
    """
    partitioned = checkpoint(
        df.withColumns(dict(totals))
        .repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    # A single window partition is safe here: it has only one row per range.
    range_window = Window.partitionBy("_carried").orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(
            *(F.sum(name).alias(name) for name in totals),
            (F.count("*") > 0).alias("_carried"),
        )
        .select(
            "_range",
            "_carried",
            *(
                F.sum(name).over(full_window).alias(f"{name}_overall")
                for name in totals
            ),
            *(F.sum(name).over(preceding_window).alias(name) for name in totals),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(F.desc_nulls_last("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = union_all([partitioned, offsets]).select(
        *df.columns,
        "_carried",
        *(F.sum(name).over(running_window).alias(name) for name in totals),
        *(
            F.first(f"{name}_overall").over(running_window).alias(f"{name}_overall")
            for name in totals
        ),
    )
    return running_totals.filter(F.col("_carried").isNull()).drop("_carried")


def with_descending_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater value, so ties share a rank.

    Values must not be null. ``df`` is read twice; checkpoint it if it is expensive to compute.
    """
    value_counts = df.groupBy(value_col).agg(F.count("*").alias("_ties"))
    cumulative_counts = with_running_totals(
        value_counts, [F.desc(value_col)], {"_through": F.col("_ties")}
    )
    rank = F.col("_through") - F.col("_ties") + 1
    return lookup_join(
        df, cumulative_counts.select(value_col, rank.alias(output_col)), [value_col]
    )


def _compute_grade_thresholds(
    df: DataFrame, measures: Sequence[Column], num_grades: int
) -> DataFrame:
    """Return the minimum value for each ``grade`` of each ``measure`` (a zero-based index).

    All measures are ranked consecutively in one pass. Each has a value for every row, so the rows
    of preceding measures can be subtracted from the cumulative count.
    """
    unpivoted = df.select(F.posexplode(F.array(*measures)).alias("measure", "value"))
    cumulative_counts = with_running_totals(
        unpivoted.groupBy("measure", "value").agg(F.count("*").alias("ties")),
        [F.col("measure"), F.col("value")],
        {"through": F.col("ties")},
    )
    row_count = floor_div(F.col("through_overall"), len(measures))
    count_below = F.col("through") - F.col("ties") - F.col("measure") * row_count
    grade = (1 + floor_div(count_below * num_grades, row_count)).alias("grade")
    return cumulative_counts.groupBy("measure", grade).agg(
        F.min("value").alias("floor")
    )


def with_grades(
    df: DataFrame, measures: Mapping[str, Column], num_grades: int
) -> DataFrame:
    """Grade each measure from 1 to ``num_grades`` by the fraction of rows with a smaller value.

    Unlike ``ntile``, this gives equal values equal grades. Measures must be non-null integers or
    decimals. ``df`` is read twice but not shuffled: it is compared with a few collected thresholds.
    """
    thresholds = sorted(
        _compute_grade_thresholds(df, list(measures.values()), num_grades).collect()
    )
    grade_cols = dict.fromkeys(measures, F.lit(1))
    for measure_index, grade, threshold in thresholds:
        name = list(measures)[measure_index]
        grade_cols[name] = F.when(measures[name] >= threshold, grade).otherwise(
            grade_cols[name]
        )
    return df.withColumns(grade_cols)
