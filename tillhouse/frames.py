"""Helpers for building DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def select_constants(spark: SparkSession, *columns: Column) -> DataFrame:
    """Build a DataFrame from expressions that need no input, such as an exploded date range."""
    return spark.range(0, 1, numPartitions=1).select(*columns)


def single_row(
    spark: SparkSession, schema: Mapping[str, str], values: Mapping[str, Any]
) -> DataFrame:
    """Build one row of typed literals without starting a Python worker; missing values are null."""
    literals = (
        F.lit(values.get(name)).cast(dtype).alias(name)
        for name, dtype in schema.items()
    )
    return select_constants(spark, *literals)


def empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Build a DataFrame that Catalyst knows is empty, so joins with it are optimised away."""
    return single_row(spark, schema, {}).limit(0)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Streams and scans with enough partitions for half the cores are returned unchanged, so large
    inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 >= parallelism:
        return df
    return df.repartition(parallelism)
