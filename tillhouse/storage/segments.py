"""Read and write segments: immutable directories of Parquet files."""

import uuid
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.frames import empty_df, union_all
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.session import PARQUET_TIMESTAMP_CONF, temporary_defaults
from tillhouse.storage.files import NO_CHECKSUM_CONF
from tillhouse.storage.table import Table, in_partitions

# Segment types: external data at its original path and in any layout, appended rows, rows that
# replace earlier ones, or tombstones (the identity keys of deleted rows).
ATTACHED = "attached"
APPENDED = "appended"
REWRITTEN = "rewritten"
RETIRED = "retired"

# Partitions above this row count are split into files by ranges of the clustering columns.
ROWS_PER_FILE = 1_000_000

_VERSION_DIGITS = 12


class Segment(NamedTuple):
    """The output directory of one write, with its written row count and active partitions."""

    folder: str
    origin: str
    rows: int = 0
    partitions: list[str] | None = None


def file_io_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the settings for writing and listing tables with many directories."""
    listing_tasks = str(spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks
    }
    return temporary_defaults(spark, settings | PARQUET_TIMESTAMP_CONF)


def _repartition_for_write(
    table: Table, df: DataFrame, range_split: Column | None
) -> DataFrame:
    """Rebalance or range-partition rows for writing; both spread a skewed date over many tasks.

    Dates are range-partitioned by hash, or all the small, old partitions would land in one task.
    The input partition ID is the last range key, so that even identical rows can be split.
    """
    if range_split is None or not table.cluster:
        return df.hint("rebalance", *table.partitioning)
    keys = (F.when(range_split, F.col(name)) for name in (*table.cluster, "_task"))
    tagged_df = df.withColumn("_task", F.spark_partition_id())
    return tagged_df.repartitionByRange(
        *map(F.xxhash64, table.partitioning), *keys
    ).drop("_task")


def write_files(
    path: str, table: Table, df: DataFrame, range_split: Column | None = None
) -> tuple[int, list[str] | None]:
    """Write partitioned, sorted rows to a new directory and return the row count and partitions.

    If ``range_split`` is given, partitions matching that predicate are split into files by ranges
    of the clustering columns, and all others get one file each. This costs a sampling pass.
    """
    df = table.conform(df)
    metrics = [F.count("*").alias("rows")]
    if table.partition:
        df = df.withColumn(table.partition, table.partition_date())
        partition_names = F.sort_array(F.collect_set(table.partition_name()))
        metrics.append(F.array_join(partition_names, " ").alias("partitions"))
    stats = Observation()
    df = _repartition_for_write(table, df, range_split).observe(stats, *metrics)
    if table.cluster:
        df = df.sortWithinPartitions(*table.partitioning, *table.cluster)
    with file_io_settings(df.sparkSession):
        writer = df.write.options(**NO_CHECKSUM_CONF).partitionBy(*table.partitioning)
        writer.parquet(path)
    return stats.get["rows"], (
        stats.get["partitions"].split() if table.partition else None
    )


def write_segment(
    root: str,
    version: int,
    table: Table,
    df: DataFrame,
    origin: str,
    range_split: Column | None,
) -> Segment:
    """Write a segment with ``write_files`` to a directory prefixed with its base version."""
    folder = f"segment={version:0{_VERSION_DIGITS}d}-{uuid.uuid4().hex}"
    row_count, partitions = write_files(
        f"{root}/{table.name}/{folder}", table, df, range_split
    )
    return Segment(folder, origin, row_count, partitions)


def _partition_paths(
    table: Table, segment: Segment, partitions: Collection[str] | None
) -> list[str]:
    if not table.partition:
        return [segment.folder]
    return [
        f"{segment.folder}/{table.partition}={name}"
        for name in segment.partitions
        if partitions is None or name in partitions
    ]


def _read_paths(
    spark: SparkSession, base_path: str, table: Table, paths: list[str]
) -> DataFrame:
    """Read the paths, adding the base version of each row's segment as ``_version``."""
    schema = f"{table.ddl}, segment string"
    if table.partition and table.partition not in table.columns:
        schema += f", {table.partition} date"
    with file_io_settings(spark):
        reader = spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{path}" for path in paths))
    return df.selectExpr(
        *table.columns, f"left(segment, {_VERSION_DIGITS}) AS _version"
    )


def _exclude_retired_rows(
    table: Table, df: DataFrame, tombstones_df: DataFrame
) -> DataFrame:
    """Drop rows that have a newer tombstone; attached rows have no version and count as oldest."""
    is_newer = F.col("retired._version") > F.coalesce("stored._version", F.lit(""))
    keys_match = [
        F.col(f"stored.{c}").eqNullSafe(F.col(f"retired.{c}")) for c in table.identity
    ]
    return df.alias("stored").join(
        tombstones_df.alias("retired"), [*keys_match, is_newer], "left_anti"
    )


def _read_attached(
    spark: SparkSession, table: Table, path: str, partitions: Collection[str] | None
) -> DataFrame:
    df = table.read_parquet(spark, path).withColumn(
        "_version", F.lit(None).cast("string")
    )
    if partitions is None:
        return df
    dated_df = df.withColumn("_day", table.partition_date())
    return dated_df.filter(in_partitions("_day", partitions)).drop("_day")


def read_segments(
    spark: SparkSession,
    root: str,
    table: Table,
    segments: Sequence[Segment],
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Read the segments; if ``partitions`` is given, prune all others before listing files.

    Only attached data and partitions with tombstones go through the anti join. When there are many
    tombstones, a Bloom filter first narrows the join input to candidate rows.
    """
    tombstones = [
        s
        for s in segments
        if s.origin == RETIRED and _partition_paths(table, s, partitions)
    ]
    affected_partitions = {
        name for segment in tombstones for name in segment.partitions
    }
    managed = [
        segment for segment in segments if segment.origin in (APPENDED, REWRITTEN)
    ]
    data_paths = {p for s in managed for p in _partition_paths(table, s, partitions)}
    affected_paths = {
        p for s in managed for p in _partition_paths(table, s, affected_partitions)
    }

    def scan_paths(paths: Collection[str], spec: Table = table) -> list[DataFrame]:
        return (
            [_read_paths(spark, f"{root}/{table.name}", spec, sorted(paths))]
            if paths
            else []
        )

    attached_paths = (
        segment.folder for segment in segments if segment.origin == ATTACHED
    )
    dfs = [_read_attached(spark, table, path, partitions) for path in attached_paths]
    dfs += scan_paths(data_paths & affected_paths)
    if dfs and tombstones:
        (tombstones_df,) = scan_paths(
            [s.folder for s in tombstones], table.identities()
        )
        count = sum(segment.rows for segment in tombstones)
        candidates_df, unmatched_df = split_by_bloom_filter(
            union_all(dfs), tombstones_df, table.identity, count
        )
        dfs = [_exclude_retired_rows(table, candidates_df, tombstones_df), unmatched_df]
    dfs += scan_paths(data_paths - affected_paths)
    return union_all(dfs).drop("_version") if dfs else empty_df(spark, table.columns)
