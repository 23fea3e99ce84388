"""Top-N selection per group and deduplication to the latest version of each record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION = "ingestion_timestamp"


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, numbered in ``position``.

    Spark applies the group limit in each task before the shuffle, so a hot key shuffles very
    little data. This requires a sort, which is fast only if an eight-byte prefix distinguishes the
    keys, so a hash of the keys is prepended unless the key is a single bigint.
    """
    is_single_bigint = [dict(df.dtypes)[key] for key in keys] == ["bigint"]
    hash_prefix = [] if is_single_bigint else [F.xxhash64(*keys)]
    window = Window.partitionBy(*hash_prefix, *keys).orderBy(*order_by)
    return df.withColumn("position", F.row_number().over(window)).filter(
        F.col("position") <= limit
    )


def default_precedence(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    """Return the default version ordering: ingestion timestamp, then the other non-key columns."""
    return [VERSION, *(name for name in columns if name not in (VERSION, *keys))]


def latest_by(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the first row in descending ``precedence`` order, nulls last.

    The default precedence covers every column, so the result is deterministic regardless of input
    order or task retries. Null keys form one group.
    """
    order_by = [
        F.desc_nulls_last(name)
        for name in precedence or default_precedence(df.columns, keys)
    ]
    return top_per_group(df, keys, order_by, 1).drop("position")
