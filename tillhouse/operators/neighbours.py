"""Time-ordered ``lag`` and ``lead`` per key, without sorting a hot key in a single task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.utc import period_index

_BUCKET_DURATION = timedelta(minutes=10)


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    output_col: str,
    offset: int,
) -> DataFrame:
    """Find adjacent rows within short time buckets, then across bucket boundaries.

    Only the first and last rows of each bucket are regrouped for the second window. A window
    partition therefore holds one key's rows from a single bucket, or at most two rows per bucket,
    however many rows the key has.
    """
    value = F.struct(time, *columns)
    bucket_window = Window.partitionBy(F.xxhash64(*keys), *keys, "_span").orderBy(time)
    is_interior = (
        F.lag(time).over(bucket_window).isNotNull()
        & F.lead(time).over(bucket_window).isNotNull()
    )
    neighbour = F.lead(value, offset).over(bucket_window)
    bucketed = rows.withColumn("_span", period_index(time, _BUCKET_DURATION))
    within_buckets = bucketed.select(
        "*", neighbour.alias("_near"), is_interior.alias("_inner")
    )
    # Null out the bucket of boundary rows so they form a separate window partition per key.
    across_buckets = within_buckets.withColumn(
        "_span", F.when(F.col("_inner"), F.col("_span"))
    )
    return across_buckets.select(
        *rows.columns, F.coalesce("_near", neighbour).alias(output_col)
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], time: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add a ``previous`` struct with ``time`` and ``columns`` from the key's previous row, if any.

    Timestamps must be non-null and unique within each key.
    """
    return _with_neighbour(rows, keys, time, columns, "previous", -1)


def with_next(
    rows: DataFrame, keys: Sequence[str], time: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add a ``next`` struct from the key's next row; otherwise the same as ``with_previous``."""
    return _with_neighbour(rows, keys, time, columns, "next", 1)
