"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero, total
from tillhouse.storage.scratch import checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20


def broadcast_if_small(
    lookup: DataFrame, limit: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a lookup of primitive columns and broadcast it if it fits in ``limit`` bytes.

    Adaptive query execution would also detect a small lookup, but only after shuffling the other
    side.
    """
    string_sizes = [
        coalesce_zero(F.octet_length(name))
        for name, dtype in lookup.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, F.lit(16 * len(lookup.columns)))
    observation = Observation()
    checkpointed = checkpoint(
        lookup.observe(observation, total(row_bytes).alias("bytes"))
    )
    return (
        F.broadcast(checkpointed) if observation.get["bytes"] <= limit else checkpointed
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, with ``lookup``, whose keys must not be.

    Spark broadcasts the lookup if its measured size allows. Otherwise adaptive query execution
    splits the skewed partition of ``rows`` across tasks, but only when both sides come directly
    from a shuffle. A lookup just grouped by its keys does not, as its partitioning is reused.
    Adding a hash to the join keys forces that shuffle, so skew join handling always applies.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Null keys never match.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    joined = rows.withColumn("_route", key_hash).join(
        lookup.withColumn("_route", key_hash), ["_route", *keys], how
    )
    lookup_cols = [
        name for name in joined.columns if name not in (*rows.columns, "_route")
    ]
    return joined.select(*rows.columns, *lookup_cols)
