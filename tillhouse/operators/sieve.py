"""Bloom filtering before a join, to avoid shuffling most unmatched rows of a large table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this row count, a lookup is as cheap to broadcast as its Bloom filter.
SMALL_LOOKUP_KEYS = 10_000

# Gives a false positive rate of about 2%, which rises once the filter reaches its maximum size.
_KEYS_PER_WORD = 6
_MAX_BLOOM_WORDS = 2**21


def split_by_bloom_filter(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_count: int,
    min_lookup_count: int = SMALL_LOOKUP_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidates whose keys may be in ``lookup`` and definite non-matches.

    Each lookup key sets three bits in one word of a Bloom filter, which is broadcast and bounded
    in size. Join the candidates with the lookup to get an exact result. Key matching is null-safe.

    ``lookup_count`` is the lookup's row count; an inaccurate value only adds false positives. Below
    ``min_lookup_count``, all rows are candidates, which avoids scanning ``df`` once per output.
    """
    if lookup_count < min_lookup_count:
        return df, df.limit(0)
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    word_index = F.shiftrightunsigned(key_hash, 18) % min(
        lookup_count // _KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS
    )
    # shiftleft uses only the lowest six bits of the shift distance.
    mask_sql = " | ".join(
        f"shiftleft(1L, int(_digest & 262143) >> {offset})" for offset in (0, 6, 12)
    )
    hash_cols = {"_word": word_index, "_digest": key_hash}
    bloom_filter = (
        lookup.withColumns(hash_cols)
        .groupBy("_word")
        .agg(F.expr(f"bit_or({mask_sql}) AS _set"))
    )
    probed = df.withColumns(hash_cols).join(F.broadcast(bloom_filter), "_word", "left")
    is_candidate = F.expr(f"(({mask_sql}) & ~coalesce(_set, 0L)) = 0")
    return tuple(
        probed.filter(predicate).select(df.columns)
        for predicate in (is_candidate, ~is_candidate)
    )
