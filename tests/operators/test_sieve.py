"""Test that the Bloom filter keeps all matches and excludes most other rows from the shuffle."""

import pytest
from tillhouse.operators.sieve import SMALL_LOOKUP_KEYS, split_by_bloom_filter
from tillhouse.plans.facts import merge_facts


@pytest.mark.parametrize(
    ("count", "most"), [(1, 200_000), (SMALL_LOOKUP_KEYS, 40_000), (20_000, 26_000)]
)
def test_bloom_filter_split_preserves_row_count_and_has_no_false_negatives(
    spark, count, most
):
    df = spark.range(200_000).selectExpr(
        "nullif(id, 0) AS key", "string(nullif(id % 3, 0)) AS k"
    )
    lookup_df = df.filter("coalesce(key, 0) % 10 = 0").selectExpr(
        "int(key) AS key", "k"
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, lookup_df, ["key", "k"], count
    )
    assert unmatched_df.filter("coalesce(key, 0) % 10 = 0").isEmpty()
    assert 200_000 - unmatched_df.count() == candidates_df.count() <= most
