"""Tests for frequent itemset mining against brute-force counts of every basket subset."""

import random
from collections import Counter
from contextlib import contextmanager
from itertools import combinations

import pytest

from tests.support.building import make_df
from tests.support.comparing import assert_same_rows
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.storage.scratch import checkpoint


@pytest.mark.parametrize(("min_baskets", "ordinary_size"), [(3, 64), (3, 4), (8, 1)])
def test_counts_match_brute_force_for_any_large_basket_threshold(
    spark, min_baskets, ordinary_size
):
    rng = random.Random(0)
    baskets = [sorted(rng.sample(range(-2, 12), rng.randint(1, 7))) for _ in range(60)]
    support_counts = Counter(
        itemset
        for items in baskets
        for size in range(2, 8)
        for itemset in combinations(items, size)
    )
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = make_df(spark, "basket int, item bigint", rows)
    assert_same_rows(
        find_frequent_itemsets(
            basket_items_df, min_baskets, ordinary_size=ordinary_size
        ),
        [
            (itemset, count)
            for itemset, count in support_counts.items()
            if count >= min_baskets
        ],
    )


def test_counts_large_baskets_without_enumerating_all_pairs(spark):
    large_baskets_df = spark.range(100_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    two_item_baskets_df = spark.range(50_000).selectExpr(
        "2 + id DIV 2 AS basket", "id AS item"
    )
    itemsets_df = find_frequent_itemsets(large_baskets_df.union(two_item_baskets_df), 3)
    assert_same_rows(
        itemsets_df, [((item, item + 1), 3) for item in range(0, 50_000, 2)]
    )


def test_identical_baskets_are_deduplicated_before_checkpointing(spark, monkeypatch):
    def checkpoint_and_count(df):
        row_counts.append((checkpointed_df := checkpoint(df)).count())
        return checkpointed_df

    row_counts = []
    mock_scratch_tables = contextmanager(lambda _: iter([checkpoint_and_count]))
    monkeypatch.setattr(
        "tillhouse.operators.itemsets.scratch_tables", mock_scratch_tables
    )
    itemsets_df = find_frequent_itemsets(
        spark.range(40_000).selectExpr("id DIV 4 AS basket", "id % 4 AS item"), 3
    )
    assert [support for _, support in itemsets_df.collect()] == [10_000] * 11
    assert max(row_counts) == 6
