"""Test merge_changes against a row-by-row Python reference implementation."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.support.building import december, make_df
from tests.support.comparing import assert_same_rows, rows_of
from tillhouse.operators.merge import merge_changes

COLUMNS = "key int, ingestion_timestamp timestamp, value int"


def _random_rows(rng, keys):
    return [
        (key, december(rng.randint(1, 5)), rng.choice([None, 1, 2])) for key in keys
    ]


def _reference_merge(target, source):
    source_by_key = {row[0]: row for row in source}
    updated = [
        max(row, source_by_key.get(row[0], row), key=lambda version: version[1])
        for row in target
    ]
    return updated + [
        row for row in source if row[0] not in {key for key, *_ in target}
    ]


def _apply_changes(target_df, changes_df):
    removed, added = (
        Counter(
            rows_of(
                changes_df.filter(f"action {operator} 'removed'"), *target_df.columns
            )
        )
        for operator in ("=", "!=")
    )
    assert removed <= Counter(rows_of(target_df))
    row_counts = Counter(rows_of(target_df)) - removed + added
    return make_df(target_df.sparkSession, COLUMNS, row_counts.elements())


def test_merge_replaces_all_older_rows_and_is_idempotent(spark):
    rng = random.Random(0)
    target = _random_rows(rng, rng.choices([None, *range(30)], k=80))
    source = _random_rows(rng, range(10, 40))
    target_df = make_df(spark, COLUMNS, target)
    source_df = make_df(spark, COLUMNS, source)
    merged_df = _apply_changes(target_df, merge_changes(target_df, source_df, "key"))
    assert_same_rows(merged_df, _reference_merge(target, source))
    assert merge_changes(merged_df, source_df, "key").isEmpty()


def test_multi_step_merge_matches_sequential_merges(spark):
    rng = random.Random(1)
    target = _random_rows(rng, rng.choices([None, *range(30)], k=80))
    source = [
        (*row, step)
        for key in range(10, 40)
        for step, row in enumerate(
            sorted(_random_rows(rng, [key] * 3), key=lambda r: r[1])
        )
        if rng.random() < 0.7
    ]
    target_df = make_df(spark, COLUMNS, target)
    source_df = make_df(spark, f"{COLUMNS}, step int", source)
    changes_df = merge_changes(target_df, source_df, "key", step="step")
    for step in range(3):
        before_df = make_df(spark, COLUMNS, target)
        target = _reference_merge(
            target, [row[:-1] for row in source if row[-1] == step]
        )
        assert_same_rows(
            _apply_changes(before_df, changes_df.filter(F.col("step") == step)), target
        )


def test_merge_uses_tiebreaker_column_for_equal_timestamps(spark):
    target_df, source_df = (
        make_df(spark, COLUMNS, [(1, december(1), value)]) for value in (None, 2)
    )
    changes_df = merge_changes(
        target_df, source_df, "key", ["ingestion_timestamp", "value"]
    )
    assert_same_rows(_apply_changes(target_df, changes_df), source_df)
