"""Test that latest-version selection uses native aggregation and keeps hot-key state small."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support.building import raw
from tests.support.comparing import assert_same_rows
from tillhouse.operators.latest import latest_by
from tillhouse.streaming import silver, versions
from tillhouse.tables import POS_RAW

AGGREGATION = [("stateStoreSave",)]
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_pruning_keeps_one_hot_key_row_per_partition_and_preserves_latest_versions(
    spark,
):
    df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 7001) END AS key",
        "nullif(id % 5 - 3, 1) AS stamp",
        "CAST(nullif(hash(id) % 4, 0) / 8 AS decimal(38,9)) AS amount",
    )
    order_by = ["stamp", "amount"]
    pruned_df = versions.prune_superseded_versions(df, "key", order_by)
    assert pruned_df.filter("key = 'hot' OR key IS NULL").count() == 4
    assert_same_rows(
        latest_by(pruned_df, ["key"], order_by), latest_by(df, ["key"], order_by)
    )
