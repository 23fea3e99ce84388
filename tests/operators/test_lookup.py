"""Tests for many-to-one lookup joins: correctness, skew handling and broadcast size checks."""

import pytest
from pyspark.sql import functions as F

from tests.support.building import make_df
from tests.support.comparing import assert_same_rows, get_physical_plan
from tillhouse.operators.lookup import lookup_join, broadcast_if_small
from tillhouse.session import temporary_defaults

# Lower the thresholds so that a few megabytes behave like terabytes on a cluster.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    df = make_df(spark, "key bigint, n int", [(1, 1), (1, 1), (2, 2), (None, 3)])
    lookup_df = make_df(
        spark, "key int, name string", [(1, "one"), (3, "three"), (None, "none")]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_skewed_join_key_is_split_across_tasks(spark):
    df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) key", "id"
    )
    lookup_df = df.groupBy("key").agg(F.min("id").alias("first"))
    with temporary_defaults(spark, LARGE_TABLE_CONF):
        duplicate_count_df = lookup_join(df, lookup_df, ["key"]).agg(
            F.count_if(F.col("id") > F.col("first"))
        )
        assert duplicate_count_df.collect()[0][0] == 99_999
        assert "skew=true" in get_physical_plan(duplicate_count_df)


@pytest.mark.parametrize(("width", "is_broadcast"), [(1, True), (1000, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, width, is_broadcast):
    lookup_df = broadcast_if_small(
        spark.range(100).withColumn("text", F.lit("x" * width)), limit=10_000
    )
    with temporary_defaults(spark, LARGE_TABLE_CONF):
        plan = get_physical_plan(lookup_join(spark.range(1000), lookup_df, ["id"]))
    assert ("BroadcastHashJoin" in plan) is is_broadcast
