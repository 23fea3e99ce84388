"""Tests for selecting the latest row per key."""

from pyspark.sql import functions as F

from tests.support.building import december, make_df
from tests.support.comparing import assert_same_rows, get_physical_plan
from tillhouse.operators.latest import latest_by, top_per_group

COLUMNS = "key string, a int, b string, ingestion_timestamp timestamp"
LATEST_ROWS = [
    ("late", None, None, december(2)),
    ("tied", 1, "b", december(1)),
    ("Tied", None, "", december(1)),
    (None, 2, None, december(1)),
]
SUPERSEDED_ROWS = [
    ("late", 9, "z", december(1)),
    ("tied", 1, "B", december(1)),
    ("tied", None, "z", december(1)),
    ("Tied", None, None, december(1)),
    (None, 1, "z", december(1)),
]


def test_returns_entire_latest_row_regardless_of_order_and_duplicates(spark):
    for rows in (
        LATEST_ROWS + SUPERSEDED_ROWS,
        (SUPERSEDED_ROWS + LATEST_ROWS) * 2,
        LATEST_ROWS,
    ):
        assert_same_rows(latest_by(make_df(spark, COLUMNS, rows), ["key"]), LATEST_ROWS)


def test_group_limit_is_applied_before_shuffle(spark):
    df = spark.range(0, 1000, numPartitions=4).withColumn("key", F.col("id") % 2)
    pre_shuffle_plan = get_physical_plan(
        top_per_group(df, ["key"], [F.desc("id")], 5)
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
