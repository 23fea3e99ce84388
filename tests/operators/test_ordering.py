"""Test operators that avoid single-task sorts of a key or table against plain window functions."""

import random
from datetime import date, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.building import december, make_df
from tests.support.comparing import assert_same_rows
from tillhouse.operators.daily import as_of_join, daily_totals
from tillhouse.operators.neighbours import with_next, with_previous
from tillhouse.operators.ranking import (
    with_descending_rank,
    with_grades,
    with_running_totals,
)
from tillhouse.session import temporary_defaults

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_previous_and_next_rows_are_found_within_and_across_time_buckets(spark):
    rng = random.Random(0)
    skewed_rows = [
        (key, december(1) + timedelta(seconds=second), rng.choice([None, 1, 2]))
        for key, count in enumerate([1, 2, 15, 600])
        for second in rng.sample(range(10_000), count)
    ]
    df = make_df(spark, "key int, at timestamp, value int", skewed_rows)
    window = Window.partitionBy("key").orderBy("at")
    for operator, name, offset in (
        (with_previous, "previous", -1),
        (with_next, "next", 1),
    ):
        expected_df = df.select(
            "*", *(F.lead(c, offset).over(window) for c in ("at", "value"))
        )
        actual_df = operator(df, ["key"], "at", ["value"])
        flattened_df = actual_df.selectExpr(
            *df.columns, f"{name}.at AS then", f"{name}.value AS was"
        )
        assert_same_rows(flattened_df, expected_df)


def test_running_totals_and_ranks_continue_across_range_partitions(spark):
    df = spark.range(500).withColumn("value", F.hash("id") % 20)
    order_by = [F.desc("value"), F.asc("id")]
    with temporary_defaults(spark, NO_COALESCE_CONF):
        totals_df = with_running_totals(df, order_by, {"sum": F.col("value")})
        ranked_df = with_descending_rank(df, "value", "rank")
    sums = map(F.sum("value").over, [Window.orderBy(*order_by), Window.partitionBy()])
    assert_same_rows(totals_df, df.select("*", *sums))
    assert_same_rows(
        ranked_df, df.select("*", F.rank().over(Window.orderBy(order_by[0])))
    )


def test_grades_match_rank_based_quantiles(spark):
    measures = {
        "few": F.col("id") % 3,
        "fine": F.expr("CAST(1e20BD + hash(id) % 40 * 0.000000001 AS decimal(38,9))"),
        "tiny": F.expr("CAST(id % 7 * 0.000000001 AS decimal(38,9))"),
    }
    df = spark.range(103)
    ranks = (F.rank().over(Window.orderBy(value)) for value in measures.values())
    expected_df = df.select(
        "id", *(1 + F.floor((rank - 1) * 5 / 103) for rank in ranks)
    )
    assert_same_rows(with_grades(df, measures, 5), expected_df)


def test_as_of_join_returns_latest_state_including_nulls(spark):
    days = [date(2024, 1, day) for day in range(1, 5)]
    df = make_df(
        spark, "key int, day date", [(2, days[3]), *((1, day) for day in days)]
    )
    states_df = make_df(
        spark, "key int, day date, price int", [(1, days[1], 5), (1, days[3], None)]
    )
    actual_df = as_of_join(df, states_df, ["key"], "day").selectExpr(
        "key", "day(day)", "price"
    )
    assert_same_rows(
        actual_df, [(1, 1, None), (1, 2, 5), (1, 3, 5), (1, 4, None), (2, 4, None)]
    )


def test_daily_totals_zero_fill_missing_days_for_every_key(spark):
    first, middle, last = (date(2024, 1, day) for day in (1, 2, 3))
    df = make_df(
        spark, "key int, day date", [(1, middle), (1, middle), (2, None), (3, date.max)]
    )
    expected = [
        (key, day, 2 if (key, day) == (1, middle) else 0)
        for key in (1, 2, 3)
        for day in (first, middle, last)
    ]
    assert_same_rows(daily_totals(df, "key", "day", F.lit(1), first, last), expected)
