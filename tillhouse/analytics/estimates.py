"""Approximate dashboard metrics that use sketches to avoid shuffling every customer or amount."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.customers import dated_purchases
from tillhouse.frames import select_constants, union_all
from tillhouse.functions.money import MONEY, coalesce_zero
from tillhouse.functions.sales import channel, is_purchase
from tillhouse.functions.utc import month_of
from tillhouse.functions.values import all_not_null
from tillhouse.policies import ACTIVE_MONTHS

# 2^14 HyperLogLog (HLL) registers: at most 8 kB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Below this limit, a scale-9 decimal has at most 15 digits and round-trips through a double.
_DOUBLE_EXACT_LIMIT = 1_000_000

_ID_COLUMNS = ("customer_id", "store_id", "product_id")


def _buyer_sketch() -> Column:
    return F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers")


def _estimate_distinct_buyers() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("buyers"))


def customer_reach(facts: DataFrame) -> DataFrame:
    """Estimate monthly distinct buyers per store, and overall by merging the stores' sketches."""
    store_sketches = (
        dated_purchases(facts)
        .groupBy(month_of("sale_date").alias("month"), "store_id")
        .agg(F.count("*").alias("purchases"), _buyer_sketch())
    )
    store_id = F.when(F.col("scope") == "store", F.col("store_id")).alias("store_id")
    return (
        store_sketches.withColumn("scope", F.explode(F.lit(["store", "all"])))
        .groupBy("scope", "month", store_id)
        .agg(
            F.sum("purchases").alias("purchases"),
            _estimate_distinct_buyers().alias("customers"),
        )
    )


def daily_active_customers(facts: DataFrame, year: int) -> DataFrame:
    """Estimate trailing six-month distinct buyers for each day of a year, per channel and overall.

    Each window consists of a partial first month, several full months and a partial last month.
    Running unions of daily sketches cover these segments, so a window merges 7 sketches, not 184.
    """
    year_start = F.lit(date(year, 1, 1))
    year_end = F.lit(date(year, 12, 31))
    lookback_start = F.add_months(year_start, -ACTIVE_MONTHS)
    sale_date = F.col("sale_date")
    dates = select_constants(
        facts.sparkSession,
        F.explode(F.sequence(lookback_start, year_end)).alias("sale_date"),
    )
    date_spine = dates.withColumn(
        "channel", F.explode(F.lit(["online", "store", "all"]))
    )
    daily_sketches = (
        dated_purchases(facts)
        .filter(sale_date.between(lookback_start, year_end))
        .groupBy(sale_date, channel().alias("channel"))
        .agg(_buyer_sketch())
        .withColumn("channel", F.explode(F.array("channel", F.lit("all"))))
    )

    def running_union(order_by: Column) -> Column:
        window = Window.partitionBy("channel", month_of(sale_date)).orderBy(order_by)
        return F.when(
            F.count("buyers").over(window) > 0, F.hll_union_agg("buyers").over(window)
        )

    segment_sketches = (
        union_all([date_spine, daily_sketches])
        .withColumns(
            {
                "up_to": running_union(sale_date.asc()),
                "from": running_union(sale_date.desc()),
            }
        )
        .filter(F.col("buyers").isNull())
        .unpivot(["sale_date", "channel"], ["up_to", "from"], "side", "buyers")
    )
    months_back = F.col("back")
    segment_date = F.when(
        months_back == ACTIVE_MONTHS, F.col("window_start")
    ).otherwise(
        F.least(F.last_day(F.add_months("as_of_date", -months_back)), "as_of_date")
    )
    required_segments = (
        date_spine.filter(sale_date >= year_start)
        .select(
            sale_date.alias("as_of_date"),
            "channel",
            F.add_months(sale_date, -ACTIVE_MONTHS).alias("window_start"),
            F.explode(F.sequence(F.lit(0), F.lit(ACTIVE_MONTHS))).alias("back"),
        )
        .withColumn("sale_date", segment_date)
        .withColumn(
            "side", F.when(months_back == ACTIVE_MONTHS, "from").otherwise("up_to")
        )
    )
    return (
        required_segments.join(
            segment_sketches, ["sale_date", "channel", "side"], "left"
        )
        .groupBy("as_of_date", "channel", "window_start")
        .agg(coalesce_zero(_estimate_distinct_buyers()).alias("active_customers"))
    )


def sale_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of purchase amounts per month and store.

    Each result is an observed amount. The sketch stores doubles, so amounts large enough to lose
    precision are recovered by a second scan, which Parquet statistics prune almost entirely.
    """
    amount = F.col("sale_amount")
    purchases = facts.filter(
        is_purchase() & all_not_null("sale_date", "sale_amount")
    ).select(
        month_of("sale_date").alias("month"),
        "store_id",
        amount,
        amount.cast("double").alias("near"),
    )
    quantiles_agg = F.percentile_approx(
        "near", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    approx_quantiles = (
        purchases.groupBy("month", "store_id")
        .agg(F.count("*").alias("purchases"), quantiles_agg.alias("quantiles"))
        .select("*", F.posexplode("quantiles").alias("which", "near"))
    )
    join_key = F.struct("month", "store_id", "near").alias("place")
    large_amounts = (
        purchases.filter(
            (amount >= _DOUBLE_EXACT_LIMIT) | (amount <= -_DOUBLE_EXACT_LIMIT)
        )
        .groupBy(join_key)
        .agg(F.min(amount).alias("exact"))
    )
    exact = F.coalesce("exact", F.col("near").try_cast(MONEY))
    columns = [
        F.max(F.when(F.col("which") == i, exact)).alias(q)
        for i, q in enumerate(_QUANTILES)
    ]
    return (
        approx_quantiles.withColumn("place", join_key)
        .join(large_amounts, "place", "left")
        .groupBy("month", "store_id", "purchases")
        .agg(*columns)
    )


def heavy_hitters(facts: DataFrame, inverse_support: int = 100) -> DataFrame:
    """Find the customers, stores and products in at least ``1 / inverse_support`` of all rows.

    The first pass uses a fixed number of counters to find candidates, with no false negatives.
    The second counts only those, so the counts are exact and neither pass shuffles the long tail.
    """
    candidates = facts.freqItems(_ID_COLUMNS, support=1 / (inverse_support + 1)).first()
    candidate_structs = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.when(F.col(name).isin(ids), F.col(name)).alias("id"),
        )
        for name, ids in zip(_ID_COLUMNS, candidates, strict=True)
    ]
    return (
        facts.select(F.inline(F.array(*candidate_structs)))
        .filter(all_not_null("id"))
        .groupBy("dimension", "id")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", facts.agg(F.count("*")).scalar())
        .filter(F.col("estimated_rows") * inverse_support >= F.col("total_rows"))
    )
