"""Customer lifetime value, activity and retention reports.

Every report aggregates the facts by customer before joining or sorting, so a hot key such as a
shared guest account does not cause skew.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.profiles import current_profile
from tillhouse.frames import select_constants, union_all
from tillhouse.functions.money import total
from tillhouse.functions.sales import is_purchase, is_recent, net_amount, signed
from tillhouse.functions.utc import month_index, month_of
from tillhouse.functions.values import all_not_null
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ranking import with_descending_rank, with_grades
from tillhouse.policies import ACTIVE_MONTHS, ONLINE_STORE_ID
from tillhouse.storage.scratch import checkpoint

_RFM_GRADES = 5


def dated_purchases(facts: DataFrame) -> DataFrame:
    """Filter to purchases with a non-null customer ID and sale date."""
    return facts.filter(is_purchase() & all_not_null("customer_id", "sale_date"))


def last_purchases(facts: DataFrame) -> DataFrame:
    """Return the latest purchase date for each customer."""
    last_purchase_date = F.max("sale_date").alias("last_purchase_date")
    return dated_purchases(facts).groupBy("customer_id").agg(last_purchase_date)


def count_active_big_spenders(
    facts: DataFrame,
    profiles: DataFrame,
    as_of: date,
    tier: str = "Gold",
    threshold: int = 100,
) -> DataFrame:
    """Count the active ``customers`` in a tier who have ever made a purchase above a threshold."""
    is_recent_sale = is_recent(as_of)
    is_large_sale = F.col("sale_amount") > threshold
    qualifying_buyers = (
        facts.filter(is_purchase() & (is_recent_sale | is_large_sale))
        .groupBy("customer_id")
        .agg((F.bool_or(is_recent_sale) & F.bool_or(is_large_sale)).alias("qualifies"))
        .filter("qualifies")
    )
    tier_members = (
        profiles.filter(F.col("loyalty_tier") == tier).select("customer_id").distinct()
    )
    return qualifying_buyers.join(tier_members, "customer_id").agg(
        F.count("*").alias("customers")
    )


def lifetime_values(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return CLV (sales minus returns) for each profile row with transactions, highest first."""
    clv = facts.groupBy("customer_id").agg(
        F.sum(signed("sale_amount")).alias("clv_amount")
    )
    countries = profiles.select("customer_id", "country")
    profiles_with_clv = lookup_join(countries, clv, ["customer_id"], "inner")
    # Salt the sort key with the partition ID so that identical rows can span range partitions.
    salted = profiles_with_clv.withColumn("_task", F.spark_partition_id())
    return salted.orderBy(F.desc_nulls_last("clv_amount"), "customer_id", "_task").drop(
        "_task"
    )


def values_since_registration(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Rank customers by net sales on or after their registration date."""
    daily_net = facts.groupBy("customer_id", "sale_date").agg(
        F.sum(net_amount()).alias("net")
    )
    clv = (
        daily_net.join(
            current_profile(history, "registration_date", "country"), "customer_id"
        )
        .filter(F.col("sale_date") >= F.col("registration_date"))
        .groupBy("customer_id", "country")
        .agg(total("net").alias("clv_amount"))
    )
    return with_descending_rank(checkpoint(clv), "clv_amount", "clv_rank")


def active_base_by_month(facts: DataFrame, year: int) -> DataFrame:
    """Count active, gained and lapsed customers at each month boundary of a year.

    Each customer's purchase months are encoded as a bitmask, so all thirteen dates are computed
    from a single shuffle.
    """
    year_start = date(year, 1, 1)
    lookback_start = F.add_months(F.lit(year_start), -ACTIVE_MONTHS - 1)
    bit_index = month_index("sale_date") - month_index(lookback_start)
    customer_masks = (
        dated_purchases(facts)
        .filter(F.col("sale_date").between(lookback_start, date(year, 12, 31)))
        .groupBy("customer_id")
        .agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1), bit_index)).alias("months")
        )
    )
    month_offsets = F.explode(F.sequence(F.lit(0), F.lit(12))).alias("turn")
    mask_counts = customer_masks.groupBy("months").count().select("*", month_offsets)
    shifted_mask = F.call_function("shiftright", F.col("months"), F.col("turn"))
    window_mask = 2**ACTIVE_MONTHS - 1
    was_active = shifted_mask.bitwiseAND(window_mask) != 0
    is_active = shifted_mask.bitwiseAND(window_mask << 1) != 0
    return (
        union_all([mask_counts, select_constants(facts.sparkSession, month_offsets)])
        .groupBy(F.add_months(F.lit(year_start), F.col("turn")).alias("as_of_date"))
        .agg(
            total(F.when(is_active, F.col("count"))).alias("active"),
            total(F.when(is_active & ~was_active, F.col("count"))).alias("gained"),
            total(F.when(was_active & ~is_active, F.col("count"))).alias("lapsed"),
        )
    )


def retention_by_cohort(facts: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of first purchase."""
    customer_months = (
        dated_purchases(facts)
        .groupBy("customer_id", month_of("sale_date").alias("month"))
        .agg(F.sum("sale_amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_totals = customer_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("customers"), total("amount").alias("sale_amount")
    )
    size = F.first("customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_totals.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        "sale_amount",
    )


def rfm(facts: DataFrame, as_of: date) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5 by percentile rank.

    Scores are exact, and tied values get the same score.
    """
    customer_metrics = checkpoint(
        dated_purchases(facts)
        .filter(F.col("sale_date") < as_of)
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_purchase_date"),
            F.count_distinct("sale_date").alias("purchase_days"),
            total("sale_amount").alias("spend"),
        )
    )
    measures = {
        "recency_score": F.unix_date("last_purchase_date"),
        "frequency_score": F.col("purchase_days"),
        "monetary_score": F.col("spend"),
    }
    return with_grades(customer_metrics, measures, _RFM_GRADES)


def channel_mix(facts: DataFrame) -> DataFrame:
    """Return each customer's online and in-store spend, and the store where they buy most often."""
    customer_store_totals = (
        facts.filter(is_purchase() & all_not_null("customer_id", "store_id"))
        .groupBy("customer_id", "store_id")
        .agg(F.count("*").alias("purchases"), F.sum("sale_amount").alias("amount"))
    )
    is_online = F.col("store_id") == ONLINE_STORE_ID
    home_store = F.min(F.when(~is_online, F.struct(-F.col("purchases"), "store_id")))
    segment = (
        F.when(F.bool_and(is_online), "online_only")
        .when(F.bool_or(is_online), "both")
        .otherwise("store_only")
    )
    return customer_store_totals.groupBy("customer_id").agg(
        total(F.when(is_online, F.col("amount"))).alias("online_amount"),
        total(F.when(~is_online, F.col("amount"))).alias("store_amount"),
        F.count_if(~is_online).alias("stores_visited"),
        home_store["store_id"].alias("home_store_id"),
        segment.alias("segment"),
    )
