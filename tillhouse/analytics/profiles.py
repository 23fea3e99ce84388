"""Current profiles, point-in-time profiles and tier transitions from the SCD2 customer history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import ratio
from tillhouse.functions.utc import DAY, MICROSECOND, as_utc, month_of, utc_date
from tillhouse.functions.values import all_not_null
from tillhouse.operators.history import START, is_valid_at, current_rows
from tillhouse.operators.latest import latest_by
from tillhouse.operators.neighbours import with_previous


def current_profile(history: DataFrame, *attributes: str) -> DataFrame:
    """Return the given attributes of each customer's current row, deduplicated for safe joins.

    If several rows are current, keep the latest start, breaking ties by greatest attribute values.
    """
    current = current_rows(history).filter(all_not_null("customer_id"))
    deduplicated = latest_by(current, ["customer_id"], [START, *attributes])
    return deduplicated.select("customer_id", *attributes)


def profiles_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each customer's profile at ``as_of``; ``covering_rows`` > 1 means versions overlap."""
    attributes = ("country", "registration_date", "loyalty_tier")
    return (
        history.filter(all_not_null("customer_id") & is_valid_at(F.lit(as_utc(as_of))))
        .groupBy("customer_id")
        .agg(
            F.max(F.struct(START, *attributes)).alias("row"),
            F.count("*").alias("covering_rows"),
        )
        .select(
            "customer_id",
            *(f"row.{name}" for name in (*attributes, START)),
            "covering_rows",
        )
    )


def tier_transitions(history: DataFrame) -> DataFrame:
    """Count monthly loyalty tier transitions, with the mean days spent in the previous tier."""
    tier_versions = (
        history.filter(all_not_null("customer_id"))
        .groupBy("customer_id", START)
        .agg(F.max("loyalty_tier").alias("tier"))
    )
    previous = F.col("previous")
    tier_periods = (
        with_previous(tier_versions, ["customer_id"], START, ["tier"])
        .filter(previous.isNull() | ~F.col("tier").eqNullSafe(previous["tier"]))
        .drop("previous")
    )
    # Decimal sums are exact, so the mean does not depend on row order.
    duration_micros = (F.unix_micros(START) - F.unix_micros(previous[START])).cast(
        "decimal(20,0)"
    )
    mean_days = ratio(F.sum(duration_micros), F.count("*")) / (DAY // MICROSECOND)
    return (
        with_previous(tier_periods, ["customer_id"], START, ["tier"])
        .filter(previous.isNotNull())
        .groupBy(
            month_of(utc_date(START)).alias("month"),
            previous["tier"].alias("from_tier"),
            F.col("tier").alias("to_tier"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            mean_days.alias("mean_stay_days"),
        )
    )
