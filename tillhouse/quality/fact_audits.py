"""Audits of the fact table against silver, the customer history and historical volumes."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.money import MONEY, subtract_money, total
from tillhouse.functions.sales import SALE_ID, channel, net_amount
from tillhouse.functions.utc import as_utc, utc_date
from tillhouse.functions.values import all_not_null
from tillhouse.operators.daily import daily_totals
from tillhouse.operators.latest import VERSION
from tillhouse.operators.lookup import lookup_join, broadcast_if_small
from tillhouse.policies import LOOKBACK
from tillhouse.quality.checks import TRANSACTION_CHECKS
from tillhouse.sources.sales import latest_versions
from tillhouse.storage.scratch import checkpoint
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.tables import GOLD_TRANSACTIONS, SILVER_TRANSACTIONS

RECONCILIATIONS = Table(
    "reconciliations",
    {
        "run_date": "date",
        "sale_date": "date",
        "channel": "string",
        "silver_rows": "bigint",
        "gold_rows": "bigint",
        "silver_net": MONEY,
        "gold_net": MONEY,
        "net_difference": MONEY,
        "status": "string",
    },
    partition="run_date",
)


def reconcile(silver: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare row counts and net sales of deduplicated silver and gold by sale date and channel."""
    combined = union_all(
        df.select("sale_date", channel().alias("channel"), net_amount().alias(layer))
        for layer, df in (("silver", latest_versions(silver)), ("gold", facts))
    )
    totals = combined.groupBy("sale_date", "channel").agg(
        F.count("silver").alias("silver_rows"),
        F.count("gold").alias("gold_rows"),
        total("silver").alias("silver_net"),
        total("gold").alias("gold_net"),
    )
    difference = subtract_money(F.col("gold_net"), F.col("silver_net"))
    status = (
        F.when(F.col("gold_rows") == 0, "silver_only")
        .when(F.col("silver_rows") == 0, "gold_only")
        .when(
            (F.col("silver_rows") == F.col("gold_rows")) & (difference == 0), "balanced"
        )
        .otherwise("different")
    )
    return totals.withColumns({"net_difference": difference, "status": status})


def store_reconciliation(warehouse: Warehouse, run_date: date) -> None:
    """Write the reconciliation to ``RECONCILIATIONS``, overwriting the ``run_date`` partition."""
    with warehouse.draft() as draft:
        read = draft.before.read
        report = reconcile(read(SILVER_TRANSACTIONS), read(GOLD_TRANSACTIONS))
        dated_report = report.withColumn("run_date", F.lit(run_date))
        draft.replace_partitions(RECONCILIATIONS, dated_report, {run_date.isoformat()})


def issues_by_load(facts: DataFrame) -> DataFrame:
    """Return the row count and net amount failing each check, by ingestion date and channel."""
    load_keys = (utc_date(VERSION).alias("ingestion_date"), channel().alias("channel"))
    return (
        TRANSACTION_CHECKS.violations(facts)
        .groupBy(*load_keys, "check_name")
        .agg(F.count("*").alias("row_count"), total(net_amount()).alias("net_amount"))
    )


def find_missed_by_lookback(
    silver: DataFrame, facts: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return transactions that are missing or outdated in gold and predate the lookback window."""
    before_lookback = latest_versions(silver).filter(
        F.col(VERSION) < as_utc(as_of) - lookback
    )
    gold_versions = facts.groupBy(SALE_ID).agg(F.max(VERSION).alias("gold_ingested"))
    is_missing = F.col("gold_ingested").isNull()
    return (
        before_lookback.join(gold_versions, SALE_ID, "left")
        .filter(is_missing | (F.col("gold_ingested") < F.col(VERSION)))
        .select(
            SALE_ID,
            F.when(is_missing, "missing").otherwise("outdated").alias("problem"),
            F.col(VERSION).alias("silver_ingested"),
            "gold_ingested",
            "sale_date",
            "sale_amount",
        )
    )


def find_customers_without_profile(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Return customers with sales but no current profile. All customer reports exclude them."""
    sales = (
        facts.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("row_count"),
            total(net_amount()).alias("net_amount"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )
    current_counts = history.groupBy("customer_id").agg(
        F.count_if("is_current").alias("current_rows")
    )
    has_history = F.col("current_rows").isNotNull()
    return (
        sales.join(current_counts, "customer_id", "left")
        .filter(~has_history | (F.col("current_rows") == 0))
        .select("customer_id", has_history.alias("has_history"), *sales.columns[1:])
    )


def find_anomalous_store_days(
    facts: DataFrame, year: int, weeks: int = 8, sigmas: int = 4
) -> DataFrame:
    """Return store days in ``year`` whose row count is far from the trailing same-weekday mean.

    The standard deviation is estimated as the square root of the mean, with the mean floored at 1.
    The inequality is squared and cross-multiplied so that it uses exact integer arithmetic.
    """
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    counts = daily_totals(
        facts.filter(all_not_null("store_id")),
        "store_id",
        "sale_date",
        F.lit(1),
        year_start - timedelta(weeks=weeks),
        year_end,
    )
    weekday_window = Window.partitionBy("store_id", F.dayofweek("sale_date")).orderBy(
        "sale_date"
    )
    trailing_sum = F.col("before")
    deviation = (F.col("total") * weeks - trailing_sum).cast("decimal(18,0)")
    return (
        counts.withColumn(
            "before", F.sum("total").over(weekday_window.rowsBetween(-weeks, -1))
        )
        .filter(F.col("sale_date") >= year_start)
        .filter(
            deviation * deviation
            > sigmas**2 * weeks * F.greatest(trailing_sum, F.lit(weeks))
        )
        .select(
            "store_id",
            "sale_date",
            F.col("total").alias("row_count"),
            (trailing_sum / weeks).alias("baseline"),
            F.when(deviation > 0, "high").otherwise("low").alias("direction"),
        )
    )


def find_unmatched_facts(facts: DataFrame, silver: DataFrame) -> DataFrame:
    """Return facts that match no silver row, with the type of mismatch.

    Facts ingested before the earliest silver row are skipped. Few facts remain after the anti
    join, so later lookups use only the silver rows with those ids.
    """
    columns = list(GOLD_TRANSACTIONS.columns)
    # Wrap the values in a struct for null-safe equality.
    values = F.struct(
        *(name for name in columns if name not in (SALE_ID, VERSION))
    ).alias("values")
    deliveries = silver.select(SALE_ID, values, VERSION).distinct()
    audited = facts.filter(
        F.col(VERSION) >= silver.agg(F.min(VERSION)).scalar()
    ).select("*", values)
    unmatched = checkpoint(
        lookup_join(audited, deliveries, deliveries.columns, "left_anti")
    )
    unmatched_ids = broadcast_if_small(unmatched.select(SALE_ID).distinct())
    related_silver = lookup_join(silver, unmatched_ids, [SALE_ID], "left_semi")
    last_delivered = related_silver.groupBy(SALE_ID).agg(
        F.max(VERSION).alias("last_delivered")
    )
    silver_values = related_silver.select(
        SALE_ID, values, F.lit(True).alias("known")
    ).distinct()
    problem = (
        F.when(F.col("last_delivered").isNull(), "no_delivery")
        .when(F.col("known"), "restamped")
        .otherwise("altered")
    )
    with_last_delivered = lookup_join(unmatched, last_delivered, [SALE_ID])
    return lookup_join(with_last_delivered, silver_values, [SALE_ID, "values"]).select(
        *columns,
        problem.alias("problem"),
        "last_delivered",
        F.coalesce(F.col("last_delivered") > F.col(VERSION), F.lit(False)).alias(
            "repairable"
        ),
    )
