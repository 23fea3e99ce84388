"""Live sales and data quality aggregates that stay exact for arbitrarily late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.profiles import current_profile
from tillhouse.functions.money import MONEY
from tillhouse.functions.sales import SALE_ID, net_amount
from tillhouse.functions.utc import (
    HOUR,
    month_of,
    period_start,
    shift_timestamp,
    utc_date,
)
from tillhouse.functions.values import all_not_null
from tillhouse.operators.latest import VERSION
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.merge import net_delta
from tillhouse.policies import LOOKBACK
from tillhouse.quality import checks
from tillhouse.sources.sales import POS_FEED
from tillhouse.storage.scratch import scratch_tables
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Draft, Warehouse
from tillhouse.streaming.feeds import Feed
from tillhouse.streaming.job import StreamJob, make_truncate_callback
from tillhouse.streaming.sums import upsert_totals
from tillhouse.streaming.versions import version_feed
from tillhouse.tables import CUSTOMER_HISTORY, SILVER_TRANSACTIONS

STORE_DAY_KEY = ("sale_date", "store_id")

TILL_METRICS = Table(
    "till_metrics",
    {
        "sale_date": "date",
        "store_id": "bigint",
        "events": "bigint",
        "gross_amount": MONEY,
        "return_amount": MONEY,
        "late_events": "bigint",
    },
    partition="month",
    derive=lambda: month_of("sale_date"),
)

CORRECTED_TOTALS = Table(
    "corrected_totals",
    {
        "sale_date": "date",
        "store_id": "bigint",
        "transactions": "bigint",
        "net_amount": MONEY,
    },
    partition="month",
    derive=lambda: month_of("sale_date"),
)

TIER_SALES = Table(
    "tier_sales",
    {
        "hour_start": "timestamp",
        "country": "string",
        "loyalty_tier": "string",
        "events": "bigint",
        "net_amount": MONEY,
    },
    partition="month",
    derive=lambda: month_of(utc_date("hour_start")),
)

TILL_QUALITY = Table(
    "till_quality",
    {
        "hour_start": "timestamp",
        "messages": "bigint",
        "missing_id": "bigint",
        "null_customer": "bigint",
        "negative_amount": "bigint",
        "bad_quantity": "bigint",
        "status": "string",
    },
    partition="month",
    derive=lambda: month_of(utc_date("hour_start")),
)

RECEIVED_ROWS = Table(
    "received_rows", {"follower": "string", "sale_date": "date", "rows": "bigint"}
)

_ROW_CHECKS = {
    "null_customer": checks.CUSTOMER_NOT_NULL,
    "negative_amount": checks.AMOUNT_NOT_NEGATIVE,
    "bad_quantity": checks.QUANTITY_POSITIVE,
}


def till_metrics(warehouse: Warehouse, raw: Feed) -> StreamJob:
    """Aggregate POS events and sales by day and store; count those past the lookback separately."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        is_late = F.col(VERSION) > shift_timestamp("sale_ts", LOOKBACK)
        amount = F.col("sale_amount")
        is_return = F.col("is_return")
        deltas = (
            POS_FEED.standardise(batch)
            .filter(all_not_null("sale_ts"))
            .select(
                "sale_date",
                "store_id",
                F.when(~is_late, 1).alias("events"),
                F.when(~is_late & ~is_return, amount).alias("gross_amount"),
                F.when(~is_late & is_return, amount).alias("return_amount"),
                F.when(is_late, 1).alias("late_events"),
            )
        )
        upsert_totals(draft, TILL_METRICS, STORE_DAY_KEY, deltas)

    return StreamJob(
        "till_metrics",
        raw,
        warehouse,
        process_batch,
        make_truncate_callback(TILL_METRICS),
    )


def _drop_empty_totals(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("transactions") > 0)


def compute_deltas(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each change record's signed contribution to the totals for its day and store."""
    count = net_delta(F.lit(1)).alias("transactions")
    amount = net_delta(net_amount()).alias("net_amount")
    return changes.select(*STORE_DAY_KEY, count, amount, *extra_columns)


def corrected_totals(warehouse: Warehouse, sales: Feed) -> StreamJob:
    """Maintain net sales per day and store, retracting superseded versions of each sale."""

    def process_batch(draft: Draft, changes: DataFrame) -> None:
        upsert_totals(
            draft,
            CORRECTED_TOTALS,
            STORE_DAY_KEY,
            compute_deltas(changes),
            _drop_empty_totals,
        )

    feed = version_feed(sales.row_stream(), SILVER_TRANSACTIONS, SALE_ID)
    return StreamJob(
        "corrected_totals",
        feed,
        warehouse,
        process_batch,
        make_truncate_callback(CORRECTED_TOTALS),
    )


def tier_sales(warehouse: Warehouse, sales: Feed) -> StreamJob:
    """Maintain hourly net sales by the customer's country and loyalty tier at processing time."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        with scratch_tables(warehouse.spark) as materialize:
            hourly_sales = materialize(
                batch.filter(all_not_null("sale_ts"))
                .groupBy(
                    "customer_id", period_start("sale_ts", HOUR).alias("hour_start")
                )
                .agg(
                    F.count("*").alias("events"),
                    F.sum(net_amount()).alias("net_amount"),
                )
            )
            customer_ids = hourly_sales.select("customer_id").distinct()
            history = draft.before.read(CUSTOMER_HISTORY)
            matched_history = lookup_join(
                history, customer_ids, ["customer_id"], "left_semi"
            )
            profiles = current_profile(matched_history, "country", "loyalty_tier")
            deltas = hourly_sales.join(profiles, "customer_id", "left").drop(
                "customer_id"
            )
            upsert_totals(
                draft, TIER_SALES, ["hour_start", "country", "loyalty_tier"], deltas
            )

    return StreamJob(
        "tier_sales",
        sales,
        warehouse,
        process_batch,
        make_truncate_callback(TIER_SALES),
    )


def _with_status(totals: DataFrame) -> DataFrame:
    issue_count = sum(map(F.col, _ROW_CHECKS), F.col("missing_id"))
    return totals.withColumn("status", checks.status(issue_count))


def till_quality(warehouse: Warehouse, raw: Feed) -> StreamJob:
    """Count row-level check failures in POS messages per hour, ahead of the daily quality gate."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        rules = checks.TRANSACTION_CHECKS.offends
        has_id = all_not_null(SALE_ID)
        deltas = POS_FEED.standardise_all(batch).select(
            period_start(VERSION, HOUR).alias("hour_start"),
            F.lit(1).alias("messages"),
            F.when(~has_id, 1).alias("missing_id"),
            *(
                F.when(has_id & F.expr(rules[c]), 1).alias(name)
                for name, c in _ROW_CHECKS.items()
            ),
        )
        upsert_totals(draft, TILL_QUALITY, ["hour_start"], deltas, _with_status)

    return StreamJob(
        "till_quality",
        raw,
        warehouse,
        process_batch,
        make_truncate_callback(TILL_QUALITY),
    )


def received_rows_job(
    warehouse: Warehouse, sales: Feed, job_name: str = "received_rows"
) -> StreamJob:
    """Record each batch's row count per sale date to verify a feed's exactly-once delivery."""

    def record_row_counts(draft: Draft, batch: DataFrame) -> None:
        counts = batch.groupBy("sale_date").agg(F.count("*").alias("rows"))
        draft.append(RECEIVED_ROWS, counts.withColumn("follower", F.lit(job_name)))

    return StreamJob(job_name, sales, warehouse, record_row_counts)
