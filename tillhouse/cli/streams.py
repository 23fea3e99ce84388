"""Streaming commands. ``every`` is the trigger interval; ``once`` processes only available data."""

from datetime import timedelta
from typing import Literal

from tillhouse.runs.monitoring import Monitor, Step
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import feeds, settled, silence, silver, totals, trending
from tillhouse.streaming.job import TRIGGER_INTERVAL, StreamJob
from tillhouse.streaming.relay import RelayedJob
from tillhouse.tables import ECOM_RAW, POS_RAW, SILVER_TRANSACTIONS

# Maps each live table to its job builder and source table.
LIVE_TABLES = {
    silver.LATEST_TILL_SALES: (silver.latest_till_sales, POS_RAW),
    totals.TILL_METRICS: (totals.till_metrics, POS_RAW),
    totals.TILL_QUALITY: (totals.till_quality, POS_RAW),
    totals.CORRECTED_TOTALS: (totals.corrected_totals, SILVER_TRANSACTIONS),
    totals.TIER_SALES: (totals.tier_sales, SILVER_TRANSACTIONS),
    trending.TRENDING_PRODUCTS: (trending.trending_products, SILVER_TRANSACTIONS),
    silence.STORE_SILENCES: (silence.store_silences, SILVER_TRANSACTIONS),
    settled.SETTLED_SALES: (settled.settled_sales, SILVER_TRANSACTIONS),
}

_STATEFUL_QUERIES = (
    silver.latest_till_sales,
    totals.corrected_totals,
    settled.settled_sales,
)
_LIVE_TABLES_BY_NAME = {table.name: table for table in LIVE_TABLES}
_INITIAL_BACKOFF = timedelta(seconds=10)


def _run(
    job: StreamJob | RelayedJob, target_table: Table, every: str, once: bool
) -> None:
    """Run the stream as a monitored step so it restarts on failure, and log each micro-batch."""
    monitor = Monitor(job.warehouse, first_pause=_INITIAL_BACKOFF)
    monitored_job = monitor.watch(job, [target_table])
    run_stream = monitored_job.drain if once else lambda: monitored_job.follow(every)
    monitor.run(job.name, Step("stream", run_stream))


def stream_tills(
    warehouse: Warehouse,
    source: str,
    topic: str | None = None,
    unfinished: str | None = None,
    every: str = TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Ingest point-of-sale (till) messages and load them into silver.

    --source is a folder of text files with one message per line, or the Kafka broker addresses
    if --topic is set. Files whose names match the --unfinished pattern are skipped.
    """
    spark = warehouse.spark
    if topic:
        feed = feeds.kafka_feed(spark, source, topic)
    else:
        feed = feeds.message_feed(spark, source, unfinished=unfinished)
    _run(silver.till_messages_to_silver(warehouse, feed), POS_RAW, every, once)


def stream_orders(
    warehouse: Warehouse,
    orders: str,
    delivery_log: str | None = None,
    unfinished: str | None = None,
    every: str = TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Ingest web order files as they arrive and load them into silver."""
    folder = feeds.LandingFolder(orders, delivery_log, unfinished=unfinished)
    _run(silver.orders_to_silver(warehouse, folder), ECOM_RAW, every, once)


def stream_live(
    warehouse: Warehouse,
    table: Literal[*_LIVE_TABLES_BY_NAME],
    every: str = TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Keep a live table up to date with its source table, including after a replay."""
    build_job, source_table = LIVE_TABLES[_LIVE_TABLES_BY_NAME[table]]
    if build_job in _STATEFUL_QUERIES:
        job = RelayedJob(warehouse, source_table, build_job)
    else:
        job = build_job(warehouse, feeds.table_feed(warehouse, source_table))
    _run(job, _LIVE_TABLES_BY_NAME[table], every, once)


COMMANDS = (stream_tills, stream_orders, stream_live)
