"""Streaming jobs that load sales into silver or deduplicate them to their latest version."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tillhouse.functions.sales import SALE_ID
from tillhouse.plans.silver import load_sales
from tillhouse.sources.sales import POS_FEED, ECOM_FEED
from tillhouse.storage.scratch import scratch_tables
from tillhouse.storage.warehouse import Draft, Warehouse
from tillhouse.streaming.feeds import Feed, LandingFolder
from tillhouse.streaming.job import StreamJob, make_truncate_callback
from tillhouse.streaming.landing import order_landing, till_landing_job
from tillhouse.streaming.versions import version_feed
from tillhouse.tables import SILVER_TRANSACTIONS

LATEST_TILL_SALES = replace(SILVER_TRANSACTIONS, name="latest_till_sales")


def orders_to_silver(warehouse: Warehouse, folder: LandingFolder) -> StreamJob:
    """Ingest each new order file and immediately load it into silver.

    Both steps share their progress with the daily run, so it will not reprocess these rows.
    """
    return replace(
        order_landing(warehouse, folder),
        then=lambda: load_sales(warehouse, feeds=[ECOM_FEED]),
    )


def till_messages_to_silver(warehouse: Warehouse, messages: Feed) -> StreamJob:
    """Ingest POS messages and immediately load them into silver, like ``orders_to_silver``."""
    return replace(
        till_landing_job(warehouse, messages),
        then=lambda: load_sales(warehouse, feeds=[POS_FEED]),
    )


def raw_tills_to_silver(warehouse: Warehouse, raw: Feed) -> StreamJob:
    """Standardise an external raw POS table into silver, dropping invalid payloads."""

    def append_batch(draft: Draft, batch: DataFrame) -> None:
        draft.append(SILVER_TRANSACTIONS, POS_FEED.standardise(batch))

    return StreamJob("raw_tills_to_silver", raw, warehouse, append_batch)


def latest_till_sales(warehouse: Warehouse, raw: Feed) -> StreamJob:
    """Maintain the latest version of every POS transaction in ``LATEST_TILL_SALES``.

    Each batch writes only the changed rows, without reading the target table.
    """

    def upsert(draft: Draft, changes: DataFrame) -> None:
        with scratch_tables(warehouse.spark) as materialize:
            draft.amend(LATEST_TILL_SALES, materialize(changes))

    sales = POS_FEED.standardise(raw.row_stream())
    feed = version_feed(sales, LATEST_TILL_SALES, SALE_ID)
    return StreamJob(
        "latest_till_sales",
        feed,
        warehouse,
        upsert,
        make_truncate_callback(LATEST_TILL_SALES),
    )
