"""Best-selling products over a 24-hour window that slides every six hours.

Late data can change any product's rank in any window, so totals are stored for all products.
Storing them per six-hour pane instead of per window takes a quarter of the rows. Each batch
re-ranks only the windows that contain its panes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY
from tillhouse.functions.sales import is_purchase
from tillhouse.functions.utc import (
    DAY,
    month_of,
    period_start,
    shift_timestamp,
    utc_date,
)
from tillhouse.functions.values import all_not_null
from tillhouse.operators.latest import top_per_group
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import scratch_tables
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Draft, Warehouse
from tillhouse.streaming.feeds import Feed
from tillhouse.streaming.job import StreamJob, make_truncate_callback
from tillhouse.streaming.sums import sum_by

_PANE_DURATION = timedelta(hours=6)
_PANE_KEY = ("pane_start", "product_id")
_TOTALS_SCHEMA = {
    "product_id": "bigint",
    "total_quantity": "bigint",
    "total_sale_amount": MONEY,
}

PRODUCT_PANES = Table(
    "product_panes",
    {"pane_start": "timestamp", **_TOTALS_SCHEMA},
    partition="pane_date",
    derive=lambda: utc_date("pane_start"),
)

TRENDING_PRODUCTS = Table(
    "trending_products",
    {"window_start": "timestamp", "position": "int", **_TOTALS_SCHEMA},
    partition="month",
    derive=lambda: month_of(utc_date("window_start")),
)


def _explode_windows(panes: DataFrame) -> DataFrame:
    """Explode each row into one row per sliding window that contains its pane."""
    starts = F.array(
        *(
            shift_timestamp("pane_start", -offset * _PANE_DURATION)
            for offset in range(DAY // _PANE_DURATION)
        )
    )
    return panes.withColumn("window_start", F.explode(starts)).drop("pane_start")


def _get_pane_dates(windows: DataFrame) -> set[str]:
    """Return the date partitions that contain the panes of the given windows."""
    bounds = F.array(
        "window_start", shift_timestamp("window_start", DAY - _PANE_DURATION)
    )
    return PRODUCT_PANES.partitions_of(
        windows.select(F.explode(bounds).alias("pane_start"))
    )


def _aggregate_by_pane(sales: DataFrame) -> DataFrame:
    purchases = sales.filter(
        is_purchase() & all_not_null("sale_ts", "product_id")
    ).select(
        period_start("sale_ts", _PANE_DURATION).alias("pane_start"),
        "product_id",
        F.col("quantity").alias("total_quantity"),
        F.col("sale_amount").alias("total_sale_amount"),
    )
    return sum_by(purchases, _PANE_KEY)


def _rerank_windows(draft: Draft, windows: DataFrame, count: int) -> None:
    """Recompute the given windows' top products, including the draft's uncommitted pane updates."""
    panes = draft.read(PRODUCT_PANES, _get_pane_dates(windows))
    window_panes = lookup_join(
        _explode_windows(panes), windows, ["window_start"], "left_semi"
    )
    totals = sum_by(window_panes, ["window_start", "product_id"])
    sort_order = [F.desc("total_sale_amount"), F.asc("product_id")]
    ranked = top_per_group(totals, ["window_start"], sort_order, count)
    partitions = TRENDING_PRODUCTS.partitions_of(windows)
    unchanged = draft.read(TRENDING_PRODUCTS, partitions).join(
        windows, "window_start", "left_anti"
    )
    draft.replace_partitions(
        TRENDING_PRODUCTS, unchanged.unionByName(ranked), partitions
    )


def trending_products(warehouse: Warehouse, sales: Feed, count: int = 5) -> StreamJob:
    """Maintain each window's top ``count`` products by sale amount in ``TRENDING_PRODUCTS``."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        with scratch_tables(warehouse.spark) as materialize:
            batch_panes = materialize(_aggregate_by_pane(batch))
            partitions = PRODUCT_PANES.partitions_of(batch_panes)
            panes = draft.read(PRODUCT_PANES, partitions).unionByName(batch_panes)
            draft.replace_partitions(
                PRODUCT_PANES, sum_by(panes, _PANE_KEY), partitions
            )
            windows = materialize(
                _explode_windows(batch_panes.select("pane_start")).distinct()
            )
            _rerank_windows(draft, windows, count)

    truncate = make_truncate_callback(PRODUCT_PANES, TRENDING_PRODUCTS)
    return StreamJob("trending_products", sales, warehouse, process_batch, truncate)
