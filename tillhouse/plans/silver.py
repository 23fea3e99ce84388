"""Load the raw sales and inventory tables into silver."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from tillhouse.frames import union_all
from tillhouse.plans.progress import mark_loaded, unloaded_rows
from tillhouse.sources.sales import SALES_FEEDS, SalesFeed
from tillhouse.sources.stock import clean_stock
from tillhouse.storage.table import NULL_PARTITION
from tillhouse.storage.upkeep import merge_segments
from tillhouse.storage.warehouse import Draft, Warehouse
from tillhouse.tables import INVENTORY_RAW, SILVER_INVENTORY, SILVER_TRANSACTIONS


def load_sales(
    warehouse: Warehouse,
    start: datetime | None = None,
    end: datetime | None = None,
    strict: bool = False,
    feeds: Sequence[SalesFeed] = SALES_FEEDS,
) -> None:
    """Append the raw sales ingested in ``[start, end)`` to silver, keeping every version.

    Previously loaded rows are skipped, so reruns and overlapping ranges never load a row twice.
    With ``strict``, an unparseable sale timestamp fails the load and nothing is appended.
    """
    with warehouse.draft() as draft:
        standardised_dfs = []
        for feed in feeds:
            raw_df = unloaded_rows(draft.before, feed.raw_table, start, end)
            if raw_df is not None:
                standardised_dfs.append(feed.standardise(raw_df, strict))
                mark_loaded(draft, feed.raw_table, start, end)
        if standardised_dfs:
            draft.append(SILVER_TRANSACTIONS, union_all(standardised_dfs))
    merge_segments(warehouse, SILVER_TRANSACTIONS)


def _rebuild_stock_partitions(draft: Draft, partitions: set[str]) -> None:
    inventory_df = clean_stock(draft.before.read(INVENTORY_RAW, partitions))
    draft.replace_partitions(SILVER_INVENTORY, inventory_df, partitions)


def load_stock(warehouse: Warehouse) -> None:
    """Rebuild the inventory snapshot for each date partition that has new raw rows."""
    with warehouse.draft() as draft:
        raw_df = unloaded_rows(draft.before, INVENTORY_RAW)
        if raw_df is not None:
            _rebuild_stock_partitions(
                draft, INVENTORY_RAW.partitions_of(raw_df) - {NULL_PARTITION}
            )
            mark_loaded(draft, INVENTORY_RAW)


def reload_stock(warehouse: Warehouse, days: Iterable[date]) -> None:
    """Overwrite the snapshots for ``days`` from the raw table, leaving other partitions unchanged."""
    with warehouse.draft() as draft:
        _rebuild_stock_partitions(draft, {day.isoformat() for day in days})
