"""Batch commands. The ``as_of`` parameter, where present, defaults to the current time."""

from datetime import UTC, date, datetime, timedelta

from tillhouse.cli.reports import AUXILIARY_TABLES, resolve_snapshot
from tillhouse.functions.utc import as_utc
from tillhouse.plans import catch_up as missed_merges
from tillhouse.plans import customers, facts, rollback, silver
from tillhouse.plans.export import export_tables
from tillhouse.policies import LOOKBACK
from tillhouse.quality import cleanup, fact_audits, gate, liveness, raw_audits
from tillhouse.runs.daily import Deliveries, run_daily
from tillhouse.runs.monitoring import STEP_LOG, Monitor, get_operations_warehouse
from tillhouse.sources.folder import attach_tables, table_path
from tillhouse.storage import upkeep
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.feeds import LandingFolder
from tillhouse.tables import ALL_LAYERS


def _as_of_or_now(as_of: datetime | None) -> datetime:
    return as_utc(as_of or datetime.now(UTC))


def adopt(warehouse: Warehouse, folder: str) -> None:
    """Register a folder's existing <table>.parquet data in the warehouse without copying it."""
    fs = HadoopFileSystem(warehouse.spark, folder)
    existing_tables = [
        table for table in ALL_LAYERS if fs.exists(table_path(folder, table))
    ]
    if not existing_tables:
        raise SystemExit(f"no table of the warehouse was found in {folder}")
    attach_tables(warehouse, folder, *existing_tables)


def daily(
    warehouse: Warehouse,
    orders: str | None = None,
    profiles: str | None = None,
    stock: str | None = None,
    delivery_log: str | None = None,
    unfinished: str | None = None,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    audits: bool = True,
    clean: bool = False,
    retry_minutes: float = 5,
) -> None:
    """Ingest new files, update all tables, run quality checks and publish.

    Pass the landing folders for web orders, customer profiles and stock counts, omitting any that
    a stream already consumes. Use --unfinished to give a file name pattern for incomplete uploads.
    With --clean, rows that fail a check are quarantined and the rest are published. If a run is
    interrupted, rerun the command to resume it.
    """
    paths = (orders, profiles, stock)
    folders = (
        path and LandingFolder(path, delivery_log, unfinished=unfinished)
        for path in paths
    )
    monitor = Monitor(warehouse, first_pause=timedelta(minutes=retry_minutes))
    run_daily(
        warehouse,
        Deliveries(*folders),
        _as_of_or_now(as_of),
        lookback,
        monitor,
        audits,
        clean,
    )


def load_sales(
    warehouse: Warehouse,
    start: datetime | None = None,
    end: datetime | None = None,
    strict: bool = False,
) -> None:
    """Standardise and load the raw sales in an ingestion range that are not yet in silver."""
    silver.load_sales(warehouse, start, end, strict)


def reload_stock(warehouse: Warehouse, days: list[date]) -> None:
    """Rebuild the stock snapshots for the given days from the raw exports."""
    silver.reload_stock(warehouse, days)


def merge_facts(
    warehouse: Warehouse, as_of: datetime | None = None, lookback: timedelta = LOOKBACK
) -> None:
    """Merge the silver rows in the lookback window into the fact table."""
    facts.merge_facts(warehouse, _as_of_or_now(as_of), lookback)


def refresh_profiles(warehouse: Warehouse, as_of: datetime | None = None) -> None:
    """Overwrite the current profiles table, flagging active customers."""
    customers.refresh_profiles(warehouse, _as_of_or_now(as_of).date())


def reconcile(warehouse: Warehouse, as_of: datetime | None = None) -> None:
    """Reconcile deduplicated silver with gold and store the report for finance."""
    fact_audits.store_reconciliation(warehouse, _as_of_or_now(as_of).date())


def export(warehouse: Warehouse, location: str, unpublished: bool = False) -> None:
    """Export published tables as Parquet to a new folder under --location and print its path."""
    print(export_tables(resolve_snapshot(warehouse, unpublished), location))


def check_feeds(warehouse: Warehouse, as_of: datetime | None = None) -> None:
    """Raise or clear stale feed alerts, and fail if any alert is open."""
    if stale_feeds := liveness.check_feeds(warehouse, _as_of_or_now(as_of)):
        raise SystemExit(f"quiet feeds: {', '.join(stale_feeds)}")


def compact(warehouse: Warehouse, more_than: int = 10) -> None:
    """Compact partitions that have corrections or whose folder count exceeds --more-than."""
    for table in (*ALL_LAYERS, *AUXILIARY_TABLES):
        upkeep.compact(warehouse, table, more_than)
    upkeep.compact(get_operations_warehouse(warehouse), STEP_LOG, more_than)


def unused_folders(warehouse: Warehouse, keep: timedelta = timedelta(days=7)) -> None:
    """List the folders not referenced by any recent version or by the published version."""
    unreferenced_dirs = upkeep.find_unreferenced_dirs(
        warehouse, keep, gate.get_published_snapshot(warehouse)
    )
    for folder in unreferenced_dirs + upkeep.find_unreferenced_dirs(
        get_operations_warehouse(warehouse), keep
    ):
        print(folder)


COMMANDS = (
    adopt,
    daily,
    load_sales,
    silver.load_stock,
    reload_stock,
    customers.update_history,
    customers.replay_history_backlog,
    customers.rebuild_history,
    merge_facts,
    missed_merges.catch_up,
    facts.repair_facts,
    facts.replay_sales,
    rollback.roll_back_load,
    refresh_profiles,
    reconcile,
    raw_audits.quarantine_rejects,
    cleanup.clean_up_facts,
    cleanup.clean_up_profiles,
    gate.publish,
    export,
    check_feeds,
    compact,
    unused_folders,
)
