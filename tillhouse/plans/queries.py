"""Batch job entry points. Each runs on a folder of Parquet tables and returns its output."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.utc import DAY
from tillhouse.periods import AS_OF, AS_OF_DATE
from tillhouse.plans import customers, facts, silver, views
from tillhouse.plans.catch_up import MERGE_LOG, catch_up
from tillhouse.plans.export import export_report, export_tables
from tillhouse.plans.rollback import roll_back_load
from tillhouse.policies import LOOKBACK
from tillhouse.sources.customers import stage_customers
from tillhouse.sources.folder import TableSource, create_warehouse, read_table
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.storage.upkeep import rewrite_table
from tillhouse.tables import (
    CRM_RAW,
    CUSTOMER_HISTORY,
    ECOM_RAW,
    GOLD_PROFILES,
    GOLD_TRANSACTIONS,
    INVENTORY_RAW,
    POS_RAW,
    SILVER_INVENTORY,
    SILVER_TRANSACTIONS,
)


def bronze_to_silver_transactions(
    spark: SparkSession,
    folder: str,
    start: datetime | None = None,
    end: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load both channels' raw sales for an ingestion range and return the silver table.

    Standardises POS events and e-commerce orders to one schema. Every record with an id is kept,
    including duplicates and corrections, so downstream steps can select the valid version.
    """
    warehouse = create_warehouse(spark, folder, POS_RAW, ECOM_RAW)
    silver.load_sales(warehouse, start, end, strict)
    return warehouse.read(SILVER_TRANSACTIONS)


def transactions_latest(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return a view of silver deduplicated to the latest version of each transaction.

    Filters out duplicates and superseded versions without deleting them. All values come from the
    last ingested row. The result is also registered as the temporary view ``transactions_latest``.
    """
    return views.latest_transactions_view(
        read_table(spark, tables, SILVER_TRANSACTIONS)
    )


def crm_staging(
    spark: SparkSession, tables: TableSource, strict: bool = False
) -> DataFrame:
    """Return a view of the raw customer exports parsed into typed profile rows.

    Accepts all three field names used for the loyalty tier and ignores unknown fields, so schema
    drift never reaches the history table. The result is also registered as a temporary view.
    """
    return views.customer_staging_view(read_table(spark, tables, CRM_RAW), strict)


def inventory_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw inventory exports and return the daily snapshots.

    Keeps the latest count per export date, store and product. Rows missing any of these keys are
    dropped.
    """
    warehouse = create_warehouse(spark, folder, INVENTORY_RAW)
    silver.load_stock(warehouse)
    return warehouse.read(SILVER_INVENTORY)


def profile_change_feed(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Classify each exported customer as new, stale, unchanged or changed against the history.

    Previews the effect of an export before it is applied. Each customer's latest row is compared
    with their current versions using a hash of the tracked fields.
    """
    staged_df = stage_customers(read_table(spark, tables, CRM_RAW))
    return customers.change_feed(staged_df, read_table(spark, tables, CUSTOMER_HISTORY))


def scd2_pending_versions(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Dry-run the SCD2 update and return the versions it would close and open."""
    staged_df = stage_customers(read_table(spark, tables, CRM_RAW))
    return customers.pending_versions(
        staged_df, read_table(spark, tables, CUSTOMER_HISTORY)
    )


def scd2_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each customer's latest export and return the SCD2 customer history.

    A changed profile closes the current version and opens a new one at its update time, so past
    reports stay reproducible. An export older than the current version is ignored.
    """
    warehouse = create_warehouse(spark, folder, CRM_RAW, CUSTOMER_HISTORY)
    customers.update_history(warehouse)
    return warehouse.read(CUSTOMER_HISTORY)


def scd2_daily_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a backlog of exports one day at a time and return the customer history.

    Applying the backlog in one batch would keep only each customer's final state. Replaying it
    preserves the intermediate versions that the daily runs would have created.
    """
    warehouse = create_warehouse(spark, folder, CRM_RAW, CUSTOMER_HISTORY)
    customers.replay_history_backlog(warehouse)
    return warehouse.read(CUSTOMER_HISTORY)


def scd2_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the customer history using only the retained exports.

    Use this to recover from a corrupted history. Late-arriving exports are placed in the correct
    order, and every customer gets contiguous validity intervals and one current version.
    """
    warehouse = create_warehouse(spark, folder, CRM_RAW)
    customers.rebuild_history(warehouse)
    return warehouse.read(CUSTOMER_HISTORY)


def gold_customer_profiles(
    spark: SparkSession, folder: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Refresh and return the current customer profiles, flagging active customers.

    Reports join to this table instead of the history. A customer is active if they have a purchase
    dated no earlier than six months before ``as_of``.
    """
    warehouse = create_warehouse(spark, folder, CUSTOMER_HISTORY, GOLD_TRANSACTIONS)
    customers.refresh_profiles(warehouse, as_of)
    return warehouse.read(GOLD_PROFILES)


def gold_merge_source(
    spark: SparkSession,
    tables: TableSource,
    as_of: datetime = AS_OF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return the source rows for the next merge into the fact table."""
    return facts.build_merge_source(
        read_table(spark, tables, SILVER_TRANSACTIONS), as_of, lookback
    )


def gold_merge(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Merge the silver rows in the lookback window and return the updated fact table.

    Upserts new sales and corrections without a full reload. A row is replaced only by a strictly
    newer version, so the merge is idempotent and preserves later manual corrections.
    """
    warehouse = create_warehouse(spark, folder, SILVER_TRANSACTIONS, GOLD_TRANSACTIONS)
    rewrite_table(warehouse, GOLD_TRANSACTIONS)
    facts.merge_facts(warehouse, as_of, lookback)
    return warehouse.read(GOLD_TRANSACTIONS)


def gold_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all of silver to backfill rows the lookback window missed, and return the fact table.

    Uses the same rules as the daily merge and keeps facts that have no match in silver.
    """
    warehouse = create_warehouse(spark, folder, SILVER_TRANSACTIONS, GOLD_TRANSACTIONS)
    facts.repair_facts(warehouse)
    return warehouse.read(GOLD_TRANSACTIONS)


def merge_restatements(
    spark: SparkSession,
    tables: TableSource,
    as_of: datetime = AS_OF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Report which sale dates the next merge will restate, and by how much.

    Gives finance notice before closed days change. A replaced row counts as removed from its old
    date and added to its new one.
    """
    silver_df = read_table(spark, tables, SILVER_TRANSACTIONS)
    return facts.compute_restatements(
        silver_df, read_table(spark, tables, GOLD_TRANSACTIONS), as_of, lookback
    )


def gold_catch_up(
    spark: SparkSession, folder: str, as_of: date = AS_OF_DATE, missed_runs: int = 7
) -> DataFrame:
    """Backfill the missed daily merges up to ``as_of`` and return the merge log.

    A single merge would cover only the last three days of an outage. Each missed run uses the data
    available at the time, and logs its inserts, updates and the resulting table totals.
    """
    warehouse = create_warehouse(spark, folder, SILVER_TRANSACTIONS, GOLD_TRANSACTIONS)
    catch_up(warehouse, as_of - timedelta(days=missed_runs - 1), as_of)
    return warehouse.read(MERGE_LOG)


def gold_layout_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the fact table in its query-optimised layout and return a summary per sale date.

    Partitioning by date and sorting by product, store and customer enables partition pruning and
    data skipping. The summary is computed from the new files, for reconciliation with the source.
    """
    warehouse = create_warehouse(spark, folder, GOLD_TRANSACTIONS)
    rewrite_table(warehouse, GOLD_TRANSACTIONS)
    return facts.layout_report(warehouse.read(GOLD_TRANSACTIONS))


def replay_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver and the fact table using only the raw sales, and return the fact table.

    Use this to reprocess data after a parsing fix. No lookback window applies, and the fact table
    keeps the latest version of each id.
    """
    warehouse = create_warehouse(spark, folder, POS_RAW, ECOM_RAW)
    facts.replay_sales(warehouse)
    return warehouse.read(GOLD_TRANSACTIONS)


def load_rollback(
    spark: SparkSession,
    folder: str,
    source: str = "POS",
    start: datetime = AS_OF - 3 * DAY,
    end: datetime = AS_OF - 2 * DAY,
) -> DataFrame:
    """Roll back one source's rows for an ingestion range and return the fact table.

    Use this to undo a bad load. Each affected fact is replaced by its latest remaining version, or
    deleted if there is none.
    """
    warehouse = create_warehouse(spark, folder, SILVER_TRANSACTIONS, GOLD_TRANSACTIONS)
    rewrite_table(warehouse, GOLD_TRANSACTIONS)
    roll_back_load(warehouse, source, start, end)
    return warehouse.read(GOLD_TRANSACTIONS)


def gold_export(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Export to plain Parquet before and after a merge, and return a summary of the final export.

    The export is for tools that cannot use this library. The summary is computed from its files:
    rows, customers and net sales per dataset and sale date, plus the active profile count.
    """
    warehouse = create_warehouse(
        spark, folder, SILVER_TRANSACTIONS, GOLD_TRANSACTIONS, CUSTOMER_HISTORY
    )
    location = new_scratch_path(spark, "export")

    def refresh_and_export() -> str:
        customers.refresh_profiles(warehouse, as_of.date())
        return export_tables(warehouse.snapshot(), location)

    refresh_and_export()
    facts.merge_facts(warehouse, as_of)
    return export_report(spark, refresh_and_export())
