"""Fact table jobs: daily merge, restatement preview, repair and rebuild."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.money import total
from tillhouse.functions.sales import SALE_ID, net_amount
from tillhouse.functions.utc import as_utc
from tillhouse.operators.latest import VERSION
from tillhouse.operators.lookup import lookup_join, broadcast_if_small
from tillhouse.operators.merge import net_delta, matching_rows, merge_changes
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.plans.progress import mark_reloaded
from tillhouse.policies import LOOKBACK
from tillhouse.sources.sales import SALES_FEEDS, latest_versions
from tillhouse.storage.scratch import checkpoint, scratch_tables
from tillhouse.storage.table import REMOVED
from tillhouse.storage.warehouse import Draft, Snapshot, Warehouse
from tillhouse.tables import GOLD_QUARANTINE, GOLD_TRANSACTIONS, SILVER_TRANSACTIONS

# Columns needed to locate a stored row and compute the net change from replacing it.
VALUATION_COLUMNS = (SALE_ID, VERSION, "sale_date", "sale_amount", "is_return")


def build_merge_source(
    silver_df: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the latest versions ingested since the lookback window began, in the fact schema.

    An id's latest row is recent if and only if any of its rows is. Filtering first therefore gives
    the same result as deduplicating all of silver, but shuffles only the last few days.
    """
    recent_df = silver_df.filter(F.col(VERSION) >= as_utc(as_of) - lookback)
    return GOLD_TRANSACTIONS.conform(latest_versions(recent_df))


def read_facts_with_quarantine(
    snapshot: Snapshot, flag: str | None = None
) -> DataFrame:
    """Read all facts, including quarantined ones, so merges never restore a superseded version.

    If given, ``flag`` names an extra boolean column that is true for quarantined rows.
    """
    facts_df = snapshot.read(GOLD_TRANSACTIONS)
    quarantined_df = snapshot.read(GOLD_QUARANTINE).select(*GOLD_TRANSACTIONS.columns)
    if flag:
        facts_df = facts_df.withColumn(flag, F.lit(False))
        quarantined_df = quarantined_df.withColumn(flag, F.lit(True))
    return facts_df.unionByName(quarantined_df)


def apply_fact_changes(draft: Draft, changes_df: DataFrame) -> None:
    """Apply changes computed against ``read_facts_with_quarantine`` to both underlying tables.

    A new version of a quarantined row goes to the fact table and clears the old one from quarantine.
    """
    draft.amend(GOLD_TRANSACTIONS, changes_df)
    if draft.before.segments(GOLD_QUARANTINE):
        join_keys = list(GOLD_QUARANTINE.identity)
        removed_df = (
            changes_df.filter(F.col("action") == REMOVED)
            .select(*join_keys, "action")
            .distinct()
        )
        quarantine_removals_df = lookup_join(
            draft.read(GOLD_QUARANTINE), removed_df, join_keys, "inner"
        )
        draft.amend(GOLD_QUARANTINE, quarantine_removals_df)


def _merge_newer(draft: Draft, source_df: DataFrame) -> None:
    """Upsert source rows that are new or strictly newer than the stored version.

    A correction can affect a sale of any age, so all dates are scanned, reading only three columns.
    """
    with scratch_tables(draft.spark) as materialise:
        source_df = materialise(source_df)
        target_df = read_facts_with_quarantine(draft.before).select(
            SALE_ID, VERSION, "sale_date"
        )
        candidates_df, _ = split_by_bloom_filter(
            target_df, source_df, [SALE_ID], source_df.count()
        )
        matched_df = materialise(matching_rows(candidates_df, source_df, SALE_ID))
        apply_fact_changes(
            draft, materialise(merge_changes(matched_df, source_df, SALE_ID))
        )


def merge_facts(
    warehouse: Warehouse, as_of: datetime, lookback: timedelta = LOOKBACK
) -> None:
    """Upsert recent silver rows into the fact table, updating only from strictly newer versions.

    Only new and changed rows are written, regardless of how many sale dates are affected.
    """
    with warehouse.draft() as draft:
        source_df = build_merge_source(
            draft.before.read(SILVER_TRANSACTIONS), as_of, lookback
        )
        _merge_newer(draft, source_df)


def repair_facts(warehouse: Warehouse) -> None:
    """Merge all of silver to backfill rows that the daily lookback window missed.

    Unlike a replay from the raw tables, this preserves older facts and manual corrections.
    """
    with warehouse.draft() as draft:
        source_df = latest_versions(draft.before.read(SILVER_TRANSACTIONS))
        _merge_newer(draft, GOLD_TRANSACTIONS.conform(source_df))


def compute_restatements(
    silver_df: DataFrame,
    facts_df: DataFrame,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Preview the next merge: rows added, rows removed and net amount change per sale date."""
    source_df = broadcast_if_small(
        build_merge_source(silver_df, as_of, lookback).select(*VALUATION_COLUMNS)
    )
    matched_df = checkpoint(
        matching_rows(facts_df.select(*VALUATION_COLUMNS), source_df, SALE_ID)
    )
    is_removal = F.col("action") == REMOVED
    return (
        merge_changes(matched_df, source_df, SALE_ID)
        .groupBy("sale_date")
        .agg(
            F.count_if(~is_removal).alias("rows_added"),
            F.count_if(is_removal).alias("rows_removed"),
            total(net_delta(net_amount())).alias("net_change"),
        )
    )


def replay_sales(warehouse: Warehouse, end: datetime | None = None) -> None:
    """Rebuild silver and the fact table from the retained raw sales, replacing both atomically.

    If ``end`` is given, rows ingested at or after it are left for the next load. Live tables
    downstream of silver reset automatically.
    """
    with warehouse.draft() as draft, scratch_tables(warehouse.spark) as materialise:
        versions_df = union_all(
            feed.standardise(draft.read(feed.raw_table)) for feed in SALES_FEEDS
        )
        versions_df = materialise(
            versions_df.filter(F.col(VERSION) < as_utc(end)) if end else versions_df
        )
        draft.replace(SILVER_TRANSACTIONS, versions_df)
        draft.replace(GOLD_TRANSACTIONS, latest_versions(versions_df))
        draft.clear(GOLD_QUARANTINE)
        for feed in SALES_FEEDS:
            mark_reloaded(draft, feed.raw_table, end)


def layout_report(facts_df: DataFrame) -> DataFrame:
    """Summarise rows, ids, amounts and files per sale date, for facts read directly from files."""
    return (
        facts_df.withColumn("file", F.xxhash64(F.input_file_name()))
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(SALE_ID).alias("distinct_ids"),
            total("sale_amount").alias("total_amount"),
            F.min("product_id").alias("min_product_id"),
            F.max("product_id").alias("max_product_id"),
            F.count_distinct("file").alias("file_count"),
        )
    )
