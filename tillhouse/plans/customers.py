"""Maintain the SCD Type 2 customer history and publish a snapshot of current profiles from it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sales import is_purchase, is_recent
from tillhouse.functions.utc import utc_date
from tillhouse.operators.history import (
    HASH,
    START,
    build_history,
    classify_updates,
    current_rows,
    plan_changes,
    plan_updates,
)
from tillhouse.operators.latest import VERSION, latest_by
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.progress import mark_loaded, unloaded_rows
from tillhouse.sources.customers import profile_updates, stage_customers
from tillhouse.storage.scratch import checkpoint, scratch_tables
from tillhouse.storage.table import REMOVED, UPDATED, Table
from tillhouse.storage.upkeep import merge_segments
from tillhouse.storage.warehouse import Warehouse
from tillhouse.tables import (
    CRM_RAW,
    CUSTOMER_HISTORY,
    GOLD_PROFILES,
    GOLD_TRANSACTIONS,
    PROFILE_QUARANTINE,
)

KEY = "customer_id"

# Ordering columns that determine a customer's latest exported row.
_PRECEDENCE = (START, VERSION, HASH)
_BACKLOG = "customer_backlog"

# The latest export per customer seen by the daily update. It cannot be derived from the history,
# which does not record exports that leave the current version unchanged.
LATEST_EXPORTS = Table(
    "newest_exports",
    {name: CUSTOMER_HISTORY.columns[name] for name in (KEY, *_PRECEDENCE)},
)


def change_feed(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each customer's latest exported row as new, stale, unchanged or changed."""
    latest_updates = checkpoint(
        profile_updates(staged)
        .groupBy(KEY)
        .agg(
            F.max(F.struct(*_PRECEDENCE)).alias("row"),
            F.count("*").alias("staged_rows"),
        )
        .select(KEY, "row.*", "staged_rows")
    )
    return classify_updates(history, latest_updates, KEY).select(
        KEY, F.col(START).alias("profile_updated_ts"), HASH, "action", "staged_rows"
    )


def pending_versions(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Preview the history rows that the exports would close or open, with their resulting values."""
    latest_updates = checkpoint(latest_by(profile_updates(staged), [KEY], _PRECEDENCE))
    changes = plan_changes(
        history, checkpoint(plan_updates(history, latest_updates, KEY)), KEY
    )
    action = F.when(F.col("action") == UPDATED, "closed").otherwise("opened")
    return changes.filter(F.col("action") != REMOVED).withColumn("action", action)


def update_history(warehouse: Warehouse, strict: bool = False) -> None:
    """Apply each customer's latest export, writing only the closed and opened versions.

    An export is ignored if it predates a previously seen export, or if it predates the customer's
    current version, which would otherwise end before it starts.
    """
    with warehouse.draft() as draft, scratch_tables(warehouse.spark) as materialize:
        raw = unloaded_rows(draft.before, CRM_RAW)
        if raw is None:
            return
        incoming = profile_updates(stage_customers(raw, strict)).withColumn(
            "arrived", F.lit(True)
        )
        combined = incoming.unionByName(
            draft.read(LATEST_EXPORTS), allowMissingColumns=True
        )
        latest_updates = materialize(
            latest_by(combined, [KEY], (*_PRECEDENCE, "arrived"))
        )
        history = draft.read(CUSTOMER_HISTORY)
        plan = materialize(
            plan_updates(history, latest_updates.filter("arrived").drop("arrived"), KEY)
        )
        draft.amend(CUSTOMER_HISTORY, materialize(plan_changes(history, plan, KEY)))
        draft.replace(LATEST_EXPORTS, latest_updates)
        mark_loaded(draft, CRM_RAW)


def replay_history_backlog(warehouse: Warehouse) -> None:
    """Replay unprocessed exports in ingestion date order, keeping each day's versions.

    Matching history rows are looked up once for the whole backlog. Each day's changes are then
    committed separately, so an interrupted run resumes after the last committed day.
    """
    snapshot = warehouse.snapshot()
    version, last_completed = snapshot.marks.get(_BACKLOG) or (snapshot.version, "")
    backlog = unloaded_rows(warehouse.snapshot(version), CRM_RAW)
    if backlog is None:
        return
    with scratch_tables(warehouse.spark) as materialize:
        ingestion_date = utc_date(VERSION).cast("string")
        history = snapshot.read(CUSTOMER_HISTORY)
        updates = profile_updates(
            stage_customers(backlog.filter(ingestion_date > last_completed))
        )
        daily_updates = materialize(
            latest_by(
                updates.withColumn("day", ingestion_date), [KEY, "day"], _PRECEDENCE
            )
        )
        plan = materialize(plan_updates(history, daily_updates, KEY, step="day"))
        changes = materialize(plan_changes(history, plan, KEY, step="day"))
        for (day,) in sorted(changes.select("day").distinct().collect()):
            with warehouse.draft(snapshot) as draft:
                draft.amend(CUSTOMER_HISTORY, changes.filter(F.col("day") == day))
                draft.set_mark(_BACKLOG, [version, day])
            snapshot = draft.after
    with warehouse.draft() as draft:
        draft.set_mark(_BACKLOG, None)
        mark_loaded(draft, CRM_RAW, version=version)
    merge_segments(warehouse, CUSTOMER_HISTORY)


def rebuild_history(warehouse: Warehouse) -> None:
    """Rebuild the history from all retained exports, ordering late arrivals by effective time."""
    with warehouse.draft() as draft:
        updates = profile_updates(stage_customers(draft.before.read(CRM_RAW)))
        draft.replace(CUSTOMER_HISTORY, build_history(updates, KEY))
        mark_loaded(draft, CRM_RAW)


def customer_profiles(history: DataFrame, facts: DataFrame, as_of: date) -> DataFrame:
    """Return current history rows, flagged active if the customer bought in the last six months."""
    recent_buyers = (
        facts.filter(is_purchase() & is_recent(as_of)).select(KEY).distinct()
    )
    joined = lookup_join(
        current_rows(history), recent_buyers.withColumn("bought", F.lit(True)), [KEY]
    )
    return GOLD_PROFILES.conform(
        joined.withColumn("is_active", F.col("bought").isNotNull())
    )


def refresh_profiles(warehouse: Warehouse, as_of: date) -> None:
    """Atomically overwrite the profile table; readers see the old rows until the commit."""
    with warehouse.draft() as draft:
        read = draft.before.read
        profiles = customer_profiles(
            read(CUSTOMER_HISTORY), read(GOLD_TRANSACTIONS), as_of
        )
        draft.replace(GOLD_PROFILES, profiles)
        draft.clear(PROFILE_QUARANTINE)
