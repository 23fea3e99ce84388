"""The daily run: land, standardise, update the history, merge, refresh, validate and publish.

Every step is incremental and commits its tables atomically with its progress, so an interrupted
run can be resumed by rerunning it.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target

from tillhouse import tables
from tillhouse.functions.utc import as_utc
from tillhouse.plans.customers import refresh_profiles, update_history
from tillhouse.plans.facts import merge_facts
from tillhouse.plans.silver import load_sales, load_stock
from tillhouse.policies import LOOKBACK
from tillhouse.quality.cleanup import clean_up_facts, clean_up_profiles
from tillhouse.quality.fact_audits import RECONCILIATIONS, store_reconciliation
from tillhouse.quality.gate import CHECK_REPORTS, publish
from tillhouse.quality.liveness import check_feeds
from tillhouse.quality.raw_audits import RAW_REJECTS, quarantine_rejects
from tillhouse.runs.lease import exclusive_run
from tillhouse.runs.monitoring import Monitor, Step
from tillhouse.storage.segments import file_io_settings
from tillhouse.storage.table import Table
from tillhouse.storage.upkeep import merge_segments
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.feeds import LandingFolder
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.landing import customer_landing, order_landing, stock_landing

LandingJobFactory = Callable[[Warehouse, LandingFolder], StreamJob]

_AUDIT_TABLES = (CHECK_REPORTS, RAW_REJECTS, RECONCILIATIONS)


@dataclass(frozen=True)
class Deliveries:
    """Landing folders to ingest. Omit any folder that a separate stream already consumes."""

    orders: LandingFolder | None = None
    customers: LandingFolder | None = None
    stock: LandingFolder | None = None


def _step(
    warehouse: Warehouse, job: Callable[..., None], writes: Table, *arguments: Any
) -> Step:
    return Step(job.__name__, partial(job, warehouse, *arguments), [writes])


def _landing(
    warehouse: Warehouse,
    job: LandingJobFactory,
    folder: LandingFolder | None,
    raw: Table,
    *bad: Table,
) -> list[Step]:
    step = Step(f"land_{raw.name}", lambda: job(warehouse, folder).drain(), [raw], bad)
    return [step] if folder else []


def _build_cleanup_steps(
    warehouse: Warehouse,
    job: Callable[[Warehouse], None],
    quarantine: Table,
    enabled: bool,
) -> list[Step]:
    return (
        [Step(job.__name__, partial(job, warehouse), quarantines=[quarantine])]
        if enabled
        else []
    )


def _quiet_feeds(warehouse: Warehouse, as_of: datetime) -> str | None:
    stale_feeds = check_feeds(warehouse, as_of)
    return (
        f"nothing has come for too long from {', '.join(stale_feeds)}"
        if stale_feeds
        else None
    )


def _build_feed_branches(
    warehouse: Warehouse,
    deliveries: Deliveries,
    as_of: datetime,
    lookback: timedelta,
    clean: bool,
) -> list[list[Step]]:
    """Build the sales, customer and stock branches. No branch reads what another writes."""
    build_step = partial(_step, warehouse)
    build_landing = partial(_landing, warehouse)
    sales = [
        *build_landing(order_landing, deliveries.orders, tables.ECOM_RAW),
        build_step(load_sales, tables.SILVER_TRANSACTIONS),
        build_step(merge_facts, tables.GOLD_TRANSACTIONS, as_of, lookback),
        *_build_cleanup_steps(warehouse, clean_up_facts, tables.GOLD_QUARANTINE, clean),
    ]
    customers = [
        *build_landing(
            customer_landing,
            deliveries.customers,
            tables.CRM_RAW,
            tables.CRM_QUARANTINE,
        ),
        build_step(update_history, tables.CUSTOMER_HISTORY),
    ]
    stock = [
        *build_landing(
            stock_landing,
            deliveries.stock,
            tables.INVENTORY_RAW,
            tables.INVENTORY_QUARANTINE,
        ),
        build_step(load_stock, tables.SILVER_INVENTORY),
    ]
    return [sales, customers, stock]


def _build_summary_branches(
    warehouse: Warehouse, as_of: datetime, audits: bool, clean: bool
) -> list[list[Step]]:
    """Build the branches that run after all feed branches have finished."""
    profile_steps = [
        _step(warehouse, refresh_profiles, tables.GOLD_PROFILES, as_of.date()),
        *_build_cleanup_steps(
            warehouse, clean_up_profiles, tables.PROFILE_QUARANTINE, clean
        ),
    ]
    audit_steps = []
    if audits:
        quarantine_action = partial(quarantine_rejects, warehouse)
        audit_steps.append(
            Step("quarantine_rejects", quarantine_action, quarantines=[RAW_REJECTS])
        )
        audit_steps.append(
            _step(warehouse, store_reconciliation, RECONCILIATIONS, as_of.date())
        )
        audit_steps.append(Step("check_feeds", partial(_quiet_feeds, warehouse, as_of)))
    return [profile_steps, *([step] for step in audit_steps)]


def _run_in_parallel(
    warehouse: Warehouse,
    run_step: Callable[[Step], None],
    branches: Sequence[Sequence[Step]],
) -> None:
    """Run the branches concurrently until each finishes or fails, then raise the first failure."""

    def run_branch(branch: Sequence[Step]) -> None:
        for step in branch:
            run_step(step)

    inherit_job_group = inheritable_thread_target(warehouse.spark)
    with ThreadPoolExecutor(len(branches)) as pool:
        futures = [
            pool.submit(inherit_job_group(run_branch), branch) for branch in branches
        ]
    for future in futures:
        future.result()


def run_daily(
    warehouse: Warehouse,
    deliveries: Deliveries,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
    monitor: Monitor | None = None,
    audits: bool = True,
    clean: bool = False,
) -> None:
    """Update the warehouse as of the given time, and publish it if all checks pass.

    If a step fails, the monitor logs it, sends an alert and re-raises the error. On
    ``PublicationRefused`` the new gold tables are stored, but readers stay on the old version.

    With ``clean``, facts and profiles that fail a check are quarantined first, so that invalid
    rows do not block publication of the rest.

    ``audits`` adds the finance reconciliation, the quarantine of invalid payloads and the feed
    freshness check. No other step depends on them, so they can also be scheduled separately.
    """
    as_of = as_utc(as_of)
    run_name = f"daily {as_of.isoformat()}"
    run_step = partial((monitor or Monitor(warehouse)).run, run_name)

    def run_all_steps() -> None:
        with warehouse.draft() as draft:
            for table in tables.ALL_LAYERS:
                draft.create(table)
        feed_branches = _build_feed_branches(
            warehouse, deliveries, as_of, lookback, clean
        )
        _run_in_parallel(warehouse, run_step, feed_branches)
        _run_in_parallel(
            warehouse,
            run_step,
            _build_summary_branches(warehouse, as_of, audits, clean),
        )
        for table in (*tables.ALL_LAYERS, tables.GOLD_QUARANTINE, *_AUDIT_TABLES):
            merge_segments(warehouse, table)
        run_step(_step(warehouse, publish, CHECK_REPORTS, run_name))

    with exclusive_run(warehouse), file_io_settings(warehouse.spark):
        run_step(Step("whole_run", run_all_steps, tables.ALL_LAYERS, retried=False))
