"""Backfill missed daily merges and log the metrics of each run."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.frames import select_constants, union_all
from tillhouse.functions.money import MONEY, total
from tillhouse.functions.sales import SALE_ID, net_amount
from tillhouse.functions.utc import DAY, midnight, shift_timestamp, utc_date
from tillhouse.operators.latest import VERSION, latest_by
from tillhouse.operators.merge import net_delta, matching_rows, merge_changes
from tillhouse.plans.facts import (
    VALUATION_COLUMNS,
    apply_fact_changes,
    read_facts_with_quarantine,
)
from tillhouse.policies import LOOKBACK
from tillhouse.storage.scratch import scratch_tables
from tillhouse.storage.table import INSERTED, UPDATED, Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.tables import GOLD_TRANSACTIONS, SILVER_TRANSACTIONS

MERGE_LOG = Table(
    "merge_log",
    {
        "as_of_date": "date",
        "source_ids": "bigint",
        "inserted_rows": "bigint",
        "updated_rows": "bigint",
        "total_rows": "bigint",
        "net_amount": MONEY,
    },
)

_RUN_DATE_COLUMN = "as_of_date"
_LAST_COMPLETED_MARK = "catch_up:last_day"


def _daily_sources(
    silver: DataFrame, first: date, last: date, lookback: timedelta
) -> DataFrame:
    """Return the latest version of each sale in each run's lookback window, as of midnight UTC."""
    ingested_at = F.col(VERSION)
    first_run = F.greatest(F.date_add(utc_date(ingested_at), 1), F.lit(first))
    last_run = F.least(utc_date(shift_timestamp(ingested_at, lookback)), F.lit(last))
    visible_versions = (
        silver.filter(
            (ingested_at >= midnight(first) - lookback) & (ingested_at < midnight(last))
        )
        .filter(first_run <= last_run)
        .withColumn(_RUN_DATE_COLUMN, F.explode(F.sequence(first_run, last_run)))
    )
    return latest_by(visible_versions, [SALE_ID, _RUN_DATE_COLUMN]).select(
        _RUN_DATE_COLUMN, *GOLD_TRANSACTIONS.columns
    )


def _build_merge_log(
    facts: DataFrame, sources: DataFrame, changes: DataFrame, first: date, last: date
) -> DataFrame:
    """Build one log row per run, using running totals instead of recounting the table each day."""
    run_dates = F.explode(F.sequence(F.lit(first), F.lit(last)))
    one, net = F.lit(1), net_amount()
    entries = union_all(
        [
            select_constants(facts.sparkSession, run_dates.alias(_RUN_DATE_COLUMN)),
            facts.select(
                F.lit(first).alias(_RUN_DATE_COLUMN),
                one.alias("rows"),
                net.alias("net"),
            ),
            sources.select(_RUN_DATE_COLUMN, one.alias("seen")),
            changes.select(
                _RUN_DATE_COLUMN,
                "action",
                net_delta(one).alias("rows"),
                net_delta(net).alias("net"),
            ),
        ]
    )
    # A single window partition is safe here: it has only one row per missed day.
    running_window = Window.partitionBy(F.col(_RUN_DATE_COLUMN) >= first).orderBy(
        _RUN_DATE_COLUMN
    )
    return entries.groupBy(_RUN_DATE_COLUMN).agg(
        F.count("seen").alias("source_ids"),
        F.count_if(F.col("action") == INSERTED).alias("inserted_rows"),
        F.count_if(F.col("action") == UPDATED).alias("updated_rows"),
        F.sum(total("rows")).over(running_window).alias("total_rows"),
        F.sum(total("net")).over(running_window).alias("net_amount"),
    )


def catch_up(
    warehouse: Warehouse, first: date, last: date, lookback: timedelta = LOOKBACK
) -> None:
    """Run the merges due at midnight UTC on each day from ``first`` to ``last``, in order.

    Matching fact rows are looked up once for the whole backlog. Each day's changes are committed
    together with its ``MERGE_LOG`` row, and a later call resumes after the last committed day.
    """
    snapshot = warehouse.snapshot()
    if last_completed := snapshot.marks.get(_LAST_COMPLETED_MARK):
        first = max(first, date.fromisoformat(last_completed) + DAY)
    if first > last:
        return
    with scratch_tables(warehouse.spark) as materialize:
        facts = read_facts_with_quarantine(snapshot)
        sources = materialize(
            _daily_sources(snapshot.read(SILVER_TRANSACTIONS), first, last, lookback)
        )
        matched = materialize(
            matching_rows(facts.select(*VALUATION_COLUMNS), sources, SALE_ID)
        )
        changes = materialize(
            merge_changes(matched, sources, SALE_ID, step=_RUN_DATE_COLUMN)
        )
        merge_log = materialize(_build_merge_log(facts, sources, changes, first, last))
        for run_date in (first + n * DAY for n in range((last - first).days + 1)):
            with warehouse.draft(snapshot) as draft:
                apply_fact_changes(
                    draft, changes.filter(F.col(_RUN_DATE_COLUMN) == run_date)
                )
                draft.append(
                    MERGE_LOG, merge_log.filter(F.col(_RUN_DATE_COLUMN) == run_date)
                )
                draft.set_mark(_LAST_COMPLETED_MARK, run_date.isoformat())
            snapshot = draft.after
