"""A ledger of daily sales per store, for consumers that cannot handle in-place corrections.

A day stays open while uploads are still expected, then is written once. Later changes are recorded
as adjustments. Together, the three tables always reconcile with the latest versions of all sales,
regardless of micro-batch boundaries.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.money import total
from tillhouse.functions.sales import SALE_ID
from tillhouse.functions.utc import shift_timestamp, utc_date
from tillhouse.operators.latest import VERSION
from tillhouse.policies import LOOKBACK
from tillhouse.storage.scratch import scratch_tables
from tillhouse.storage.warehouse import Draft, Snapshot, Warehouse
from tillhouse.streaming.feeds import Feed
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.sums import sum_by
from tillhouse.streaming.totals import CORRECTED_TOTALS, STORE_DAY_KEY, compute_deltas
from tillhouse.streaming.versions import version_feed
from tillhouse.tables import SILVER_TRANSACTIONS

OPEN_SALES = replace(CORRECTED_TOTALS, name="open_sales", partition=None, derive=None)
SETTLED_SALES = replace(CORRECTED_TOTALS, name="settled_sales")
SALES_ADJUSTMENTS = replace(CORRECTED_TOTALS, name="sales_adjustments")

_FIRST_OPEN_DAY_KEY = "settled_sales:first_open_day"
_MEASURE_COLUMNS = ("transactions", "net_amount")


def _get_first_open_day(snapshot: Snapshot) -> date:
    return date.fromisoformat(
        snapshot.marks.get(_FIRST_OPEN_DAY_KEY, date.min.isoformat())
    )


def _is_closed(first_open_day: date) -> Column:
    return F.expr(f"(sale_date < DATE '{first_open_day.isoformat()}') IS TRUE")


def _aggregate_by_store_day(changes: DataFrame) -> DataFrame:
    """Compute the net deltas and latest ingestion timestamp per day and store in one pass."""
    sums = (total(name).alias(name) for name in _MEASURE_COLUMNS)
    return (
        compute_deltas(changes, VERSION)
        .groupBy(*STORE_DAY_KEY)
        .agg(*sums, F.max(VERSION).alias(VERSION))
    )


def settled_sales(
    warehouse: Warehouse, sales: Feed, wait: timedelta = LOOKBACK
) -> StreamJob:
    """Settle a day once any row is ingested at least ``wait`` after that day ends.

    Only the latest version of each sale counts, so a correction can move it between days or stores.
    Days close by ingestion time, which POS clock skew cannot affect. Undated sales stay open.
    """

    def update_ledger(draft: Draft, changes: DataFrame) -> None:
        with scratch_tables(warehouse.spark) as materialize:
            daily_changes = materialize(_aggregate_by_store_day(changes))
            deltas = daily_changes.drop(VERSION)
            (batch_cutoff,) = daily_changes.agg(
                F.max(utc_date(shift_timestamp(VERSION, -wait)))
            ).first()
            old_cutoff = _get_first_open_day(draft.before)
            new_cutoff = max(old_cutoff, batch_cutoff or old_cutoff)
            adjustments = deltas.filter(_is_closed(old_cutoff)).filter(
                "transactions != 0 OR net_amount != 0"
            )
            pending = draft.read(OPEN_SALES).unionByName(
                deltas.filter(~_is_closed(old_cutoff))
            )
            totals = materialize(
                sum_by(pending, STORE_DAY_KEY).filter("transactions > 0")
            )
            draft.append(SALES_ADJUSTMENTS, adjustments)
            draft.append(SETTLED_SALES, totals.filter(_is_closed(new_cutoff)))
            draft.replace(OPEN_SALES, totals.filter(~_is_closed(new_cutoff)))
            draft.set_mark(_FIRST_OPEN_DAY_KEY, new_cutoff.isoformat())

    def reverse_ledger(draft: Draft) -> None:
        settled_totals = read_ledger(draft.before).filter("settled")
        negated_measures = {name: -F.col(name) for name in _MEASURE_COLUMNS}
        draft.append(SALES_ADJUSTMENTS, settled_totals.withColumns(negated_measures))
        draft.clear(OPEN_SALES)

    feed = version_feed(sales.row_stream(), SILVER_TRANSACTIONS, SALE_ID)
    return StreamJob("settled_sales", feed, warehouse, update_ledger, reverse_ledger)


def read_ledger(snapshot: Snapshot) -> DataFrame:
    """Return sales per day and store, including adjustments, with a ``settled`` flag."""
    entries = union_all(
        map(snapshot.read, (SETTLED_SALES, SALES_ADJUSTMENTS, OPEN_SALES))
    )
    totals = CORRECTED_TOTALS.conform(sum_by(entries, STORE_DAY_KEY)).filter(
        "transactions > 0"
    )
    return totals.withColumn("settled", _is_closed(_get_first_open_day(snapshot)))
