"""Detection of silences: gaps during which a store delivered no POS data.

Instead of every timestamp, the state holds only the gaps and each store's first and last timestamp.
A late-arriving timestamp splits or removes the gap it falls in. Each batch therefore reads only the
gaps that end after its earliest timestamp, and writes only those that change.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.utc import (
    SECOND,
    month_of,
    period_index,
    shift_timestamp,
    utc_date,
    periods_between,
)
from tillhouse.functions.values import all_not_null
from tillhouse.operators.latest import VERSION
from tillhouse.storage.scratch import scratch_tables
from tillhouse.storage.table import INSERTED, REMOVED, Table
from tillhouse.storage.warehouse import Draft, Warehouse
from tillhouse.streaming.feeds import Feed
from tillhouse.streaming.job import StreamJob, make_truncate_callback

STORE_ACTIVITY_SPANS = Table(
    "heard_spans",
    {"store_id": "bigint", "first_stamp": "timestamp", "last_stamp": "timestamp"},
)

STORE_SILENCES = Table(
    "store_silences",
    {
        "store_id": "bigint",
        "silent_from": "timestamp",
        "silent_until": "timestamp",
        "silent_seconds": "bigint",
    },
    partition="month",
    derive=lambda: month_of(utc_date("silent_until")),
    cluster=("silent_until",),
    identity=("store_id", "silent_from", "silent_until"),
)


def _aggregate_interval_bounds(intervals: GroupedData) -> DataFrame:
    first = F.min("first_stamp").alias("first_stamp")
    last = F.max("last_stamp").alias("last_stamp")
    return intervals.agg(first, last)


def _get_batch_intervals(batch: DataFrame, longer_than: timedelta) -> DataFrame:
    """Return one activity interval per store and time bucket; no silence fits within a bucket."""
    return (
        batch.filter((F.col("source_system") == "POS") & all_not_null("store_id"))
        .groupBy("store_id", period_index(VERSION, longer_than).alias("period"))
        .agg(F.min(VERSION).alias("first_stamp"), F.max(VERSION).alias("last_stamp"))
        .drop("period")
    )


def _get_known_intervals(spans: DataFrame, silences: DataFrame) -> DataFrame:
    """Split each store's overall activity span into intervals at the given silences."""
    null_ts = F.lit(None).cast("timestamp")
    leading = spans.select("store_id", null_ts, "first_stamp")
    interior = silences.select("store_id", "silent_from", "silent_until")
    trailing = spans.select("store_id", "last_stamp", null_ts)
    gaps = union_all(
        [df.toDF("store_id", "start", "end") for df in (leading, interior, trailing)]
    )
    next_gap_start = F.lead("start").over(
        Window.partitionBy("store_id").orderBy("start")
    )
    return gaps.select("store_id", "end", next_gap_start).toDF(*spans.columns).dropna()


def _merge_intervals(intervals: DataFrame, longer_than: timedelta) -> DataFrame:
    """Merge a store's activity intervals that overlap or are at most ``longer_than`` apart."""
    window = Window.partitionBy("store_id").orderBy("first_stamp", "last_stamp")
    previous_end = F.max("last_stamp").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _aggregate_interval_bounds(
        intervals.withColumn(
            "after_silence",
            F.col("first_stamp") > shift_timestamp(previous_end, longer_than),
        )
        .withColumn("spell", F.count_if("after_silence").over(window))
        .groupBy("store_id", "spell")
    )


def _find_silences(intervals: DataFrame) -> DataFrame:
    next_start = F.lead("first_stamp").over(
        Window.partitionBy("store_id").orderBy("first_stamp")
    )
    return (
        intervals.withColumns(
            {"silent_from": F.col("last_stamp"), "silent_until": next_start}
        )
        .filter(all_not_null("silent_until"))
        .withColumn(
            "silent_seconds", periods_between("silent_from", "silent_until", SECOND)
        )
    )


def _filter_candidate_silences(silences: DataFrame, intervals: DataFrame) -> DataFrame:
    """Keep silences ending after the earliest interval starts, allowing predicate pushdown."""
    (earliest,) = intervals.agg(F.unix_micros(F.min("first_stamp"))).first()
    return silences.filter(
        F.col("silent_until") > F.timestamp_micros(F.lit(earliest).cast("long"))
    )


def _diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference of ``old`` and ``new``, with an ``action`` column."""
    removed = old.withColumn("action", F.lit(REMOVED))
    inserted = new.select(*old.columns).withColumn("action", F.lit(INSERTED))
    action = F.when(F.count("*") == 1, F.max("action")).alias("action")
    return (
        removed.union(inserted)
        .groupBy(*old.columns)
        .agg(action)
        .filter(all_not_null("action"))
    )


def store_silences(
    warehouse: Warehouse, sales: Feed, longer_than: timedelta = timedelta(hours=12)
) -> StreamJob:
    """Track each store's delivery gaps that exceed ``longer_than`` in ``STORE_SILENCES``."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        with scratch_tables(warehouse.spark) as materialize:
            incoming = materialize(_get_batch_intervals(batch, longer_than))
            spans = draft.read(STORE_ACTIVITY_SPANS)
            old_silences = _filter_candidate_silences(
                draft.read(STORE_SILENCES), incoming
            )
            intervals = _merge_intervals(
                _get_known_intervals(spans, old_silences).unionByName(incoming),
                longer_than,
            )
            draft.amend(
                STORE_SILENCES,
                materialize(_diff_rows(old_silences, _find_silences(intervals))),
            )
            draft.replace(
                STORE_ACTIVITY_SPANS,
                _aggregate_interval_bounds(
                    spans.unionByName(incoming).groupBy("store_id")
                ),
            )

    truncate = make_truncate_callback(STORE_ACTIVITY_SPANS, STORE_SILENCES)
    return StreamJob("store_silences", sales, warehouse, process_batch, truncate)
