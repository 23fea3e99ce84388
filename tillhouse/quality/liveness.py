"""Freshness alerts for feeds that have stopped delivering.

A stopped feed sends nothing that could trigger an alert, so feeds are checked on a schedule. Every
result is stored, and an alert spans consecutive checks that found the feed stale (``quiet``).
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.frames import select_constants, union_all
from tillhouse.functions.utc import (
    HOUR,
    MICROSECOND,
    as_utc,
    shift_timestamp,
    periods_between,
)
from tillhouse.operators.latest import VERSION
from tillhouse.storage.scratch import scratch_tables
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Snapshot, Warehouse
from tillhouse.tables import CRM_RAW, ECOM_RAW, INVENTORY_RAW, POS_RAW

RAW_TABLES = {"POS": POS_RAW, "ECOM": ECOM_RAW, "CRM": CRM_RAW, "ERP": INVENTORY_RAW}

# Maximum time without a new row: POS data is streamed, orders arrive hourly and exports daily.
FRESHNESS_THRESHOLDS = {
    "POS": HOUR,
    "ECOM": 2 * HOUR,
    "CRM": 26 * HOUR,
    "ERP": 26 * HOUR,
}

_FEED_COLUMN = "source_system"

FEED_CHECKS = Table(
    "feed_checks",
    {
        _FEED_COLUMN: "string",
        "checked_at": "timestamp",
        "last_seen": "timestamp",
        "quiet": "boolean",
    },
)
FEED_ALERTS = Table(
    "feed_alerts",
    {
        _FEED_COLUMN: "string",
        **dict.fromkeys(("raised_at", "last_seen", "cleared_at"), "timestamp"),
    },
)


def _feed_window() -> WindowSpec:
    """Return a per-feed window ordered by check time. The number of checks bounds its size."""
    return Window.partitionBy(_FEED_COLUMN).orderBy("checked_at")


def _evaluate_freshness(
    snapshot: Snapshot,
    start: datetime,
    end: datetime,
    interval: timedelta,
    thresholds: Mapping[str, timedelta],
) -> DataFrame:
    """Evaluate feed freshness at each check time, using the rows ingested at or before it."""
    start_micros = F.unix_micros(F.lit(start))
    step_micros = F.lit(interval // MICROSECOND)
    check_index = F.greatest(
        -periods_between(VERSION, F.lit(start), interval), F.lit(0)
    )
    next_check_at = F.timestamp_micros(start_micros + check_index * step_micros)
    check_micros = F.sequence(start_micros, F.unix_micros(F.lit(end)), step_micros)
    check_times = select_constants(
        snapshot.warehouse.spark, F.explode(check_micros).alias("micros")
    ).select(F.timestamp_micros("micros").alias("checked_at"))
    feed_events, deadline = [], F.lit(None)
    for feed, threshold in thresholds.items():
        arrivals = snapshot.read(RAW_TABLES[feed]).select(
            VERSION, next_check_at.alias("checked_at")
        )
        feed_events.append(
            union_all([arrivals, check_times]).withColumn(_FEED_COLUMN, F.lit(feed))
        )
        deadline = F.when(
            F.col(_FEED_COLUMN) == feed, shift_timestamp("last_seen", threshold)
        ).otherwise(deadline)
    return (
        union_all(feed_events)
        .filter(F.col("checked_at") <= end)
        .groupBy(_FEED_COLUMN, "checked_at")
        .agg(F.max(F.max(VERSION)).over(_feed_window()).alias("last_seen"))
        .withColumn("quiet", F.coalesce(deadline < F.col("checked_at"), F.lit(True)))
    )


def _build_alerts(checks: DataFrame) -> DataFrame:
    status_changed = F.col("quiet") != F.lag("quiet", default=False).over(
        _feed_window()
    )
    return (
        checks.withColumn("turned", status_changed)
        .filter("turned")
        .withColumn("cleared_at", F.lead("checked_at").over(_feed_window()))
        .filter("quiet")
        .withColumnRenamed("checked_at", "raised_at")
    )


def check_feeds(
    warehouse: Warehouse,
    start: datetime,
    end: datetime | None = None,
    interval: timedelta = HOUR,
    thresholds: Mapping[str, timedelta] = FRESHNESS_THRESHOLDS,
) -> list[str]:
    """Check the feeds from ``start`` to ``end``, or just once, and return those with open alerts.

    A feed is stale if it has no rows or its latest row is older than its threshold. A repeated
    check keeps its original result, so ``FEED_ALERTS`` holds each alert once.
    """
    with warehouse.draft() as draft, scratch_tables(warehouse.spark) as materialise:
        existing_checks = draft.read(FEED_CHECKS)
        checks = _evaluate_freshness(
            draft.before, as_utc(start), as_utc(end or start), interval, thresholds
        )
        new_checks = materialise(
            checks.join(existing_checks, [_FEED_COLUMN, "checked_at"], "left_anti")
        )
        if not new_checks.isEmpty():
            draft.replace(FEED_CHECKS, existing_checks.unionByName(new_checks))
            draft.replace(FEED_ALERTS, _build_alerts(draft.read(FEED_CHECKS)))
    open_alerts = draft.after.read(FEED_ALERTS).filter(F.col("cleared_at").isNull())
    return sorted(feed for (feed,) in open_alerts.select(_FEED_COLUMN).collect())
