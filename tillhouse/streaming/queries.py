"""Queries that run a streaming job to completion on a table in a folder and return its output."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.periods import AS_OF
from tillhouse.plans.facts import replay_sales
from tillhouse.plans.silver import load_sales
from tillhouse.policies import LOOKBACK
from tillhouse.sources.folder import create_warehouse, table_path
from tillhouse.storage.table import Table
from tillhouse.streaming import landing, settled, silence, silver, totals, trending
from tillhouse.streaming.feeds import Feed, parquet_feed
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.relay import RelayedJob
from tillhouse.tables import CUSTOMER_HISTORY, ECOM_RAW, POS_RAW, SILVER_TRANSACTIONS


def live_totals_rebuild(
    spark: SparkSession, folder: str, replay_end: datetime = AS_OF - LOOKBACK
) -> DataFrame:
    """Return the live totals before a silver replay, after it, and after loading resumes.

    Demonstrates that a replay leaves no stale totals. The replay rebuilds silver from the raw
    sales ingested before ``replay_end``, and the next load appends the rest.
    """
    warehouse = create_warehouse(spark, folder, SILVER_TRANSACTIONS, POS_RAW, ECOM_RAW)

    def refresh_totals(stage: str) -> DataFrame:
        RelayedJob(warehouse, SILVER_TRANSACTIONS, totals.corrected_totals).drain()
        return warehouse.read(totals.CORRECTED_TOTALS).select(
            F.lit(stage).alias("stage"), "*"
        )

    before_replay = refresh_totals("before")
    replay_sales(warehouse, replay_end)
    after_replay = refresh_totals("replayed")
    load_sales(warehouse)
    return union_all([before_replay, after_replay, refresh_totals("resumed")])
