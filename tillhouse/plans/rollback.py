"""Roll back a bad load from silver and the fact table without a full replay."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from tillhouse.functions.sales import SALE_ID
from tillhouse.functions.utc import as_utc, utc_date
from tillhouse.operators.latest import VERSION
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.facts import apply_fact_changes, read_facts_with_quarantine
from tillhouse.sources.sales import latest_versions
from tillhouse.storage.scratch import scratch_tables
from tillhouse.storage.table import REMOVED, UPDATED
from tillhouse.storage.warehouse import Warehouse
from tillhouse.tables import GOLD_TRANSACTIONS, SILVER_TRANSACTIONS

WITHDRAWN_SALES = replace(
    SILVER_TRANSACTIONS,
    name="withdrawn_sales",
    partition="ingestion_date",
    derive=lambda: utc_date(VERSION),
)


def roll_back_load(
    warehouse: Warehouse, source: str, start: datetime, end: datetime
) -> None:
    """Remove the silver rows ingested from ``source`` in ``[start, end)`` and undo their merge.

    The rows are moved to ``WITHDRAWN_SALES``. A fact matching one of them on id and ingestion
    timestamp is replaced by the id's latest remaining version, whether older or newer, or deleted
    if there is none. All three tables change in one commit, and only affected rows are written.
    """
    ingestion_ts = F.col(VERSION)
    join_keys = list(GOLD_TRANSACTIONS.identity)
    in_range = (ingestion_ts >= as_utc(start)) & (ingestion_ts < as_utc(end))
    in_bad_load = F.col("source_system").eqNullSafe(source) & in_range
    with warehouse.draft() as draft, scratch_tables(warehouse.spark) as materialise:
        silver_df = draft.read(SILVER_TRANSACTIONS)
        withdrawn_df = materialise(silver_df.filter(in_bad_load))
        withdrawn_keys_df = materialise(withdrawn_df.select(*join_keys).distinct())
        affected_df = materialise(
            lookup_join(
                read_facts_with_quarantine(draft.before),
                withdrawn_keys_df,
                join_keys,
                "left_semi",
            )
        )
        affected_ids_df = affected_df.select(SALE_ID)
        remaining_df = lookup_join(
            silver_df.filter(~in_bad_load),
            affected_ids_df.distinct(),
            [SALE_ID],
            "left_semi",
        )
        latest_df = GOLD_TRANSACTIONS.conform(latest_versions(remaining_df))
        restored_df = lookup_join(
            affected_ids_df, latest_df, [SALE_ID], "inner"
        ).withColumn("action", F.lit(UPDATED))
        removed_df = affected_df.withColumn("action", F.lit(REMOVED))
        apply_fact_changes(draft, materialise(removed_df.unionByName(restored_df)))
        draft.amend(
            SILVER_TRANSACTIONS, withdrawn_df.withColumn("action", F.lit(REMOVED))
        )
        draft.append(WITHDRAWN_SALES, withdrawn_df)
