"""Audits of the raw tables: rejected rows, load reconciliation and payload profiling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.money import total
from tillhouse.functions.payloads import with_keys
from tillhouse.functions.sales import SALE_ID, net_amount
from tillhouse.functions.utc import utc_date
from tillhouse.operators.latest import VERSION, default_precedence
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.customers import CRM_FEED
from tillhouse.sources.sales import SALES_FEEDS, POS_FEED, ECOM_FEED
from tillhouse.storage.scratch import checkpoint
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

RAW_REJECTS = Table(
    "raw_rejects",
    {
        "source_system": "string",
        "reason": "string",
        "payload": "string",
        VERSION: "timestamp",
    },
    partition="ingestion_date",
    derive=lambda: utc_date(VERSION),
)

_AUDITED_VERSION_MARK = "raw_rejects:version"


def quarantine_rejects(warehouse: Warehouse) -> None:
    """Copy invalid sales and customer rows ingested since the last call to ``RAW_REJECTS``."""
    with warehouse.draft() as draft:
        audited_version = draft.before.marks.get(_AUDITED_VERSION_MARK, 0)
        rejects = [
            feed.rejects(raw)
            for feed in (*SALES_FEEDS, CRM_FEED)
            if (raw := draft.before.appended_since(feed.raw_table, audited_version))
            is not None
        ]
        if rejects:
            draft.append(RAW_REJECTS, union_all(rejects))
            draft.set_mark(_AUDITED_VERSION_MARK, draft.before.version)


def reconcile_raw_loads(pos_raw: DataFrame, ecom_raw: DataFrame) -> DataFrame:
    """Count the dropped, superseded and surviving raw sales rows per source and load date.

    Payloads are parsed and shuffled once, grouped by id, or by load when the id is null. The
    superseded count is the raw count minus the dropped and surviving rows.
    """
    raw_by_feed = {POS_FEED: pos_raw, ECOM_FEED: ecom_raw}
    standardised = union_all(
        feed.standardise_all(raw) for feed, raw in raw_by_feed.items()
    )
    load_keys = ["source_system", utc_date(VERSION).alias("ingestion_date")]
    is_dropped = F.col(SALE_ID).isNull()
    precedence = F.struct(*default_precedence(standardised.columns, [SALE_ID]))
    deduplicated = (
        standardised.groupBy(
            F.xxhash64(SALE_ID), SALE_ID, F.when(is_dropped, F.struct(*load_keys))
        )
        .agg(F.count_if(is_dropped).alias("dropped"), F.max(precedence).alias("best"))
        .select(SALE_ID, "dropped", "best.*")
    )
    landed = (
        raw.select(
            F.lit(feed.source_system).alias("source_system"),
            VERSION,
            F.lit(1).alias("raw"),
        )
        for feed, raw in raw_by_feed.items()
    )
    return (
        union_all([deduplicated, *landed])
        .groupBy(*load_keys)
        .agg(
            total("raw").alias("raw_rows"),
            total("dropped").alias("dropped_rows"),
            (total("raw") - total("dropped") - F.count(SALE_ID)).alias(
                "superseded_rows"
            ),
            F.count(SALE_ID).alias("surviving_rows"),
            total(F.when(~is_dropped, net_amount())).alias("surviving_net"),
        )
    )


def profile_payload_fields(raw_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return each feed's top-level payload keys with their frequency and first/last seen times."""
    payloads = union_all(
        with_keys(raw).select(F.lit(source).alias("source_system"), "keys", VERSION)
        for source, raw in raw_by_source.items()
    )
    # Append a null sentinel to each payload's keys to count the payloads in the same pass.
    keys = F.explode(F.array_append("keys", F.lit(None).cast("string")))
    counts = checkpoint(
        payloads.withColumn("field_name", keys)
        .groupBy("source_system", "field_name")
        .agg(
            F.count("*").alias("row_count"),
            F.min(VERSION).alias("first_seen"),
            F.max(VERSION).alias("last_seen"),
        )
    )
    is_key = F.col("field_name").isNotNull()
    payload_counts = counts.filter(~is_key).select(
        "source_system", F.col("row_count").alias("objects")
    )
    return lookup_join(counts.filter(is_key), payload_counts, ["source_system"]).select(
        "source_system",
        "field_name",
        "row_count",
        (F.col("row_count") / F.col("objects")).alias("row_share"),
        "first_seen",
        "last_seen",
    )
