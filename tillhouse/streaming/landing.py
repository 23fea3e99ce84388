"""Landing jobs that ingest each delivery exactly once, unparsed, into an append-only raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.deliveries import (
    parse_export_rows,
    extract_file_headers,
    extract_order_rows,
)
from tillhouse.storage.scratch import scratch_tables
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Draft, Warehouse
from tillhouse.streaming.feeds import Feed, LandingFolder
from tillhouse.streaming.job import StreamJob
from tillhouse.tables import (
    CRM_QUARANTINE,
    CRM_RAW,
    ECOM_RAW,
    INVENTORY_QUARANTINE,
    INVENTORY_RAW,
    POS_RAW,
)


def till_landing_job(warehouse: Warehouse, messages: Feed) -> StreamJob:
    """Ingest each message's ``payload`` unchanged, even if null, with its processing time."""

    def ingest_batch(draft: Draft, batch: DataFrame) -> None:
        raw_df = batch.select(
            F.lit("POS").alias("source_system"),
            "payload",
            F.current_timestamp().alias("ingestion_timestamp"),
        )
        draft.append(
            POS_RAW, raw_df.withColumn("ingestion_date", POS_RAW.partition_date())
        )

    return StreamJob("till_landing", messages, warehouse, ingest_batch)


def order_landing(warehouse: Warehouse, folder: LandingFolder) -> StreamJob:
    """Ingest each line of the e-commerce JSON files with its file's arrival time."""

    def ingest_batch(draft: Draft, lines: DataFrame) -> None:
        draft.append(ECOM_RAW, extract_order_rows(lines))

    return StreamJob(
        "order_landing", folder.feed(warehouse.spark), warehouse, ingest_batch
    )


def _export_landing_job(
    warehouse: Warehouse,
    folder: LandingFolder,
    source_system: str,
    raw: Table,
    quarantine: Table,
) -> StreamJob:
    def ingest_batch(draft: Draft, batch: DataFrame) -> None:
        with scratch_tables(warehouse.spark) as materialize:
            # Read the files only once so that every later pass sees the same line numbers.
            lines = materialize(batch)
            headers = materialize(
                extract_file_headers(lines.filter(F.col("line_no.block") == 0))
            )
            parsed_df = parse_export_rows(lines, headers, source_system)
            draft.append(raw, parsed_df.filter(F.col("reason").isNull()))
            draft.append(quarantine, parsed_df.filter(F.col("reason").isNotNull()))

    return StreamJob(
        f"{raw.name}_landing", folder.feed(warehouse.spark), warehouse, ingest_batch
    )


def customer_landing(warehouse: Warehouse, folder: LandingFolder) -> StreamJob:
    """Ingest customer CSV rows as JSON keyed by each file's header; quarantine malformed lines."""
    return _export_landing_job(warehouse, folder, "CRM", CRM_RAW, CRM_QUARANTINE)


def stock_landing(warehouse: Warehouse, folder: LandingFolder) -> StreamJob:
    """Ingest inventory CSV rows as JSON keyed by each file's header; quarantine malformed lines."""
    return _export_landing_job(
        warehouse, folder, "ERP", INVENTORY_RAW, INVENTORY_QUARANTINE
    )
