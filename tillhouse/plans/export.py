"""Export the gold tables as plain Parquet directories for tools that cannot read the warehouse.

Each export is written to a new directory, so it contains no stale files and does not affect readers
of the previous export. The current export is the last one by name with a ``_SUCCESS`` marker.
Nothing at the location is ever deleted; its owner is responsible for expiring old exports.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.money import MONEY
from tillhouse.functions.sales import net_amount
from tillhouse.sources.sales import latest_versions
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.segments import file_io_settings, write_files
from tillhouse.storage.warehouse import Snapshot
from tillhouse.tables import GOLD_PROFILES, GOLD_TRANSACTIONS, SILVER_TRANSACTIONS

DATASETS = {
    "transactions": GOLD_TRANSACTIONS,
    "customer_profiles": GOLD_PROFILES,
    "transactions_latest": SILVER_TRANSACTIONS,
}
_SUCCESS_MARKER = "_SUCCESS"


def current_export(spark: SparkSession, location: str) -> str | None:
    """Return the path of the latest complete export under ``location``, or None if there is none."""
    markers = HadoopFileSystem(spark, location).modified_at(
        f"{location}/version-*/{_SUCCESS_MARKER}"
    )
    return max(markers).removesuffix(f"/{_SUCCESS_MARKER}") if markers else None


def export_tables(snapshot: Snapshot, location: str) -> str:
    """Write the facts, profiles and deduplicated silver to a new directory and return its path.

    Each entry in ``DATASETS`` gets a subdirectory with its table's layout. An interrupted export is
    never marked complete and is safe to rerun.
    """
    export_path = (
        f"{location.rstrip('/')}/version-{snapshot.version:012d}-{uuid.uuid4().hex[:8]}"
    )
    for name, table in DATASETS.items():
        df = snapshot.read(table)
        df = latest_versions(df) if table is SILVER_TRANSACTIONS else df
        write_files(f"{export_path}/{name}", table, df)
    HadoopFileSystem(snapshot.warehouse.spark, export_path).create_text(
        f"{export_path}/{_SUCCESS_MARKER}", ""
    )
    return export_path


def export_report(spark: SparkSession, export_path: str) -> DataFrame:
    """Summarise exported files: rows, customers, net sales and active profiles by dataset and date."""
    reports = []
    for name, table in DATASETS.items():
        with file_io_settings(spark):
            df = table.read_parquet(spark, f"{export_path}/{name}").withColumn(
                "dataset", F.lit(name)
            )
        counts = F.count("*").alias("row_count"), F.count_distinct("customer_id").alias(
            "customers"
        )
        if table is GOLD_PROFILES:
            dataset_metric = F.count_if("is_active").alias("active_rows")
        else:
            dataset_metric = F.sum(net_amount()).cast(MONEY).alias("net_amount")
        reports.append(
            df.groupBy("dataset", *table.partitioning).agg(*counts, dataset_metric)
        )
    return union_all(reports)
