"""Temporary views for querying the warehouse with ``spark.sql``."""

from pyspark.sql import DataFrame

from tillhouse.sources.customers import stage_customers
from tillhouse.sources.sales import latest_versions
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Snapshot
from tillhouse.tables import ALL_LAYERS, CRM_RAW, SILVER_TRANSACTIONS


def _register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def latest_transactions_view(silver_df: DataFrame) -> DataFrame:
    """Register deduplicated silver as the temporary view ``transactions_latest``."""
    return _register_view(latest_versions(silver_df), "transactions_latest")


def customer_staging_view(crm_raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Register the staged customer exports as the temporary view ``crm_staging``."""
    return _register_view(stage_customers(crm_raw_df, strict), "crm_staging")


def register_views(snapshot: Snapshot, *extra_tables: Table) -> None:
    """Register the three layers' tables, ``extra_tables`` and both derived views from one snapshot."""
    dfs_by_table = {
        table: _register_view(snapshot.read(table), table.name)
        for table in (*ALL_LAYERS, *extra_tables)
    }
    latest_transactions_view(dfs_by_table[SILVER_TRANSACTIONS])
    customer_staging_view(dfs_by_table[CRM_RAW])
