"""Access a directory of plain Parquet tables, each at ``<folder>/<table name>.parquet``.

The ``queries`` modules treat this directory as read-only. Queries that maintain tables write to a
new warehouse in the cluster's checkpoint directory. Read-only queries also accept a warehouse
snapshot as their source.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.scratch import new_scratch_path
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Snapshot, Warehouse

TableSource = str | Snapshot


def table_path(folder: str, table: Table) -> str:
    """Return the table's path under ``folder``."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, source: TableSource, table: Table) -> DataFrame:
    """Read a table from a directory or snapshot using its declared schema."""
    if isinstance(source, Snapshot):
        return source.read(table)
    return table.read_parquet(spark, table_path(source, table))


def attach_tables(warehouse: Warehouse, folder: str, *tables: Table) -> None:
    """Attach tables from ``folder`` in place, skipping those already populated in the warehouse."""
    with warehouse.draft() as txn:
        for table in tables:
            if not txn.before.segments(table):
                txn.attach(table, table_path(folder, table))


def create_warehouse(spark: SparkSession, folder: str, *tables: Table) -> Warehouse:
    """Create a warehouse in the checkpoint directory and attach ``tables`` from ``folder``."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    attach_tables(warehouse, folder, *tables)
    return warehouse
