"""Report the effect of compaction on a sales table's files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.money import total
from tillhouse.plans.facts import layout_report
from tillhouse.storage.segments import RETIRED, read_segments
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Snapshot


def _count_files_by_date(
    snapshot: Snapshot, table: Table, output_col: str
) -> DataFrame:
    data_segments = [
        segment for segment in snapshot.segments(table) if segment.origin != RETIRED
    ]
    df = read_segments(
        snapshot.warehouse.spark, snapshot.warehouse.root, table, data_segments
    )
    return layout_report(df).select("sale_date", F.col("file_count").alias(output_col))


def compaction_report(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    """Report current row, ID and amount totals and before/after file counts per sale date."""
    table_stats = (
        after.warehouse.read(table)
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("transaction_id").alias("distinct_ids"),
            total("sale_amount").alias("total_amount"),
        )
    )
    file_counts = _count_files_by_date(
        before, table, "files_before"
    ), _count_files_by_date(after, table, "files_after")
    metrics = union_all([table_stats, *file_counts])
    return metrics.groupBy("sale_date").agg(
        *(total(name).alias(name) for name in metrics.columns[1:])
    )
