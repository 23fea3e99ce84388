"""Convert the lines of delivered text files into raw rows.

``lines_df`` has the columns ``file_name``, ``line``, ``arrived_at`` and ``line_no``. ``line_no``
may be of any type that sorts a file's lines in order.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.delimited import (
    cells_as_json,
    split_cells,
    strip_byte_order_mark,
)
from tillhouse.functions.utc import utc_date
from tillhouse.functions.values import date_in_name
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.table import Table

# Archives of the three landing directories, with one row per line.
ECOM_FILES = Table(
    "ecom_files",
    {
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
        "arrived_at": "timestamp",
    },
)
CRM_FILES = replace(ECOM_FILES, name="crm_files")
ERP_FILES = replace(ECOM_FILES, name="erp_files")

_SOURCES_WITH_HEADER = ("CRM", "ERP")


def _first_line() -> Column:
    return F.min_by("line", "line_no")


def extract_order_rows(lines_df: DataFrame) -> DataFrame:
    """Return each non-blank line of the e-commerce files as a raw row, unparsed and untrimmed."""
    return lines_df.filter(F.col("line").rlike(r"[^ \t]")).select(
        "file_name",
        F.lit("ECOM").alias("source_system"),
        F.col("line").alias("payload"),
        F.col("arrived_at").alias("ingestion_timestamp"),
        utc_date("arrived_at").alias("ingestion_date"),
    )


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header`` and ``header_no``; only its leading lines are required."""
    return lines_df.groupBy("file_name").agg(
        strip_byte_order_mark(_first_line()).alias("header"),
        F.min("line_no").alias("header_no"),
    )


def parse_export_rows(
    lines_df: DataFrame, headers_df: DataFrame, source_system: str
) -> DataFrame:
    """Parse each non-empty CSV data line into a JSON ``payload`` or a rejection ``reason``.

    Headers are joined onto the lines instead of grouping lines by file, so a large file can be
    processed by many tasks.
    """
    parsed_headers_df = headers_df.withColumn("names", split_cells(F.col("header")))
    names, cells = F.col("names"), F.col("cells")
    reason = (
        F.when(names.isNull(), "bad_header")
        .when(cells.isNull(), "bad_quotes")
        .when(F.size(cells) < F.size(names), "too_few_cells")
        .when(F.size(cells) > F.size(names), "too_many_cells")
    )
    return (
        lookup_join(
            lines_df.filter(F.col("line") != ""),
            parsed_headers_df,
            ["file_name"],
            "inner",
        )
        .filter(F.col("line_no") != F.col("header_no"))
        .withColumn("cells", F.explode(F.array(split_cells(F.col("line")))))
        .select(
            "file_name",
            F.lit(source_system).alias("source_system"),
            F.when(reason.isNull(), cells_as_json(names, cells)).alias("payload"),
            reason.alias("reason"),
            "header",
            "line",
            date_in_name(F.col("file_name")).alias("file_date"),
            F.col("arrived_at").alias("ingestion_timestamp"),
        )
    )


def with_sorted_fields(raw_df: DataFrame) -> DataFrame:
    """Add sorted ``name=value`` ``fields`` to compare raw CSV rows regardless of column order."""
    entries = F.map_entries(F.from_json("payload", "map<string, string>"))
    pairs = F.transform(
        entries, lambda entry: F.concat_ws("=", entry["key"], entry["value"])
    )
    fields = F.sort_array(pairs).alias("fields")
    return raw_df.select(
        "file_name",
        "source_system",
        "payload",
        fields,
        "file_date",
        "ingestion_timestamp",
    )


def _describe_files(source_system: str, lines_df: DataFrame) -> DataFrame:
    header = (
        _first_line()
        if source_system in _SOURCES_WITH_HEADER
        else F.lit(None).cast("string")
    )
    files_df = lines_df.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count_if(F.col("line") != "").alias("lines"),
        header.alias("first"),
    )
    file_date = date_in_name(F.col("file_name"))
    return files_df.select(
        F.lit(source_system).alias("source_system"),
        "file_name",
        file_date.alias("file_date"),
        "arrived_at",
        F.datediff(utc_date("arrived_at"), file_date).alias("days_late"),
        strip_byte_order_mark(F.col("first")).alias("header"),
        (F.col("lines") - F.when(F.col("first") != "", 1).otherwise(0)).alias(
            "data_lines"
        ),
    )


def file_manifest(lines_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per delivered file, for detecting late, empty and misnamed exports."""
    return union_all(
        _describe_files(source, df) for source, df in lines_by_source.items()
    )
