"""Queries over the delivered files and raw tables in a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.deliveries import CRM_FILES, ECOM_FILES, ERP_FILES, file_manifest
from tillhouse.sources.folder import TableSource, read_table
from tillhouse.sources.sales import POS_FEED, ECOM_FEED
from tillhouse.tables import ECOM_RAW, POS_RAW


def landing_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List every delivered file with its export date, delay, header and data line count.

    Helps operators detect late, empty and misnamed exports. The export date is the first date in
    the file name, or null if that is missing or invalid.
    """
    archives = {"ECOM": ECOM_FILES, "CRM": CRM_FILES, "ERP": ERP_FILES}
    return file_manifest(
        {name: read_table(spark, folder, t) for name, t in archives.items()}
    )


def parse_pos(
    spark: SparkSession, tables: TableSource, strict: bool = False
) -> DataFrame:
    """Parse POS events into typed transactions to inspect the feed without loading it."""
    return POS_FEED.standardise(read_table(spark, tables, POS_RAW), strict)


def parse_ecom(
    spark: SparkSession, tables: TableSource, strict: bool = False
) -> DataFrame:
    """Parse e-commerce orders into typed transactions to inspect the feed without loading it."""
    return ECOM_FEED.standardise(read_table(spark, tables, ECOM_RAW), strict)
