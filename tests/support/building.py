"""Helpers for building small DataFrames and warehouses, and for simulating job failures."""

import json
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.storage.table import Table


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def evaluate(
    spark: SparkSession, column_fn: Callable[[Column], Column], inputs: Iterable
) -> dict:
    """Apply a column function to each input string and return the results keyed by input."""
    df = make_df(spark, "text string", [(text,) for text in inputs])
    results = df.withColumn("result", column_fn(F.col("text"))).toArrow().to_pylist()
    return {row["text"]: row["result"] for row in results}


def december(day: int, hour: int = 0) -> datetime:
    """Return a UTC timestamp in December 2024."""
    return datetime(2024, 12, day, hour, tzinfo=UTC)


def make_sale(
    sale_id: str | None,
    sale_day: int = 1,
    landed: int = 30,
    amount: int = 10,
    **overrides
) -> dict:
    """Build a valid sale row, sold and ingested on the given days of December 2024."""
    return {
        "transaction_id": sale_id,
        "sale_ts": december(sale_day),
        "sale_date": date(2024, 12, sale_day),
        "product_id": 1,
        "store_id": 1,
        "customer_id": 1,
        "quantity": 1,
        "sale_amount": Decimal(amount),
        "is_return": False,
        "source_system": "POS",
        "ingestion_timestamp": december(landed),
    } | overrides


def generate_sales(spark: SparkSession, count: int) -> DataFrame:
    """Generate valid sales with sale and customer IDs from 0 and 24 incompressible bytes each."""
    constant_cols = {name: F.lit(value) for name, value in make_sale(None).items()}
    id_cols = {"transaction_id": F.col("id").cast("string"), "customer_id": F.col("id")}
    hashed_col_names = ("product_id", "store_id", "quantity")
    hashed_cols = {
        name: F.abs(F.xxhash64("id", F.lit(name))) for name in hashed_col_names
    }
    return (
        spark.range(count).withColumns(constant_cols | id_cols | hashed_cols).drop("id")
    )


def raw(landed: int, file_day: int = 1, **fields) -> dict:
    """Build a raw row with the given fields as its JSON payload."""
    return {
        "payload": json.dumps(fields),
        "file_date": date(2024, 12, file_day),
        "ingestion_timestamp": december(landed),
        "ingestion_date": date(2024, 12, landed),
    }


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""
