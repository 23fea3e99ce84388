"""Clean stock exports into daily inventory snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.payloads import field, with_fields
from tillhouse.functions.values import all_not_null, first_number, to_integer, to_money
from tillhouse.operators.latest import latest_by

SNAPSHOT_KEY = ("snapshot_date", "store_id", "product_id")


def clean_stock(raw_df: DataFrame) -> DataFrame:
    """Return the latest stock count for each export date, store and product."""
    keys = ["product_id", "store_id", "product_name", "quantity_on_hand", "price"]
    stock_df = with_fields(raw_df, keys).select(
        F.col("file_date").alias("snapshot_date"),
        to_integer(field("product_id")).alias("product_id"),
        first_number(field("store_id")).alias("store_id"),
        field("product_name").alias("product_name"),
        to_integer(field("quantity_on_hand")).alias("quantity_on_hand"),
        to_money(field("price")).alias("price"),
        "ingestion_timestamp",
    )
    return latest_by(stock_df.filter(all_not_null(*SNAPSHOT_KEY)), SNAPSHOT_KEY)
