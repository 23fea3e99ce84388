"""Test that multi-table writes are atomic and follow each table's declared storage layout."""

from contextlib import ExitStack
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.building import make_df, make_sale
from tests.support.comparing import rows_of
from tillhouse.session import temporary_defaults
from tillhouse.sources.folder import read_table
from tillhouse.tables import SILVER_TRANSACTIONS as SILVER


def ids(df):
    return "".join(sale_id for (sale_id,) in rows_of(df, "transaction_id"))


def test_temporary_defaults_apply_until_last_context_exits(spark):
    conf = {"spark.sql.files.maxPartitionNum": "7"}
    first, second = (temporary_defaults(spark, conf) for _ in range(2))
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get(*conf) == "7"
    assert spark.conf.get(*conf, None) is None


def generate_sales(spark, count):
    """Generate sales for a single day, spread across seven products."""
    template_row = make_df(spark, SILVER.ddl, [make_sale("a")]).first().asDict()
    df = spark.range(0, count, numPartitions=8).withColumns(
        {c: F.lit(v) for c, v in template_row.items()}
    )
    return df.withColumns(
        {"transaction_id": F.col("id"), "product_id": F.col("id") % 7}
    )
