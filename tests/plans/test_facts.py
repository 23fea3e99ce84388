"""Test that fact table jobs are incremental, atomic and idempotent."""

from datetime import date

import duckdb
import pytest

from tests.support.building import raw
from tests.support.comparing import assert_matches_sql, rows_of
from tillhouse.plans.catch_up import catch_up
from tillhouse.plans.facts import merge_facts, replay_sales
from tillhouse.plans.queries import gold_layout_rewrite
from tillhouse.plans.rollback import roll_back_load
from tillhouse.plans.silver import load_sales
from tillhouse.sources.folder import read_table
from tillhouse.storage.upkeep import compact
from tillhouse.tables import POS_RAW


def test_layout_report_reconciles_with_gold_transactions(spark, odd):
    expected_sql = """
        SELECT
            sale_date, count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_ids,
            sum(coalesce(sale_amount, 0)) AS total_amount, min(product_id) AS min_product_id,
            max(product_id) AS max_product_id
        FROM gold_transactions GROUP BY sale_date
    """
    report_df = gold_layout_rewrite(spark, odd)
    assert_matches_sql(report_df.drop("file_count"), expected_sql, odd)
    assert sum(count for (count,) in rows_of(report_df, "file_count")) == len(
        report_df.inputFiles()
    )
