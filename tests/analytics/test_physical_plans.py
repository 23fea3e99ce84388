"""Physical plan checks that guard report performance on large tables."""

import re

import pytest

from tests.support.comparing import get_physical_plan
from tillhouse.cli.reports import discover_reports
from tillhouse.session import temporary_defaults

REPORTS = discover_reports()
UNTRUNCATED_FILTERS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}

# Window nodes print their functions, partition keys and ordering. Match those with no keys.
UNPARTITIONED_WINDOW = r"Window \[[^\]]*\], \[[^\]]* NULLS \w+\]$"


@pytest.mark.parametrize(
    "name", [n for n, f in REPORTS.items() if "models" not in f.__module__]
)
def test_reports_avoid_cross_joins_unpartitioned_windows_and_python_udfs(
    spark, odd, name
):
    plan = get_physical_plan(REPORTS[name](spark, odd))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan
    )
    assert not re.search(UNPARTITIONED_WINDOW, plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("top_products", "GreaterThanOrEqual(sale_date,2024-01-01)", "transaction_id"),
        ("mom_growth", "Not(EqualTo(is_return,true))", "product_id"),
        ("clv", "EqualTo(is_current,true)", "record_hash"),
        ("gold_merge_source", "GreaterThanOrEqual(ingestion_timestamp", "payload"),
        (
            "stock_days_of_cover",
            "GreaterThanOrEqual(sale_date,2024-11-03)",
            "product_name",
        ),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, odd, name, pushed, unread
):
    with temporary_defaults(spark, UNTRUNCATED_FILTERS_CONF):
        plan = get_physical_plan(REPORTS[name](spark, odd))
    assert pushed in plan
    assert unread not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        "top_products": 1,
        "mom_growth": 1,
        "latest_transactions": 1,
        "dq_report": 1,
        "bronze_load_balance": 2,
        "price_history": 2,
        "stockout_spells": 2,
        "stock_sales_reconciliation": 3,
    }.items(),
)
def test_reports_have_expected_hash_shuffle_count(spark, odd, name, shuffles):
    assert (
        get_physical_plan(REPORTS[name](spark, odd)).count("Exchange hashpartitioning")
        == shuffles
    )
