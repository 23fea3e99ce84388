"""Test that gold tables are published only after passing all data quality checks."""

import pytest

from tests.support.building import make_df, make_sale
from tests.support.comparing import assert_same_rows
from tillhouse.plans.facts import merge_facts
from tillhouse.quality import checks
from tillhouse.quality.cleanup import clean_up_facts, clean_up_profiles
from tillhouse.quality.gate import publish, get_published_snapshot
from tillhouse.tables import (
    GOLD_PROFILES,
    GOLD_QUARANTINE,
    GOLD_TRANSACTIONS,
    PROFILE_QUARANTINE,
    SILVER_TRANSACTIONS,
)

VALID_SALES = [
    make_sale("no amount", sale_amount=None),
    make_sale("empty return", quantity=0, is_return=True),
    make_sale("unknown kind", quantity=None, is_return=None),
]
VALID_PROFILES = [{"customer_id": 1, "loyalty_tier": "Gold"}, {"customer_id": 2}]


def test_split_result_is_independent_of_duplicate_id_threshold(spark, monkeypatch):
    invalid_sales = [
        *[make_sale(None), make_sale("twice")] * 2,
        make_sale("minus", amount=-1),
    ]
    facts_df = make_df(spark, GOLD_TRANSACTIONS.ddl, [*VALID_SALES, *invalid_sales])
    baseline_split = checks.TRANSACTION_CHECKS.split(facts_df)
    monkeypatch.setattr(checks, "FEW_REPEATS", 1)
    for actual_df, expected_df in zip(
        checks.TRANSACTION_CHECKS.split(facts_df), baseline_split, strict=True
    ):
        assert_same_rows(actual_df, expected_df)
