"""Tests for parsing strings into typed values. Invalid inputs are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from tests.support.building import evaluate, make_df
from tillhouse.functions import values

PARSER_CASES = {
    values.to_integer: (
        {"7": 7, "+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1},
        ["2.0", "1e3", " 7", "7\n", "٣", str(2**63)],
    ),
    values.first_number: (
        {"S001": 1, "store 017/till 4": 17, "cust-001234-2": 1234, "-5": 5, "٣4": 4},
        ["none", "C" + "9" * 20],
    ),
    values.to_money: (
        {
            "12.50": Decimal("12.5"),
            "1e2": Decimal(100),
            "0.0000000005": Decimal("0.000000001"),
            "-0.0000000025": Decimal("-0.000000003"),
            "9" * 29: Decimal("9" * 29),
        },
        ["12,50", "$1", "NaN", " 1", "9" * 30],
    ),
    values.to_date: (
        {"2024-02-29": date(2024, 2, 29)},
        ["2023-02-29", "2024", "2024-1-2", "2024-01-02T00:00:00"],
    ),
    values.to_instant: (
        {
            "2024-12-05": datetime(2024, 12, 5, tzinfo=UTC),
            "2024-12-05 10:11:12": datetime(2024, 12, 5, 10, 11, 12, tzinfo=UTC),
            "2024-12-05T10:11:12.5Z": datetime(
                2024, 12, 5, 10, 11, 12, 500_000, tzinfo=UTC
            ),
            "2024-12-05T01:00:00+05:30": datetime(2024, 12, 4, 19, 30, tzinfo=UTC),
            "9999-12-31T00:00:00Z": datetime(9999, 12, 31, tzinfo=UTC),
        },
        [
            "03:04:05",
            "2024",
            "2024-02-30",
            "2024-12-05T25:00:00",
            "9999-12-31T23:00:00-05:00",
        ],
    ),
    values.date_in_name: (
        {"stock_2024-12-28_resent_2024-12-31.csv": date(2024, 12, 28)},
        ["stock_manual.csv", "stock_2024-12-32_2024-12-01.csv"],
    ),
}


@pytest.mark.parametrize("reader", PARSER_CASES)
def test_parses_valid_input_and_returns_null_otherwise(spark, reader):
    valid_cases, invalid_inputs = PARSER_CASES[reader]
    expected = valid_cases | dict.fromkeys([None, "", *invalid_inputs])
    assert evaluate(spark, reader, expected) == expected


def test_equals_ignore_case_ignores_case_but_not_whitespace(spark):
    expected = {
        "return": True,
        "RETURN": True,
        "return ": False,
        "returned": False,
        None: False,
    }
    assert (
        evaluate(
            spark, lambda text: values.equals_ignore_case(text, "return"), expected
        )
        == expected
    )


def test_record_hash_encodes_null_as_empty_field(spark):
    df = make_df(
        spark, "id bigint, land string, day date", [(7, None, date(2024, 1, 2))]
    )
    actual = df.select(values.record_hash("id", "land", "day")).first()[0]
    assert actual == sha256(b"7||2024-01-02").hexdigest()
