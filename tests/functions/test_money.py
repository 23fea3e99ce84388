"""Tests that money arithmetic preserves all nine decimal places."""

from decimal import Decimal

from pyspark.sql import functions as F

from tillhouse.frames import select_constants
from tillhouse.functions.money import (
    MONEY,
    subtract_money,
    percent_change_to_two_places,
    ratio,
    multiply_money,
)


def money(text):
    return F.lit(text).cast(MONEY)


def test_subtraction_and_multiplication_preserve_precision(spark):
    amount = money("123456789012.000000001")
    actual = select_constants(
        spark,
        subtract_money(amount, money("0.000000002")),
        multiply_money(-1_000_001, amount),
    ).first()
    assert actual == (
        Decimal("123456789011.999999999"),
        Decimal("-123456912468789012.001000001"),
    )


def test_percent_change_rounds_once_half_away_from_zero(spark):
    cases = {
        "100.005": 0.01,
        "99.995": -0.01,
        "100.004999999": 0.0,
        "101.005": 1.01,
        "0": -100.0,
    }
    growth_cols = (
        percent_change_to_two_places(money(amount), money("100")) for amount in cases
    )
    assert list(select_constants(spark, *growth_cols).first()) == list(cases.values())


def test_ratio_with_zero_denominator_is_null(spark):
    assert select_constants(spark, ratio(money("1"), money("0"))).first()[0] is None
