"""Exact decimal arithmetic for monetary amounts.

Amounts use Spark's maximum precision of 38 digits. Its ``-``, ``*`` and ``/`` operators silently
reduce the scale to fit a larger result, so the reports use these functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount or count with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce_zero(F.sum(amount))


def subtract_money(left: Column, right: Column) -> Column:
    """Subtract ``right`` from ``left``, preserving all nine decimal places."""
    return left.cast("decimal(37,9)") - right.cast("decimal(37,9)")


def multiply_money(count: Column | int, amount: Column) -> Column:
    """Multiply an amount by an integer, preserving all nine decimal places."""
    count = F.lit(count).cast("decimal(19,0)")
    fractional_part = (amount % 1).cast("decimal(9,9)")
    integer_part = (amount - fractional_part).cast("decimal(29,0)")
    return (
        (count * integer_part).cast("decimal(28,0)") + count * fractional_part
    ).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts or counts as doubles; null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_change(amount: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``amount``; null if ``base`` is 0."""
    return ratio(subtract_money(amount, base), base) * 100


def percent_change_to_two_places(amount: Column, base: Column) -> Column:
    """Return ``percent_change`` rounded once to two decimal places, half away from zero.

    Truncating the exact quotient to three places never changes the rounded result. A quotient
    too large for this approach has no meaningful decimal places as a double anyway.
    """
    change = percent_change(amount, base)
    thousandths = F.call_function(
        "div", multiply_money(100_000, subtract_money(amount, base)), base
    )
    rounded = F.round(thousandths.cast("decimal(19,0)") / 1000, 2).cast("double")
    return F.when(F.abs(change) < 1e15, rounded).otherwise(change)
