"""Parsers from strings to typed values. Invalid or out-of-range input becomes null.

Spark's casts are lenient: they parse ``03:04:05`` as a time today and ``2024`` as a date. Each
parser therefore validates the format before casting.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY

_INTEGER = r"[+-]?\d+"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,4})?"
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_DATE_TIME = _DATE + r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d++)?"
_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"
# On the minimum and maximum dates, reject offsets that could push the timestamp out of range.
_DATE_RANGE_GUARD = r"(?!0001-01-01.*\+|9999-12-31.*-)"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer; decimals such as ``2.0`` become null."""
    return F.when(_full_match(text, _INTEGER), text.try_cast("bigint"))


def first_number(text: Column) -> Column:
    """Parse the first sequence of ASCII digits; ``S001`` and ``store 001/till 4`` both give 1."""
    return F.regexp_substr(text, F.lit(r"\d+")).try_cast("bigint")


def to_money(text: Column) -> Column:
    """Parse a number without separators or symbols, rounding half away from zero to nine places."""
    return F.when(_full_match(text, _NUMBER), text.try_cast(MONEY))


def to_date(text: Column) -> Column:
    """Parse a date in YYYY-MM-DD format."""
    return F.when(_full_match(text, _DATE), text.try_cast("date"))


def to_instant(text: Column) -> Column:
    """Parse a full ISO date or date-time as a timestamp, assuming UTC if it has no offset."""
    text_with_offset = (
        F.when(_full_match(text, _DATE_RANGE_GUARD + _DATE_TIME + _OFFSET), text)
        .when(_full_match(text, _DATE_TIME), F.concat(text, F.lit("Z")))
        .when(_full_match(text, _DATE), F.concat(text, F.lit("T00:00:00Z")))
    )
    return text_with_offset.try_cast("timestamp")


def equals_ignore_case(text: Column, expected: str) -> Column:
    """Return whether the text equals ``expected``, ignoring case; never null."""
    return F.coalesce(_full_match(text, rf"(?i)\Q{expected}\E"), F.lit(False))


def date_in_name(file_name: Column) -> Column:
    """Parse the first YYYY-MM-DD in a file name; null if it is missing or not a valid date."""
    return to_date(F.regexp_extract(file_name, r"\d{4}-\d{2}-\d{2}", 0))


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null, in a form that allows Parquet predicate pushdown."""
    return reduce(Column.__and__, (F.col(column).isNotNull() for column in columns))


def record_hash(*columns: str) -> Column:
    """Return the hex SHA-256 of the columns joined by ``|``, treating nulls as empty strings."""
    parts = (F.coalesce(F.col(column).cast("string"), F.lit("")) for column in columns)
    return F.sha2(F.concat_ws("|", *parts), 256)
