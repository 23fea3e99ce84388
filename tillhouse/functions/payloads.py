"""Strict parsing of raw JSON payloads, using built-in functions and one parse for most rows.

``json_tuple`` is Spark's fastest parser, but it has two limitations. First, it converts fractional
numbers through a double and returns nested objects as if they were strings, so the few affected
values are escaped with a marker beforehand. Second, it accepts some invalid JSON, so any payload
that looks malformed must also pass a strict parse.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import repartition_small_scan

# Matches single quotes, raw control characters, or anything after a closing brace.
_NEEDS_VALIDATION_PATTERN = r"['\x00-\x1f}](?:(?<!\})|(?!\z))"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

_ESCAPE_MARKER = "="
# A string that starts like a nested or marked value, or with a backslash escape that could hide one.
_AMBIGUOUS_STRING = rf'"(?=[{{\[{_ESCAPE_MARKER}\\])((?:[^"\\]++|\\.)*+)"'
_INEXACT_NUMBER = r"(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)"
# In valid JSON a quote between a word character and a colon can only be the end of a key.
_END_OF_KEY = r'"(?<=\w")[ \t\r\n]*+:[ \t\r\n]*+'
_NEEDS_ESCAPE_PATTERN = f"{_END_OF_KEY}(?:{_AMBIGUOUS_STRING}|{_INEXACT_NUMBER})"


def is_object(payload: Column) -> Column:
    """Return whether the payload is exactly one JSON object; never null.

    The payload is wrapped in an envelope because Spark ignores anything after the first value.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"body":['), payload, F.lit('],"whole":true}')),
        "body array<struct<>>, whole boolean, broken string",
        _STRICT_JSON_OPTIONS,
    )
    expected = F.struct(
        F.array(F.struct()).alias("body"),
        F.lit(True).alias("whole"),
        F.lit(None).cast("string").alias("broken"),
    )
    return envelope.eqNullSafe(expected)


def _null_if_malformed(text: Column) -> Column:
    payload = F.col("payload")
    return F.when(~payload.rlike(_NEEDS_VALIDATION_PATTERN) | is_object(payload), text)


def with_fields(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extract the given top-level ``payload`` keys as string columns; access them with ``field``.

    Keys are case-sensitive and must end in an ASCII letter, digit or underscore.
    """
    escaped_payload = F.regexp_replace(
        "payload", _NEEDS_ESCAPE_PATTERN, f'":"{_ESCAPE_MARKER}$1$2"'
    )
    values = F.json_tuple(_null_if_malformed(escaped_payload), *keys)
    return repartition_small_scan(raw_df).select(
        "*", values.alias(*(f"_json_{key}" for key in keys))
    )


def field(key: str) -> Column:
    """Return a key's value as a string; null unless it is a scalar in a valid JSON object."""
    value = f"`_json_{key}`"
    return F.expr(
        f"CASE WHEN startswith({value}, '{_ESCAPE_MARKER}') THEN substr({value}, 2)"
        f" WHEN NOT (startswith({value}, '{{') OR startswith({value}, '[')) THEN {value} END"
    )


def with_keys(raw_df: DataFrame) -> DataFrame:
    """Add ``keys``: the payload's distinct top-level keys, or null if it is not a JSON object."""
    keys = F.json_object_keys(_null_if_malformed(F.col("payload")))
    return repartition_small_scan(raw_df).withColumn("keys", F.array_distinct(keys))
