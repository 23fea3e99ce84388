"""Tests for payload parsing against Python's JSON parser. Corrupted payloads are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support.building import make_df
from tests.support.comparing import in_order
from tillhouse.functions.payloads import field, is_object, with_fields, with_keys

KEYS = ("id", "amount")
VALID_PAYLOADS = [
    "{}",
    '{"id":"T1","amount":12.50}',
    ' {\n"amount" : -1.5e+3 ,\t"id" : -0 }\r\n',
    '{"id":17,"amount":123456789012345678901234567.123456789}',
    '{"id":true,"amount":null}',
    '{"id":{"id":"inner","amount":1.0},"amount":[1.5,{"id":2}]}',
    '{"id":"{looks nested}","amount":"[1]"}',
    '{"id":"=marked","amount":""}',
    '{"ID":"upper","id ":"padded","other":{"id":"inner"}}',
    r'{"id":"say \"amount\":1.50 \\","amount":"it' + "'" + 's"}',
    r'{"note":"id\":2.50","i\u0064":"\u00e9\n","amount":":1.5"}',
    r'{"id":"\u007bescaped","amount":"\u003dtoo"}',
    '{"list":["a",":1.5"],"id":"Österreich"}',
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "42",
    '"id"',
    '[{"id":1}]',
    '{"id":1',
    '{"id":{"a":1}',
    '{"id":1,}',
    '{"id":1} tail',
    '{"id":1}{"id":2}',
    '{"id":1},{"id":2}',
    '{"id":1}]}',
    "{'id':1}",
    '{"id":"raw\ttab"}',
    '{"id":NaN}',
    '{"id":01.5}',
    '{"id":1.}',
    "{id:1}",
]


def _reject_constant(constant):
    raise ValueError(constant)


def _parse_object(payload):
    try:
        value = json.loads(
            payload or "",
            parse_int=str,
            parse_float=str,
            parse_constant=_reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _text(value):
    return (
        json.dumps(value)
        if isinstance(value, bool)
        else value if type(value) is str else None
    )


@pytest.fixture(scope="module")
def payloads(spark):
    """The example payloads plus fuzzed copies with one character deleted, replaced or inserted."""
    rng, fuzzed = random.Random(0), []
    for payload in rng.choices(VALID_PAYLOADS, k=3000):
        pos = rng.randrange(len(payload))
        replacement = rng.choice(["", *"\"'{}[]:,.e0-= \t\\"])
        fuzzed.append(payload[:pos] + replacement + payload[pos + rng.randrange(2) :])
    return make_df(
        spark,
        "payload string",
        [(payload,) for payload in VALID_PAYLOADS + MALFORMED_PAYLOADS + fuzzed],
    )


def test_with_fields_extracts_exact_text_of_top_level_scalars(payloads):
    fields_df = with_fields(payloads, KEYS).select("payload", *map(field, KEYS))
    for payload, *actual in in_order(fields_df):
        assert actual == [
            _text((_parse_object(payload) or {}).get(key)) for key in KEYS
        ], payload


def test_is_object_accepts_only_a_single_valid_json_object(payloads):
    for payload, actual in in_order(
        payloads.withColumn("found", is_object(F.col("payload")))
    ):
        assert actual is (_parse_object(payload) is not None), payload


def test_with_keys_returns_unescaped_top_level_keys(payloads):
    for payload, keys in in_order(with_keys(payloads)):
        assert keys == (
            None if _parse_object(payload) is None else tuple(_parse_object(payload))
        ), payload


def test_duplicate_key_returns_either_value_and_is_listed_once(spark):
    duplicate_key_df = make_df(spark, "payload string", [('{"id":"a","id":"b"}',)])
    assert with_fields(duplicate_key_df, ["id"]).select(field("id")).first()[0] in (
        "a",
        "b",
    )
    assert with_keys(duplicate_key_df).first()["keys"] == ["id"]
