"""Tests for the distributed suffix array and the byte-level deduplication built on it."""

import random

import numpy as np
import pytest

from tests.llm.brute_force import to_multiset, without_repeated_bytes
from tests.llm.texts import (
    collect_dicts,
    make_documents,
    make_edge_case_docs,
    random_text,
)
from tillhouse.llm.packets import receive, send
from tillhouse.llm.steps import steps_of
from tillhouse.llm.suffix_array import SuffixVisitor, SuffixSorter, build_strings_table
from tillhouse.llm.suffix_dedup import remove_repeated_bytes

PASSAGE = random_text(0, 80).replace("é", "e")
DOCS = [
    (5, f"{random_text(1, 20)}|{PASSAGE}|{random_text(2, 20)}"),
    (3, PASSAGE),
    (4, PASSAGE),
    (7, f"<{PASSAGE[10:109]}>"),
    (8, f"({PASSAGE[10:110]})"),
    (9, "a" * 101),
    (10, "abc" * 900),
    (11, random_text(3, 12)),
    (12, random_text(5, 12)),
    (13, random_text(3, 12) + random_text(5, 12)),
    (14, random_text(4, 25_000)),
    (15, random_text(4, 25_000)[60_000:72_000]),
    *((100 + n, f"{random_text(100 + n, n)}{PASSAGE[:150]}{n}") for n in range(30)),
    *make_edge_case_docs(),
]


def random_ab_string(seed: int, length: int) -> str:
    return "".join(random.Random(seed).choices("ab", k=length))


def test_sorts_suffixes_and_splits_skewed_keys_across_ranges(spark):
    texts = [random_ab_string(n, n).encode() for n in (1, 2, 3, 4, 5, 500, 901)]
    texts += [b"abc" * 1000, bytes(range(256)) * 2, bytes(40)]

    def emit_suffixes(range_id, string_ids, ranks, columns):
        yield send(range_id, string_ids, [ranks, string_ids, *columns])

    table = build_strings_table(
        (string_id, np.frombuffer(text, np.uint8), b"")
        for string_id, text in enumerate(texts)
    )
    with steps_of(spark) as steps:
        sorter = SuffixSorter(steps, sum(map(len, texts)), range_size=200, passes=2)
        visitor = SuffixVisitor(1, lambda _, starts: (starts, [starts]), emit_suffixes)
        packets_df = sorter.read_sorted(
            steps.save(spark.createDataFrame(table)), 27, visitor
        )
        range_ids, columns = receive(packets_df.toArrow(), 3)
    suffix_array = [
        (string_id, start)
        for _, _, string_id, start in sorted(zip(range_ids, *columns))
    ]
    assert sorted(suffix_array) == [
        (string_id, start)
        for string_id, text in enumerate(texts)
        for start in range(len(text))
    ]
    prefixes = [
        texts[string_id][start : start + 27] for string_id, start in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    assert np.bincount(range_ids).max() < 600


@pytest.mark.parametrize(
    ("docs", "width", "settings"),
    [
        (DOCS, 100, {"part_bytes": 20_000, "range_size": 2000, "passes": 2}),
        ([(n % 37, random_ab_string(n, n)) for n in range(60)], 8, {"part_bytes": 900}),
        ([], 9, {}),
    ],
    ids=["odd rows", "dense repeats", "no documents"],
)
def test_remove_repeated_bytes_matches_brute_force(spark, docs, width, settings):
    actual = collect_dicts(
        remove_repeated_bytes(make_documents(spark, docs), width, **settings)
    )
    assert to_multiset(row.values() for row in actual) == to_multiset(
        without_repeated_bytes(docs, width)
    )
