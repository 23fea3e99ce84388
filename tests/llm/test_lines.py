"""Tests for fuzzy line deduplication by edit distance."""

import random

import pytest

from tests.llm.brute_force import to_multiset, deduplicate_lines
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents,
    make_edge_case_docs,
    random_text,
)
from tillhouse.llm.lines import remove_repeated_lines


def texts(rows: list[dict]) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in rows]


def test_removes_lines_at_edit_distance_one_but_not_two(spark):
    line = "Subscribe to our newsletter"
    long_line = random_text(1, 20_000)
    variants = [
        line,
        line + "!",
        line[1:],
        line.replace("our", "o😀r"),
        line.replace("our", "uor"),
    ]
    docs = [(1, f"{line}\nYes.\n\n"), (2, "\n".join([*variants, "", "Yes.", "Yes!"]))]
    docs += [(3, long_line), (4, long_line[:5000] + long_line[5001:])]
    assert dict(
        texts(collect_dicts(remove_repeated_lines(make_documents(spark, docs))))
    ) == {
        1: f"{line}\nYes.\n\n",
        2: "Subscribe to uor newsletter\n\nYes!",
        3: long_line,
        4: "",
    }


@pytest.mark.parametrize(("edits", "shortest"), [(0, 1), (1, 1), (2, 5)])
def test_matches_brute_force_reference(spark, edits, shortest):
    rng = random.Random(edits)

    def make_line() -> str:
        return "".join(rng.choices("abé", k=rng.randint(0, 6 + 3 * edits)))

    docs = [
        (n, "\n".join(make_line() for _ in range(8))) for n in rng.sample(range(99), 40)
    ]
    docs += make_edge_case_docs()
    actual = collect_dicts(
        remove_repeated_lines(make_documents(spark, docs), edits, shortest)
    )
    assert to_multiset(texts(actual)) == to_multiset(
        deduplicate_lines(docs, edits, shortest)
    )
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(remove_repeated_lines(make_documents(spark, []))) == []
