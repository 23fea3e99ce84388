"""Tests for removing passages that already appear in an earlier document."""

import numpy as np
import pytest

from tests.llm.brute_force import to_multiset, remove_repeated_words, split_words
from tests.llm.texts import (
    collect_dicts,
    make_documents,
    make_edge_case_docs,
    random_text,
)
from tillhouse.llm.substrings import estimate_count_min, remove_repeated_passages

PASSAGE = random_text(0, 60)
DOCS = [
    (5, f"{random_text(1, 20)} {PASSAGE} {random_text(2, 20)}"),
    (3, PASSAGE.replace(" ", " \n\t")),
    (7, " ".join(PASSAGE.split()[:49])),
    (8, " ".join(PASSAGE.split()[5:55])),
    (9, f"{random_text(3, 55)} {random_text(3, 55)}"),
    (10, random_text(4, 30_000)),
    (11, random_text(4, 20_000)),
    *((100 + n, f"{random_text(100 + n, n)} {PASSAGE}") for n in range(30)),
    *make_edge_case_docs(),
]


@pytest.mark.parametrize(
    ("width", "settings"),
    [
        (50, {}),
        (50, {"part_bytes": 9000, "counters_per_window": 0.01}),
        (2, {"part_bytes": 50_000}),
    ],
)
def test_matches_brute_force_for_any_sketch_and_partition_size(spark, width, settings):
    rows = collect_dicts(
        remove_repeated_passages(make_documents(spark, DOCS), width, **settings)
    )
    actual = [
        (row["doc_id"], row["n_words"], row["removed"], split_words(row["kept"]))
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(remove_repeated_words(DOCS, width))


def test_preserves_whitespace_outside_removed_passage(spark):
    docs_df = make_documents(spark, [(1, "b c d"), (2, " a\n\nb  c\td e\n")])
    retained_texts = {
        row["doc_id"]: row["kept"]
        for row in collect_dicts(remove_repeated_passages(docs_df, 3))
    }
    assert retained_texts == {1: "b c d", 2: " a\n\ne\n"}


def test_count_min_sketch_never_undercounts_and_has_few_false_positives():
    window_hashes = np.r_[np.arange(20_000), np.arange(1000)] * 7919
    estimates = estimate_count_min(
        window_hashes,
        np.ones(len(window_hashes)),
        depth=3,
        width=4 * len(window_hashes),
    )
    assert (estimates[:1000] >= 2).all()
    assert (estimates[1000:20_000] > 1).mean() < 0.02


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(remove_repeated_passages(make_documents(spark, []))) == []
