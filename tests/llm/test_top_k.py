"""Tests for exact top-k search by inner product."""

import random

import pytest

from tests.llm.texts import with_conflicting_columns
from tests.support.building import make_df
from tests.support.comparing import rows_of
from tillhouse.llm.top_k import exact_top_k, quantize


def make_vectors(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<long>", rows)
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    ("slices", "block_size", "spread"), [(2, 1000, 2**28), (3, 25, 3)]
)
def test_top_k_matches_brute_force(spark, slices, block_size, spread):
    rng = random.Random(slices)
    rows = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(7)])
        for vec_id in range(200)
    ]
    rows += [(vec_id, [2] * 7) for vec_id in range(200, 300)]
    rows += [(300, [0] * 7), (305, []), (310, [-1]), (315, [1] * 12)]
    queries = [row for row in rows if row[0] % 5 == 0]
    result_df = exact_top_k(
        make_vectors(spark, queries),
        make_vectors(spark, rows),
        slices=slices,
        block_size=block_size,
    )
    assert rows_of(result_df) == rows_of(brute_force_top_k(queries, rows, 5))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    edge_cases = [
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
        (6, [2**40, 0]),
        (2, [-1, -1]),
        (3, [-9, 0]),
    ]
    vectors_df = make_vectors(
        spark, [(1, [1, 2]), (2, [-1, -1]), (3, [-3, 0]), *edge_cases]
    )
    result_df = exact_top_k(vectors_df.filter("vec_id IN (1, 4, 5, 6)"), vectors_df)
    assert rows_of(result_df) == [(1, 1, 2, -3), (1, 2, 3, -3)]


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    df = make_df(
        spark, "v array<float>", [([0.5, -0.001, float("nan"), float("-inf"), None],)]
    )
    assert df.select(quantize("v", 256)).first()[0] == [128, -1, None, None, None]


def test_no_candidates_returns_no_rows(spark):
    assert (
        rows_of(exact_top_k(make_vectors(spark, [(1, [1])]), make_vectors(spark, [])))
        == []
    )
