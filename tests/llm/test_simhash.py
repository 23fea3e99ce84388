"""Tests for SimHash fingerprints, tiled comparison and connected components."""

import random

import pytest

from tests.llm.brute_force import find_component_roots, simhash, to_multiset
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents,
    make_edge_case_docs,
    place,
    random_text,
)
from tests.support.building import make_df
from tillhouse.llm.components import EDGE_SCHEMA, connected_components
from tillhouse.llm.simhash import (
    SimHash,
    choose_slice_count,
    build_candidate_tile_pairs,
    with_component_roots,
)

LONG = random_text(1, 3000)
DOCS = [
    (4, LONG),
    (2, LONG.replace("a", "A").replace(" ", "\n")),
    (6, LONG + " more"),
    (7, "one"),
    (8, "one two"),
    (9, "a b c d"),
    (10, "so it goes " * 25_000),
    *make_edge_case_docs(),
]


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def within_hamming_distance(radius):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= radius


def expected_components() -> list[tuple]:
    fingerprints = [(doc_id, signed(simhash(text))) for doc_id, text in DOCS]
    roots = find_component_roots(
        [fingerprint for _, fingerprint in fingerprints], within_hamming_distance(2)
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other in fingerprints
                    if roots[other] == roots[fingerprint]
                ),
                key=place,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def test_components_match_all_pairs_comparison(spark):
    actual = collect_dicts(SimHash().components(make_documents(spark, DOCS)))
    assert to_multiset(row.values() for row in actual) == to_multiset(
        expected_components()
    )
    assert {row["component_id"] for row in actual if row["doc_id"] in (2, 4, 6)} == {2}


def test_deduplicate_keeps_one_row_per_component(spark):
    deduplicated = collect_dicts(SimHash().deduplicate(make_documents(spark, DOCS)))
    assert sorted(
        row["doc_id"] for row in deduplicated if 0 < place(row["doc_id"]) < 1000
    ) == [
        *(2, 7, 8, 9, 10),
        *(900, 903, 903, 904),
    ]
    assert_conflicting_columns_preserved(deduplicated)


@pytest.mark.parametrize(
    ("radius", "slices", "tile_size"), [(2, 4, 3), (3, 1, 16), (2, 13, 2)]
)
def test_tile_pruning_preserves_components(spark, radius, slices, tile_size):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints_df = make_df(
        spark,
        "fingerprint long",
        [(signed(fingerprint),) for fingerprint in fingerprints],
    )
    roots = dict(
        with_component_roots(fingerprints_df, radius, slices, tile_size).collect()
    )
    assert roots == find_component_roots(
        map(signed, fingerprints), within_hamming_distance(radius)
    )


def test_tile_pruning_skips_most_pairs(spark):
    fingerprints_df = spark.range(3000).selectExpr("xxhash64(id) AS fingerprint")
    num_comparisons = (
        build_candidate_tile_pairs(fingerprints_df, 2, 4, 100)
        .selectExpr("sum(size(left) * size(right))")
        .first()[0]
    )
    assert num_comparisons < 0.02 * 3000**2 / 2


def test_slice_count_grows_with_corpus_size():
    small, medium, large = (
        choose_slice_count(10**power, radius=2) for power in (2, 6, 10)
    )
    assert 1 == small < medium < large


def test_chain_and_star_components_merge_across_partitions(spark):
    chain = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, node) for node in range(100, 200)),
        (7, 7),
        (901, 900),
    ]
    components_df = connected_components(
        make_df(spark, EDGE_SCHEMA, edges).repartition(4), links_per_task=30
    )
    expected = dict.fromkeys(range(-29, 30), -30) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        (expected | {901: 900}).items()
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(SimHash().components(make_documents(spark, []))) == []
