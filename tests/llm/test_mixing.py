"""Tests for sampling sources according to target mixture weights."""

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import to_multiset
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents,
    make_edge_case_docs,
    with_conflicting_columns,
)
from tests.support.building import make_df
from tillhouse.llm.mixing import Mixture, cyclic_weights


def make_corpus(spark, sizes_by_source: dict):
    rows = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    indexed_rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return with_conflicting_columns(
        make_df(spark, "doc_id long, source string, text string", indexed_rows)
    )


def make_weights(spark, weights: dict):
    return make_df(spark, "source string, weight double", weights.items())


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_corpus(spark, dict.fromkeys([None, "😀", "\uffee", "a", "B", ""], [1]))
    actual = dict(cyclic_weights(docs, (3, 1, 2)).collect())
    assert actual == {"": 3, "B": 1, "a": 2, "\uffee": 3, "😀": 1, None: 2}


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {
        "a": [10] * 10,
        "b": [10] * 150,
        None: [4] * 500,
        "d": [2, 18] * 120,
        "e": [0],
    }
    mixture = Mixture(
        make_weights(spark, {"a": 5, "b": 3, None: 1, "d": 3, "e": 1}),
        1.5,
        max_epochs=2,
    )
    rows = collect_dicts(mixture.plan(make_corpus(spark, sizes)))
    # "a" is capped at 200 of the 9000 words; redistributing its excess pushes "b" over its cap too.
    targets = {"a": 200, "b": 3000, None: 1450, "d": 4350, "e": 0}
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        group = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(r["size"] * r["copies"] for r in group) - target)
            <= max(sizes[source]) / 2
        )
    assert {row["copies"] for row in rows if row["source"] == "d"} == {1, 2}
    assert {row["copies"] for row in rows if row["source"] is None} == {0, 1}


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus(spark, {"a": [3] * 100, "unweighted": [3] * 100})

    def sample_doc_ids(df, seed):
        mixture = Mixture(make_weights(spark, {"a": 1}), budget_share=0.75, seed=seed)
        return sorted(row["doc_id"] for row in collect_dicts(mixture.sample(df)))

    baseline_ids = sample_doc_ids(docs, 0)
    assert len(baseline_ids) == 150 and set(baseline_ids) == set(range(100))
    assert (
        sample_doc_ids(docs.repartition(3), 0)
        == baseline_ids
        != sample_doc_ids(docs, 1)
    )


def test_budget_above_caps_repeats_edge_case_rows_for_max_epochs(spark):
    edge_cases = [*make_edge_case_docs(), (1, "long " * 100_000)]
    docs = make_documents(spark, edge_cases).withColumn(
        "source", F.lit(None).cast("string")
    )
    rows = collect_dicts(
        Mixture(cyclic_weights(docs, [1]), budget_share=9, max_epochs=2).sample(docs)
    )
    assert to_multiset((row["doc_id"], row["text"]) for row in rows) == to_multiset(
        edge_cases * 2
    )
    assert_conflicting_columns_preserved(rows)
