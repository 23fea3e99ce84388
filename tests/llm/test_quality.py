"""Tests for text statistics and the quality rules learned from them."""

import random

import numpy as np

from tests.llm.brute_force import quality_counts
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents,
    make_edge_case_docs,
    random_text,
)
from tests.support.building import make_df
from tests.support.comparing import get_physical_plan
from tillhouse.llm.decision_list import Condition, learn_rules
from tillhouse.llm.quality import (
    COUNT_COLUMNS,
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from tillhouse.llm.queries import read


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    docs = [(n, "".join(rng.choices("ab#  \n\r", k=3 * n))) for n in range(80)]
    docs += [
        (100, "a a a a"),
        (101, random_text(0, 40_000) * 2),
        *make_edge_case_docs(),
    ]
    rows = collect_dicts(evaluate_quality(make_documents(spark, docs), []))
    assert [tuple(map(row.get, COUNT_COLUMNS)) for row in rows] == [
        quality_counts(text) for _, text in docs
    ]
    assert_conflicting_columns_preserved(rows)


def test_rejects_by_base_thresholds_then_first_matching_rule(spark):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    texts = [
        random_text(0, 49),
        random_text(0, 50),
        half_repeated,
        half_repeated.replace(random_text(2, 50), random_text(2, 49)),
    ]
    texts += [random_text(0, 200), random_text(0, 200).upper(), None]
    rules = [
        (Condition("capital_share", True, 0.5),),
        (Condition("n_words", True, 150),),
    ]
    docs_df = make_documents(spark, list(enumerate(texts)))
    rows = collect_dicts(evaluate_quality(docs_df, rules))
    assert [row["doc_id"] for row in rows if row["base_failed"]] == [0, 3, 6]
    assert [row["rejected_by"] for row in rows[4:6]] == [
        "n_words > 150",
        "capital_share > 0.5",
    ]
    filtered_df = filter_by_quality(docs_df, rules)
    assert [row["doc_id"] for row in collect_dicts(filtered_df)] == [
        1,
        2,
    ] and filtered_df.columns == docs_df.columns
    assert not any(
        name in get_physical_plan(filtered_df)
        for name in ("Exchange", "Python", "Arrow")
    )


def test_learns_conjunction_and_single_threshold_from_noisy_labels():
    x, y, z, noise = np.random.default_rng(0).random((4, 6000))
    is_bad = ((x > 0.6) & (y <= 0.5) | (z > 0.9)) ^ (noise < 0.03)
    rules = learn_rules({"x": x, "y": y, "z": z}, is_bad)
    learned = [
        {(name, above, round(threshold, 1)) for name, above, threshold in rule}
        for rule in rules
    ]
    assert learned == [{("x", True, 0.6), ("y", False, 0.5)}, {("z", True, 0.9)}]


def test_rules_generalize_to_held_out_documents(spark, large_sample):
    docs_df, labels_df = (
        read(spark, large_sample, table) for table in ("documents", "labels")
    )
    rules = learn_quality_rules(
        docs_df, labels_df.filter("doc_id % 4 > 0"), max_examples=1500
    )
    holdout_df = evaluate_quality(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), rules
    )
    verdicts_df = holdout_df.selectExpr("quality", "int(rejected_by IS NULL) AS passes")
    pass_rates = dict(verdicts_df.groupBy("quality").avg("passes").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_edge_case_labels_produce_no_rules(spark):
    labels = [(903, 1), (903, 0), (None, 0), (900, None), (901, 1), (77, 0)]
    labels_df = make_df(spark, "doc_id long, quality int", labels)
    assert (
        learn_quality_rules(make_documents(spark, make_edge_case_docs()), labels_df)
        == []
    )


def test_prefers_two_precise_rules_to_one_with_false_positives():
    x, y, noise = np.random.default_rng(0).random((3, 3000))
    is_bad = (x > 0.9) | (y > 0.9)
    features = {"blurred": 1.0 * (is_bad | (noise < 0.01)), "x": x, "y": y}
    rules = learn_rules(features, is_bad)
    rule_masks = [
        np.all([condition.holds(features) for condition in rule], axis=0)
        for rule in rules
    ]
    assert len(rules) == 2 and np.array_equal(np.any(rule_masks, axis=0), is_bad)
