"""End-to-end tests for the five-stage corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.llm.brute_force import simhash, split_words
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents,
    make_edge_case_docs,
    random_text,
)
from tillhouse.llm.pieces import decode, load_vocabulary
from tillhouse.llm.queries import read


def test_each_stage_transforms_previous_stage_output(spark, no_corpus, tmp_path):
    footer = "Subscribe to our newsletter today"
    long_text = random_text(3, 30_000)
    input_docs = [
        (1, f"{random_text(1, 60)}\n{footer}"),
        (2, f"{random_text(2, 60)}\n{footer}!"),
        (3, long_text),
        (4, f"{long_text} with an ending"),
        (5, long_text),
        (6, "buy it now " * 50),
        *make_edge_case_docs(),
    ]
    docs_df = make_documents(spark, input_docs).selectExpr(
        "*", "string(NULL) AS source", "0L AS n_chars"
    )
    schema, ids_by_stage = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        stage(spark, docs_df, no_corpus).write.parquet(f"{tmp_path}/{name}.parquet")
        docs_df = read(spark, str(tmp_path), name)
        ids_by_stage.append(
            sorted(
                row["doc_id"]
                for row in collect_dicts(docs_df.filter("doc_id BETWEEN 0 AND 999"))
            )
        )
    assert ids_by_stage[:3] == [
        [1, 2, 3, 4, 5, 903, 903, 903],
        [1, 2, 3, 4, 903, 903, 903],
        [1, 2, 3, 903, 903],
    ]
    assert ids_by_stage[3] == ids_by_stage[4] and set(ids_by_stage[3]) == set(
        ids_by_stage[2]
    )
    rows = collect_dicts(decode(docs_df, load_vocabulary()))
    assert {(row["text"], row["n_chars"]) for row in rows if row["doc_id"] == 2} == {
        (random_text(2, 60), len(random_text(2, 60))),
    }
    assert_conflicting_columns_preserved(rows)


def test_realistic_corpus_is_filtered_deduplicated_and_mixed(spark, corpus):
    rows = collect_dicts(decode(corpus_pipeline.run(spark, corpus), load_vocabulary()))
    texts = {row["doc_id"]: row["text"] for row in rows}
    lines = [
        line
        for text in texts.values()
        for line in text.split("\n")
        if split_words(line)
    ]
    assert len(set(lines)) == len(lines) and len(
        set(map(simhash, texts.values()))
    ) == len(texts)
    assert set(Counter(row["doc_id"] for row in rows).values()) == {1, 2}
    labels = collect_dicts(read(spark, corpus, "labels"))
    bad_retained, good_retained = (
        [row["doc_id"] in texts for row in labels if row["quality"] == quality]
        for quality in (0, 1)
    )
    assert sum(bad_retained) < 0.05 * len(bad_retained) and sum(
        good_retained
    ) > 0.75 * len(good_retained)


def test_empty_input_returns_no_rows(spark, no_corpus):
    assert collect_dicts(corpus_pipeline.run(spark, no_corpus)) == []
