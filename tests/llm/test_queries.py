"""Tests for full-table queries on realistic data, against SQL or brute-force references."""

import inspect
import re
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.texts import collect_dicts
from tests.support.comparing import assert_matches_sql, assert_same_rows, rows_of
from tillhouse.definitions import sql_definitions
from tillhouse.llm import queries
from tillhouse.llm.license_texts import BASE_PHRASES
from tillhouse.session import temporary_defaults

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "folder"]
]


@pytest.fixture(scope="module")
def texts(corpus):
    return dict(
        sorted(rows_of(pq.read_table(f"{corpus}/documents.parquet"), "doc_id", "text"))
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, no_corpus, query):
    assert collect_dicts(query(spark, no_corpus)) == []


@pytest.mark.parametrize("query", [queries.nearest_vectors, queries.repeated_passages])
def test_query_matches_sql_definition(spark, corpus, query):
    assert_matches_sql(query(spark, corpus), sql_definitions()[query.__name__], corpus)


def test_simhash_components(spark, corpus, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    roots = brute_force.find_component_roots(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_components(spark, corpus), expected)


def test_sampled_pieces(spark, corpus, texts):
    actual = rows_of(queries.sampled_pieces(spark, corpus), "doc_id", "lossless")
    assert sorted(actual) == [(doc_id, True) for doc_id in texts]


def test_deduplicated_lines(spark, corpus, texts):
    seen_hashes, expected = set(), []
    for doc_id, text in texts.items():
        retained_lines = []
        for line in (text or "").split("\n"):
            gap_positions = range(len(line) + 1) if len(line) >= 20 else ()
            line_hashes = {hash(line)} | {
                hash((line[:i], line[i + gap :]))
                for i in gap_positions
                for gap in (0, 1)
            }
            if not brute_force.split_words(line) or seen_hashes.isdisjoint(line_hashes):
                retained_lines.append(line)
            seen_hashes |= line_hashes
        expected.append((doc_id, text and "\n".join(retained_lines)))
    assert_same_rows(
        queries.deduplicated_lines(spark, corpus).select("doc_id", "text"), expected
    )


def test_license_findings(spark, corpus, texts):
    rows = collect_dicts(queries.license_findings(spark, corpus))
    assert sorted(row["doc_id"] for row in rows) == list(texts)
    for row in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute_force.lower(texts[row["doc_id"]])
        )
        matches = {
            start: label
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert (row["n_base"], row["first_word"], row["last_word"]) == match_stats
        assert (row["n_words"], row["base_labels"]) == (
            len(words),
            ",".join(sorted({*matches.values()})),
        )
        assert (
            set(matches.values()) <= set(row["labels"].split(","))
            and 0 <= row["score"] <= 1
        )
    assert {"mit", "apache-2", "cc-by-nc", "gpl-3"} <= {row["labels"] for row in rows}


def test_repeated_bytes(spark, corpus, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force.without_repeated_bytes(
            texts.items(), 100
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, corpus), expected)


def test_source_mix(spark, corpus, texts):
    rows = collect_dicts(queries.source_mix(spark, corpus))
    sampled_words = Counter()
    word_counts = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    assert {row["doc_id"]: row["size"] for row in rows} == word_counts
    for row in rows:
        sampled_words[row["source"]] += row["taken"]
        assert (
            row["taken"] <= 2 * row["size"] and row["target"] <= 2 * row["source_size"]
        )
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(word_counts.values()))
    assert sampled_words == pytest.approx(targets, abs=max(word_counts.values()) / 2)


def test_url_verdicts(spark, corpus):
    verdicts = set(rows_of(queries.url_verdicts(spark, corpus), "rule", "verdict"))
    rule_verdicts = {
        (rule.host + rule.path, rule.verdict) for rule in queries.URL_RULES
    }
    assert verdicts == rule_verdicts | {(None, "allow"), (None, "block")}


def test_quality_verdicts(spark, corpus, texts):
    actual = sorted(rows_of(queries.quality_verdicts(spark, corpus)))
    assert [row[:6] for row in actual] == [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in texts.items()
    ]
    assert {row[6:8] for row in actual} == {
        (True, False),
        (False, False),
        (False, True),
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_components,
        queries.deduplicated_lines,
        queries.source_mix,
        queries.url_verdicts,
    ],
)
def test_results_are_unchanged_without_broadcast_joins(
    spark, corpus, query, monkeypatch
):
    expected = rows_of(query(spark, corpus))
    monkeypatch.setattr("tillhouse.operators.lookup.F.broadcast", lambda df: df)
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(query(spark, corpus), expected)
