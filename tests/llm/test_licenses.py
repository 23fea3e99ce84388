"""Tests for the suffix automaton and the license detection built on it."""

import random

from tests.llm.texts import (
    collect_dicts,
    make_documents,
    make_edge_case_docs,
    random_text,
)
from tillhouse.llm.automaton import SuffixAutomaton
from tillhouse.llm.license_texts import TEMPLATES
from tillhouse.llm.licenses import scan_licenses, tokenize


def test_automaton_finds_all_common_substrings():
    rng = random.Random(0)
    for _ in range(200):
        text, *templates = (
            "".join(rng.choices("aabc", k=rng.randint(0, 14))) for _ in range(4)
        )
        automaton = SuffixAutomaton(templates)
        actual = {
            (end, *location): length
            for end, match_length, state in automaton.matching_statistics(text, 2)
            for location, length in automaton.occurrences(
                state, match_length, 2
            ).items()
        }
        assert actual == {
            (end, template_id, template_end): length
            for template_id, template in enumerate(templates)
            for end in range(len(text) + 1)
            for template_end in range(len(template) + 1)
            for length in range(2, min(end, template_end) + 1)
            if text[end - length : end]
            == template[template_end - length : template_end]
        }


def test_each_license_matches_only_its_own_template(spark):
    docs = [
        (i, f"{random_text(i, 7)}\n{text.upper()}")
        for i, text in enumerate(TEMPLATES.values())
    ]
    for row, (label, text) in zip(
        collect_dicts(scan_licenses(make_documents(spark, docs))), TEMPLATES.items()
    ):
        size = len(tokenize(text.encode()))
        assert [tuple(span.values()) for span in row["spans"]] == [
            (label, 7, 7 + size, 0, size, 1)
        ]
        assert (row["labels"], row["score"]) == ([label], 1)


def test_matches_chain_across_edits_but_not_long_gaps_or_reordering(spark):
    words = TEMPLATES["mit"].split()
    # The license text is deliberately corrupted for this test.
    edited = " ".join(
        "changed words" if i % 12 == 11 else word for i, word in enumerate(words)
    )
    chunks = [" ".join(words[i : i + 27]) for i in range(0, len(words), 27)]
    docs = [
        (1, edited),
        (2, f" {random_text(0, 40)} ".join(chunks)),
        (3, " ".join(chunks[::-1])),
    ]
    chained_row, *fragmented_rows = collect_dicts(
        scan_licenses(make_documents(spark, docs))
    )
    assert chained_row["labels"] == ["mit"] and 0.85 < chained_row["score"] < 0.95
    assert all(
        row["labels"] == [] and 0.25 < row["score"] < 0.4 for row in fragmented_rows
    )


def test_detects_all_mentions_including_at_end_of_long_text(spark):
    text = f"CC-BY-NC cc by_nc; cc by ncé {random_text(0, 100_000)} under the MIT\nLicense."
    (row,) = collect_dicts(scan_licenses(make_documents(spark, [(1, text)])))
    assert [mention["start"] for mention in row["mentions"]] == [0, 3, 100_009]
    assert (row["labels"], row["n_words"]) == (["cc-by-nc", "mit"], 100_013)


def test_detects_no_licenses_in_edge_case_or_empty_input(spark):
    rows = collect_dicts(scan_licenses(make_documents(spark, make_edge_case_docs())))
    assert [(r["doc_id"], r["labels"], r["score"]) for r in rows] == [
        (doc_id, [], 0) for doc_id, _ in make_edge_case_docs()
    ]
    assert collect_dicts(scan_licenses(make_documents(spark, []))) == []
