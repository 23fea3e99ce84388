"""Tests for URL rules and the language models that classify unmatched URLs. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest

from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support.building import make_df
from tests.support.comparing import get_physical_plan
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.urls import ALLOW, BLOCK, UrlModels, UrlRule, classify_urls


def make_pages(spark, urls):
    return with_conflicting_columns(
        make_df(spark, "url string", [(url,) for url in urls])
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/de/" + "x" * 50_000
    expected = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "x://net/#a://b": ("net", "/", "net/"),
        "http://example.net?/en/": ("example.net", "", None),
        "http://É.org/fr/\n😀": ("É.org", "/fr/\n😀", "org/fr/"),
        f"http://example.com{long_path}": ("example.com", long_path, "example.com/de/"),
        "example.net/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = collect_dicts(classify_urls(make_pages(spark, [*expected] * 2), URL_RULES))
    assert {
        row["url"]: (row["host"], row["path"], row["rule"]) for row in rows
    } == expected
    assert {row["rule"] for row in rows if row["verdict"] == BLOCK} == {
        "net/",
        "example.com/de/",
    }
    assert len(rows) == 2 * len(expected)
    assert_conflicting_columns_preserved(rows)


def test_scores_match_witten_bell_reference(spark):
    examples = [("abab", ALLOW), ("abc😀", ALLOW), ("cab", BLOCK), ("ccc", BLOCK)]

    def extract_trigrams(url):
        return [f"^^{url}$"[i : i + 3] for i in range(len(url) + 1)]

    def estimate_probability(trigram, verdict):
        training_trigrams = [
            gram
            for url, label in examples
            if label == verdict
            for gram in extract_trigrams(url)
        ]
        estimate = 1 / 256
        for context in ("", trigram[1], trigram[:2]):
            if next_char_counts := Counter(
                gram[2] for gram in training_trigrams if gram[:2].endswith(context)
            ):
                estimate = (
                    next_char_counts[trigram[2]] + len(next_char_counts) * estimate
                ) / (next_char_counts.total() + len(next_char_counts))
        return estimate

    def score_url(url):
        log_ratios = [
            math.log(
                estimate_probability(gram, BLOCK) / estimate_probability(gram, ALLOW)
            )
            for gram in extract_trigrams(url)
        ]
        return sum(log_ratios) / len(log_ratios)

    urls = ["abab", "cc😀a", "xyz", ""]
    models = UrlModels(make_df(spark, "url string, verdict string", examples), order=3)
    actual = dict(models.scores(make_pages(spark, urls)).collect())
    assert actual == pytest.approx({url: score_url(url) for url in urls})


def test_unmatched_hosts_are_classified_by_language_models(spark):
    rng = random.Random(0)
    topics = {
        ALLOW: ["library", "science", "history", "garden"],
        BLOCK: ["casino", "pills", "w1n"],
    }

    def generate_urls(verdict, domain, count):
        keywords = (rng.choices(topics[verdict], k=3) for _ in range(count))
        return [
            f"https://{a}-{b}.{domain}/{c}/{rng.randrange(999)}" for a, b, c in keywords
        ]

    holdout_labels = {
        url: verdict
        for verdict in topics
        for url in generate_urls(verdict, "test", 100)
    }
    examples = [(url, ALLOW) for url in generate_urls(ALLOW, "example", 200)]
    classified_df = classify_urls(
        make_pages(spark, [*holdout_labels, *generate_urls(BLOCK, "invalid", 200)]),
        [UrlRule(BLOCK, "invalid")],
        make_df(spark, "url string, verdict string", examples),
    )
    is_correct = [
        row["verdict"] == holdout_labels[row["url"]]
        for row in collect_dicts(classified_df)
        if not row["rule"]
    ]
    assert sum(is_correct) >= 0.97 * len(holdout_labels)
    assert not any(
        name in get_physical_plan(classified_df)
        for name in ("Python", "Arrow", "Pandas")
    )
