"""Document quality filtering based on text statistics and rules learned from labelled examples.

Features and filter decisions are row-level DataFrame expressions, so evaluating a corpus takes a
single scan with no shuffle and no Python UDFs.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    WORD,
    let,
    coalesce_empty,
    unwrap_columns,
    split_words,
    wrap_columns,
)
from tillhouse.llm.decision_list import Rule, first_matching_rule, learn_rules

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_NGRAM_SIZE = 3


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text."""
    num_ngrams = F.size(words) - _NGRAM_SIZE + 1
    fields = [str(offset) for offset in range(_NGRAM_SIZE)]
    shifted = [
        F.slice(words, offset + 1, num_ngrams).alias(name)
        for offset, name in enumerate(fields)
    ]
    ngrams = F.arrays_zip(*shifted, F.sequence(F.lit(0), num_ngrams - 1).alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            return F.struct(*(sorted_ngrams[i][name] for name in fields)) == F.struct(
                *(sorted_ngrams[i - 1][name] for name in fields)
            )

        def get_word_positions(i: Column) -> Column:
            starts = (sorted_ngrams[i]["start"], sorted_ngrams[i - 1]["start"])
            return F.array(
                *(start + offset for start in starts for offset in range(_NGRAM_SIZE))
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), num_ngrams - 1), equals_previous
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    return F.when(
        num_ngrams > 1, let(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)


def _with_text_counts(docs: DataFrame, text_column: str) -> DataFrame:
    """Wrap the input rows and add count columns computed over each full text."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
    }
    tokenized = wrap_columns(docs, text=coalesce_empty(text_column)).withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    # The generator blocks predicate pushdown, so later filters do not recompute the counts per use.
    counts_struct = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    return tokenized.select("row", F.inline(F.array(counts_struct)))


def _quality_features() -> dict[str, Column]:
    """Return the features available to rules, derived from the count columns."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": F.col("n_words").cast("double"),
    }


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> list[Rule]:
    """Learn ordered rejection rules from documents labelled 0 (reject) or 1 (keep).

    Rules are fitted on at most ``max_examples`` labelled documents, sampled by id hash. This also
    bounds the labels broadcast and the feature rows collected to the driver. Null ids and labels
    are ignored, an id with conflicting labels counts as 0, and duplicate rows count once. Returns
    no rules unless both classes are present.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sampled_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg((F.min("label") == 0).alias("bad"))
        .join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    features = _quality_features()
    examples = _with_text_counts(
        texts.join(F.broadcast(sampled_labels), "id"), "text"
    ).select(
        F.xxhash64("row.id").alias("draw"),
        "row.bad",
        *(feature.alias(name) for name, feature in features.items()),
    )
    rows = examples.distinct().orderBy(*examples.columns).limit(max_examples).collect()
    feature_values = {name: np.array([row[name] for row in rows]) for name in features}
    return learn_rules(feature_values, np.array([row["bad"] for row in rows], bool))


def _with_quality_verdict(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int,
    max_repeat_percent: int,
    text_column: str,
) -> DataFrame:
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return (
        _with_text_counts(docs, text_column)
        .withColumn("base_failed", base_failed)
        .withColumn("rejected_by", first_matching_rule(rules, _quality_features()))
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeat_percent: int = 50,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add full-text counts and the quality verdict, replacing any columns with the same names.

    - ``n_words`` and ``word_chars``: number of words, split on ASCII whitespace, and their total
      length in code points.
    - ``n_symbols``: number of characters in the set ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line of the text.
    - ``n_repeat_words``: number of words covered by trigrams that occur more than once in the text.
    - ``base_failed``: whether there are fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` percent of them are in repeated trigrams.
    - ``rejected_by``: the first matching rule in ``rules`` as a string, or null.
    - ``kept``: whether the document passes both the base thresholds and the rules.

    All counts are zero for null and empty texts. Rows are evaluated independently, including
    duplicates. Empty input yields empty output.
    """
    evaluated = _with_quality_verdict(
        docs, rules, min_words, max_repeat_percent, text_column
    )
    output_columns = (*COUNT_COLUMNS, "base_failed", "kept", "rejected_by")
    return unwrap_columns(evaluated, {name: F.col(name) for name in output_columns})


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeat_percent: int = 50,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    return unwrap_columns(
        _with_quality_verdict(
            docs, rules, min_words, max_repeat_percent, text_column
        ).filter("kept")
    )
