"""Detect licence texts and mentions in a single pass, regardless of the number of licences.

Each document is streamed through a word-level suffix automaton built from all licences, which gives
the longest match ending at each word. Long matches that appear in the same order in the document
and a licence are chained, so detection tolerates changed names, years and individual words.
"""

import string
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.automaton import SuffixAutomaton
from tillhouse.llm.batches import Batches, map_batches
from tillhouse.llm.columns import coalesce_empty
from tillhouse.llm.license_texts import PHRASES, TEMPLATES

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_MENTION_TYPE = pa.struct(
    {"label": pa.string(), "phrase": pa.string(), "start": pa.int64()}
)
_POSITION_FIELDS = dict.fromkeys(
    ("start", "end", "template_start", "template_end"), pa.int64()
)
_SPAN_TYPE = pa.struct(
    {"label": pa.string(), **_POSITION_FIELDS, "coverage": pa.float64()}
)
_FINDINGS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "mentions": pa.list_(_MENTION_TYPE),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def tokenize(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split the text on non-alphanumeric ASCII characters."""
    return text.translate(_NORMALIZATION_TABLE).split()


class _Chain(NamedTuple):
    """Chained matches: the count of template words covered, and the text and template spans."""

    covered: int
    start: int
    end: int
    template_start: int
    template_end: int


def _build_chains(matches: list[_Chain], max_gap: int) -> list[_Chain]:
    """Return the best chain ending at each match of a single template."""
    chains, candidates = [], []
    for match in sorted(matches, key=lambda match: match.start):
        candidates = [
            chain for chain in candidates if match.start - chain.end <= max_gap
        ]
        best = match
        for chain in candidates:
            advance = min(
                match.end - chain.end, match.template_end - chain.template_end
            )
            gain = min(match.covered, advance)
            if gain > 0 and match.template_start - chain.template_end <= max_gap:
                extended = chain._replace(
                    covered=chain.covered + gain,
                    end=match.end,
                    template_end=match.template_end,
                )
                best = max(best, extended)
        candidates.append(best)
        chains.append(best)
    return chains


class _Scanner:
    def __init__(
        self,
        templates: Mapping[str, str],
        phrases: Mapping[str, str],
        min_match: int,
        max_gap: int,
    ):
        self._labels = [*templates, *phrases.values()]
        self._texts = [*templates.values(), *phrases]
        self._templates = len(templates)
        self._min_match = min_match
        self._max_gap = max_gap
        patterns = [tokenize(text.encode()) for text in self._texts]
        self._sizes = [len(pattern) for pattern in patterns]
        self._shortest = max(min([min_match, *self._sizes[len(templates) :]]), 1)
        self._automaton = SuffixAutomaton(patterns)

    def scan(self, text: bytes) -> dict:
        words = tokenize(text)
        mentions = []
        match_lengths = {}
        for end, max_length, state in self._automaton.matching_statistics(
            words, self._shortest
        ):
            occurrences = self._automaton.occurrences(state, max_length, self._shortest)
            for (index, template_end), length in occurrences.items():
                if index < self._templates and length >= self._min_match:
                    match_lengths[index, end - length, template_end - length] = length
                elif index >= self._templates and length == self._sizes[index]:
                    mentions.append(
                        (self._labels[index], self._texts[index], end - length)
                    )
        matches = defaultdict(list)
        for (index, start, offset), length in match_lengths.items():
            matches[index].append(
                _Chain(length, start, start + length, offset, offset + length)
            )
        return {
            "n_words": len(words),
            "mentions": mentions,
            "spans": self._spans(matches, words),
        }

    def _spans(
        self, matches: Mapping[int, list[_Chain]], words: list[bytes]
    ) -> list[tuple]:
        """Greedily select non-overlapping chains by matched minus unmatched template words."""
        ranked = sorted(
            (self._sizes[index] - 2 * chain.covered, index, chain)
            for index, template_matches in matches.items()
            for chain in _build_chains(template_matches, self._max_gap)
        )
        occupied = bytearray(len(words) if ranked else 0)
        spans = []
        for _, index, chain in ranked:
            if occupied.find(1, chain.start, chain.end) < 0:
                occupied[chain.start : chain.end] = b"\1" * (chain.end - chain.start)
                coverage = chain.covered / self._sizes[index]
                spans.append((self._labels[index], *chain[1:], coverage))
        return sorted(spans, key=lambda span: span[1])


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    *,
    min_match: int = 5,
    max_gap: int = 30,
    min_coverage: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan the full text of each document for licences, without a shuffle.

    ``templates`` maps labels to licence texts, and ``phrases`` maps exact-match phrases to labels.
    Positions are zero-based word offsets. Returns one row per input row, with ``doc_id``,
    ``n_words`` and:

    - ``mentions``: every occurrence of every phrase, with its label.
    - ``spans``: chains of matches at least ``min_match`` words long and at most ``max_gap`` words
      apart, each with its text and template offsets and the fraction of the template it covers.
    - ``labels``: the sorted labels of all mentions and of spans that reach ``min_coverage``.
    - ``score``: the maximum coverage, counting a mention as 1, or 0 if nothing matches.

    Ties between templates go to the one listed first. Null and empty texts produce no words or
    findings. Null ids and duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    scanner = _Scanner(templates, phrases, min_match, max_gap)

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = zip(batch["id"].to_pylist(), batch["text"])
            findings = [
                {"doc_id": doc_id, **scanner.scan(text.as_py())}
                for doc_id, text in rows
            ]
            yield pa.RecordBatch.from_pylist(findings, _FINDINGS_SCHEMA)

    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        coalesce_empty(text_column).cast("binary").alias("text"),
    )
    findings_df = map_batches(texts, scan_batches, from_arrow_schema(_FINDINGS_SCHEMA))
    qualifying_spans = F.filter("spans", lambda span: span["coverage"] >= min_coverage)
    mention_score = (F.size("mentions") > 0).cast("double")
    return findings_df.withColumns(
        {
            "labels": F.sort_array(
                F.array_union("mentions.label", qualifying_spans["label"])
            ),
            "score": F.greatest(mention_score, F.array_max("spans.coverage")),
        }
    )
