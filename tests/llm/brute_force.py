"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter

import xxhash

from tests.llm.texts import Doc, place


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def mask_to_spans(removed: set[int]) -> list[dict]:
    starts = sorted(i for i in removed if i - 1 not in removed)
    ends = sorted(i + 1 for i in removed if i + 1 not in removed)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def _remove_repeats(
    docs: list[tuple], width: int, within_documents: bool
) -> list[tuple]:
    def iter_ngrams(doc_id, tokens):
        for start in range(len(tokens) - width + 1):
            yield start, tokens[start : start + width], (
                place(doc_id),
                start * within_documents,
            )

    first_seen = {}
    for doc in docs:
        for _, ngram, pos in iter_ngrams(*doc):
            first_seen[ngram] = min(first_seen.get(ngram, pos), pos)
    results = []
    for doc_id, tokens in docs:
        dup_starts = [
            i
            for i, ngram, pos in iter_ngrams(doc_id, tokens)
            if first_seen[ngram] < pos
        ]
        removed = {i for start in dup_starts for i in range(start, start + width)}
        retained_tokens = [token for i, token in enumerate(tokens) if i not in removed]
        results.append((doc_id, len(tokens), mask_to_spans(removed), retained_tokens))
    return results


def without_repeated_bytes(docs: list[Doc], width: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    return [
        (*row, bytes(retained))
        for *row, retained in _remove_repeats(encoded, width, True)
    ]


def remove_repeated_words(docs: list[Doc], width: int) -> list[tuple]:
    return _remove_repeats(
        [(doc_id, tuple(split_words(text))) for doc_id, text in docs], width, False
    )


def simhash(text: str | None) -> int:
    words = split_words(lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_component_roots(nodes, has_edge) -> dict:
    roots, unvisited = {}, set(nodes)
    for root in sorted(unvisited):
        frontier = {root} & unvisited
        while frontier:
            unvisited -= frontier
            roots |= dict.fromkeys(frontier, root)
            frontier = {
                dst for dst in unvisited if any(has_edge(src, dst) for src in frontier)
            }
    return roots


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_ch in enumerate(left, start=1):
        row = [i]
        for j, right_ch in enumerate(right):
            row.append(
                min(
                    row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (left_ch != right_ch)
                )
            )
        prev_row = row
    return prev_row[-1]


def deduplicate_lines(docs: list[Doc], max_edits: int, min_length: int) -> list[Doc]:
    def is_match(a, b):
        is_candidate = (
            min(len(a), len(b)) >= min_length and abs(len(a) - len(b)) <= max_edits
        )
        return a == b or is_candidate and edit_distance(a, b) <= max_edits

    def index_lines(doc_id, text):
        return [
            ((place(doc_id), i), line)
            for i, line in enumerate((text or "").split("\n"))
        ]

    lines = [
        (pos, line)
        for doc in docs
        for pos, line in index_lines(*doc)
        if split_words(line)
    ]

    def should_keep(pos, line):
        return not split_words(line) or not any(
            other_pos < pos and is_match(line, other) for other_pos, other in lines
        )

    return [
        (
            doc_id,
            text
            and "\n".join(
                line
                for pos, line in index_lines(doc_id, text)
                if should_keep(pos, line)
            ),
        )
        for doc_id, text in docs
    ]


def quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def to_multiset(rows) -> Counter:
    return Counter(repr(tuple(row)) for row in rows)
