"""Exact substring deduplication with a suffix array.

Suffixes that share a prefix are adjacent in the suffix array, so a single scan finds every
substring that also occurs earlier. Sorting costs far more per byte than hashing, so two lossless
prefilters first drop text that does not need to be sorted:

- Documents with identical text are added to the suffix array only once.
- Each window's anchor (minimizer) is the minimum hash of its slightly shorter substrings. Equal
  windows have equal anchors, so a window whose anchor is unique in the corpus is not a duplicate.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import (
    GOLDEN_RATIO,
    group_indices,
    merge_spans,
    splitmix64,
    offsets,
    ranges,
    rolling_hasher,
    find_runs,
    radix_argsort,
)
from tillhouse.llm.corpus import PART_BYTES, Corpus, Part
from tillhouse.llm.earliest import OccurrenceLayout, has_earlier_occurrence
from tillhouse.llm.packets import (
    GROUP_RECORDS,
    PACKET_SCHEMA,
    Columns,
    shuffle_and_apply,
    concat_packets,
    pack,
    receive,
    receive_narrow,
    send,
    send_passthrough,
    unpack,
)
from tillhouse.llm.spans import SPANS_TYPE, build_span_array, remove_spans
from tillhouse.llm.steps import steps_of
from tillhouse.llm.suffix_array import (
    STRINGS_SCHEMA,
    SuffixVisitor,
    SymbolString,
    SuffixSorter,
    build_strings_table,
)
from tillhouse.storage.scratch import checkpoint

_ANCHOR_CHOICES = 16
_BYTES_PER_ANCHOR = _ANCHOR_CHOICES // 2
_SLICE_BITS = 16
_PROBE_BITS = 32
_DIGESTS_AT_ONCE = 2**13
# A string id is the part number followed by this many bits for the index within the part.
_STRING_BITS = 16


def _text_offsets(part: Part) -> np.ndarray:
    return offsets([len(text) for text in part.texts])


def _claim_texts(
    width: int, claims: OccurrenceLayout, part: Part
) -> Iterator[pa.RecordBatch]:
    """Submit each text's digest as a first-occurrence claim.

    The labels are the same as for any duplicate: row, start offset and bytes beyond one window.
    """
    extra_bytes = np.diff(_text_offsets(part)) - width
    rows = np.flatnonzero(extra_bytes >= 0)
    digests = b"".join(xxh3_128_digest(part.texts[row]) for row in rows)
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    labels = [rows, np.zeros_like(rows), extra_bytes[rows]]
    return claims.submit(part.number, [high, low, part.places[rows], *labels])


def _anchor_runs(text: np.ndarray, width: int) -> Iterator[Columns]:
    """Yield the anchor, start offset and length of each run of windows that share an anchor."""
    num_choices = min(_ANCHOR_CHOICES, (width + 1) // 2)
    batch_size = (1 << _SLICE_BITS) - num_choices
    hasher = rolling_hasher(width - num_choices + 1, batch_size + width - 1)
    for base in range(0, len(text) - width + 1, batch_size):
        chunk = text[base : base + batch_size + width - 1]
        hashes = hasher(chunk) >> _SLICE_BITS << _SLICE_BITS
        # Store the position in the low bits to distinguish equal anchors that are close together.
        min_hashes = hashes | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < num_choices:
            step = min(covered, num_choices - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        starts, lengths = find_runs(min_hashes)
        yield splitmix64(min_hashes[starts] >> _SLICE_BITS), base + starts, lengths


def _send_anchors(width: int, owners: int, part: Part, copies: pa.Table) -> pa.Table:
    doc_offsets = _text_offsets(part)
    if doc_offsets[-1] < width:
        return concat_packets([])
    text = np.frombuffer(b"".join(part.texts), np.uint8)
    anchors, starts, lengths = map(np.concatenate, zip(*_anchor_runs(text, width)))
    n_windows = np.maximum(np.diff(doc_offsets) - width + 1, 0)
    n_windows[receive(copies, 3)[1][0]] = 0
    # A run is shorter than a window, so its complete windows fall in at most one document.
    rows = np.searchsorted(
        (doc_offsets[:-1] + n_windows)[n_windows > 0], starts, "right"
    )
    doc_starts = np.append(doc_offsets[:-1][n_windows > 0], len(text))[rows]
    ends = np.minimum(
        starts + lengths, doc_starts + np.append(n_windows[n_windows > 0], 0)[rows]
    )
    starts = np.maximum(starts, doc_starts)
    non_empty = ends > starts
    spans = [starts[non_empty], (ends - starts)[non_empty]]
    keys = (anchors[non_empty] % (owners << _PROBE_BITS)).astype(np.int64)
    is_duplicate, is_representative = _flag_duplicates(keys)
    targets = keys >> _PROBE_BITS
    probes = keys & 2**_PROBE_BITS - 1
    return concat_packets(
        [
            send_passthrough(part.number, [column[is_duplicate] for column in spans]),
            send(part.number, targets, [probes, *spans], only=is_representative),
        ]
    )


def _flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and one representative per key."""
    order = radix_argsort(keys)
    sorted_keys = keys.take(order)
    adjacent_matches = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_representative = np.ones(len(keys), bool)
    is_representative[order[adjacent_matches + 1]] = False
    is_duplicate = ~is_representative
    is_duplicate[order[adjacent_matches]] = True
    return is_duplicate, is_representative


def _find_shared_anchors(owner: int, anchors: pa.Table) -> Iterator[pa.RecordBatch]:
    parts, (probes, *spans) = receive_narrow(anchors, 3)
    is_duplicate, _ = _flag_duplicates(probes)
    yield send(owner, parts[is_duplicate], [column[is_duplicate] for column in spans])


def _build_candidate_strings(
    width: int, size: int, part: Part, suspects: pa.Table
) -> pa.Table:
    """Pack candidate windows into strings of about ``size`` bytes, with their source positions."""
    _, (starts, lengths) = receive(suspects, 2)
    # Exclude the last byte when merging so that spans from adjacent documents stay separate.
    starts, ends = merge_spans(starts, starts + lengths + width - 2)
    counts = (ends + 1 - width - starts) // size + 1
    starts, ends = np.repeat(starts, counts) + ranges(0, counts) * size, np.repeat(
        ends + 1, counts
    )
    lengths = np.minimum(ends - starts, size + width - 1)
    text = np.frombuffer(b"".join(part.texts), np.uint8)
    doc_offsets = _text_offsets(part)
    rows = np.searchsorted(doc_offsets, starts, "right") - 1
    metadata = (lengths, part.places[rows], rows, starts - doc_offsets[rows])
    return build_strings_table(
        (
            part.number << _STRING_BITS | string_index,
            text[ranges(starts[indices], lengths[indices])],
            pack(*(column[indices] for column in metadata)),
        )
        for string_index, indices in enumerate(
            group_indices(offsets(lengths)[:-1] // size)
        )
    )


def _prefix_digests(string: SymbolString, starts: np.ndarray, width: int) -> np.ndarray:
    text = np.concatenate(
        [string.symbols.astype(np.uint8), np.zeros(width + 8, np.uint8)]
    )
    windows = sliding_window_view(text, width + -width % 8)
    digests = np.zeros(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _DIGESTS_AT_ONCE):
        batch_digests = digests[batch_start : batch_start + _DIGESTS_AT_ONCE]
        words = windows[starts[batch_start : batch_start + _DIGESTS_AT_ONCE]].view(
            "<u8"
        )
        words[:, -1] <<= 8 * (-width % 8)
        for word in words.T:
            batch_digests ^= word
            batch_digests *= GOLDEN_RATIO
            batch_digests ^= batch_digests >> 29
            batch_digests *= GOLDEN_RATIO
    return digests.view(np.int64)


def _describe_windows(
    width: int, string: SymbolString, starts: np.ndarray
) -> tuple[np.ndarray, Columns]:
    """Return suffixes that start a full window, with digest, document position, offset and row."""
    lengths, places, rows, source_offsets = unpack(string.notes, 4)
    bounds = offsets(lengths)
    first_indices = np.searchsorted(starts, bounds[:-1])
    counts = np.searchsorted(starts, bounds[1:] - width, "right") - first_indices
    starts = starts.take(ranges(first_indices, counts))
    places, shifts, rows = (
        np.repeat(c, counts) for c in (places, source_offsets - bounds[:-1], rows)
    )
    return starts, [
        _prefix_digests(string, starts, width),
        places,
        starts + shifts,
        rows,
    ]


def _compare_neighbours(
    owners: int, number: int, strings: np.ndarray, places: np.ndarray, windows: Columns
) -> Iterator[pa.RecordBatch]:
    """Emit all but the earliest occurrence in each run of suffixes with equal prefixes.

    The first and last runs may continue in other ranges, so their earliest occurrences are
    submitted as claims to be resolved across ranges.
    """
    order, (digests, documents, starts, rows) = radix_argsort(places), windows
    parts = strings >> _STRING_BITS
    labels = [rows, starts, np.zeros_like(rows)]
    positions = [column.take(order).astype(np.int64) for column in (documents, starts)]
    has_earlier = np.empty(len(order), bool)
    has_earlier[order] = has_earlier_occurrence([digests.take(order)], positions)
    duplicates = np.flatnonzero(has_earlier)
    yield send(
        number, ~parts.take(duplicates), [label.take(duplicates) for label in labels]
    )
    digests = digests.astype(np.int64, copy=False)
    first, last = digests[order[[0, -1]]]
    at_boundary = np.flatnonzero(
        ~has_earlier & ((digests == first) | (digests == last))
    )
    for indices in group_indices(parts[at_boundary]):
        claims = [
            column[at_boundary[indices]]
            for column in (digests, documents, starts, *labels)
        ]
        yield send(parts[at_boundary[indices[0]]], claims[0] % owners, claims)


def _send_duplicate_spans(
    width: int, part: int, repeats: pa.Table
) -> Iterator[pa.RecordBatch]:
    _, (rows, starts, extra_bytes) = receive(repeats, 3)
    starts, ends = merge_spans(
        rows << 32 | starts, rows << 32 | starts + width + extra_bytes
    )
    yield send(
        part, np.full(len(starts), part), [starts >> 32, starts % 2**32, ends % 2**32]
    )


def _remove_duplicate_spans(part: Part, removed: pa.Table) -> pa.Table:
    _, (rows, starts, ends) = receive(removed, 3)
    spans = {int(rows[idx[0]]): (starts[idx], ends[idx]) for idx in group_indices(rows)}
    deduped = [
        remove_spans(text, *spans[i]) if i in spans else text
        for i, text in enumerate(part.texts)
    ]
    return pa.table(
        {
            "doc_id": part.ids,
            "n_bytes": np.diff(_text_offsets(part)),
            "removed": build_span_array(spans, len(deduped)),
            "kept": pa.array(deduped, pa.binary()),
        }
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_bytes: int = PART_BYTES,
    range_size: int = GROUP_RECORDS,
    passes: int = 5,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Substrings never cross documents, may
    overlap, and are matched against the original input. Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``removed`` (the maximal half-open spans of UTF-8 bytes) and ``kept``, the
    remaining bytes. ``kept`` is binary because a span can split a multi-byte character.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Duplicate rows
    get the same result, and null ids sort last. Other columns are ignored, and empty input gives
    empty output. Adjacent suffixes are compared by a 64-bit digest of their prefixes, so each
    offset has a false-positive probability of 1 in 2**64.

    ``part_bytes`` and ``range_size`` bound the memory per task, and more ``passes`` reduce disk
    usage. None of them affects the result.
    """
    if min_bytes < 1:
        raise ValueError("a repeated string needs at least one byte")
    corpus = Corpus(docs, id_column, text_column, part_bytes)
    owners = corpus.bytes // (_BYTES_PER_ANCHOR * range_size) + 1
    with steps_of(docs.sparkSession) as steps:
        layout = OccurrenceLayout(keys=2, places=1, labels=3, owners=owners)
        duplicate_docs = steps.save(
            layout.failed(corpus.scan(partial(_claim_texts, min_bytes, layout)))
        )
        anchors = corpus.revisit(
            duplicate_docs, partial(_send_anchors, min_bytes, owners), PACKET_SCHEMA
        )
        candidates = shuffle_and_apply(anchors, _find_shared_anchors)
        strings = steps.save(
            corpus.revisit(
                candidates,
                partial(_build_candidate_strings, min_bytes, 2 * range_size),
                STRINGS_SCHEMA,
            )
        )
        num_symbols = strings.agg(F.sum(F.length("symbols"))).first()[0] or 0
        visitor = SuffixVisitor(
            4,
            partial(_describe_windows, min_bytes),
            partial(_compare_neighbours, owners),
        )
        sorter = SuffixSorter(steps, num_symbols, range_size, passes)
        compared = sorter.read_sorted(strings, min_bytes, visitor)
        duplicates = (
            OccurrenceLayout(keys=1, places=2, labels=3, owners=owners)
            .failed(compared)
            .union(duplicate_docs)
        )
        removed = checkpoint(
            shuffle_and_apply(duplicates, partial(_send_duplicate_spans, min_bytes))
        )
    return corpus.revisit(
        removed,
        _remove_duplicate_spans,
        f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary",
    )
