"""Word-level substring deduplication: remove passages that appear in an earlier document.

Most word windows in a corpus are unique. A count-min sketch filters them out using four bytes per
window. It never underestimates, so exact grouping of the remaining windows finds every duplicate.

The sketch grows with the corpus, so it is sharded by window hash rather than broadcast. Each corpus
partition sends a sparse sketch of probes (32-bit window hashes) and their counts. Each shard merges
these into its counters and replies to each partition with its probes whose estimate exceeds one.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillhouse.llm.arrays import (
    group_indices,
    merge_spans,
    splitmix64,
    offsets,
    ranges,
    rolling_hashes,
)
from tillhouse.llm.corpus import PART_BYTES, Corpus, Part
from tillhouse.llm.earliest import OccurrenceLayout
from tillhouse.llm.packets import (
    GROUP_RECORDS,
    PACKET_SCHEMA,
    shuffle_and_apply,
    concat_packets,
    receive,
    send,
)
from tillhouse.llm.spans import SPANS_TYPE, build_span_array, remove_spans

_BYTES_PER_WORD = 6
_PROBE_BITS = 32
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def estimate_count_min(
    probes: np.ndarray, counts: np.ndarray, depth: int, width: int
) -> np.ndarray:
    """Merge sparse sketches into ``depth`` rows of counters, and estimate each probe's count."""
    estimates = np.full(len(probes), np.inf)
    for row in range(depth):
        buckets = (splitmix64(probes + (row << _PROBE_BITS)) % width).astype(np.int64)
        np.minimum(
            estimates, np.bincount(buckets, counts, width)[buckets], out=estimates
        )
    return estimates


def _hash_windows(
    part: Part, words: int, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's row index, first word index, and shard and probe packed into one integer."""
    word_hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
        for text in part.texts
    ]
    word_counts = np.array([len(doc_hashes) for doc_hashes in word_hashes])
    window_counts = np.maximum(word_counts - words + 1, 0)
    rows = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = ranges(0, window_counts)
    hashes = splitmix64(
        rolling_hashes(np.concatenate(word_hashes), words)[
            offsets(word_counts)[rows] + starts
        ]
    )
    return rows, starts, (hashes % (shards << _PROBE_BITS)).astype(np.int64)


def _build_sparse_sketch(
    words: int, shards: int, part: Part
) -> Iterator[pa.RecordBatch]:
    sketch_keys, counts = np.unique(
        _hash_windows(part, words, shards)[2], return_counts=True
    )
    shard_ids, probes = np.divmod(sketch_keys, 1 << _PROBE_BITS)
    yield send(part.number, shard_ids, [probes, np.minimum(counts, 2)])


def _estimate_duplicates(
    depth: int, counters: float, shard: int, sketches: pa.Table
) -> Iterator[pa.RecordBatch]:
    part_ids, (probes, counts) = receive(sketches, 2)
    is_candidate = (
        estimate_count_min(probes, counts, depth, int(counters * len(probes)) + 1) > 1
    )
    yield send(shard, part_ids[is_candidate], [probes[is_candidate]])


def _claim_candidate_windows(
    words: int, claims: OccurrenceLayout, part: Part, estimates: pa.Table
) -> pa.Table:
    """Submit each window flagged by the sketch for exact matching, keyed by a 128-bit digest of its words."""
    shard_ids, (probes,) = receive(estimates, 1)
    rows, starts, sketch_keys = _hash_windows(part, words, claims.owners)
    is_candidate = np.isin(sketch_keys, shard_ids << _PROBE_BITS | probes)
    rows = rows[is_candidate]
    starts = starts[is_candidate]
    digests = bytearray()
    for window_idx in group_indices(rows):
        doc_words = part.texts[rows[window_idx[0]]].split()
        text = b" ".join(doc_words)
        word_offsets = offsets([len(word) + 1 for word in doc_words])
        window_starts = starts[window_idx]
        for start, end in zip(
            word_offsets[window_starts].tolist(),
            word_offsets[window_starts + words].tolist(),
        ):
            digests += xxh3_128_digest(text[start : end - 1])
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return concat_packets(
        claims.submit(part.number, [high, low, part.places[rows], rows, starts])
    )


def _word_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the text length."""
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))


def _remove_duplicate_windows(words: int, part: Part, repeats: pa.Table) -> pa.Table:
    _, (rows, starts) = receive(repeats, 2)
    texts, spans = list(part.texts), {}
    for window_idx in group_indices(rows):
        row = int(rows[window_idx[0]])
        span_starts, span_ends = spans[row] = merge_spans(
            starts[window_idx], starts[window_idx] + words
        )
        word_offsets = _word_offsets(texts[row])
        texts[row] = remove_spans(
            texts[row], word_offsets[span_starts], word_offsets[span_ends]
        )
    return pa.table(
        {
            "id": part.ids,
            "n_words": pa.array([len(text.split()) for text in part.texts], pa.int64()),
            "removed": build_span_array(spans, len(texts)),
            "kept": pa.array(texts, pa.binary()),
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sketch_depth: int = 3,
    counters_per_window: float = 4,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove every window of ``window_words`` words that also appears in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``removed`` (maximal half-open spans of
    zero-based word indices) and ``kept`` (the text without those words and their trailing
    whitespace). Text is split on ASCII whitespace, and windows are matched on the original input.

    Null text is treated as empty, and text shorter than a window is unchanged. Repeats within one
    document are kept. Rows that share an id, including duplicate rows, are not deduplicated against
    each other, and null ids sort last. Other columns are ignored. Empty input gives empty output.

    ``sketch_depth``, ``counters_per_window`` and ``part_bytes`` affect performance only, never the
    result. With the defaults, about 1% of unique windows reach the exact pass.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus(docs, id_column, text_column, part_bytes)
    num_shards = corpus.bytes // min(part_bytes, _BYTES_PER_WORD * GROUP_RECORDS) + 1
    sketches_df = corpus.scan(partial(_build_sparse_sketch, window_words, num_shards))
    candidates_df = shuffle_and_apply(
        sketches_df, partial(_estimate_duplicates, sketch_depth, counters_per_window)
    )
    layout = OccurrenceLayout(keys=2, places=1, labels=2, owners=num_shards)
    occurrences_df = corpus.revisit(
        candidates_df,
        partial(_claim_candidate_windows, window_words, layout),
        PACKET_SCHEMA,
    )
    deduplicated_df = corpus.revisit(
        layout.failed(occurrences_df),
        partial(_remove_duplicate_windows, window_words),
        f"id long, n_words long, removed {SPANS_TYPE}, kept binary",
    )
    return deduplicated_df.withColumn(
        "kept", F.col("kept").cast("string")
    ).withColumnRenamed("id", "doc_id")
