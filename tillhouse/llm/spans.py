"""Helpers for representing half-open spans and removing them from text."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import EMPTY_INT_ARRAY, offsets

SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove byte spans from the text. Spans must be in ascending order and must not overlap."""
    gaps = zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
    return b"".join(text[start:end] for start, end in gaps)


def build_span_array(
    spans: Mapping[int, tuple[np.ndarray, np.ndarray]], num_rows: int
) -> pa.ListArray:
    """Build a ``SPANS_TYPE`` column from starts and ends keyed by row; other rows get an empty list."""
    starts, ends = zip(
        *(spans.get(row, (EMPTY_INT_ARRAY, EMPTY_INT_ARRAY)) for row in range(num_rows))
    )
    flat_spans = pa.StructArray.from_arrays(
        map(np.concatenate, (starts, ends)), ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        offsets([len(row_starts) for row_starts in starts]), flat_spans
    )
