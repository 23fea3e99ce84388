"""Pack large numbers of small integer records into a few Spark rows for shuffling.

One Spark row per byte or word would take several times the size of the corpus. Instead, each task
serializes all its records for a ``target`` group into one binary payload, which Spark groups and
shuffles. Payloads store columns as byte planes and omit all-zero high-order planes, which also
helps shuffle compression on sorted and repeated values.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import offsets, ranges, reuse_freed_memory, find_runs

PACKET_SCHEMA = "target long, source long, payload binary"
_ARROW_SCHEMA = pa.schema(
    {"target": pa.int64(), "source": pa.int64(), "payload": pa.binary()}
)

# Target number of records per group: about 100 MB of task memory, including sorts.
GROUP_RECORDS = 2**19

Columns = Sequence[np.ndarray]


def bytes_needed(column: np.ndarray) -> int:
    """Return the byte width of the largest value, or 8 if any value is negative."""
    return (
        8
        if column.min(initial=0) < 0
        else (int(column.max(initial=0)).bit_length() + 7) // 8
    )


def narrow_type(width: int) -> np.dtype:
    """Return the smallest dtype for integers of ``width`` bytes. Only the 64-bit one is signed."""
    return np.dtype(
        "<i8" if width > 4 else "<u4" if width > 2 else "<u2" if width > 1 else "u1"
    )


def _to_byte_planes(columns: Columns) -> tuple[bytes, np.ndarray]:
    """Return each column's byte width and a matrix with one row per byte plane."""
    widths = [bytes_needed(column) for column in columns]
    widths[0] = max(widths[0], 1)
    planes = np.empty((sum(widths), len(columns[0])), np.uint8)
    for column, start, width in zip(columns, offsets(widths), widths):
        downcast = column.astype(narrow_type(width), copy=False)
        for byte, plane in enumerate(planes[start : start + width]):
            np.copyto(
                plane, downcast >> 8 * byte if byte else downcast, casting="unsafe"
            )
    return bytes(widths), planes


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    """Reconstruct integers from byte planes in little-endian order."""
    if len(planes) > 4:
        return _from_byte_planes(planes[4:]).astype(np.int64) << 32 | _from_byte_planes(
            planes[:4]
        )
    if len(planes) == 0:
        return np.zeros(planes.shape[1], np.uint8)
    values = planes[-1].astype(narrow_type(len(planes)))
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values


def _widen_to_int64(columns: Columns) -> list[np.ndarray]:
    return [column.astype(np.int64, copy=False) for column in columns]


def pack(*columns: np.ndarray) -> bytes:
    """Serialize equal-length integer columns into one binary payload."""
    widths, planes = _to_byte_planes(columns)
    return widths + planes.tobytes()


def _unpack_all(
    payloads: Sequence[bytes], num_columns: int
) -> tuple[list[int], list[np.ndarray]]:
    """Return each payload's record count and the columns concatenated across payloads."""
    headers = {payload[:num_columns] for payload in payloads}
    widths = np.max([[0] * num_columns, *map(list, headers)], axis=0)
    plane_offsets = offsets(widths)
    indices_by_header = {
        header: ranges(plane_offsets[:-1], np.array(list(header))) for header in headers
    }
    counts = [
        (len(payload) - num_columns) // sum(payload[:num_columns])
        for payload in payloads
    ]
    planes = np.zeros((plane_offsets[-1], sum(counts)), np.uint8)
    for payload, start, count in zip(payloads, offsets(counts).tolist(), counts):
        plane_indices = indices_by_header[payload[:num_columns]]
        data = np.frombuffer(payload, np.uint8, offset=num_columns)
        planes[plane_indices, start : start + count] = data.reshape(
            len(plane_indices), count
        )
    return counts, [
        _from_byte_planes(column_planes)
        for column_planes in np.split(planes, plane_offsets[1:-1])
    ]


def unpack(payload: bytes, num_columns: int) -> list[np.ndarray]:
    """Deserialize a payload written by ``pack`` into int64 columns."""
    return _widen_to_int64(_unpack_all([payload], num_columns)[1])


def send(
    source: int, targets: np.ndarray, columns: Columns, only: np.ndarray | None = None
) -> pa.RecordBatch:
    """Build one packet per target, preserving record order. ``only`` is an optional record mask."""
    sort_keys = targets - (targets.min() if len(targets) else 0)
    sort_keys = sort_keys.astype(narrow_type(bytes_needed(sort_keys)))
    order = np.argsort(sort_keys, kind="stable")
    order = order if only is None else order[only.take(order)]
    widths, planes = _to_byte_planes([column.take(order) for column in columns])
    starts, counts = find_runs(sort_keys.take(order))
    # Copy first: ``tobytes`` would otherwise read the non-contiguous slice one byte at a time.
    payloads = [
        widths + planes[:, start : start + count].copy().tobytes()
        for start, count in zip(starts.tolist(), counts.tolist())
    ]
    return pa.record_batch(
        [targets[order[starts]], [source] * len(starts), payloads], _ARROW_SCHEMA
    )


def send_passthrough(target: int, columns: Columns) -> pa.RecordBatch:
    """Build a packet that ``shuffle_and_apply`` forwards to ``target`` without processing it."""
    return send(target, np.full(len(columns[0]), ~target), columns)


def receive_narrow(
    packets: pa.Table, num_columns: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Like ``receive``, but columns keep their ``narrow_type``: safe to sort, but sums may overflow."""
    counts, values = _unpack_all(packets["payload"].to_pylist(), num_columns)
    return np.repeat(packets["source"].to_numpy(), counts), values


def receive(packets: pa.Table, num_columns: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Deserialize packets into each record's source and the records' int64 columns."""
    sources, values = receive_narrow(packets, num_columns)
    return sources, _widen_to_int64(values)


def concat_packets(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """Concatenate zero or more packet batches into one table."""
    return pa.Table.from_batches(list(batches), _ARROW_SCHEMA)


def shuffle_and_apply(
    packets: DataFrame, handler: Callable[[int, pa.Table], Iterable[pa.RecordBatch]]
) -> DataFrame:
    """Shuffle packets by target, apply ``handler`` to each group and return its output packets."""

    def process_group(group: pa.Table) -> pa.Table:
        target = group["target"][0].as_py()
        if target < 0:
            return group.set_column(0, "target", pa.array([~target] * len(group)))
        reuse_freed_memory()
        return concat_packets(handler(target, group))

    return packets.groupBy("target").applyInArrow(process_group, PACKET_SCHEMA)
