"""NumPy array utilities shared by the tasks of several operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
EMPTY_INT_ARRAY = np.zeros(0, np.int64)

_REUSED_BLOCK_BYTES = 31 * 2**20


def reuse_freed_memory() -> None:
    """Make the allocator reuse freed memory, avoiding page faults on every temporary array.

    glibc malloc returns large blocks to the OS immediately, until an even larger block has been
    freed. After that it retains up to twice that size for reuse.
    """
    np.empty(_REUSED_BLOCK_BYTES, np.uint8)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to unsigned 64-bit hashes using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def rolling_hasher(
    window_size: int, max_length: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a rolling hash function with powers precomputed for up to ``max_length`` values."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO), -1, 2**64))
    powers = np.full(max_length, GOLDEN_RATIO).cumprod()
    inverse_powers = np.full(max_length, inverse).cumprod() * GOLDEN_RATIO

    def hash_windows(values: np.ndarray) -> np.ndarray:
        num_windows = max(len(values) - window_size + 1, 0)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers[: len(values)] * values, out=sums[1:])
        return (sums[window_size:] - sums[:num_windows]) * inverse_powers[:num_windows]

    return hash_windows


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window; the high bits are the best distributed."""
    return rolling_hasher(window_size, len(values))(values)


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    boundaries = offsets(lengths)
    return np.arange(boundaries[-1]) + np.repeat(starts - boundaries[:-1], lengths)


def _run_start_mask(*columns: np.ndarray) -> np.ndarray:
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    boundaries = np.flatnonzero(np.append(_run_start_mask(*columns), True))
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def count_below(boundaries: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the sorted ``boundaries`` below each value, like ``searchsorted``.

    The binary search is branchless, avoiding mispredictions for unsorted values and few boundaries.
    """
    steps = len(boundaries).bit_length()
    padded = np.pad(
        boundaries,
        (0, 2**steps - len(boundaries)),
        constant_values=np.iinfo(np.int64).max,
    )
    counts = np.zeros(len(values), np.int64)
    for step in reversed(range(steps)):
        exceeds_pivot = padded[2**step - 1 :: 2 ** (step + 1)].take(counts) < values
        counts += counts
        counts += exceeds_pivot
    return counts


def _radix_digits(
    columns: Sequence[np.ndarray], reserved_bits: int
) -> Iterator[np.ndarray]:
    """Pack rows into 64-bit digits, last column first, leaving the low ``reserved_bits`` zero."""
    digit, used_bits = np.uint64(0), reserved_bits
    for column in reversed(columns):
        min_value = column.min()
        bit_width = (int(column.max()) - int(min_value)).bit_length()
        remaining = (
            (column - min_value)
            .view(f"u{column.itemsize}")
            .astype(np.uint64, copy=False)
        )
        while used_bits + bit_width > 64:
            yield remaining << used_bits | digit
            remaining >>= 64 - used_bits
            digit, used_bits, bit_width = (
                np.uint64(0),
                reserved_bits,
                used_bits + bit_width - 64,
            )
        remaining <<= used_bits
        remaining |= digit
        digit = remaining
        used_bits = used_bits + bit_width
    yield digit


def radix_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows lexicographically by the integer columns.

    NumPy's ``sort`` is several times faster than ``argsort``, so this uses a radix sort with very
    wide digits and stores each row's current position in the digit's low bits.
    """
    order = positions = np.arange(len(columns[0]))
    position_bits = len(positions).bit_length()
    for digit in _radix_digits(columns, position_bits) if len(positions) else ():
        packed = digit if order is positions else digit.take(order)
        packed |= positions.view(np.uint64)
        packed.sort()
        packed &= 2**position_bits - 1
        order = (
            packed.view(np.int64)
            if order is positions
            else order.take(packed.view(np.int64))
        )
    return order


def dense_ranks(*columns: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row, ordered by the integer columns."""
    order = radix_argsort(*columns)
    ranks = np.empty_like(order)
    ranks[order] = (
        np.cumsum(_run_start_mask(*(column.take(order) for column in columns))) - 1
    )
    return ranks


def group_indices(*columns: np.ndarray) -> Iterator[np.ndarray]:
    """Group rows by all columns and yield the row indices of each group."""
    order = radix_argsort(*columns)
    for start, length in zip(*find_runs(*(column.take(order) for column in columns))):
        yield order[start : start + length]


def split_batch(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose ``sizes`` sum to less than ``limit`` plus one row's size."""
    starts = offsets(sizes.fill_null(0).to_numpy())[:-1]
    for start, length in zip(*find_runs(starts // limit)):
        yield batch.slice(start, length)
