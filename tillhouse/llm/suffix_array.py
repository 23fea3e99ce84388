"""Distributed suffix sorting over many strings using the difference cover modulo 3 (DC3) algorithm.

Follows Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction":

1. The *sample* consists of the suffixes starting at positions 1 or 2 modulo 3. Their first three
   symbols are sorted and replaced by lexicographic *names* (order-preserving integers).
2. The names form reduced strings two thirds as long, whose suffixes are sorted recursively to
   rank the sample.
3. Any two suffixes can now be compared by at most two symbols and one rank, which allows the
   remaining third to be merged with the sample.

Every sort is a shuffle that range-partitions on sampled splitters, and no task processes more than
one string or one range at a time. At each level, a name represents three times as many bytes. The
recursion ends when a few names cover the requested depth, and a single sort on those ranks all
suffixes. The order of suffixes that are equal up to that depth is unspecified.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tillhouse.llm.arrays import (
    count_below,
    dense_ranks,
    splitmix64,
    reuse_freed_memory,
    radix_argsort,
)
from tillhouse.llm.batches import Batches, map_batches
from tillhouse.llm.packets import (
    PACKET_SCHEMA,
    Columns,
    shuffle_and_apply,
    bytes_needed,
    narrow_type,
    receive,
    receive_narrow,
    send,
    send_passthrough,
)
from tillhouse.llm.steps import CheckpointStore

# ``symbols`` are positive, ``notes`` holds caller metadata, and ``ranks`` holds the sample suffix ranks.
STRINGS_SCHEMA = "string long, symbols binary, notes binary, ranks binary"

_BYTE_SYMBOLS = 257
_SAMPLE_CLASSES = (1, 2)
# Up to this depth, sorting directly on full prefixes is cheaper than another level of recursion.
_DIRECT_DEPTH = 4
_SAMPLES_PER_RANGE = 24
# Task startup costs about as much as sorting a range, so assign several ranges to each task.
_RANGES_PER_TASK = 4
# Each range assigns ranks from its own base offset, so no task needs the sizes of other ranges.
# Base offsets are spaced by this multiple of the expected range size.
_RANGE_SLACK = 32

# A suffix's sort key consists of its residue class (start position modulo 3), its first two
# symbols, and the ranks of the suffixes at offsets 0, 1 and 2 from its start.
_CLASS, _FIRST, _SECOND, _RANK, _NEXT_RANK, _THIRD_RANK = _FIELDS = range(6)
_COMPARISON_FIELDS = {
    (0, 1): (_FIRST, _NEXT_RANK),
    (2, 0): (_FIRST, _SECOND, _THIRD_RANK),
    (1, 2): (_RANK,),
}


class SymbolString(NamedTuple):
    """A deserialized string. ``symbols`` and ``ranks`` are zero-padded beyond ``length``."""

    number: int
    length: int
    symbols: np.ndarray
    notes: bytes | None
    ranks: np.ndarray | None


class SuffixVisitor(NamedTuple):
    """Callbacks for processing sorted suffixes.

    ``describe(string, starts)`` returns the start positions to include and their payload columns,
    whose count is ``columns``. ``visit(range_id, string_ids, positions, payload)`` receives the
    suffixes in one range of the suffix array, with their sorted positions within that range and
    their payload columns in narrow types, and returns packets.
    """

    columns: int
    describe: Callable[[SymbolString, np.ndarray], tuple[np.ndarray, Columns]]
    visit: Callable[[int, np.ndarray, np.ndarray, Columns], Iterable[pa.RecordBatch]]


def _rows(*strings: tuple[int, bytes, bytes | None, bytes | None]) -> pa.Table:
    column_names = ("string", "symbols", "notes", "ranks")
    schema = pa.schema(
        zip(column_names, (pa.int64(), pa.binary(), pa.binary(), pa.binary()))
    )
    return pa.Table.from_pylist(
        [dict(zip(column_names, string)) for string in strings], schema
    )


def _serialize_ints(values: np.ndarray) -> bytes:
    """Serialize integers for zero-copy reads: the raw array, zero padding, then the item size."""
    dtype = narrow_type(bytes_needed(values))
    padding = bytes(_DIRECT_DEPTH * dtype.itemsize)
    return b"".join([values.astype(dtype), padding, bytes([dtype.itemsize])])


def _deserialize_ints(data: bytes) -> np.ndarray:
    return np.frombuffer(memoryview(data)[:-1], narrow_type(data[-1]))


def build_strings_table(strings: Iterable[tuple[int, np.ndarray, bytes]]) -> pa.Table:
    """Build a ``STRINGS_SCHEMA`` table from each string's id, bytes and metadata."""
    return _rows(
        *(
            (n, _serialize_ints(text + np.uint16(1)), metadata, None)
            for n, text, metadata in strings
        )
    )


def _sample_slots(starts: np.ndarray, residue: int, length: int) -> np.ndarray:
    """Return sample suffix indices in the reduced string, laid out as class 1, a zero, then class 2."""
    return starts // 3 + (residue - 1) * ((length + 1) // 3 + 1)


def _deserialize_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[SymbolString]:
    for batch in batches:
        for row in range(len(batch)):
            string_id, symbol_bytes, metadata, rank_bytes = (
                column[row].as_py() for column in batch.columns
            )
            symbols = _deserialize_ints(symbol_bytes)
            length, ranks = len(symbols) - _DIRECT_DEPTH, None
            if rank_bytes is not None:
                sample_ranks = _deserialize_ints(rank_bytes)[:-_DIRECT_DEPTH]
                separator_idx = (length + 1) // 3
                ranks = np.zeros(len(symbols), sample_ranks.dtype)
                ranks[1:length:3], ranks[2:length:3] = (
                    sample_ranks[:separator_idx],
                    sample_ranks[separator_idx + 1 :],
                )
            yield SymbolString(string_id, length, symbols, metadata, ranks)


def _prefix_columns(string: SymbolString, starts: np.ndarray, length: int) -> Columns:
    return [string.symbols[offset:].take(starts) for offset in range(length)]


def _suffix_sort_keys(
    string: SymbolString, starts: np.ndarray, residue: int
) -> Columns:
    """Return the sort key columns for suffixes of one residue class, with unused fields set to zero."""
    required = {
        field
        for pair, fields in _COMPARISON_FIELDS.items()
        if residue in pair
        for field in fields
    }
    symbols = string.symbols
    ranks = string.ranks
    zeros = np.zeros(len(starts), np.int8)
    sources = enumerate(
        (symbols, symbols[1:], ranks, ranks[1:], ranks[2:]), start=_FIRST
    )
    key_columns = (
        values.take(starts) if field in required else zeros for field, values in sources
    )
    return [zeros + residue, *key_columns]


def _rank_suffixes(sort_keys: Columns) -> np.ndarray:
    """Return the zero-based rank of each suffix, using one sort per pair of residue classes.

    For a suffix in the pair's first class, the sort counts predecessors from both classes. For one
    in the second class, it counts only predecessors from the first.
    """
    class_idx = [np.flatnonzero(sort_keys[_CLASS] == residue) for residue in range(3)]
    class_ranks = [np.zeros(len(idx), np.int32) for idx in class_idx]
    for (first, second), fields in _COMPARISON_FIELDS.items():
        pair_idx, boundary = np.concatenate([class_idx[first], class_idx[second]]), len(
            class_idx[first]
        )
        order = radix_argsort(*(sort_keys[field].take(pair_idx) for field in fields))
        first_pos = np.flatnonzero(order < boundary)
        second_pos = np.flatnonzero(order >= boundary)
        counts = np.empty(len(pair_idx), np.int32)
        counts[order.take(first_pos)] = first_pos.astype(np.int32)
        counts[order.take(second_pos)] = (
            second_pos - np.arange(len(second_pos))
        ).astype(np.int32)
        class_ranks[first] += counts[:boundary]
        class_ranks[second] += counts[boundary:]
    ranks = np.empty(len(sort_keys[_CLASS]), np.int64)
    ranks[np.concatenate(class_idx)] = np.concatenate(class_ranks, dtype=np.int64)
    return ranks


def _search_splitters(
    rows: Columns, splitters: Columns
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the count of splitters below each row, the indices of tied rows, and their tie counts."""
    # Comparing the leading 63 bits is enough for almost every row.
    packed_rows, packed_splitters = (
        np.zeros(len(c[0]), np.int64) for c in (rows, splitters)
    )
    remaining_bits = 63
    for row_col, splitter_col in zip(rows, splitters):
        width = int(
            max(row_col.max(initial=0), splitter_col.max(initial=0))
        ).bit_length()
        num_bits = min(width, remaining_bits)
        for packed, column in (
            ((packed_rows, row_col), (packed_splitters, splitter_col))
            if num_bits
            else ()
        ):
            packed <<= num_bits
            packed |= column >> width - num_bits
        remaining_bits -= num_bits
    packed_splitters.sort()
    num_below = count_below(packed_splitters, packed_rows)
    ambiguous = np.flatnonzero(
        np.append(packed_splitters, -1)[num_below] == packed_rows
    )
    ranks = dense_ranks(
        *(
            np.concatenate([row_col[ambiguous], splitter_col])
            for row_col, splitter_col in zip(rows, splitters)
        )
    )
    splitter_ranks = np.sort(ranks[len(ambiguous) :])
    num_below[ambiguous] = np.searchsorted(splitter_ranks, ranks[: len(ambiguous)])
    num_equal = (
        np.searchsorted(splitter_ranks, ranks[: len(ambiguous)], "right")
        - num_below[ambiguous]
    )
    return num_below, ambiguous[num_equal > 0], num_equal[num_equal > 0]


class _SortPass(NamedTuple):
    """A contiguous subset of the ranges defined by ``splitters``, sorted in a single shuffle."""

    splitters: Columns
    ranges: range
    least_symbol: int
    greatest_symbol: int

    def candidates(
        self, string: SymbolString, kinds: Sequence[int]
    ) -> dict[int, np.ndarray]:
        """Return, per residue class, the start positions whose first symbol is within this pass's bounds."""
        first_symbols = string.symbols[: string.length]
        in_bounds = (first_symbols >= self.least_symbol) & (
            first_symbols <= self.greatest_symbol
        )
        return {
            residue: np.flatnonzero(in_bounds[residue::3]) * 3 + residue
            for residue in kinds
        }

    def holds(self, range_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the range ids that belong to this pass."""
        return (range_ids >= self.ranges.start) & (range_ids < self.ranges.stop)


def _send_prefixes(
    kinds: Sequence[int],
    length: int,
    stride: int,
    turn: _SortPass,
    string: SymbolString,
) -> Iterator[pa.RecordBatch]:
    starts_by_class = turn.candidates(string, kinds)
    slots = starts = np.concatenate(list(starts_by_class.values()))
    if kinds == _SAMPLE_CLASSES:
        slots = np.concatenate(
            [
                _sample_slots(pos, residue, string.length)
                for residue, pos in starts_by_class.items()
            ]
        )
    prefixes = _prefix_columns(string, starts, length)
    range_ids, tied_idx, _ = _search_splitters(prefixes, turn.splitters)
    send_mask = turn.holds(range_ids)
    # A prefix equal to a splitter sorts last in its range. Assign its name on the map side, so
    # that a hot prefix cannot skew a single task.
    tied_idx = tied_idx[send_mask[tied_idx]]
    yield send_passthrough(
        string.number, [slots[tied_idx], (range_ids[tied_idx] + 1) * stride]
    )
    send_mask[tied_idx] = False
    yield send(string.number, range_ids, [*prefixes, slots], only=send_mask)
    if kinds == _SAMPLE_CLASSES and turn.ranges.start == 0:
        yield send_passthrough(
            string.number, np.array([[(string.length + 1) // 3], [0]])
        )


def _send_global_ranks(
    stride: int, number: int, strings: np.ndarray, places: np.ndarray, slots: Columns
) -> Iterator[pa.RecordBatch]:
    """Convert each slot's rank within the range to a positive global rank and send it to its string."""
    if places.max() + 1 >= stride:
        raise RuntimeError(f"a range has grown to {len(places)} records")
    yield send(number, strings, [*slots, number * stride + places + 1])


def _name_prefixes(
    length: int, stride: int, number: int, packets: pa.Table
) -> Iterator[pa.RecordBatch]:
    string_ids, (*prefixes, slots) = receive_narrow(packets, length + 1)
    return _send_global_ranks(
        stride, number, string_ids, dense_ranks(*prefixes), [slots]
    )


def _send_suffixes(
    reader: SuffixVisitor, turn: _SortPass, string: SymbolString
) -> Iterator[pa.RecordBatch]:
    for residue, candidates in turn.candidates(string, range(3)).items():
        starts, payload = reader.describe(string, candidates)
        sort_keys, range_ids = _suffix_sort_keys(string, starts, residue), np.zeros(
            len(starts), np.int64
        )
        for pair, fields in _COMPARISON_FIELDS.items():
            if residue in pair:
                splitter_mask = np.isin(
                    turn.splitters[_CLASS], pair if residue == pair[0] else pair[0]
                )
                num_below, tied_idx, num_equal = _search_splitters(
                    [sort_keys[field] for field in fields],
                    [turn.splitters[field][splitter_mask] for field in fields],
                )
                # Salt suffixes that tie with splitters to spread them across the adjacent ranges.
                salts = (
                    splitmix64(starts[tied_idx] + (string.number << 20)) >> 1
                ).astype(np.int64)
                num_below[tied_idx] += salts % (num_equal + 1)
                range_ids += num_below
        yield send(
            string.number, range_ids, [*sort_keys, *payload], only=turn.holds(range_ids)
        )


def _merge_range(
    reader: SuffixVisitor, number: int, packets: pa.Table
) -> Iterable[pa.RecordBatch]:
    string_ids, columns = receive_narrow(packets, len(_FIELDS) + reader.columns)
    ranks = _rank_suffixes(columns)
    del columns[: len(_FIELDS)]
    return reader.visit(number, string_ids, ranks, columns)


def _sample_starts(string: SymbolString, share: float, residue: int) -> np.ndarray:
    """Sample a fraction of one residue class's start positions, deterministically across task retries."""
    rng = np.random.default_rng([string.number, string.length, residue])
    count = len(range(residue, string.length, 3))
    return rng.integers(max(count, 1), size=rng.binomial(count, share)) * 3 + residue


def _sample_prefixes(
    kinds: Sequence[int], length: int, share: float, string: SymbolString
) -> Iterator[pa.RecordBatch]:
    starts = np.concatenate(
        [_sample_starts(string, share, residue) for residue in kinds]
    )
    yield send_passthrough(0, _prefix_columns(string, starts, length))


def _sample_suffixes(share: float, string: SymbolString) -> Iterator[pa.RecordBatch]:
    for residue in range(3):
        yield send_passthrough(
            0,
            _suffix_sort_keys(string, _sample_starts(string, share, residue), residue),
        )


def _name_byte_triples(string: SymbolString) -> list[pa.RecordBatch]:
    """Build the reduced string without sorting, using each byte triple's integer value as its name."""
    symbols = string.symbols.astype(np.uint32)
    first, second, third = (
        symbols[offset : offset + string.length] for offset in range(3)
    )
    triples = (first * _BYTE_SYMBOLS + second) * _BYTE_SYMBOLS + third
    names = np.concatenate([triples[1::3], np.zeros(1, np.uint32), triples[2::3]])
    return _rows((string.number, _serialize_ints(names), None, None)).to_batches()


def _serialize_in_slot_order(packets: pa.Table) -> bytes:
    _, (slots, values) = receive_narrow(packets, 2)
    ordered = np.empty_like(values)
    ordered[slots.astype(np.intp)] = values
    return _serialize_ints(ordered)


def _build_reduced_string(names: pa.Table) -> pa.Table:
    return _rows(
        (names["target"][0].as_py(), _serialize_in_slot_order(names), None, None)
    )


def _string_with_ranks(row: pa.Table, ranks: pa.Table) -> pa.Table:
    return row.drop_columns("ranks").append_column(
        "ranks", pa.array([_serialize_in_slot_order(ranks)])
    )


class SuffixSorter:
    """Sorts the suffixes of byte strings with a combined length of ``total_bytes``.

    Each task sorts about ``range_size`` records at a time, or fewer if that would leave shuffle
    partitions idle. To bound disk usage, the largest sort is split into ``passes`` sequential
    shuffles; smaller sorts use fewer.
    """

    def __init__(
        self, store: CheckpointStore, total_bytes: int, range_size: int, passes: int
    ):
        num_partitions = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
        parallelism = store.spark.sparkContext.defaultParallelism
        records_per_pass = total_bytes // passes + range_size
        target_size = max(
            min(range_size, records_per_pass // num_partitions), _SAMPLES_PER_RANGE
        )
        self._steps = store
        self._share = _SAMPLES_PER_RANGE / target_size
        self._stride = _RANGE_SLACK * target_size
        self._ranges_per_pass = ceil(records_per_pass / target_size)
        self._tasks = max(
            records_per_pass // range_size // _RANGES_PER_TASK, parallelism
        )

    def read_sorted(
        self, strings: DataFrame, depth: int, reader: SuffixVisitor
    ) -> DataFrame:
        """Sort suffixes by their first ``depth`` bytes and return the packets produced by ``reader``.

        ``strings`` must be a ``build_strings_table`` result saved in the store; this call drops it.
        """
        reduced_df = self._steps.save(
            self._from_each(strings, _name_byte_triples, STRINGS_SCHEMA)
        )
        return self._merge(strings, self._ranks(reduced_df, ceil(depth / 3)), reader)

    def _ranks(self, strings: DataFrame, depth: int) -> DataFrame:
        """Rank every suffix by its first ``depth`` symbols and return the ranks as packets."""
        if depth <= _DIRECT_DEPTH:
            ranks_df = self._names(strings, range(3), depth)
            self._steps.drop(strings)
            return ranks_df
        triple_names_df = self._names(strings, _SAMPLE_CLASSES, 3)
        by_string = self._by(triple_names_df, "target")
        reduced_df = self._steps.save(
            by_string.applyInArrow(_build_reduced_string, STRINGS_SCHEMA)
        )
        self._steps.drop(triple_names_df)
        visitor = SuffixVisitor(
            1,
            lambda _, starts: (starts, [starts]),
            partial(_send_global_ranks, self._stride),
        )
        return self._merge(strings, self._ranks(reduced_df, ceil(depth / 3)), visitor)

    def _names(
        self, strings: DataFrame, kinds: Sequence[int], length: int
    ) -> DataFrame:
        """Return packets with a lexicographic name for the prefix of each suffix in the given classes."""
        samples_df = self._from_each(
            strings, partial(_sample_prefixes, kinds, length, self._share)
        )
        _, samples = receive(samples_df.toArrow(), length)
        return self._sorted(
            strings,
            self._passes(samples, radix_argsort(*samples), first_symbol=0),
            partial(_send_prefixes, kinds, length, self._stride),
            partial(_name_prefixes, length, self._stride),
        )

    def _merge(
        self, strings: DataFrame, sample_ranks: DataFrame, reader: SuffixVisitor
    ) -> DataFrame:
        cogrouped = self._by(strings, "string").cogroup(
            self._by(sample_ranks, "target")
        )
        ranked_df = self._steps.save(
            cogrouped.applyInArrow(_string_with_ranks, STRINGS_SCHEMA)
        )
        self._steps.drop(strings, sample_ranks)
        samples_df = self._from_each(ranked_df, partial(_sample_suffixes, self._share))
        _, samples = receive(samples_df.toArrow(), len(_FIELDS))
        passes = self._passes(
            samples, np.argsort(_rank_suffixes(samples)), first_symbol=_FIRST
        )
        result_df = self._sorted(
            ranked_df,
            passes,
            partial(_send_suffixes, reader),
            partial(_merge_range, reader),
        )
        self._steps.drop(ranked_df)
        return result_df

    def _sorted(
        self,
        strings: DataFrame,
        passes: Iterable[_SortPass],
        partition_fn: Callable,
        sort_fn: Callable,
    ) -> DataFrame:
        """In each pass, range-partition records with ``partition_fn`` and sort each range with ``sort_fn``."""
        packet_dfs = (
            self._from_each(strings, partial(partition_fn, sort_pass))
            for sort_pass in passes
        )
        partitioned_dfs = (df.repartition(self._tasks, "target") for df in packet_dfs)
        return self._steps.save(
            *(shuffle_and_apply(df, sort_fn) for df in partitioned_dfs)
        )

    def _by(self, df: DataFrame, key: str) -> GroupedData:
        return df.repartition(self._tasks, key).groupBy(key)

    def _from_each(
        self,
        strings: DataFrame,
        map_fn: Callable[[SymbolString], Iterable[pa.RecordBatch]],
        schema: str = PACKET_SCHEMA,
    ) -> DataFrame:
        def map_partition(batches: Batches) -> Batches:
            reuse_freed_memory()
            return (
                batch
                for string in _deserialize_strings(batches)
                for batch in map_fn(string)
            )

        return map_batches(strings.coalesce(self._tasks), map_partition, schema)

    def _passes(
        self, samples: Columns, order: np.ndarray, first_symbol: int
    ) -> Iterator[_SortPass]:
        splitters = [
            column[order[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]] for column in samples
        ]
        bounds = [0, *splitters[first_symbol].tolist(), np.iinfo(np.int64).max]
        num_ranges = len(bounds) - 1
        for range_ids in np.array_split(
            np.arange(num_ranges), ceil(num_ranges / self._ranges_per_pass)
        ):
            pass_ranges = range(range_ids[0], range_ids[-1] + 1)
            yield _SortPass(
                splitters,
                pass_ranges,
                bounds[pass_ranges.start],
                bounds[pass_ranges.stop],
            )
