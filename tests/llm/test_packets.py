"""Tests for the array helpers and packet serialization used by the shuffle operators."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.arrays import (
    count_below,
    dense_ranks,
    merge_spans,
    rolling_hashes,
    radix_argsort,
)
from tillhouse.llm.packets import concat_packets, receive, receive_narrow, send

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3) | st.integers(0, 2**40)
RECORDS = st.lists(st.tuples(LONGS, LONGS, LONGS), max_size=20)
property_settings = settings(database=None, deadline=None, derandomize=True)


def to_columns(records):
    return list(np.array(records, np.int64).reshape(-1, 3).T)


@property_settings
@given(RECORDS, RECORDS)
def test_records_round_trip_for_any_integer_width(first, second):
    packets = [
        send(i, np.arange(len(r)) % 3 - 1, to_columns(r))
        for i, r in enumerate((first, second))
    ]
    sources, columns = receive(concat_packets(packets), 3)
    expected = [(0, *record) for record in first] + [(1, *record) for record in second]
    assert sorted(zip(sources, *columns)) == sorted(expected)


@property_settings
@given(RECORDS)
def test_radix_argsort_is_lexicographic_and_stable(records):
    expected = sorted(range(len(records)), key=records.__getitem__)
    packets = send(0, np.zeros(len(records), int), to_columns(records))
    _, narrow_columns = receive_narrow(concat_packets([packets]), 3)
    assert radix_argsort(*to_columns(records)).tolist() == expected
    assert radix_argsort(*narrow_columns).tolist() == expected


@property_settings
@given(RECORDS)
def test_dense_ranks_are_contiguous_and_preserve_sort_order(records):
    ranked = list(zip(dense_ranks(*to_columns(records)), records))
    assert {rank for rank, _ in ranked} == set(range(len(set(records))))
    assert all((a < b) == (left < right) for a, left in ranked for b, right in ranked)


@property_settings
@given(RECORDS)
def test_count_below_matches_searchsorted(records):
    bounds, values, _ = to_columns(records)
    assert np.array_equal(
        count_below(np.sort(bounds), values), np.sort(bounds).searchsorted(values)
    )


def test_rolling_hashes_are_position_independent():
    hashes = rolling_hashes(np.frombuffer(b"abcxabcy", np.uint8), 3)
    assert hashes[0] == hashes[4] and len(set(hashes)) == 5
    assert len(rolling_hashes(np.frombuffer(b"ab", np.uint8), 5)) == 0


def test_merges_adjacent_and_nested_spans():
    starts, ends = merge_spans(np.array([7, 0, 3, 1]), np.array([9, 3, 5, 2]))
    assert (starts.tolist(), ends.tolist()) == ([0, 7], [5, 9])
