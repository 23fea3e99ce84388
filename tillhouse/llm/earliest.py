"""Find duplicate records: all those after the first occurrence of their key.

Each source task deduplicates locally and shuffles only its earliest record per key. However skewed
a key is, the partition that owns it therefore receives about one record per source.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import find_runs, radix_argsort
from tillhouse.llm.packets import (
    Columns,
    shuffle_and_apply,
    receive,
    send,
    send_passthrough,
)


def has_earlier_occurrence(keys: Columns, positions: Columns) -> np.ndarray:
    """Flag each row whose run of equal ``keys`` contains a row with smaller ``positions``."""
    starts, lengths = find_runs(*keys)
    has_earlier = np.zeros(len(keys[0]), bool)
    for position in positions:
        candidates = np.where(has_earlier, np.iinfo(np.int64).max, position)
        has_earlier |= position > np.repeat(
            np.minimum.reduceat(candidates, starts), lengths
        )
    return has_earlier


class OccurrenceLayout(NamedTuple):
    """Column layout of the records to deduplicate by earliest occurrence.

    A record has ``keys`` hash columns, then ``places`` ordering columns, then ``labels`` payload
    columns, which are returned to the source if the record is a duplicate.
    """

    keys: int
    places: int
    labels: int
    owners: int

    def _failed(self, records: Columns) -> np.ndarray:
        order = radix_argsort(*records[: self.keys])
        ordered = [column.take(order) for column in records[: self.keys + self.places]]
        is_dup = np.zeros(len(order), bool)
        is_dup[order] = has_earlier_occurrence(
            ordered[: self.keys], ordered[self.keys :]
        )
        return is_dup

    def submit(self, source: int, records: Columns) -> Iterator[pa.RecordBatch]:
        """Yield packets that report local duplicates and route the remaining records by key."""
        is_dup = self._failed(records)
        yield send_passthrough(
            source, [column[is_dup] for column in records[-self.labels :]]
        )
        candidates = [column[~is_dup] for column in records]
        yield send(source, candidates[0] % self.owners, candidates)

    def failed(self, submitted: DataFrame) -> DataFrame:
        """Return packets that route the labels of all duplicates back to their sources."""

        def find_duplicates(owner: int, packets: pa.Table) -> Iterator[pa.RecordBatch]:
            sources, records = receive(packets, self.keys + self.places + self.labels)
            is_dup = self._failed(records)
            yield send(
                owner,
                sources[is_dup],
                [label[is_dup] for label in records[-self.labels :]],
            )

        return shuffle_and_apply(submitted, find_duplicates)
