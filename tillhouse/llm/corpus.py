"""A corpus split into hash partitions of a few megabytes, for multi-pass jobs.

A document's partition and row index are a deterministic function of the input. Every pass, and
every task retried after executor loss, therefore sees the same rows in the same order, so records
can reference a document by row index. All passes within a query reuse one shuffle of the texts.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.columns import MAX_ID, coalesce_empty
from tillhouse.llm.packets import PACKET_SCHEMA, concat_packets

PART_BYTES = 4 * 2**20
_ROW_BYTES = 64


class Part(NamedTuple):
    """One partition's documents: original ids, id sort keys (nulls last) and UTF-8 texts."""

    number: int
    ids: pa.ChunkedArray
    places: np.ndarray
    texts: list[bytes]


def _build_part(table: pa.Table) -> Part:
    table = table.sort_by([("id", "ascending"), ("text", "ascending")])
    sort_keys = table["id"].fill_null(MAX_ID).to_numpy()
    return Part(
        table["part"][0].as_py(), table["id"], sort_keys, table["text"].to_pylist()
    )


class Corpus:
    """Document ids and texts in partitions of about ``part_bytes``. Null texts become empty."""

    def __init__(
        self, docs: DataFrame, id_column: str, text_column: str, part_bytes: int
    ):
        texts = docs.select(
            F.col(id_column).cast("long").alias("id"),
            coalesce_empty(text_column).cast("binary").alias("text"),
        )
        self.bytes: int = (
            texts.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 0
        )
        num_parts = self.bytes // part_bytes + 1
        self._rows = texts.withColumn(
            "part", F.pmod(F.xxhash64("id", "text"), F.lit(num_parts))
        )

    def _parts(self) -> GroupedData:
        return self._rows.toDF(*self._rows.columns).groupBy("part")

    def scan(self, func: Callable[[Part], Iterable[pa.RecordBatch]]) -> DataFrame:
        """Apply ``func`` to each partition and return the packets it emits."""
        return self._parts().applyInArrow(
            lambda table: concat_packets(func(_build_part(table))), PACKET_SCHEMA
        )

    def revisit(
        self,
        packets: DataFrame,
        func: Callable[[Part, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each partition with the packets that target it and apply ``func``."""
        cogrouped = self._parts().cogroup(packets.groupBy("target"))
        return cogrouped.applyInArrow(
            lambda table, received: func(_build_part(table), received), schema
        )
