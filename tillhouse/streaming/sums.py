"""Incremental aggregation of micro-batches into stored totals.

A watermark would drop late rows, and without one Spark's state store grows without bound. Totals
that must stay exact for arbitrarily late data are therefore stored in a table: each batch is
aggregated and merged into the affected partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.money import total
from tillhouse.storage.scratch import scratch_tables
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Draft


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    return df.groupBy(*keys).agg(
        *(total(c).alias(c) for c in df.columns if c not in keys)
    )


def upsert_totals(
    draft: Draft,
    table: Table,
    keys: Sequence[str],
    deltas: DataFrame,
    postprocess: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> None:
    """Add a batch's deltas to the stored totals, applying ``postprocess`` before writing them."""
    with scratch_tables(draft.spark) as materialize:
        batch_totals = materialize(sum_by(deltas, keys))
        partitions = table.partitions_of(batch_totals)
        stored = draft.read(table, partitions).select(*batch_totals.columns)
        draft.replace_partitions(
            table,
            postprocess(sum_by(stored.unionByName(batch_totals), keys)),
            partitions,
        )
