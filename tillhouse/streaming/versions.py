"""Conversion of a stream of row versions into a changelog of the latest row per key.

A streaming aggregation stores each key's candidate versions with their batch timestamps, which
identifies the latest row both before and after a batch. The cost of a batch is independent of the
number of keys already seen. State has no timeout because a correction may amend a sale of any age.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.latest import default_precedence
from tillhouse.storage.table import INSERTED, REMOVED, UPDATED, Table
from tillhouse.streaming.feeds import Feed

# With any lower byte limit, Spark recomputes the Arrow batch size after every row. These rows are
# narrow, so the row count limit is enough to keep batches small.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


def prune_superseded_versions(
    versions: DataFrame, key: str, precedence: Sequence[str]
) -> DataFrame:
    """Drop locally superseded versions map-side, so a hot key shuffles about one row per task.

    Streams allow no window functions and only one aggregation, so this works on Arrow batches.
    Only the latest row of each duplicated key is buffered, for comparison with the next batch.
    """
    sort_order = [(name, "descending") for name in (key, *precedence)]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            sorted_rows = pa.concat_batches([*buffered, batch]).sort_by(sort_order)
            counts = pc.value_counts(sorted_rows[key]).field("counts")
            latest = sorted_rows.take(pc.subtract(pc.cumulative_sum(counts), counts))
            buffered = [latest.filter(pc.greater(counts, 1))]
            yield latest.filter(pc.equal(counts, 1))
        yield from buffered

    return versions.mapInArrow(deduplicate_batches, versions.schema)


def stream_version_changes(versions: DataFrame, table: Table, key: str) -> DataFrame:
    """Stream each batch's changes to the latest row per key, as table rows with an ``action``.

    Timestamp ties are broken by the other columns, so duplicates and arrival order do not affect
    the result. The stream must be written in ``update`` output mode.
    """
    precedence = default_precedence(list(table.columns), [key])
    # Spark stores this timestamp in the offset log, so it stays the same when a batch is rerun.
    batch_ts = F.current_timestamp()
    candidate = F.struct(F.struct(*precedence).alias("row"), batch_ts.alias("batch"))
    prior_candidates = F.filter("offers", lambda x: x["batch"] != batch_ts)
    latest = (
        prune_superseded_versions(table.conform(versions), key, precedence)
        .select(key, candidate.alias("offer"))
        .groupBy(key)
        .agg(F.collect_list("offer").alias("offers"))
        .withColumns(
            {
                "old": F.array_max(prior_candidates)["row"],
                "new": F.array_max("offers")["row"],
            }
        )
    )

    def make_change(action: str, row_column: str) -> Column:
        return F.struct(F.lit(action).alias("action"), F.col(row_column).alias("row"))

    changes = F.when(F.col("old").isNull(), F.array(make_change(INSERTED, "new"))).when(
        F.col("new") > F.col("old"),
        F.array(make_change(REMOVED, "old"), make_change(UPDATED, "new")),
    )
    changelog = latest.select(key, F.inline(changes)).select(key, "row.*", "action")
    return changelog.select(*table.columns, "action")


def version_feed(versions: DataFrame, table: Table, key: str) -> Feed:
    """Wrap ``stream_version_changes`` in a feed with the output mode and Spark config it needs."""
    return Feed(
        stream_version_changes(versions, table, key),
        mode="update",
        tuning=_ARROW_BATCH_CONF,
    )
