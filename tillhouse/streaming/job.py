"""The single write path from streams to the warehouse, with one commit per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import ROCKSDB_STATE_STORE_CONF, temporary_defaults
from tillhouse.storage.table import Table
from tillhouse.storage.upkeep import merge_segments
from tillhouse.storage.warehouse import Draft, Warehouse
from tillhouse.streaming.feeds import Feed

TRIGGER_INTERVAL = "1 minute"

Supervisor = Callable[[str, Callable[[], None]], None]


def progress_marker_key(job_name: str) -> str:
    """Return the key of the marker that stores a job's last applied batch."""
    return f"stream:{job_name}"


def make_truncate_callback(*tables: Table) -> Callable[[Draft], None]:
    """Return the standard ``start_over`` callback, which truncates the given tables."""

    def truncate(draft: Draft) -> None:
        for table in tables:
            draft.clear(table)

    return truncate


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch of a feed exactly once.

    Spark may redeliver the last batch after a restart. The batch ID is committed with the batch's
    writes, so duplicates are detected and skipped. ``name`` identifies both that progress marker
    and the checkpoint, so the name and its feed must stay the same across restarts.

    ``start_over`` reverts all earlier batches, in the same commit, when the feed restates them.
    ``then`` runs after every batch, including redelivered ones, and must be idempotent.
    ``supervise`` receives each batch's label and a callable that processes it, and may add timing
    or retries. The job compacts the small segments it writes so that reads stay fast over time.
    """

    name: str
    feed: Feed
    warehouse: Warehouse
    apply: Callable[[Draft, DataFrame], None]
    start_over: Callable[[Draft], None] = make_truncate_callback()
    then: Callable[[], None] = lambda: None
    supervise: Supervisor = lambda label, run_batch: run_batch()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        marker_key = progress_marker_key(self.name)
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with self.warehouse.draft() as draft:
            last_query_id, last_batch_id = draft.before.marks.get(
                marker_key, (query_id, -1)
            )
            if query_id != last_query_id:
                raise RuntimeError(
                    f"{self.name} has lost the checkpoint that its tables go with"
                )
            if batch_id <= last_batch_id:
                # A stateful stream only commits its state if the batch is fully consumed.
                batch.write.format("noop").mode("overwrite").save()
            elif feed_batch := self.feed.news(self.name, draft, batch):
                if feed_batch.starts_over:
                    self.start_over(draft)
                self.apply(draft, feed_batch.rows)
            if draft.touched:
                draft.set_mark(marker_key, [query_id, batch_id])
        self.then()
        for table in draft.written:
            merge_segments(self.warehouse, table)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self.supervise(f"batch {batch_id}", lambda: self._apply_once(batch, batch_id))

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        checkpoint = f"{self.warehouse.root}/checkpoints/{self.name}"
        writer = self.feed.stream.writeStream.option("checkpointLocation", checkpoint)
        writer = (
            writer.outputMode(self.feed.mode)
            .foreachBatch(self._process)
            .trigger(**trigger)
        )
        conf = {**ROCKSDB_STATE_STORE_CONF, **self.feed.tuning}
        with temporary_defaults(self.feed.stream.sparkSession, conf):
            return writer.start()

    def drain(self) -> None:
        """Process all available data, then stop."""
        self._start(availableNow=True).awaitTermination()

    def start(self, interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
        """Run in the background until the returned query is stopped."""
        return self._start(processingTime=interval)

    def follow(self, interval: str = TRIGGER_INTERVAL) -> None:
        """Run the query and block until it is stopped or fails."""
        self.start(interval).awaitTermination()
