"""Support for using a warehouse table as the source of a stateful streaming job.

Spark only keeps state for rows that pass through the stream itself, and no streaming source knows
which of a table's files are committed. A relay therefore copies committed rows to a spool folder,
which the job reads as a file stream. The relay may copy a batch again after a restart, so the job
must tolerate duplicate rows, as jobs built on ``stream_version_changes`` do.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Draft, Warehouse
from tillhouse.streaming.feeds import Feed, News, table_feed
from tillhouse.streaming.job import (
    TRIGGER_INTERVAL,
    StreamJob,
    Supervisor,
    progress_marker_key,
)

_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class RelayedJob:
    """Runs the job returned by ``build`` on a table's rows.

    Each restatement of the table, e.g. by a replay, starts a new generation with its own spool and
    state. Its first batch is a full snapshot and replaces the job's output in a single commit.
    """

    warehouse: Warehouse
    table: Table
    build: Callable[[Warehouse, Feed], StreamJob]
    supervise: Supervisor = lambda label, run_batch: run_batch()

    @property
    def name(self) -> str:
        """The base name of the relay's markers, checkpoint and spool folders."""
        return f"{self.build.__name__}_relay"

    def _generation(self) -> int | None:
        return self.warehouse.snapshot().marks.get(f"generation:{self.name}")

    def _spool(self, generation: int) -> str:
        return f"{self.warehouse.root}/spools/{self.name}-{generation}"

    def _relay(self) -> StreamJob:
        def copy_to_spool(draft: Draft, batch: DataFrame) -> None:
            generation = draft.before.restated.get(self.table.name, 0)
            batch.hint("rebalance").write.parquet(
                self._spool(generation), mode="append"
            )
            draft.set_mark(f"generation:{self.name}", generation)

        return StreamJob(
            self.name,
            table_feed(self.warehouse, self.table),
            self.warehouse,
            copy_to_spool,
        )

    def _job(self, generation: int) -> StreamJob:
        def to_feed_batch(job_name: str, draft: Draft, batch: DataFrame) -> News:
            return News(
                batch,
                starts_over=progress_marker_key(job_name) not in draft.before.marks,
            )

        reader = self.warehouse.spark.readStream.schema(self.table.ddl)
        job = self.build(self.warehouse, Feed(reader.parquet(self._spool(generation))))
        feed = replace(job.feed, news=to_feed_batch)
        return replace(
            job, name=f"{job.name}-{generation}", feed=feed, supervise=self.supervise
        )

    def drain(self) -> None:
        """Process all rows currently in the table, then stop."""
        self._relay().drain()
        if (generation := self._generation()) is not None:
            self._job(generation).drain()

    def follow(self, interval: str = TRIGGER_INTERVAL) -> None:
        """Run the relay and the job, blocking until either query is stopped or fails."""
        with ExitStack() as stack:
            relay_query, job_query, active_generation = (
                self._relay().start(interval),
                None,
                None,
            )
            stack.callback(relay_query.stop)
            while not any(
                q.awaitTermination(_POLL_INTERVAL_SECONDS)
                for q in (relay_query, job_query)
                if q
            ):
                if (generation := self._generation()) != active_generation:
                    if job_query:
                        job_query.stop()
                    job_query, active_generation = (
                        self._job(generation).start(interval),
                        generation,
                    )
                    stack.callback(job_query.stop)
