"""Step execution with retries, logging and alerting."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from tillhouse.frames import single_row
from tillhouse.quality.gate import PublicationRefused
from tillhouse.storage.segments import REWRITTEN
from tillhouse.storage.table import INSERTED, REMOVED, UPDATED, Table
from tillhouse.storage.upkeep import merge_segments
from tillhouse.storage.warehouse import Snapshot, Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.relay import RelayedJob

STEP_LOG = Table(
    "step_log",
    {
        "run": "string",
        "step": "string",
        "status": "string",
        "attempts": "int",
        "started_at": "timestamp",
        "seconds": "double",
        "rows_written": "bigint",
        "rows_inserted": "bigint",
        "rows_updated": "bigint",
        "rows_removed": "bigint",
        "rows_quarantined": "bigint",
        "severity": "string",
        "alert": "string",
    },
)

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """An idempotent unit of work, with its output and quarantine tables.

    An action that succeeds but detects a problem returns a warning message.
    """

    name: str
    action: Callable[[], str | None]
    writes: Sequence[Table] = ()
    quarantines: Sequence[Table] = ()
    retried: bool = True


@dataclass(frozen=True)
class StepRecord:
    """A row of ``STEP_LOG``. ``severity`` is ``critical``, ``warning``, or None for no alert.

    ``rows_written`` counts inserted and updated rows, plus the rows of fully overwritten tables.
    """

    run: str
    step: str
    status: str
    attempts: int
    started_at: datetime
    seconds: float
    rows_written: int
    rows_inserted: int
    rows_updated: int
    rows_removed: int
    rows_quarantined: int
    severity: str | None
    alert: str | None


def log_alert(record: StepRecord) -> None:
    """Log an alert, so that a logging handler can forward it to email or a pager."""
    level = logging.ERROR if record.severity == "critical" else logging.WARNING
    _logger.log(level, "%s, %s: %s", record.run, record.step, record.alert)


def get_operations_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return a separate warehouse for the step log and lease, so they create no data versions."""
    return Warehouse(warehouse.spark, f"{warehouse.root}/operations")


def _count_row_changes(
    before: Snapshot, after: Snapshot, tables: Sequence[Table]
) -> Counter:
    """Count the row changes in ``tables`` between two snapshots, by change type."""
    counts_before, counts_after = (
        sum((Counter(snapshot.tallies.get(table.name)) for table in tables), Counter())
        for snapshot in (before, after)
    )
    return counts_after - counts_before


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}".splitlines()[0]


def _build_alert(
    failed: bool, errors: list[Exception], warning: str | None, rows_quarantined: int
) -> tuple[str | None, str | None]:
    if failed:
        return "critical", _format_error(errors[-1])
    if warning:
        return "warning", warning
    if errors:
        return "warning", f"succeeded on a retry after {_format_error(errors[-1])}"
    if rows_quarantined:
        return "warning", f"{rows_quarantined} rows went to quarantine"
    return None, None


class Monitor:
    """Runs steps, retrying with exponential backoff, and sends each alert to ``notify``."""

    def __init__(
        self,
        warehouse: Warehouse,
        retries: int = 2,
        first_pause: timedelta = timedelta(minutes=5),
        notify: Callable[[StepRecord], None] = log_alert,
    ):
        self._warehouse = warehouse
        self._operations = get_operations_warehouse(warehouse)
        self._retries = retries
        self._first_pause = first_pause
        self._notify = notify

    def log(self) -> DataFrame:
        """Return the log of every step run on this warehouse."""
        return self._operations.read(STEP_LOG)

    def _attempt(self, step: Step) -> tuple[bool, list[Exception], str | None]:
        """Run a step and return (failed, errors, warning). Never retry ``PublicationRefused``."""
        errors: list[Exception] = []
        max_retries = self._retries if step.retried else 0
        while True:
            try:
                return False, errors, step.action()
            except Exception as error:
                errors.append(error)
                if isinstance(error, PublicationRefused) or len(errors) > max_retries:
                    return True, errors, None
                backoff = self._first_pause * 2 ** (len(errors) - 1)
                _logger.warning(
                    "%s is retried in %s after %s",
                    step.name,
                    backoff,
                    _format_error(error),
                )
                time.sleep(backoff.total_seconds())

    def _report(self, record: StepRecord) -> None:
        """Send any alert, then write the log, since the same failure may also break that write."""
        if record.severity:
            self._notify(record)
        with self._operations.draft() as draft:
            draft.append(
                STEP_LOG, single_row(draft.spark, STEP_LOG.columns, asdict(record))
            )
        merge_segments(self._operations, STEP_LOG)

    def run(self, run_name: str, step: Step) -> None:
        """Run and log one step of the named run, raising its last error if every attempt fails."""
        before = self._warehouse.snapshot()
        started_at = datetime.now(UTC)
        failed, errors, warning = self._attempt(step)
        after = self._warehouse.snapshot()
        row_counts = _count_row_changes(before, after, step.writes)
        rows_quarantined = _count_row_changes(before, after, step.quarantines)[INSERTED]
        severity, alert = _build_alert(failed, errors, warning, rows_quarantined)
        record = StepRecord(
            run=run_name,
            step=step.name,
            status="failed" if failed else "succeeded",
            attempts=len(errors) if failed else len(errors) + 1,
            started_at=started_at,
            seconds=(datetime.now(UTC) - started_at).total_seconds(),
            rows_written=row_counts[INSERTED]
            + row_counts[UPDATED]
            + row_counts[REWRITTEN],
            rows_inserted=row_counts[INSERTED],
            rows_updated=row_counts[UPDATED],
            rows_removed=max(row_counts[REMOVED] - row_counts[UPDATED], 0),
            rows_quarantined=rows_quarantined,
            severity=severity,
            alert=alert,
        )
        self._report(record)
        if failed:
            raise errors[-1]

    def watch[Job: (StreamJob, RelayedJob)](
        self, job: Job, writes: Sequence[Table]
    ) -> Job:
        """Return a copy of the stream job that runs each micro-batch as a monitored step."""

        def run_batch(batch_name: str, action: Callable[[], None]) -> None:
            self.run(job.name, Step(batch_name, action, writes))

        return replace(job, supervise=run_batch)
