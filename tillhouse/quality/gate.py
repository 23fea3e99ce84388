"""Data quality gate that controls which version of the gold tables readers see.

Jobs always build on the latest gold tables. Readers use ``get_published_snapshot``, which returns
the last warehouse version that passed every check. Publishing only advances that version pointer,
so both tables become visible atomically and no data is copied.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import single_row, union_all
from tillhouse.quality.checks import check_report
from tillhouse.storage.scratch import checkpoint
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Snapshot, Warehouse
from tillhouse.tables import GOLD_PROFILES, GOLD_TRANSACTIONS

CHECK_REPORTS = Table(
    "check_reports",
    {
        "attempt": "string",
        "check_name": "string",
        "status": "string",
        "issue_count": "bigint",
    },
)

_OUTCOME_COLUMNS = {
    "candidate": "string",
    "failed_checks": "int",
    "published": "boolean",
    "visible_transactions": "bigint",
    "visible_profiles": "bigint",
}

_PUBLISHED_MARK = "published"
_LAST_REPORT_MARK = "last_check_report"


class PublicationRefused(RuntimeError):
    """Raised when the gold tables fail checks. Readers stay on the last version that passed."""

    def __init__(self, attempt: str, failed_checks: list[str]):
        super().__init__(
            f"{attempt} was not published; failed checks: {', '.join(failed_checks)}"
        )
        self.failed_checks = failed_checks


def get_published_snapshot(warehouse: Warehouse) -> Snapshot:
    """Return the last published snapshot. Its tables are empty until the first publication."""
    return warehouse.snapshot(warehouse.snapshot().marks.get(_PUBLISHED_MARK, 0))


def _run_checks(
    warehouse: Warehouse, attempt: str, facts: DataFrame, profiles: DataFrame
) -> None:
    """Store the check report unless it duplicates the previous one, and raise if a check fails."""
    report = checkpoint(check_report(facts, profiles))
    issue_counts = {check.check_name: check.issue_count for check in report.collect()}
    with warehouse.draft() as draft:
        if draft.before.marks.get(_LAST_REPORT_MARK) != [attempt, issue_counts]:
            draft.append(CHECK_REPORTS, report.withColumn("attempt", F.lit(attempt)))
            draft.set_mark(_LAST_REPORT_MARK, [attempt, issue_counts])
    if failed_checks := [name for name, count in issue_counts.items() if count]:
        raise PublicationRefused(attempt, failed_checks)


def _mark_published(snapshot: Snapshot) -> None:
    with snapshot.warehouse.draft() as draft:
        draft.set_mark(
            _PUBLISHED_MARK,
            max(snapshot.version, draft.before.marks.get(_PUBLISHED_MARK, 0)),
        )


def publish(warehouse: Warehouse, attempt: str) -> None:
    """Validate and publish the latest gold tables, or raise ``PublicationRefused``.

    In both cases the report is stored in ``CHECK_REPORTS`` under the attempt name.
    """
    candidate = warehouse.snapshot()
    _run_checks(
        warehouse,
        attempt,
        candidate.read(GOLD_TRANSACTIONS),
        candidate.read(GOLD_PROFILES),
    )
    _mark_published(candidate)


def publish_candidate(
    warehouse: Warehouse, attempt: str, facts: DataFrame, profiles: DataFrame
) -> None:
    """Like ``publish``, but for externally built gold tables. Rejected tables are never committed.

    The files are written first and then validated, so readers get exactly what was checked.
    """
    with warehouse.draft() as draft:
        draft.replace(GOLD_TRANSACTIONS, facts)
        draft.replace(GOLD_PROFILES, profiles)
        _run_checks(
            warehouse, attempt, draft.read(GOLD_TRANSACTIONS), draft.read(GOLD_PROFILES)
        )
    _mark_published(draft.after)


def publish_candidates(
    warehouse: Warehouse, candidates: Mapping[str, tuple[DataFrame, DataFrame]]
) -> DataFrame:
    """Run ``publish_candidate`` on each candidate and report its outcome and visible row counts."""
    outcomes = []
    for name, (facts, profiles) in candidates.items():
        try:
            publish_candidate(warehouse, name, facts, profiles)
            failed_checks = []
        except PublicationRefused as error:
            failed_checks = error.failed_checks
        snapshot = get_published_snapshot(warehouse)
        outcome = {
            "candidate": name,
            "failed_checks": len(failed_checks),
            "published": not failed_checks,
            "visible_transactions": snapshot.read(GOLD_TRANSACTIONS).count(),
            "visible_profiles": snapshot.read(GOLD_PROFILES).count(),
        }
        outcomes.append(single_row(warehouse.spark, _OUTCOME_COLUMNS, outcome))
    return union_all(outcomes)
