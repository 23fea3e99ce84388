"""Read-only commands: named reports, ad hoc SQL and the run log."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics import queries as analytics
from tillhouse.cli.streams import LIVE_TABLES
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.plans.catch_up import MERGE_LOG
from tillhouse.plans.rollback import WITHDRAWN_SALES
from tillhouse.plans.views import register_views
from tillhouse.quality import queries as quality
from tillhouse.quality.fact_audits import RECONCILIATIONS
from tillhouse.quality.gate import CHECK_REPORTS, get_published_snapshot
from tillhouse.quality.liveness import FEED_ALERTS
from tillhouse.quality.raw_audits import RAW_REJECTS
from tillhouse.runs.monitoring import Monitor
from tillhouse.sources import queries as sources
from tillhouse.storage.warehouse import Snapshot, Warehouse
from tillhouse.streaming.feeds import SEEN_FILES
from tillhouse.streaming.settled import OPEN_SALES, SALES_ADJUSTMENTS
from tillhouse.tables import GOLD_QUARANTINE, PROFILE_QUARANTINE

_AUDIT_TABLES = (CHECK_REPORTS, RECONCILIATIONS, MERGE_LOG, FEED_ALERTS, SEEN_FILES)
_QUARANTINE_TABLES = (RAW_REJECTS, GOLD_QUARANTINE, PROFILE_QUARANTINE, WITHDRAWN_SALES)
AUXILIARY_TABLES = (
    *_AUDIT_TABLES,
    *_QUARANTINE_TABLES,
    *LIVE_TABLES,
    OPEN_SALES,
    SALES_ADJUSTMENTS,
)
_PREVIEW_ROWS = 40


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the read-only queries (those that take a ``tables`` parameter), keyed by name."""
    return {
        name: function
        for module in (analytics, quality, models, plans, sources)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(function) is module
        and not name.startswith("_")
        and "tables" in inspect.signature(function).parameters
    }


def resolve_snapshot(warehouse: Warehouse, unpublished: bool) -> Snapshot:
    """Return the published or latest snapshot; exit if there is none, to avoid an empty report."""
    snapshot = (
        warehouse.snapshot() if unpublished else get_published_snapshot(warehouse)
    )
    if not snapshot.version:
        message_suffix = (
            "written"
            if unpublished
            else "published; --unpublished reads the newest tables"
        )
        raise SystemExit(f"nothing at {warehouse.root} has been {message_suffix}")
    return snapshot


def write_or_show(df: DataFrame, out: str | None) -> None:
    """Write all rows to a new Parquet folder if ``out`` is set, otherwise show a preview."""
    if out:
        df.write.parquet(out)
    else:
        df.show(_PREVIEW_ROWS, truncate=False)


def sql(
    warehouse: Warehouse, query: str, unpublished: bool = False, out: str | None = None
) -> None:
    """Run Spark SQL against the tables and views of the published or latest snapshot."""
    register_views(resolve_snapshot(warehouse, unpublished), *AUXILIARY_TABLES)
    write_or_show(warehouse.spark.sql(query), out)


def log(
    warehouse: Warehouse, alerts_only: bool = False, out: str | None = None
) -> None:
    """Show each step's outcome, attempts, duration and row counts, most recent first."""
    steps_df = Monitor(warehouse).log().orderBy(F.desc("started_at"))
    write_or_show(
        steps_df.filter(F.col("severity").isNotNull()) if alerts_only else steps_df, out
    )


COMMANDS = (sql, log)
