"""Track which raw rows incremental loads have already processed.

Progress is tracked by commit version as well as ingestion timestamp. A file can land today with
last week's timestamp, and a load that relied on a timestamp watermark alone would miss it.
"""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.utc import as_utc
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Draft, Snapshot

_MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)
_MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)


class _LoadedRange(NamedTuple):
    """An ingestion time range ``[start, end)`` that has been loaded up to commit ``version``."""

    start: datetime
    end: datetime
    version: int


def _progress_mark_key(raw_table: Table) -> str:
    return f"loaded:{raw_table.name}"


def _spans(
    snapshot: Snapshot, raw_table: Table, start: datetime, end: datetime
) -> list[_LoadedRange]:
    """Return the recorded load ranges, clipped to ``[start, end)``."""
    recorded = [
        _LoadedRange(
            datetime.fromisoformat(start_iso), datetime.fromisoformat(end_iso), version
        )
        for start_iso, end_iso, version in snapshot.marks.get(
            _progress_mark_key(raw_table), []
        )
    ]
    clipped = (
        _LoadedRange(max(span.start, start), min(span.end, end), span.version)
        for span in recorded or [_LoadedRange(_MIN_TIMESTAMP, _MAX_TIMESTAMP, 0)]
    )
    return [span for span in clipped if span.start < span.end]


def _filter_by_ingestion_range(df: DataFrame, span: _LoadedRange) -> DataFrame:
    """Filter by ingestion timestamp and, if present, by ``ingestion_date`` for partition pruning."""
    has_date_column = "ingestion_date" in df.columns
    if span.start > _MIN_TIMESTAMP:
        df = df.filter(F.col("ingestion_timestamp") >= span.start)
        df = (
            df.filter(F.col("ingestion_date") >= span.start.date())
            if has_date_column
            else df
        )
    if span.end < _MAX_TIMESTAMP:
        df = df.filter(F.col("ingestion_timestamp") < span.end)
        df = (
            df.filter(F.col("ingestion_date") <= span.end.date())
            if has_date_column
            else df
        )
    return df


def _resolve_bounds(
    start: datetime | None, end: datetime | None
) -> tuple[datetime, datetime]:
    return as_utc(start or _MIN_TIMESTAMP), as_utc(end or _MAX_TIMESTAMP)


def unloaded_rows(
    snapshot: Snapshot,
    raw_table: Table,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame | None:
    """Return unprocessed raw rows ingested in ``[start, end)``, or None if nothing new has landed."""
    dfs = []
    for span in _spans(snapshot, raw_table, *_resolve_bounds(start, end)):
        appended_df = snapshot.appended_since(raw_table, span.version)
        if appended_df is not None:
            dfs.append(_filter_by_ingestion_range(appended_df, span))
    return union_all(dfs) if dfs else None


def mark_loaded(
    draft: Draft,
    raw_table: Table,
    start: datetime | None = None,
    end: datetime | None = None,
    version: int | None = None,
) -> None:
    """Mark a range as loaded up to commit ``version``, which defaults to the draft's base version."""
    start, end = _resolve_bounds(start, end)
    spans = [
        *_spans(draft.before, raw_table, _MIN_TIMESTAMP, start),
        _LoadedRange(start, end, draft.before.version if version is None else version),
        *_spans(draft.before, raw_table, end, _MAX_TIMESTAMP),
    ]
    _save_progress(draft, raw_table, spans)


def mark_reloaded(draft: Draft, raw_table: Table, end: datetime | None = None) -> None:
    """Reset load progress so that exactly the rows ingested before ``end`` are marked as loaded."""
    _, end = _resolve_bounds(None, end)
    _save_progress(
        draft,
        raw_table,
        [
            _LoadedRange(_MIN_TIMESTAMP, end, draft.before.version),
            _LoadedRange(end, _MAX_TIMESTAMP, 0),
        ],
    )


def _save_progress(draft: Draft, raw_table: Table, spans: list[_LoadedRange]) -> None:
    serialised = [
        [span.start.isoformat(), span.end.isoformat(), span.version] for span in spans
    ]
    draft.set_mark(_progress_mark_key(raw_table), serialised)
