"""Warehouse maintenance: compact files and find unreferenced directories.

Maintenance never changes row data, so streams can keep running and consumers see no changes.
"""

import time
from collections import Counter
from collections.abc import Iterator
from contextlib import suppress
from datetime import timedelta

from pyspark.sql import functions as F

from tillhouse.storage.segments import ATTACHED, RETIRED, ROWS_PER_FILE
from tillhouse.storage.table import Table, in_partitions
from tillhouse.storage.warehouse import ConcurrentChange, Snapshot, Warehouse

MAX_SEGMENTS = 16


def rewrite_table(warehouse: Warehouse, table: Table) -> None:
    """Rewrite a whole table, including attached data, partitioned and clustered as declared."""
    with warehouse.draft(upkeep=True) as txn:
        txn.replace(table, txn.read(table))


def compact(warehouse: Warehouse, table: Table, max_segments: int = 1) -> None:
    """Rewrite the partitions that have tombstones or span more than ``max_segments`` segments.

    A partition of up to ``ROWS_PER_FILE`` rows becomes one file. A larger one is split by ranges of
    the clustering columns.
    """
    with warehouse.draft(upkeep=True) as txn:
        segments = txn.before.segments(table)
        if not table.partition:
            if len(segments) > max_segments:
                txn.replace(table, txn.read(table))
            return
        segment_counts = Counter(
            name for segment in segments for name in segment.partitions or []
        )
        to_compact = {
            name for name, count in segment_counts.items() if count > max_segments
        }
        to_compact.update(*(s.partitions for s in segments if s.origin == RETIRED))
        df = txn.read(table, to_compact)
        counts_df = df.groupBy(table.partition_name()).count()
        large = {
            name
            for name, _ in counts_df.filter(F.col("count") > ROWS_PER_FILE).collect()
        }
        txn.replace_partitions(
            table, df, to_compact, ranged=in_partitions(table.partition, large)
        )


def merge_segments(
    warehouse: Warehouse, table: Table, max_segments: int = MAX_SEGMENTS
) -> None:
    """Merge a table's newest segments into one once it has more than ``max_segments``.

    An older segment is included only if it is no larger than all newer ones combined. This limits
    write amplification: a row is rewritten only a few times, however many small writes follow it.
    """
    snapshot = warehouse.snapshot()
    segments = snapshot.segments(table)
    attached_indices = [
        i for i, segment in enumerate(segments) if segment.origin == ATTACHED
    ]
    managed_start = max(attached_indices, default=-1) + 1
    sizes = [segment.rows for segment in segments[managed_start:]]
    if len(sizes) > max_segments:
        candidates = (
            i for i in range(max_segments // 2) if sizes[i] <= sum(sizes[i + 1 :])
        )
        merge_offset = next(candidates, max_segments // 2)
        # On a conflict with a concurrent writer, the next call retries the merge.
        with suppress(ConcurrentChange), warehouse.draft(snapshot, upkeep=True) as txn:
            txn.join_segments(table, managed_start + merge_offset)


def _snapshots_since(warehouse: Warehouse, cutoff: float) -> Iterator[Snapshot]:
    """Yield every snapshot that was current at some point after ``cutoff``."""
    snapshot = warehouse.snapshot()
    yield snapshot
    while snapshot.committed_at > cutoff:
        snapshot = warehouse.snapshot(snapshot.version - 1)
        yield snapshot


def find_unreferenced_dirs(
    warehouse: Warehouse, retention: timedelta, *pinned: Snapshot
) -> list[str]:
    """List the data directories not referenced by any snapshot within ``retention`` or ``pinned``.

    They contain replaced partitions and files from failed writes. Deleting them is left to the
    operator. ``retention`` must exceed the longest job and the longest pause of a load or stream.
    A load or stream starting for the first time needs only the current snapshot.
    """
    cutoff = time.time() - retention.total_seconds()
    referenced: dict[str, set[str]] = {}
    for snapshot in (*pinned, *_snapshots_since(warehouse, cutoff)):
        for segment in (
            segment for segments in snapshot.tables.values() for segment in segments
        ):
            referenced.setdefault(segment.folder, set()).update(
                segment.partitions or []
            )

    unreferenced = []
    for path, modified_at in warehouse.files.modified_at(
        f"{warehouse.root}/*/segment=*"
    ).items():
        partitions = referenced.get(path.rpartition("/")[2])
        if partitions is not None:
            partition_dirs = warehouse.files.modified_at(f"{path}/*=*")
            unreferenced += [
                d for d in partition_dirs if d.rpartition("=")[2] not in partitions
            ]
        elif modified_at <= cutoff:
            unreferenced.append(path)
    return sorted(unreferenced)
