"""Spark session configuration for the jobs."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's default, INT96, has no statistics, so timestamp filters could not skip any data.
PARQUET_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# RocksDB keeps streaming state on the executors' disks, so it does not have to fit in memory.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SETTINGS = {
    **PARQUET_TIMESTAMP_CONF,
    **ROCKSDB_STATE_STORE_CONF,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide a skewed key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Number of active contexts, across all threads, using each temporary (session, config key) pair.
_ref_counts: Counter[tuple[str, str]] = Counter()
_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and resources normally come from ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply tuning settings without overriding those already set on the session.

    Streams share a session, so each setting is reference-counted and unset only when the last
    context using it exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _ref_counts_lock:
        acquired = [
            k
            for k in settings
            if _ref_counts[session_id, k] or spark.conf.get(k, None) is None
        ]
        for key in acquired:
            if not _ref_counts[session_id, key]:
                spark.conf.set(key, settings[key])
            _ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in acquired:
                _ref_counts[session_id, key] -= 1
                if not _ref_counts[session_id, key]:
                    spark.conf.unset(key)
                    del _ref_counts[session_id, key]
