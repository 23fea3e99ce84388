"""Streaming sources for jobs: any Spark stream, files, or a warehouse table."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.text_files import (
    HIDDEN_FILE_PATTERNS,
    inspect_files,
    is_hidden,
    basename,
    read_lines,
)
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Draft, Warehouse

# Files beyond this limit are deferred to the next micro-batch.
FILES_PER_BATCH = 10_000

# Tracks input files that Spark's checkpoint does not account for: hidden files, which were
# ingested, and files with a ``problem``, which were not.
SEEN_FILES = Table(
    "noted_files", {"job": "string", "path": "string", "problem": "string"}
)

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_logger = logging.getLogger(__name__)


class News(NamedTuple):
    """The rows of a micro-batch. If ``starts_over`` is set, they replace all earlier rows."""

    rows: DataFrame
    starts_over: bool = False


def _passthrough_batch(job: str, draft: Draft, batch: DataFrame) -> News:
    return News(batch)


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame with a ``news`` callback returning a micro-batch's new rows, if any.

    A feed persists any state it needs in the job's draft. ``mode`` is the required output mode,
    and ``tuning`` holds Spark config defaults that apply unless the session overrides them.
    """

    stream: DataFrame
    news: Callable[[str, Draft, DataFrame], News | None] = _passthrough_batch
    mode: str = "append"
    tuning: Mapping[str, str] = field(default_factory=dict, hash=False)

    def row_stream(self) -> DataFrame:
        """Return the stream for a stateful job, which needs the stream itself to carry the rows."""
        if self.news is not _passthrough_batch:
            raise ValueError(
                "this feed only announces its rows; follow it with a RelayedJob"
            )
        return self.stream


def _heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that emits one row per trigger, or a single row when drained."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


def _file_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default, Spark ignores new files more than a week older than the latest it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def parquet_feed(
    spark: SparkSession, path: str, table: Table, files_per_batch: int = FILES_PER_BATCH
) -> Feed:
    """Stream the Parquet files at ``path`` using the table's declared schema."""
    # The file source rejects a single file's path, but accepts a glob that matches only that path.
    parent, _, name = path.rstrip("/").rpartition("/")
    pattern = f"{parent or '.'}/{{{name}}}"
    return Feed(_file_reader(spark, files_per_batch).schema(table.ddl).parquet(pattern))


def kafka_feed(spark: SparkSession, brokers: str, topic: str) -> Feed:
    """Stream a Kafka topic's messages as ``payload``. Requires Spark's Kafka connector."""
    options = {"kafka.bootstrap.servers": brokers, "subscribe": topic}
    messages = spark.readStream.load(
        format="kafka", startingOffsets="earliest", **options
    )
    return Feed(messages.select(F.col("value").cast("string").alias("payload")))


def table_feed(warehouse: Warehouse, table: Table) -> Feed:
    """Stream an initial snapshot of a warehouse table, followed by the rows appended to it.

    Only committed rows are read, and table maintenance is ignored. When the table is restated,
    e.g. by a replay or rollback, the feed restarts with a full snapshot.
    """

    def read_new_rows(job: str, draft: Draft, heartbeat: DataFrame) -> News | None:
        snapshot = draft.before
        marker_key = f"followed:{job}"
        last_version = snapshot.marks.get(marker_key, 0)
        is_restated = 0 < last_version < snapshot.restated.get(table.name, 0)
        df = (
            snapshot.read(table)
            if is_restated
            else snapshot.appended_since(table, last_version)
        )
        if df is None:
            return None
        draft.set_mark(marker_key, snapshot.version)
        return News(df, is_restated)

    return Feed(_heartbeat_stream(warehouse.spark), read_new_rows)


def _text_feed(
    spark: SparkSession,
    folder: str,
    files_per_batch: int,
    unfinished: str | None,
    transform: Callable[[DataFrame], DataFrame],
) -> Feed:
    """Build a feed of lines from a folder's new text files. The stream carries only file paths.

    Streaming the lines directly is unsafe: if one file name contains a character such as ``[``,
    Spark reads every other file in that batch twice. Spark also omits hidden files from its
    listing, so they are listed separately on every trigger.
    """
    fs = HadoopFileSystem(spark, folder)

    def list_new_hidden_files(job: str, draft: Draft) -> set[str]:
        if not (hidden := fs.named(folder, "{" + ",".join(HIDDEN_FILE_PATTERNS) + "}")):
            return set()
        seen = draft.read(SEEN_FILES).filter(
            (F.col("job") == job) & F.col("path").isin(hidden)
        )
        return set(hidden) - {row.path for row in seen.collect()}

    def read_new_files(job: str, draft: Draft, paths_df: DataFrame) -> News | None:
        paths = {path for (path,) in paths_df.collect() if path and not is_hidden(path)}
        paths |= list_new_hidden_files(job, draft)
        complete = [
            p
            for p in paths
            if not (unfinished and fnmatchcase(basename(p), unfinished))
        ]
        files = inspect_files(spark, fs, sorted(complete))
        if records := [
            (job, f.path, f.problem) for f in files if f.problem or is_hidden(f.path)
        ]:
            draft.append(SEEN_FILES, spark.createDataFrame(records, SEEN_FILES.ddl))
        for _, path, error in records:
            if error:
                _logger.error("%s was not landed: %s", path, error)
        readable = [file for file in files if not file.problem]
        return News(transform(read_lines(spark, readable))) if readable else None

    listing = _file_reader(spark, files_per_batch).load(
        folder, "binaryFile", _FILE_LISTING_SCHEMA
    )
    return Feed(
        listing.select("path").union(_heartbeat_stream(spark).select(F.lit(None))),
        read_new_files,
    )


def message_feed(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    unfinished: str | None = None,
) -> Feed:
    """Stream messages from text files, one ``payload`` per line, as for a ``LandingFolder``."""

    def select_payload(lines: DataFrame) -> DataFrame:
        return lines.select(F.col("line").alias("payload"))

    return _text_feed(spark, folder, files_per_batch, unfinished, select_payload)


@dataclass(frozen=True)
class LandingFolder:
    """A folder that receives complete, uniquely named UTF-8 text files.

    Every file is ingested unless its name matches ``unfinished``, a glob such as ``*.part``. A file
    that cannot be read in full is skipped entirely, logged and recorded in ``SEEN_FILES``, without
    blocking the other files.

    A file's arrival time defaults to its modification time. If the transfer service keeps a
    ``delivery_log`` (a Parquet table of ``file_name`` and ``arrived_at``), the file's latest entry
    takes precedence.
    """

    path: str
    delivery_log: str | None = None
    files_per_batch: int = FILES_PER_BATCH
    unfinished: str | None = None

    def feed(self, spark: SparkSession) -> Feed:
        """Stream new files via ``read_lines``, stripping each line's trailing carriage return."""
        return _text_feed(
            spark, self.path, self.files_per_batch, self.unfinished, self._lines
        )

    def _lines(self, lines: DataFrame) -> DataFrame:
        line = F.col("line")
        stripped = F.when(
            line.endswith("\r"), F.left(line, F.length(line) - 1)
        ).otherwise(line)
        lines = lines.withColumn("line", stripped)
        return self._with_logged_arrivals(lines) if self.delivery_log else lines

    def _with_logged_arrivals(self, lines: DataFrame) -> DataFrame:
        reader = lines.sparkSession.read.schema(
            "file_name string, arrived_at timestamp"
        )
        log_by_file = reader.parquet(self.delivery_log).groupBy("file_name")
        return (
            lookup_join(
                lines,
                log_by_file.agg(F.max("arrived_at").alias("logged")),
                ["file_name"],
            )
            .withColumn("arrived_at", F.coalesce("logged", "arrived_at"))
            .drop("logged")
        )
