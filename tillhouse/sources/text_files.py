"""Read the lines of text files exactly as delivered, regardless of file name.

Spark's text reader skips hidden files, treats some names as glob patterns, and strips the
byte-order mark (BOM).
"""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from itertools import product
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.storage.files import NO_CHECKSUM_CONF, HadoopFileSystem
from tillhouse.storage.segments import file_io_settings

# File name patterns that Spark neither lists nor reads.
HIDDEN_FILE_PATTERNS = ("_*", ".*", "*._COPYING_")

_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
_GLOB_CHARACTER = re.compile(r"[\\{}\[\]*?]")
_EXTENSION = re.compile(r"(\.[a-z0-9]+)?\Z")
# Extensions of the text files that Spark decompresses automatically.
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_READ_FAILURE = "FAILED_READ_FILE"


def basename(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def is_hidden(path: str) -> bool:
    """Return whether Spark would skip the file as hidden."""
    return any(fnmatchcase(basename(path), pattern) for pattern in HIDDEN_FILE_PATTERNS)


class TextFile(NamedTuple):
    """A file's path, whether it has a BOM (``marked``), and any read error (``problem``)."""

    path: str
    marked: bool = False
    problem: str | None = None


def _find_corrupt_files(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Find the files that cannot be read in full by recursively bisecting failed scans.

    Other errors, such as cluster failures, do not indicate corruption and are re-raised.
    """
    try:
        read_lines(spark, [TextFile(path) for path in paths]).write.save(
            None, "noop", "append"
        )
    except (Py4JJavaError, PySparkException) as error:
        if _READ_FAILURE not in str(error):
            raise
        if len(paths) == 1:
            return set(paths)
        return _find_corrupt_files(spark, paths[::2]) | _find_corrupt_files(
            spark, paths[1::2]
        )
    return set()


def inspect_files(
    spark: SparkSession, fs: HadoopFileSystem, paths: Sequence[str]
) -> list[TextFile]:
    """Check each file's first three bytes for a BOM and validate compressed files on the executors.

    Compressed files need a full scan, because corruption is only detected when the reader reaches
    it. Corruption in plain text never fails a read.
    """

    def inspect_file(path: str) -> TextFile:
        try:
            return TextFile(path, fs.first_bytes(path, 3) == _BOM.encode())
        except Py4JJavaError as error:
            return TextFile(path, problem=error.java_exception.toString())

    with ThreadPoolExecutor() as pool:
        files = list(pool.map(inspect_file, paths))
    compressed = [
        f.path
        for f in files
        if f.path.endswith(_COMPRESSED_EXTENSIONS) and not f.problem
    ]
    corrupt = _find_corrupt_files(spark, compressed) if compressed else set()
    return [
        f._replace(problem="cut off or damaged") if f.path in corrupt else f
        for f in files
    ]


def _scan(
    spark: SparkSession, paths: list[str], hidden: bool
) -> tuple[DataFrame, Column]:
    """Return a DataFrame of the files' lines and an expression for each line's file name."""
    reader = spark.read.options(lineSep="\n", **NO_CHECKSUM_CONF)
    scanned_name = F.col("_metadata.file_name")
    if not hidden:
        text_df = reader.text([_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths])
        return text_df, F.url_decode(F.replace(scanned_name, F.lit("+"), F.lit("%2B")))
    # Expose hidden files under numeric aliases through a ViewFs mount table scoped to this scan.
    aliases = {f"{i}{_EXTENSION.search(path)[0]}": path for i, path in enumerate(paths)}
    fs = HadoopFileSystem(spark, paths[0])
    for alias, path in aliases.items():
        reader.option(f"fs.viewfs.mounttable.landing.link./{alias}", fs.uri(path))
    reader.option("fs.viewfs.impl.disable.cache", "true")
    text_df = reader.text([f"viewfs://landing/{alias}" for alias in aliases])
    file_index = F.substring_index(scanned_name, ".", 1).cast("int")
    return text_df, F.lit([basename(path) for path in paths])[file_index]


def read_lines(spark: SparkSession, files: Sequence[TextFile]) -> DataFrame:
    """Return ``file_name``, ``line``, ``arrived_at`` and ``line_no`` per line of readable files.

    ``arrived_at`` is the file's modification time. ``line_no`` is a struct of the ``block`` byte
    offset and a ``row`` ID. It orders a file's lines but is only valid within one scan: the next
    may split the files differently if the number of executors has changed.
    """
    dfs = []
    for hidden, has_bom in product((False, True), repeat=2):
        paths = [
            f.path for f in files if (is_hidden(f.path), f.marked) == (hidden, has_bom)
        ]
        if not paths:
            continue
        with file_io_settings(spark):
            text_df, file_name = _scan(spark, paths, hidden)
        lines_df = text_df.select(
            file_name.alias("file_name"),
            F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("_metadata.file_block_start").alias("block"),
        ).withColumn(
            "line_no", F.struct("block", F.monotonically_increasing_id().alias("row"))
        )
        if has_bom:
            block_window = Window.partitionBy("file_name", "block").orderBy("line_no")
            is_first_line = (F.col("block") == 0) & (
                F.row_number().over(block_window) == 1
            )
            bom_prefix = F.when(is_first_line, _BOM).otherwise("")
            lines_df = lines_df.withColumn("line", F.concat(bom_prefix, "line"))
        dfs.append(lines_df.drop("block"))
    return union_all(dfs)
