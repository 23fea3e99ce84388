"""Checkpoints for a long job's intermediate tables, deleted once they are no longer needed."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import temporary_defaults
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.scratch import new_scratch_path

# Without this, Spark keeps shuffle files until their query plan is garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A single row can be several megabytes, so check the row group size every few rows.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


class CheckpointStore:
    """Stores Parquet checkpoints in a new folder on shared storage, so they survive executor loss."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self._paths: dict[DataFrame, str] = {}

    def save(self, *dfs: DataFrame) -> DataFrame:
        """Write the DataFrames to one table and return it, cleaning up shuffle files after each write."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with temporary_defaults(self.spark, _SHUFFLE_CLEANUP_CONF):
            for df in dfs:
                df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path, mode="append")
        checkpoint_df = self.spark.read.schema(dfs[0].schema).parquet(path)
        self._paths[checkpoint_df] = path
        return checkpoint_df

    def drop(self, *dfs: DataFrame) -> None:
        """Delete the checkpoint files of DataFrames returned by ``save``."""
        for df in dfs:
            HadoopFileSystem(self.spark, self._folder).remove_tree(self._paths.pop(df))


@contextmanager
def steps_of(spark: SparkSession) -> Iterator[CheckpointStore]:
    """Yield a temporary ``CheckpointStore`` and delete its folder on exit."""
    folder = new_scratch_path(spark, "steps")
    try:
        yield CheckpointStore(spark, folder)
    finally:
        HadoopFileSystem(spark, folder).remove_tree(folder)
