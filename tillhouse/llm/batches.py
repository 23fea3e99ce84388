"""Pass texts to Python workers in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with 4 MB batches, unless the session already sets a batch size.

    Each batch is held off-heap several times, in the JVM and in the Python worker, which makes
    Spark's 64 MB default expensive. The result is evaluated lazily, so the setting is left in
    place on the session.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES, "4m")
    return df.mapInArrow(func, schema)
