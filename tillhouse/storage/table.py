"""Table definitions: schema and physical layout."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The partition name Spark uses for rows whose partition date is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# ``action`` values of change records. An update consists of a removed row and an updated row.
REMOVED = "removed"
UPDATED = "updated"
INSERTED = "inserted"


def in_partitions(date_col: str, partitions: Collection[str]) -> Column:
    """Build a filter matching a date column to the partitions, suitable for predicate pushdown."""
    date_literals = ", ".join(
        f"DATE '{name}'" for name in partitions if name != NULL_PARTITION
    )
    predicate = (
        f"{date_col} IS NOT NULL AND {date_col} IN ({date_literals})"
        if date_literals
        else "false"
    )
    return F.expr(
        f"{predicate} OR {date_col} IS NULL AND {NULL_PARTITION in partitions}"
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, ordered schema and physical layout.

    ``partition`` is the date partition column. ``derive``, if given, computes that date from the
    row; readers only see it if it is also in ``columns``. ``cluster`` lists the sort columns within
    a partition, which enables data skipping for filters on them. ``identity`` lists the key columns
    used for deletes; rows with the same key are deleted together.
    """

    name: str
    columns: Mapping[str, str]
    partition: str | None = None
    derive: Callable[[], Column] | None = None
    cluster: tuple[str, ...] = ()
    identity: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def partitioning(self) -> list[str]:
        """The partition column as a list, which is empty for an unpartitioned table."""
        return [self.partition] if self.partition else []

    def identities(self) -> "Table":
        """Return the table definition for tombstones, which store only the identity columns."""
        return Table(self.name, {name: self.columns[name] for name in self.identity})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.columns.items())
        )

    def read_parquet(self, spark: SparkSession, path: str) -> DataFrame:
        """Read plain Parquet data with this table's schema; missing columns are derived or null."""
        df = spark.read.schema(self.ddl).parquet(path)
        if self.derive:
            df = df.withColumn(self.partition, self.derive())
        return df.selectExpr(*self.columns)

    def partition_date(self) -> Column:
        """Return the expression for a row's partition date."""
        return self.derive() if self.derive else F.col(self.partition)

    def partition_name(self) -> Column:
        """Return a row's partition name: its date as YYYY-MM-DD, or ``NULL_PARTITION``."""
        return F.coalesce(self.partition_date().cast("string"), F.lit(NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition names; with one per date, the result stays small."""
        return {
            name for (name,) in df.select(self.partition_name()).distinct().collect()
        }
