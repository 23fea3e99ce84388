"""Shared validation for feeds whose payloads contain an ID and a timestamp."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.payloads import field, is_object, with_fields
from tillhouse.functions.values import to_instant
from tillhouse.storage.table import Table


@dataclass(frozen=True)
class PayloadFeed:
    """A source system, its raw table, and the payload keys for its ID and timestamp."""

    source_system: str
    raw_table: Table
    id_key: str
    time_key: str

    def _has_unreadable_time(self) -> Column:
        return (
            field(self.time_key).isNotNull() & to_instant(field(self.time_key)).isNull()
        )

    def is_loadable(self, strict: bool) -> Column:
        """Return a predicate that checks whether a parsed row has an ID.

        With ``strict``, a row with an ID and an unparseable timestamp raises an error.
        """
        has_id = field(self.id_key).isNotNull()
        if not strict:
            return has_id
        error_prefix = f"unreadable {self.time_key} in a {self.source_system} payload: "
        error = F.raise_error(F.concat(F.lit(error_prefix), field(self.time_key)))
        return F.when(has_id & self._has_unreadable_time(), error).otherwise(has_id)

    def rejects(self, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows that a load drops or that fail a strict load, with a ``reason``."""
        has_id = field(self.id_key).isNotNull()
        reason = (
            F.when(has_id, "bad_timestamp")
            .when(is_object(F.col("payload")), "missing_id")
            .otherwise("not_json_object")
        )
        return (
            with_fields(raw_df, [self.id_key, self.time_key])
            .filter(~has_id | self._has_unreadable_time())
            .select(
                F.lit(self.source_system).alias("source_system"),
                reason.alias("reason"),
                "payload",
                "ingestion_timestamp",
            )
        )
