"""``MERGE`` (upsert) for Parquet tables: update keys that have a newer version, insert new keys.

A merge is first computed as a change set containing only the affected rows. Only those rows need
to be written, and they can be reported without being applied.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.operators.latest import VERSION
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.table import INSERTED, REMOVED, UPDATED


def matching_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the target rows whose key is in ``source``, which must not have skewed keys."""
    return lookup_join(target, source.select(key), [key], "left_semi")


def _build_merge_candidates(
    source: DataFrame, key: str, columns: list[str], step: str | None
) -> DataFrame:
    """Pack each source row into a ``new`` struct, with its key's previous step in ``earlier``."""
    if step is None:
        candidates = source.select(key, F.struct(*columns).alias("new"))
        return candidates.withColumn(
            "earlier", F.lit(None).cast(candidates.schema["new"].dataType)
        )
    candidates = source.select(key, step, F.struct(*columns).alias("new"))
    return candidates.withColumn(
        "earlier", F.lag("new").over(Window.partitionBy(key).orderBy(step))
    )


def _join_target_rows(candidates: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Join each candidate to its key's target rows as a ``stored`` struct, null if unmatched."""
    aligned_target = union_all([candidates.select("new.*").limit(0), target])
    target_structs = aligned_target.select(key, F.struct("*").alias("stored"))
    unmatched = lookup_join(
        candidates, target.select(key).distinct(), [key], "left_anti"
    )
    return union_all(
        [lookup_join(target_structs, candidates, [key], "inner"), unmatched]
    )


def merge_changes(
    target: DataFrame,
    source: DataFrame,
    key: str,
    precedence: Sequence[str] = (VERSION,),
    step: str | None = None,
) -> DataFrame:
    """Compute the change set for upserting ``source``, with one row per key, into ``target``.

    A source row replaces every target row with its key that ranks strictly lower by ``precedence``.
    The result has the source's columns and an ``action``: each replacement emits a ``removed`` and
    an ``updated`` row, and each new key an ``inserted`` row. The target may omit columns that are
    not needed in the removed rows.

    With ``step``, the source has one row per key and step, and a key's precedence must not decrease
    between steps. The result then describes merging the steps in order, at the cost of one merge.
    """
    columns = [name for name in source.columns if name != step]
    step_cols = [step] if step else []
    joined = _join_target_rows(
        _build_merge_candidates(source, key, columns, step), target, key
    )

    def supersedes(left_col: str, right_col: str) -> Column:
        sort_keys = [
            F.struct(*(F.col(row_col)[name] for name in precedence))
            for row_col in (left_col, right_col)
        ]
        return F.col(right_col).isNull() | (sort_keys[0] > sort_keys[1])

    def build_change(action: str, row_col: str) -> Column:
        return F.struct(F.lit(action).alias("action"), F.col(row_col).alias("row"))

    old_row = F.when(supersedes("earlier", "stored"), F.col("earlier")).otherwise(
        F.col("stored")
    )
    changes = F.when(
        F.col("old").isNull(), F.array(build_change(INSERTED, "new"))
    ).otherwise(F.array(build_change(REMOVED, "old"), build_change(UPDATED, "new")))
    return (
        joined.withColumn("old", old_row)
        .filter(supersedes("new", "old"))
        .select(*step_cols, F.inline(changes))
        .select(*step_cols, "row.*", "action")
    )


def net_delta(value: Column) -> Column:
    """Return a change record's signed contribution to the table's sum of ``value``."""
    return F.when(F.col("action") == REMOVED, -value).otherwise(value)
