"""SCD Type 2 histories: one row per version, valid from ``effective_start`` to ``effective_end``.

A history also has ``is_current`` and a ``record_hash`` of its tracked columns. Updates have the
same columns except ``effective_end`` and ``is_current``, and no null keys. These operators do not
assume the stored history is consistent: a key may have no current row, or very many.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.latest import VERSION, latest_by
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.neighbours import with_next, with_previous
from tillhouse.storage.table import INSERTED, REMOVED, UPDATED

START = "effective_start"
END = "effective_end"
HASH = "record_hash"


def current_rows(history: DataFrame) -> DataFrame:
    """Return the rows flagged as current."""
    return history.filter(F.col("is_current") == F.lit(True))


def is_valid_at(timestamp: Column) -> Column:
    """Check whether a version was valid at ``timestamp`` (start inclusive, end exclusive)."""
    return (F.col(START) <= timestamp) & (
        F.col(END).isNull() | (F.col(END) > timestamp)
    )


def _with_validity(versions: DataFrame, end: Column) -> DataFrame:
    return versions.withColumns({END: end, "is_current": end.isNull()})


def classify_updates(history: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Add ``action``: ``new``, ``stale``, ``unchanged`` or ``changed`` relative to current rows.

    ``held_since`` is the latest start among the current rows that match the update's hash.
    ``updates`` is read twice; checkpoint it if it is expensive to compute.
    """
    current = current_rows(history).select(
        key, F.col(START).alias("_start"), F.col(HASH).alias("_held")
    )
    matching_start = F.when(F.col("_held") == F.col(HASH), F.col("_start"))
    latest_starts = (
        lookup_join(current, updates.select(key, HASH), [key], "inner")
        .groupBy(key, HASH)
        .agg(
            F.max("_start").alias("_newest"), F.max(matching_start).alias("held_since")
        )
    )
    action = (
        F.when(F.col("_newest").isNull(), "new")
        .when(F.col("_newest") > F.col(START), "stale")
        .when(F.col("held_since").isNotNull(), "unchanged")
        .otherwise("changed")
    )
    joined = updates.join(latest_starts, [key, HASH], "left")
    return joined.select(*updates.columns, "held_since", action.alias("action"))


def _append_if_changed(chain: Column, update: Column) -> Column:
    """Append ``update`` to a key's accepted updates unless it is stale or repeats the last hash."""
    last_accepted = F.try_element_at(chain, F.lit(-1))
    valid_since = F.coalesce(
        F.when(F.size(chain) == 1, last_accepted["held_since"]), last_accepted[START]
    )
    is_accepted = F.when(F.size(chain) == 0, update["action"] != "stale").otherwise(
        (update[START] >= valid_since) & (update[HASH] != last_accepted[HASH])
    )
    return F.when(is_accepted, F.array_append(chain, update)).otherwise(chain)


def plan_updates(
    history: DataFrame, updates: DataFrame, key: str, step: str | None = None
) -> DataFrame:
    """Return each key's accepted updates as an ordered ``chain`` array.

    Expects one update per key, or one per key and step if ``step`` is given. Steps are evaluated
    in order, each against the result of the previous ones, but the history is read only once.
    Array length is bounded by the number of steps.
    """
    classified = classify_updates(history, updates, key)
    value_cols = [name for name in classified.columns if name not in (key, step)]
    if step is None:
        non_stale = classified.filter(F.col("action") != "stale")
        return non_stale.select(key, F.array(F.struct(*value_cols)).alias("chain"))
    queued = classified.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(step, *value_cols))).alias("queue")
    )
    empty_chain = F.array().cast(queued.schema["queue"].dataType.simpleString())
    chains = queued.select(
        key, F.aggregate("queue", empty_chain, _append_if_changed).alias("chain")
    )
    return chains.filter(F.size("chain") > 0)


def plan_changes(
    history: DataFrame, plan: DataFrame, key: str, step: str | None = None
) -> DataFrame:
    """Expand a plan into history change records, each with an ``action`` and its ``step``, if any.

    Opening a version emits an ``inserted`` row. Closing one emits a ``removed`` and an ``updated``
    row.
    """
    first_update = F.get("chain", 0)
    second_update = F.get("chain", 1)
    current_versions = lookup_join(current_rows(history), plan, [key], "inner").select(
        *history.columns,
        F.when(F.col(HASH) != first_update[HASH], first_update)
        .otherwise(second_update)
        .alias("_closer"),
    )
    exploded = plan.select(key, "chain", F.posexplode("chain").alias("at", "_opener"))
    new_versions = exploded.filter(
        (F.col("at") > 0) | (F.col("_opener.action") != "unchanged")
    ).select(
        key, "_opener.*", "_opener", F.get("chain", F.col("at") + 1).alias("_closer")
    )
    versions = current_versions.unionByName(
        _with_validity(new_versions, F.lit(None).cast("timestamp")),
        allowMissingColumns=True,
    )

    def build_change(action: str, update_col: str, **overrides: Column) -> Column:
        fields = (
            overrides.get(name, F.col(name)).alias(name) for name in history.columns
        )
        step_cols = [F.col(update_col)[step].alias(step)] if step else []
        record = F.struct(*fields, F.lit(action).alias("action"), *step_cols)
        return F.when(F.col(update_col).isNotNull(), record)

    closing_values = {END: F.col("_closer")[START], "is_current": F.lit(False)}
    changes = F.array(
        build_change(INSERTED, "_opener"),
        build_change(REMOVED, "_closer"),
        build_change(UPDATED, "_closer", **closing_values),
    )
    return versions.select(F.inline(F.array_compact(changes)))


def build_history(updates: DataFrame, key: str) -> DataFrame:
    """Build a gap-free history from all updates received, regardless of arrival order.

    Updates are deduplicated by key and effective start, keeping the latest ingested. An update
    starts a new version if its hash differs from the previous update's.
    """
    deduplicated = latest_by(updates, [key, START], [VERSION, HASH])
    timeline = with_previous(deduplicated, [key], START, [HASH])
    versions = timeline.filter(~F.col("previous")[HASH].eqNullSafe(F.col(HASH))).drop(
        "previous"
    )
    return _with_validity(with_next(versions, [key], START), F.col("next")[START]).drop(
        "next"
    )
