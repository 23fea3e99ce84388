"""Weighted mixing of data sources, with a per-source epoch limit.

A word budget is allocated to sources by weight. A source that would exceed the epoch limit is
capped, and its excess is redistributed to the others. Each source is then repeated for as many full
epochs as fit, and a seeded sample of its documents fills the remainder of its target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import unwrap_columns, split_words, wrap_columns
from tillhouse.operators.lookup import lookup_join, broadcast_if_small
from tillhouse.operators.ranking import with_running_totals
from tillhouse.storage.scratch import checkpoint

_DRAW_BITS = 62
# Number of low-order bits of a source's sampling cutoff still unresolved at each search step.
_UNRESOLVED_BITS = (_DRAW_BITS, 54, 44, 0)


def _source_key(source: Column | str) -> Column:
    """Return a null-safe join key for a source."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    ranked = with_running_totals(
        sources, [F.asc_nulls_last("source")], {"turn": F.lit(1)}
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("turn") - 1) % len(cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the words per unit of ``weight`` that exhaust the budget, given each source's ``cap``.

    Returns infinity if the caps cannot cover the budget. Each iteration clamps the sources that
    exceed their cap and redistributes the excess, until no further source is clamped.
    """
    level, previous_count = 0.0, -1
    while True:
        is_capped = F.col("weight") * level >= F.col("cap")
        capped_count, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count == previous_count:
            return level
        if not uncapped_weight:
            return float("inf")
        level = max(level, (budget - (capped_words or 0)) / uncapped_weight)
        previous_count = capped_count


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    source_weights = weights.groupBy(_source_key("source").alias("key")).agg(
        F.max("weight").alias("weight")
    )
    sources = checkpoint(
        sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    level = solve_water_filling(
        sources, budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    )
    target = F.when(
        F.col("weight") > 0, F.least("cap", F.col("weight") * level)
    ).otherwise(0.0)
    return sources.select("key", "source_size", target.alias("target"))


def _find_cutoffs(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find each source's ``cutoff`` so that rows with a lower ``draw`` total closest to ``need`` words.

    A running sum would put a whole source in a single task, so this uses a radix search instead.
    Each step buckets documents by a longer bit prefix of ``draw``, sums their words, and keeps only
    the bucket in which the cumulative total reaches ``need``.
    """
    buckets = remainders.filter(F.col("need") > 0).withColumn(
        "low", F.lit(0).cast("long")
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for previous_bits, bits in zip(_UNRESOLVED_BITS, _UNRESOLVED_BITS[1:]):
        candidates = lookup_join(
            sizes, broadcast_if_small(buckets), ["key"], "inner"
        ).filter(
            F.shiftright("draw", previous_bits) == F.shiftright("low", previous_bits)
        )
        buckets = (
            candidates.groupBy(
                "key", F.shiftleft(F.shiftright("draw", bits), bits).alias("low")
            )
            .agg(F.sum("size").alias("words"), F.max("need").alias("need"))
            .withColumn(
                "need",
                F.col("need")
                - F.coalesce(F.sum("words").over(preceding_window), F.lit(0)),
            )
            .filter((F.col("need") >= 0) & (F.col("need") < F.col("words")))
        )
    include_boundary = (2 * F.col("need") >= F.col("words")).cast("long")
    return buckets.select("key", (F.col("low") + include_boundary).alias("cutoff"))


class Mixture:
    """A weighted source mixture with a budget of ``budget_share`` times the corpus word count.

    ``weights`` has a nullable ``source`` column and a ``weight`` column. If a source has several
    weights the maximum is used, and sources without a positive weight are excluded. Each source is
    capped at ``max_epochs`` epochs, so the mixture falls short if the budget exceeds the combined
    caps. A source's word count differs from its target by at most half a document.

    Words are split on ASCII whitespace, and null and empty texts have zero words. Sampling is
    deterministic given ``seed`` and each row's id and text, including nulls, so reruns match and
    duplicate rows are sampled together. Other columns may have any names. Empty input yields empty
    output.
    """

    def __init__(
        self,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: float = 4,
        seed: int = 0,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        self._budget = (weights, budget_share, max_epochs)
        sample_hash = F.xxhash64(F.lit(seed), id_column, text_column)
        self._working = {
            "key": _source_key(source_column),
            "size": F.size(split_words(text_column)).cast("long"),
            "draw": F.shiftrightunsigned(sample_hash, 64 - _DRAW_BITS),
        }

    def _planned(self, docs: DataFrame) -> DataFrame:
        rows = wrap_columns(docs, **self._working)
        sizes = checkpoint(rows.drop("row"))
        targets = _compute_targets(sizes, *self._budget)
        full_epochs = F.coalesce(
            F.floor(F.try_divide("target", "source_size")), F.lit(0)
        )
        remainder = (F.col("target") - full_epochs * F.col("source_size")).alias("need")
        plan = targets.join(
            _find_cutoffs(sizes, targets.select("key", remainder)), "key", "left"
        )
        extra_copy = F.coalesce(F.col("draw") < F.col("cutoff"), F.lit(False)).cast(
            "long"
        )
        return lookup_join(rows, broadcast_if_small(plan), ["key"]).withColumn(
            "copies", full_epochs + extra_copy
        )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``size``, the source's ``source_size`` and ``target``, and ``copies``."""
        output_columns = {
            name: F.col(name) for name in ("size", "source_size", "target", "copies")
        }
        return unwrap_columns(self._planned(docs), output_columns)

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixture, with each row repeated unchanged for its planned number of copies."""
        repeats = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
        return unwrap_columns(self._planned(docs).select("row", F.explode(repeats)))
