"""Frequent itemset mining with exact support counts.

``basket_items`` has one row per ``basket`` and ``item``. Every subset of a frequent itemset is
frequent (the Apriori property), so infrequent items are pruned first and each pass extends only
the frequent itemsets of the previous pass.

A regular basket is small enough to collect into one array. Each pass prunes it to the items that
can still extend an itemset, and merges identical results into one weighted row. A large basket,
such as one caused by a stuck till clock, is never collected into one row, and its pairs are not
enumerated naively:

* Two items that share ``n`` baskets still co-occur if each skips up to ``n - 1`` of its largest
  baskets. Large baskets are skipped this way during candidate generation, then checked only for
  the candidate pairs. This is the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006).
* The remaining items of a large basket are hashed into tiles, which are paired in separate tasks.

The size threshold between regular and large baskets never affects the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.money import coalesce_zero
from tillhouse.operators.latest import top_per_group
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import CheckpointFn, checkpoint, scratch_tables

MAX_REGULAR_BASKET_SIZE = 64

# The largest per-item row limit that Spark can still apply before the shuffle.
_MAX_SKIPPED = 999


def _sorted_items() -> Column:
    return F.sort_array(F.collect_list("item")).alias("items")


def _count_itemsets(occurrences: DataFrame) -> DataFrame:
    """Count the baskets containing each itemset, treating a null ``weight`` as 1."""
    return occurrences.groupBy("items").agg(
        F.sum(F.coalesce("weight", F.lit(1))).alias("baskets")
    )


def item_counts(basket_items: DataFrame) -> DataFrame:
    """Count the ``baskets`` containing each ``item``."""
    return basket_items.groupBy("item").agg(F.count("*").alias("baskets"))


def _extend(prefixes: DataFrame) -> DataFrame:
    """Extend ``items`` by each item in ``rest``, keeping the later items as the new ``rest``."""
    extended_cols = {
        "items": F.array_append("items", F.col("item")),
        "rest": F.slice("rest", F.col("at") + 2, F.size("rest")),
    }
    exploded = prefixes.select("*", F.posexplode("rest").alias("at", "item"))
    return exploded.withColumns(extended_cols).drop("at", "item")


def _merge_prefixes(prefixes: DataFrame) -> DataFrame:
    """Merge extendable rows with equal ``items`` and ``rest`` into one weighted row with an ID."""
    grouped = prefixes.filter(F.size("rest") > 1).groupBy("items", "rest")
    weighted = grouped.agg(F.sum("weight").alias("weight"))
    return weighted.withColumn("stem", F.monotonically_increasing_id())


def _extend_prefixes(prefixes: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Extend prefixes by one item, pruning ``rest`` to items that complete a frequent itemset."""
    itemsets = lookup_join(
        _extend(_extend(prefixes)).drop("rest"),
        frequent_itemsets,
        ["items"],
        "left_semi",
    )
    prefix = F.slice("items", 1, F.size("items") - 1).alias("items")
    suffix = F.sort_array(F.collect_list(F.element_at("items", -1))).alias("rest")
    return _merge_prefixes(itemsets.groupBy("stem", "weight", prefix).agg(suffix))


def _split_by_size(
    basket_items: DataFrame,
    min_baskets: int,
    ordinary_size: int,
    materialize: CheckpointFn,
) -> tuple[DataFrame, DataFrame | None]:
    """Prune infrequent items, then return regular-basket prefixes and large-basket rows, if any."""
    frequent_items = materialize(
        item_counts(basket_items).filter(F.col("baskets") >= min_baskets)
    )
    basket_items = lookup_join(basket_items, frequent_items, ["item"], "left_semi")
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_sizes = materialize(sizes.filter(F.col("size") > ordinary_size))
    large_baskets = None
    if not large_sizes.isEmpty():
        large_baskets = materialize(
            lookup_join(basket_items, large_sizes, ["basket"], "inner")
        )
        basket_items = lookup_join(basket_items, large_sizes, ["basket"], "left_anti")
    regular_baskets = basket_items.groupBy("basket").agg(_sorted_items())
    empty_prefixes = regular_baskets.select(F.slice("items", 1, 0), "items", F.lit(1))
    return (
        materialize(_merge_prefixes(empty_prefixes.toDF("items", "rest", "weight"))),
        large_baskets,
    )


def _tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs within large baskets, distributing pairs of tiles across tasks."""
    tile_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiles = (
        lookup_join(basket_items, tile_counts, ["basket"], "inner")
        .groupBy(
            "basket", "tiles", F.pmod(F.xxhash64("item"), F.col("tiles")).alias("tile")
        )
        .agg(_sorted_items())
    )
    replicated_tiles = tiles.select(
        "basket",
        F.col("items").alias("visitors"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
    )
    greater_items = F.filter("visitors", lambda item: item > F.col("first"))
    return (
        replicated_tiles.hint("merge")
        .join(tiles, ["basket", "tile"])
        .select(F.explode("items").alias("first"), "visitors")
        .select("first", F.explode(greater_items).alias("second"))
        .select(F.array("first", "second").alias("items"))
    )


def _count_pairs(
    regular_pairs: DataFrame,
    large_baskets: DataFrame,
    min_baskets: int,
    tile_size: int,
    materialize: CheckpointFn,
) -> DataFrame:
    """Compute the exact support count of each candidate pair across regular and large baskets."""
    largest_first = [F.desc("size"), F.desc("basket")]
    skip_limit = min(min_baskets - 1, _MAX_SKIPPED)
    skipped = materialize(
        top_per_group(large_baskets, ["item"], largest_first, skip_limit)
    )
    remaining = large_baskets.join(skipped, ["basket", "item"], "left_anti")
    partial_counts = _count_itemsets(
        union_all([regular_pairs, _tiled_pairs(remaining, tile_size)])
    )
    max_undercount = skipped.agg(2 * coalesce_zero(F.max("position"))).scalar()
    candidates = materialize(
        partial_counts.filter(F.col("baskets") + max_undercount >= min_baskets)
    )
    candidate_items = candidates.select(
        "items", F.posexplode("items").alias("at", "item")
    )
    other_item = F.get("items", 1 - F.col("at")).alias("item")
    missed_counts = (
        lookup_join(candidate_items, skipped, ["item"], "inner")
        .select("items", "basket", other_item)
        .transform(lookup_join, large_baskets, ["basket", "item"], "left_semi")
        .groupBy("items")
        .agg(F.count_distinct("basket").alias("missed"))
    )
    return candidates.join(missed_counts, "items", "left").select(
        "items", (F.col("baskets") + coalesce_zero("missed")).alias("baskets")
    )


def _extend_in_large_baskets(
    occurrences: DataFrame, frequent_pairs: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Extend each itemset by the items in its basket that form a frequent pair with its last item."""
    extensions = frequent_pairs.select(
        F.get("items", 0).alias("last"), F.get("items", 1).alias("item")
    )
    return (
        occurrences.withColumn("last", F.element_at("items", -1))
        .transform(lookup_join, extensions, ["last"], "inner")
        .transform(lookup_join, large_baskets, ["basket", "item"], "left_semi")
        .select("basket", F.array_append("items", F.col("item")).alias("items"))
    )


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    pairs_only: bool = False,
    ordinary_size: int = MAX_REGULAR_BASKET_SIZE,
) -> DataFrame:
    """Find itemsets of two or more sorted ``items`` in at least ``min_baskets`` ``baskets``.

    ``basket_items`` is read several times; checkpoint it if it is expensive to compute.
    """
    is_frequent = F.col("baskets") >= min_baskets
    with scratch_tables(basket_items.sparkSession) as materialize:
        prefixes, large_baskets = _split_by_size(
            basket_items, min_baskets, ordinary_size, materialize
        )
        occurrences = _extend(_extend(prefixes))
        if large_baskets is None:
            frequent_pairs = materialize(
                _count_itemsets(occurrences).filter(is_frequent)
            )
        else:
            pair_counts = _count_pairs(
                occurrences, large_baskets, min_baskets, ordinary_size, materialize
            )
            frequent_pairs = materialize(pair_counts.filter(is_frequent))
            singletons = large_baskets.select("basket", F.array("item").alias("items"))
            large_occurrences = _extend_in_large_baskets(
                singletons, frequent_pairs, large_baskets
            )
        itemsets_by_level = [frequent_pairs]
        while not (pairs_only or itemsets_by_level[-1].isEmpty()):
            prefixes = materialize(_extend_prefixes(prefixes, itemsets_by_level[-1]))
            occurrences = _extend(_extend(prefixes))
            if large_baskets is not None:
                frequent_occurrences = lookup_join(
                    large_occurrences, itemsets_by_level[-1], ["items"], "left_semi"
                )
                large_occurrences = materialize(
                    _extend_in_large_baskets(
                        frequent_occurrences, frequent_pairs, large_baskets
                    )
                )
                occurrences = union_all([occurrences, large_occurrences])
            itemsets_by_level.append(
                materialize(_count_itemsets(occurrences).filter(is_frequent))
            )
        return checkpoint(union_all(itemsets_by_level))
