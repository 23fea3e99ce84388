"""Market basket analysis: find products frequently purchased in the same checkout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sales import is_purchase
from tillhouse.functions.values import all_not_null
from tillhouse.operators.itemsets import find_frequent_itemsets, item_counts
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.sales import latest_versions
from tillhouse.storage.scratch import checkpoint

_BASKET_KEY = ("store_id", "customer_id", "sale_ts")


def _build_baskets(silver_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) rows and the number of baskets.

    Uses the latest version of each transaction and excludes returns.
    """
    purchases_df = latest_versions(silver_df).filter(
        is_purchase() & all_not_null(*_BASKET_KEY, "product_id")
    )
    basket_id = F.concat_ws(" ", "customer_id", "store_id", F.unix_micros("sale_ts"))
    basket_items_df = checkpoint(
        purchases_df.select(basket_id, "product_id").toDF("basket", "item").distinct()
    )
    return basket_items_df, basket_items_df.select("basket").distinct().count()


def frequent_product_pairs(silver_df: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs in at least ``min_baskets`` baskets, with both confidences and lift."""
    basket_items_df, total_baskets = _build_baskets(silver_df)
    item_counts_df = item_counts(basket_items_df)
    pairs_df = (
        find_frequent_itemsets(basket_items_df, min_baskets, pairs_only=True)
        .selectExpr("items[0] AS product_a", "items[1] AS product_b", "baskets")
        .transform(
            lookup_join, item_counts_df.toDF("product_a", "with_a"), ["product_a"]
        )
        .transform(
            lookup_join, item_counts_df.toDF("product_b", "with_b"), ["product_b"]
        )
    )
    pair_count = F.col("baskets")
    count_a = F.col("with_a")
    count_b = F.col("with_b")
    return pairs_df.select(
        "product_a",
        "product_b",
        pair_count,
        (pair_count / count_a).alias("confidence_a_to_b"),
        (pair_count / count_b).alias("confidence_b_to_a"),
        (pair_count * float(total_baskets) / (count_a.cast("double") * count_b)).alias(
            "lift"
        ),
    )


def frequent_itemsets(
    silver_df: DataFrame, min_baskets: int = 3, support_denominator: int = 10_000
) -> DataFrame:
    """Return all product itemsets that meet the minimum support.

    An itemset must appear in at least ``min_baskets`` baskets and in at least
    ``1 / support_denominator`` of all baskets.
    """
    basket_items_df, total_baskets = _build_baskets(silver_df)
    min_support_count = max(
        min_baskets, (total_baskets + support_denominator - 1) // support_denominator
    )
    return find_frequent_itemsets(basket_items_df, min_support_count).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "baskets",
    )
