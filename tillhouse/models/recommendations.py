"""Product recommendations based on purchases by customers with the same favourite product.

Customers are grouped by their most purchased product. A product's score for a customer is its
share of all buyers, boosted if it is significantly more common in the customer's group. Each
purchase counts towards one group, so the cost is linear in the number of purchases: there is no
product-to-product join and no cross join of customers with the catalogue.

Within this module, products are keyed by their popularity ``rank``.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import dated_purchases
from tillhouse.frames import union_all
from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.values import all_not_null
from tillhouse.operators.latest import top_per_group
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.storage.scratch import checkpoint, scratch_tables

# Shrinkage prior: the boost is halved for a group of this many customers.
_PRIOR_BUYERS = 30
# A boost applies only above both thresholds: standard errors and increase in buyer share.
_MIN_Z_SCORE = 2
_SHARE_THRESHOLD = 0.02


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's popularity ``rank`` and its ``share`` of all buyers."""
    num_buyers = purchases.select("customer_id").distinct().count()
    buyers = purchases.groupBy("product_id").count()
    ranked = with_running_totals(
        buyers, [F.desc("count"), F.asc("product_id")], {"rank": F.lit(1)}
    )
    return ranked.select(
        "product_id", "rank", (F.col("count") / num_buyers).alias("share")
    )


def _summarise_preferences(purchases: DataFrame) -> DataFrame:
    """Return each customer's distinct product count (``owned``) and ``favourite`` product."""
    most_purchased = F.min(F.struct(-F.col("times"), "rank"))["rank"]
    return purchases.groupBy("customer_id").agg(
        F.count("*").alias("owned"), most_purchased.alias("favourite")
    )


def _compute_affinity_boosts(purchases: DataFrame, preferences: DataFrame) -> DataFrame:
    """Compute the share ``boost`` for products significantly over-represented in each group."""
    group_sizes = preferences.groupBy("favourite").agg(F.count("*").alias("fans"))
    buyers = purchases.groupBy("favourite", "rank", "share").count()
    expected = F.col("fans") * F.col("share")
    excess = F.col("count") - expected
    return (
        lookup_join(
            buyers.filter(F.col("count") > _MIN_Z_SCORE),
            group_sizes,
            ["favourite"],
            "inner",
        )
        .filter(excess > _MIN_Z_SCORE * F.sqrt(expected * (1 - F.col("share")) + 1))
        .select(
            "favourite",
            "rank",
            (excess / (F.col("fans") + _PRIOR_BUYERS)).alias("boost"),
        )
        .filter(F.col("boost") > _SHARE_THRESHOLD)
    )


def _unpurchased_candidate_ranks(
    purchases: DataFrame, preferences: DataFrame, count: int
) -> DataFrame:
    """Generate ranks that cover each customer's ``count`` most popular unpurchased products.

    Each such product is at most ``count`` ranks after the top of the list or after a purchased
    product, and its rank is at most the number of purchased products plus ``count``.
    """
    rank = F.col("rank")
    max_rank = F.col("owned") + count
    starts = union_all(
        [purchases.filter(rank < max_rank), preferences.withColumn("rank", F.lit(0))]
    )
    next_ranks = F.sequence(rank + 1, F.least(rank + count, max_rank))
    return starts.select("customer_id", F.explode(next_ranks).alias("rank"))


def recommend(facts: DataFrame, cutoff: date, count: int = 5) -> DataFrame:
    """Return each customer's top-scoring unpurchased products, using sales before the cut-off.

    The result is exact over the whole catalogue: a product without a boost can only qualify on
    popularity, and the most popular unpurchased products are always scored.
    """
    with scratch_tables(facts.sparkSession) as save:
        purchases = save(
            dated_purchases(facts)
            .filter(all_not_null("product_id") & (F.col("sale_date") < cutoff))
            .groupBy("customer_id", "product_id")
            .agg(F.count("*").alias("times"))
        )
        products = save(_rank_by_popularity(purchases))
        ranked = lookup_join(purchases, products, ["product_id"], "inner").drop(
            "product_id"
        )
        preferences = save(_summarise_preferences(ranked))
        enriched = lookup_join(ranked, preferences, ["customer_id"], "inner")
        boosted = lookup_join(
            preferences,
            save(_compute_affinity_boosts(enriched, preferences)),
            ["favourite"],
            "inner",
        )
        scored = (
            union_all(
                [
                    boosted,
                    _unpurchased_candidate_ranks(enriched, preferences, count),
                    ranked,
                ]
            )
            .groupBy("customer_id", "rank")
            .agg(F.max("boost").alias("boost"), F.max("times").alias("times"))
            .filter(F.col("times").isNull())
            .transform(lookup_join, products, ["rank"], "inner")
            .withColumn("score", F.col("share") + coalesce_zero("boost"))
        )
        top_n = top_per_group(
            scored, ["customer_id"], [F.desc("score"), F.asc("rank")], count
        )
        return checkpoint(
            top_n.select("customer_id", "position", "product_id", "score")
        )
