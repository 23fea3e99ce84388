"""Product sales rankings and returns analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.profiles import current_profile
from tillhouse.functions.money import subtract_money, ratio, multiply_money, total
from tillhouse.functions.sales import channel, is_purchase
from tillhouse.functions.utc import in_year
from tillhouse.functions.values import all_not_null
from tillhouse.operators.daily import as_of_join
from tillhouse.operators.latest import top_per_group
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ranking import with_running_totals


def _purchases_in_year(facts: DataFrame, year: int) -> DataFrame:
    return facts.filter(in_year("sale_date", year) & is_purchase())


def _sales_rank_order() -> list[Column]:
    return [F.desc_nulls_last("total_sale_amount"), F.asc_nulls_last("product_id")]


def best_sellers(facts: DataFrame, year: int, top_n: int = 5) -> DataFrame:
    """Return a year's top products by sale amount. Null product IDs rank as a single product."""
    return (
        _purchases_in_year(facts, year)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("total_quantity_sold"),
            F.sum("sale_amount").alias("total_sale_amount"),
        )
        .orderBy(*_sales_rank_order())
        .limit(top_n)
    )


def best_sellers_by_country(
    facts: DataFrame, history: DataFrame, year: int, top_n: int = 5
) -> DataFrame:
    """Return a year's top products per customer country, with their share of its sales.

    Each country's subtotal row ranks ahead of its products, so it passes the top-N filter and no
    window has to hold all of a country's products.
    """
    customer_product_totals = (
        _purchases_in_year(facts, year)
        .filter(all_not_null("product_id"))
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("sale_amount").alias("amount"))
    )
    totals = (
        lookup_join(
            customer_product_totals,
            current_profile(history, "country"),
            ["customer_id"],
        )
        .groupingSets([["country", "product_id"], ["country"]], "country", "product_id")
        .agg(
            total("units").alias("total_quantity"),
            total("amount").alias("total_sale_amount"),
        )
    )
    ranked = top_per_group(
        totals,
        ["country"],
        [all_not_null("product_id"), *_sales_rank_order()],
        top_n + 1,
    )
    amount = F.col("total_sale_amount")
    country_total = F.first(amount).over(
        Window.partitionBy("country").orderBy("position")
    )
    return (
        ranked.withColumn("country_share", ratio(amount, country_total))
        .withColumn("position", F.col("position") - 1)
        .filter(F.col("position") > 0)
        .select(
            "country",
            "position",
            "product_id",
            "total_quantity",
            amount,
            "country_share",
        )
    )


def abc_classes(
    facts: DataFrame, year: int, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank a year's products and assign ABC classes by the sales share of higher-ranked ones."""
    amount = F.col("total_sale_amount")
    totals = (
        _purchases_in_year(facts, year)
        .filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(F.sum("sale_amount").alias("total_sale_amount"))
        .filter(amount > 0)
    )
    ranked = with_running_totals(
        totals, _sales_rank_order(), {"position": F.lit(1), "sales": amount}
    )
    preceding_sales_x100 = multiply_money(100, subtract_money(F.col("sales"), amount))
    grand_total = F.col("sales_overall")
    abc_class = (
        F.when(preceding_sales_x100 < multiply_money(a_percent, grand_total), "A")
        .when(preceding_sales_x100 < multiply_money(b_percent, grand_total), "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        amount,
        "position",
        ratio(F.col("sales"), grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def return_rates(facts: DataFrame) -> DataFrame:
    """Compute units and amounts sold and returned, and the return rate, per product and channel."""
    is_return = F.col("is_return")
    totals = (
        facts.filter(all_not_null("product_id", "is_return"))
        .groupBy("product_id", channel().alias("channel"))
        .agg(
            total(F.when(~is_return, F.col("quantity"))).alias("units_sold"),
            total(F.when(is_return, F.col("quantity"))).alias("units_returned"),
            total(F.when(~is_return, F.col("sale_amount"))).alias("amount_sold"),
            total(F.when(is_return, F.col("sale_amount"))).alias("amount_returned"),
        )
    )
    units_sold = F.col("units_sold")
    return totals.withColumn(
        "return_rate", F.when(units_sold > 0, F.col("units_returned") / units_sold)
    )


def match_returns(facts: DataFrame) -> DataFrame:
    """Match each return to its customer's latest purchase of the product as of that day, if any."""
    join_keys = ["customer_id", "product_id"]
    daily_keys = [*join_keys, "sale_date"]
    returns = facts.filter(F.col("is_return")).select(
        "transaction_id", *daily_keys, "sale_amount"
    )
    purchase_days = (
        facts.filter(is_purchase() & all_not_null(*daily_keys))
        .groupBy(*daily_keys)
        .agg(F.max("transaction_id").alias("purchase_id"))
        .withColumn("purchase_date", F.col("sale_date"))
    )
    return_days = (
        returns.filter(all_not_null(*daily_keys)).select(*daily_keys).distinct()
    )
    matches = as_of_join(return_days, purchase_days, join_keys, "sale_date")
    return lookup_join(returns, matches, daily_keys).withColumn(
        "days_since_purchase", F.datediff("sale_date", "purchase_date")
    )
