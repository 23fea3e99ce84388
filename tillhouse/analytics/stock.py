"""Inventory and list price analytics, and reconciliation of stock counts with sales.

Recounts are deduplicated first, leaving at most one row per store, product and day. Sales are
aggregated by store, product and day before they are matched with the counts.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.money import (
    subtract_money,
    coalesce_zero,
    multiply_money,
    total,
)
from tillhouse.functions.sales import is_purchase, signed
from tillhouse.functions.utc import month_of
from tillhouse.functions.values import all_not_null
from tillhouse.operators.daily import as_of_join
from tillhouse.operators.latest import VERSION, latest_by
from tillhouse.sources.stock import SNAPSHOT_KEY

_STORE_PRODUCT_KEY = ("store_id", "product_id")
_RECOUNT_ORDER = (VERSION, "quantity_on_hand", "price")


def _valid_counts(inventory: DataFrame) -> DataFrame:
    valid_df = inventory.filter(all_not_null(*SNAPSHOT_KEY, "quantity_on_hand"))
    return valid_df.select(*SNAPSHOT_KEY, *_RECOUNT_ORDER)


def _counts(inventory: DataFrame) -> DataFrame:
    return latest_by(_valid_counts(inventory), SNAPSHOT_KEY, _RECOUNT_ORDER).drop(
        VERSION
    )


def _latest_prices(inventory: DataFrame) -> DataFrame:
    priced_df = inventory.filter(all_not_null(*SNAPSHOT_KEY, "price"))
    return latest_by(priced_df, SNAPSHOT_KEY, [VERSION, "price"]).select(
        *SNAPSHOT_KEY, "price"
    )


def _since_first_count(inventory: DataFrame) -> Column:
    """Return whether a sale is on or after the first snapshot date; facts go further back."""
    return F.col("sale_date") >= inventory.agg(F.min("snapshot_date")).scalar()


def _store_product_window() -> WindowSpec:
    return Window.partitionBy(*_STORE_PRODUCT_KEY).orderBy("snapshot_date")


def stock_values(inventory: DataFrame) -> DataFrame:
    """Return daily stock value at list price per store, with out-of-stock and unpriced counts."""
    on_hand = F.col("quantity_on_hand")
    return (
        _counts(inventory)
        .groupBy("snapshot_date", "store_id")
        .agg(
            F.count("*").alias("products"),
            F.count_if(on_hand <= 0).alias("out_of_stock"),
            F.count_if(F.col("price").isNull()).alias("unpriced"),
            total(on_hand).alias("units"),
            total(multiply_money(on_hand, F.col("price"))).alias("stock_value"),
        )
    )


def stockout_periods(inventory: DataFrame) -> DataFrame:
    """Return stockout periods per store and product; a day without a count also ends a period."""
    window = _store_product_window()
    day = F.col("snapshot_date")
    is_stockout = F.col("quantity_on_hand") <= 0
    stockout_day = F.when(is_stockout, day)
    flagged_df = _counts(inventory).withColumns(
        {
            "opens": ~F.lag(stockout_day).over(window).eqNullSafe(F.date_sub(day, 1)),
            "closes": ~F.lead(stockout_day).over(window).eqNullSafe(F.date_add(day, 1)),
            "restocked": F.lead(day).over(window).eqNullSafe(F.date_add(day, 1)),
        }
    )
    return (
        flagged_df.filter(is_stockout & (F.col("opens") | F.col("closes")))
        .withColumn(
            "start_date", F.when(F.col("opens"), day).otherwise(F.lag(day).over(window))
        )
        .filter("closes")
        .select(
            *_STORE_PRODUCT_KEY,
            "start_date",
            day.alias("end_date"),
            (F.datediff(day, "start_date") + 1).alias("days"),
            "restocked",
        )
    )


def fill_missing_days(inventory: DataFrame) -> DataFrame:
    """Forward-fill daily quantity and price per store and product, from first to last count."""
    window = _store_product_window()
    day = F.col("snapshot_date")
    fill_columns = {
        "price": F.last("price", ignorenulls=True).over(window),
        "until": F.coalesce(F.date_sub(F.lead(day).over(window), 1), day),
    }
    return (
        _counts(inventory)
        .withColumns(fill_columns)
        .withColumn(
            "days_stale", F.explode(F.sequence(F.lit(0), F.datediff("until", day)))
        )
        .withColumn("stock_date", F.date_add(day, F.col("days_stale")))
        .select(
            *_STORE_PRODUCT_KEY, "stock_date", "quantity_on_hand", "price", "days_stale"
        )
    )


def price_periods(inventory: DataFrame) -> DataFrame:
    """Return periods of constant list price per store and product; ``valid_to`` is exclusive."""
    window = _store_product_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = _latest_prices(inventory).withColumns(
        {
            "previous_price": F.lag("price").over(window),
            "row": F.row_number().over(window),
            "past_last_row": F.count("*").over(unbounded_window) + 1,
        }
    )
    next_row = F.coalesce(F.lead("row").over(window), "past_last_row")
    return numbered_df.filter(
        ~F.col("price").eqNullSafe(F.col("previous_price"))
    ).select(
        *_STORE_PRODUCT_KEY,
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(window).alias("valid_to"),
        "price",
        "previous_price",
        (next_row - F.col("row")).alias("snapshot_days"),
    )


def days_of_cover(
    inventory: DataFrame, facts: DataFrame, as_of: date, days: int = 28
) -> DataFrame:
    """Estimate days of cover per store and product at the sales rate of the last ``days`` days."""
    counts_df = _valid_counts(inventory).filter(F.col("snapshot_date") <= as_of)
    latest_df = latest_by(
        counts_df, _STORE_PRODUCT_KEY, ["snapshot_date", *_RECOUNT_ORDER]
    )
    in_lookback = F.col("sale_date").between(as_of - timedelta(days=days - 1), as_of)
    sales_df = (
        facts.filter(is_purchase() & in_lookback)
        .groupBy(*_STORE_PRODUCT_KEY)
        .agg(F.sum("quantity").alias("sold"))
    )
    sold = F.col("sold")
    on_hand = F.greatest("quantity_on_hand", F.lit(0)).cast("double")
    return latest_df.join(sales_df, list(_STORE_PRODUCT_KEY), "left").select(
        *_STORE_PRODUCT_KEY,
        "snapshot_date",
        "quantity_on_hand",
        coalesce_zero(sold).alias("units_sold"),
        F.when(sold > 0, on_hand * days / sold).alias("days_of_cover"),
    )


def unexplained_movements(inventory: DataFrame, facts: DataFrame) -> DataFrame:
    """Return gains and losses between counts that sales do not explain, per store and product.

    Counts and sales are unioned into one timeline with a running total of units sold. Sales
    between two counts are then the difference of two totals, which avoids a range join.
    """
    counts_df = _counts(inventory).select(*SNAPSHOT_KEY, "quantity_on_hand")
    sales_df = facts.filter(
        all_not_null(*_STORE_PRODUCT_KEY) & _since_first_count(inventory)
    ).select(
        F.col("sale_date").alias("snapshot_date"),
        *_STORE_PRODUCT_KEY,
        signed("quantity").alias("sold"),
    )
    window = _store_product_window()
    timeline_df = (
        union_all([counts_df, sales_df])
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("quantity_on_hand").alias("on_hand"), total("sold").alias("sold"))
        .withColumn("sold", F.sum("sold").over(window))
        .filter(all_not_null("on_hand"))
    )
    deltas = {
        name: F.col(name) - F.lag(name).over(window) for name in ("on_hand", "sold")
    }
    residual = F.col("on_hand") + F.col("sold")
    return (
        timeline_df.withColumns(deltas)
        .filter(all_not_null("on_hand"))
        .groupBy(*_STORE_PRODUCT_KEY)
        .agg(
            F.count("*").alias("intervals"),
            total("sold").alias("net_units_sold"),
            total(F.when(residual > 0, residual)).alias("units_gained"),
            total(F.when(residual < 0, -residual)).alias("units_lost"),
        )
    )


def discounts(facts: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compare amounts paid with the list price as of the sale date, per store and month.

    Sales before the first snapshot cannot match a price, so they are pre-aggregated by month.
    """
    since_first_count = _since_first_count(inventory)
    grain = {
        "product_id": F.when(since_first_count, F.col("product_id")),
        "sale_date": F.when(since_first_count, F.col("sale_date")).otherwise(
            month_of("sale_date")
        ),
    }
    sales_df = (
        facts.filter(
            is_purchase()
            & all_not_null("sale_date", *_STORE_PRODUCT_KEY, "quantity", "sale_amount")
        )
        .withColumns(grain)
        .groupBy(*_STORE_PRODUCT_KEY, "sale_date")
        .agg(
            F.count("*").alias("rows"),
            F.sum("quantity").alias("units"),
            F.sum("sale_amount").alias("paid"),
        )
    )
    prices_df = _latest_prices(inventory).withColumnRenamed(
        "snapshot_date", "sale_date"
    )
    is_priced = all_not_null("price")
    return (
        as_of_join(sales_df, prices_df, _STORE_PRODUCT_KEY, "sale_date")
        .groupBy("store_id", month_of("sale_date").alias("month"))
        .agg(
            total("rows").alias("purchases"),
            total(F.when(is_priced, F.col("rows"))).alias("priced_purchases"),
            total(F.when(is_priced, F.col("paid"))).alias("paid_amount"),
            total(multiply_money(F.col("units"), F.col("price"))).alias("list_amount"),
        )
        .withColumn(
            "discount_amount",
            subtract_money(F.col("list_amount"), F.col("paid_amount")),
        )
    )
