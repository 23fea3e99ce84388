"""Report entry points. Each runs against a directory of Parquet tables or a warehouse snapshot."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    estimates,
    products,
    profiles,
    sales,
    stock,
)
from tillhouse.operators.history import current_rows
from tillhouse.periods import AS_OF_DATE, MID_YEAR_INSTANT, STOCK_DATE, YEAR
from tillhouse.sources.folder import TableSource, read_table
from tillhouse.sources.sales import latest_versions
from tillhouse.tables import (
    CUSTOMER_HISTORY,
    GOLD_TRANSACTIONS,
    SILVER_INVENTORY,
    SILVER_TRANSACTIONS,
)


def _read_facts(spark: SparkSession, tables: TableSource) -> DataFrame:
    return read_table(spark, tables, GOLD_TRANSACTIONS)


def _read_history(spark: SparkSession, tables: TableSource) -> DataFrame:
    return read_table(spark, tables, CUSTOMER_HISTORY)


def _read_inventory(spark: SparkSession, tables: TableSource) -> DataFrame:
    return read_table(spark, tables, SILVER_INVENTORY)


def latest_transactions(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return the latest version of each transaction in the fact table.

    Removes the duplicate IDs that legacy loads left in gold, keeping the most recently ingested
    row in full. Rows with a null ID are treated as one transaction.
    """
    return latest_versions(_read_facts(spark, tables))


def monthly_sales(
    spark: SparkSession, tables: TableSource, year: int = YEAR
) -> DataFrame:
    """Aggregate a year's sales by month.

    These totals feed the growth report. Returns are excluded, and months without purchases are
    omitted.
    """
    return sales.monthly_totals(_read_facts(spark, tables), year)


def mom_growth(spark: SparkSession, tables: TableSource, year: int = YEAR) -> DataFrame:
    """Compute month-over-month sales growth for a year.

    Summarises the sales trend. Each month is compared with the previous month in the result, to
    two decimal places. Growth is 0 for the first month and where the baseline is zero or null.
    """
    return sales.monthly_growth(_read_facts(spark, tables), year)


def store_monthly_growth(
    spark: SparkSession, tables: TableSource, year: int = YEAR
) -> DataFrame:
    """Compute month-over-month and year-over-year growth per store.

    Separates a store's trend from seasonality. Comparisons use calendar months, including those
    of the previous year, and are null where the baseline month had no sales.
    """
    return sales.store_growth(_read_facts(spark, tables), year)


def rolling_store_sales(
    spark: SparkSession, tables: TableSource, year: int = YEAR
) -> DataFrame:
    """Compute daily net sales per store with 7-day, 28-day and year-to-date totals.

    The series is gap-filled for charting: every known store has a row for every day of the year.
    January's rolling windows extend into the previous December.
    """
    return sales.rolling_sales(_read_facts(spark, tables), year)


def net_sales_rollup(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Build the dashboard rollup by month, country and channel, with subtotals.

    One table serves every drill-down, from level 0 (the grand total) to level 3. The level
    distinguishes a rolled-up column from an unknown month or country. Customer counts are exact.
    """
    return sales.sales_rollup(_read_facts(spark, tables), _read_history(spark, tables))


def sales_by_tier_at_sale(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Aggregate monthly net sales by loyalty tier as of the sale date.

    Using current membership would credit a tier with what customers spent to reach it. Sales with
    no matching customer version are reported with ``has_profile`` set to false.
    """
    return sales.sales_by_historical_tier(
        _read_facts(spark, tables), _read_history(spark, tables)
    )


def top_products(
    spark: SparkSession, tables: TableSource, year: int = YEAR
) -> DataFrame:
    """Return the five best-selling products of a year.

    Products are ranked by sale amount, excluding returns, and listed with their units sold. Ties
    are broken by ascending product ID.
    """
    return products.best_sellers(_read_facts(spark, tables), year)


def top_products_per_country(
    spark: SparkSession, tables: TableSource, year: int = YEAR
) -> DataFrame:
    """Return the five best-selling products of a year per customer country.

    Shows where the assortment should differ by market. Uses the buyer's current country, or null
    for unknown buyers. Each product includes its share of the country's sales.
    """
    return products.best_sellers_by_country(
        _read_facts(spark, tables), _read_history(spark, tables), year
    )


def product_abc_classes(
    spark: SparkSession, tables: TableSource, year: int = YEAR
) -> DataFrame:
    """Rank all products by a year's sales and assign ABC classes.

    Helps prioritise purchasing: class A accounts for the first 80% of sales and class B for the
    next 15%. Products without positive sales are excluded.
    """
    return products.abc_classes(_read_facts(spark, tables), year)


def product_return_rates(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute return rates per product and channel.

    Identifies faulty or poorly described products. The rate is units returned divided by units
    sold across all dates; it can exceed 1, and is null if nothing was sold.
    """
    return products.return_rates(_read_facts(spark, tables))


def return_matching(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Match each return to its most likely original purchase.

    An unmatched return suggests fraud or a missing sale record. The match is the customer's latest
    purchase of the product on or before the return date. One purchase can match several returns.
    """
    return products.match_returns(_read_facts(spark, tables))


def product_pairs(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Find pairs of products frequently bought together, for cross-selling.

    A basket is the set of sales with the same store, customer and timestamp. Pairs found in at
    least three baskets are reported with their confidence in each direction and their lift.
    """
    return baskets.frequent_product_pairs(
        read_table(spark, tables, SILVER_TRANSACTIONS)
    )


def frequent_product_sets(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Find frequent itemsets of any size across baskets.

    Identifies candidates for bundles. An itemset needs at least three baskets and a support of
    1 in 10,000, so that chance combinations do not dominate the result as the data grows.
    """
    return baskets.frequent_itemsets(read_table(spark, tables, SILVER_TRANSACTIONS))


def last_purchase(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return the latest purchase date for each customer.

    This date determines whether a customer is active. Returns are excluded.
    """
    return customers.last_purchases(_read_facts(spark, tables))


def active_gold_customers(
    spark: SparkSession, tables: TableSource, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Count the active Gold customers who have made a purchase above 100.

    Sizes the audience for a premium offer. Active means a purchase since six months before
    ``as_of``; the large purchase may be on any date. The tier name must match exactly.
    """
    current = current_rows(_read_history(spark, tables))
    customer_count = customers.count_active_big_spenders(
        _read_facts(spark, tables), current, as_of
    )
    return customer_count.toDF("distinct_active_gold_customers")


def clv(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute each current customer's lifetime value (CLV), highest first.

    CLV is total sales minus total returns across all dates. A customer appears once per current
    history row, so customers without a current row are omitted.
    """
    return customers.lifetime_values(
        _read_facts(spark, tables), current_rows(_read_history(spark, tables))
    )


def clv_since_registration(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Rank customers by net sales since registration.

    Measures the value of membership by excluding sales before registration. Each customer
    appears once, and ties share a rank.
    """
    return customers.values_since_registration(
        _read_facts(spark, tables), _read_history(spark, tables)
    )


def active_customers_by_month(
    spark: SparkSession, tables: TableSource, year: int = YEAR
) -> DataFrame:
    """Count active, gained and lapsed customers by month for a year.

    Shows whether growth comes from acquisition or retention. There are thirteen rows, from
    1 January to the following 1 January, each with a six-month lookback.
    """
    return customers.active_base_by_month(_read_facts(spark, tables), year)


def cohort_retention(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute cohort retention by month of first purchase.

    Compares retention across cohorts. There is one row per cohort and number of months since its
    start, with the share of the cohort that purchased in that month and their total spend.
    """
    return customers.retention_by_cohort(_read_facts(spark, tables))


def rfm_scores(
    spark: SparkSession, tables: TableSource, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5.

    Used for campaign targeting. A score is the customer's quintile among all buyers, with 5 the
    best. Frequency is the number of distinct purchase dates before ``as_of``.
    """
    return customers.rfm(_read_facts(spark, tables), as_of)


def customer_channel_mix(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return each customer's spend per channel and most frequented store.

    Combines point-of-sale and online purchases, and segments customers as online only, store
    only or both. Purchases with a null store ID are excluded.
    """
    return customers.channel_mix(_read_facts(spark, tables))


def scd2_current(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return one current profile per customer, even if several are flagged current.

    Safe to join to sales without fan-out. The row with the latest start is kept.
    """
    attributes = ("country", "registration_date", "loyalty_tier")
    return profiles.current_profile(_read_history(spark, tables), *attributes)


def scd2_as_of(
    spark: SparkSession, tables: TableSource, as_of: datetime = MID_YEAR_INSTANT
) -> DataFrame:
    """Return customer profiles as of a point in time.

    Used to reproduce historical reports. Filters on validity intervals rather than the current
    flag, so customers with a gap in their history at that time are omitted.
    """
    return profiles.profiles_as_of(_read_history(spark, tables), as_of)


def tier_migration(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Count monthly customer transitions between loyalty tiers.

    Shows whether customers move up through the programme, and how fast. Only a tier change counts
    as a transition; changes to other attributes do not reset the time in tier.
    """
    return profiles.tier_transitions(_read_history(spark, tables))


def stock_valuation(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute the daily stock value per store.

    Values stock at list price for finance, with counts of out-of-stock and unpriced products for
    context. If a day has several snapshots, the last one delivered is used.
    """
    return stock.stock_values(_read_inventory(spark, tables))


def stockout_spells(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Find periods of consecutive out-of-stock days per store and product.

    Measures lost selling days. A day without a snapshot also ends a period, so ``restocked``
    distinguishes an actual restock from a gap in the exports.
    """
    return stock.stockout_periods(_read_inventory(spark, tables))


def stock_daily_fill(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Forward-fill the daily stock series where exports are missing.

    Provides a row for every day so that stock can be averaged over time. Values are never filled
    backward, and ``days_stale`` gives the age of the snapshot.
    """
    return stock.fill_missing_days(_read_inventory(spark, tables))


def price_history(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Build the list price history per store and product.

    Collapses daily snapshots into one row per price period, each with the previous price. Days
    without a snapshot do not end a period, and the last period is open-ended.
    """
    return stock.price_periods(_read_inventory(spark, tables))


def stock_days_of_cover(
    spark: SparkSession, tables: TableSource, as_of: date = STOCK_DATE
) -> DataFrame:
    """Compute days of stock cover per store and product.

    Helps prioritise replenishment. The latest stock level is compared with four weeks of
    purchases; cover is null for stock with no sales.
    """
    return stock.days_of_cover(
        _read_inventory(spark, tables), _read_facts(spark, tables), as_of
    )


def stock_sales_reconciliation(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Find stock movements that sales do not explain.

    Between two snapshots, stock should fall by the units sold net of returns. A surplus implies a
    delivery, and a shortfall implies theft, breakage or an unrecorded sale.
    """
    return stock.unexplained_movements(
        _read_inventory(spark, tables), _read_facts(spark, tables)
    )


def sales_at_list_price(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compare amounts paid with list prices, per store and month.

    Shows each store's effective discounts. A purchase is valued at its store's last known price
    for the product; purchases without a known price are counted but not valued.
    """
    return stock.discounts(_read_facts(spark, tables), _read_inventory(spark, tables))


def approx_customer_reach(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Estimate distinct buyers per month, by store and across stores.

    A dashboard metric that is accurate to about 1% and far cheaper than an exact count. A customer
    who buys in several stores is counted once in the ``all`` row.
    """
    return estimates.customer_reach(_read_facts(spark, tables))


def approx_daily_active_customers(
    spark: SparkSession, tables: TableSource, year: int = YEAR
) -> DataFrame:
    """Estimate active customers for each day of a year.

    The daily counterpart of the monthly report, per channel and overall. Each row counts distinct
    buyers in the six months up to and including that day, accurate to about 1%.
    """
    return estimates.daily_active_customers(_read_facts(spark, tables), year)


def approx_sale_quantiles(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Estimate percentiles of purchase amounts per store and month.

    Shows typical and large purchase amounts, where a mean would be skewed by outliers. Each value
    is an observed amount, with a rank error of at most 0.1% of the group size.
    """
    return estimates.sale_quantiles(_read_facts(spark, tables))


def approx_heavy_hitters(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Find the customers, stores and products in at least 1% of all transactions.

    Exposes shared guest accounts and default IDs, which skew every per-customer report. A sketch
    finds the candidates, and a second pass counts them exactly.
    """
    return estimates.heavy_hitters(_read_facts(spark, tables))
