"""Sales trends and aggregates by store and customer segment."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.profiles import current_profile
from tillhouse.frames import single_row, union_all
from tillhouse.functions.money import (
    subtract_money,
    coalesce_zero,
    percent_change,
    percent_change_to_two_places,
    total,
)
from tillhouse.functions.sales import channel, is_purchase, net_amount
from tillhouse.functions.utc import ceil_to_date, in_year, month_index, month_of
from tillhouse.functions.values import all_not_null
from tillhouse.operators.daily import daily_totals
from tillhouse.operators.history import END, START


def monthly_totals(facts: DataFrame, year: int) -> DataFrame:
    """Sum a year's purchases by month. Months without purchases are omitted."""
    return (
        facts.filter(in_year("sale_date", year) & is_purchase())
        .groupBy(month_of("sale_date").alias("month"))
        .agg(F.sum("sale_amount").alias("total_sale_amount"))
    )


def monthly_growth(facts: DataFrame, year: int) -> DataFrame:
    """Compute percent growth over the previous available month, or 0 for a null or zero baseline.

    The window holds at most twelve rows.
    """
    amount = F.col("total_sale_amount")
    baseline = F.col("base")
    year_window = Window.partitionBy(F.year("month")).orderBy("month")
    growth = F.when(
        baseline != 0, percent_change_to_two_places(amount, baseline)
    ).otherwise(0.0)
    return (
        monthly_totals(facts, year)
        .coalesce(1)
        .withColumn("base", F.lag(amount).over(year_window))
        .select("month", amount, growth.alias("mom_growth_percent"))
        .orderBy("month")
    )


def store_growth(facts: DataFrame, year: int) -> DataFrame:
    """Compute month-over-month and year-over-year sales growth per store and calendar month."""
    in_date_range = F.col("sale_date").between(date(year - 1, 1, 1), date(year, 12, 31))
    monthly_sales = (
        facts.filter(in_date_range & is_purchase() & all_not_null("store_id"))
        .groupBy("store_id", month_of("sale_date").alias("month"))
        .agg(total("sale_amount").alias("total_sale_amount"))
    )
    amount = F.col("total_sale_amount")
    store_window = Window.partitionBy("store_id").orderBy(month_index("month"))

    def compute_growth(lag: int) -> Column:
        return percent_change(
            amount, F.first(amount).over(store_window.rangeBetween(-lag, -lag))
        )

    growth_columns = {
        "mom_percent": compute_growth(1),
        "yoy_percent": compute_growth(12),
    }
    return monthly_sales.withColumns(growth_columns).filter(in_year("month", year))


def rolling_sales(facts: DataFrame, year: int) -> DataFrame:
    """Compute net sales per store for each day of a year, with 7-day, 28-day and YTD totals."""
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    daily_sales = daily_totals(
        facts.filter(all_not_null("store_id")),
        "store_id",
        "sale_date",
        net_amount(),
        year_start - timedelta(days=27),
        year_end,
    )
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    running_window = store_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_report_year = F.col("sale_date") >= year_start
    running_total = F.col("running")

    def rolling_sum(days: int) -> Column:
        return subtract_money(
            running_total, coalesce_zero(F.lag(running_total, days).over(store_window))
        )

    return (
        daily_sales.withColumn("running", F.sum("total").over(running_window))
        .select(
            "store_id",
            "sale_date",
            F.col("total").alias("net_day"),
            rolling_sum(7).alias("net_7_days"),
            rolling_sum(28).alias("net_28_days"),
            F.sum(F.when(in_report_year, F.col("total")))
            .over(running_window)
            .alias("net_year_to_date"),
        )
        .filter(in_report_year)
    )


def sales_rollup(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Roll up sales, returns and exact customer counts by month, country and channel.

    ``level`` is the number of grouping columns in use. A ``ROLLUP`` with a distinct count would
    shuffle every customer once per level. Instead, each customer is flagged once per month and
    once overall, which makes the counts additive like the amounts.
    """
    is_return = F.coalesce("is_return", F.lit(False))
    customer_totals = facts.groupBy(
        "customer_id", month_of("sale_date").alias("month"), channel().alias("channel")
    ).agg(
        F.sum(F.when(~is_return, F.col("sale_amount"))).alias("gross"),
        F.sum(F.when(is_return, F.col("sale_amount"))).alias("returned"),
    )
    previous_row = F.lag(F.struct("month")).over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    has_customer_id = all_not_null("customer_id")
    is_first_overall = F.col("earlier").isNull()
    is_first_in_month = is_first_overall | ~F.col("earlier.month").eqNullSafe(
        F.col("month")
    )
    base_totals = (
        customer_totals.join(current_profile(history, "country"), "customer_id", "left")
        .withColumn("earlier", previous_row)
        .groupBy("month", "country", "channel")
        .agg(
            F.sum("gross").alias("gross"),
            F.sum("returned").alias("returned"),
            F.count_if(has_customer_id & is_first_overall).alias("new_overall"),
            F.count_if(has_customer_id & is_first_in_month).alias("new_in_month"),
            F.count_if(has_customer_id).alias("in_channel"),
        )
    )
    counts_by_level = F.array(
        "new_overall", "new_in_month", "new_in_month", "in_channel"
    )
    level_rows = base_totals.select(
        "*", F.posexplode(counts_by_level).alias("level", "customers")
    )
    grand_total = single_row(facts.sparkSession, {"level": "int"}, {"level": 0})
    grouping_columns = [
        F.when(F.col("level") > depth, F.col(name)).alias(name)
        for depth, name in enumerate(("month", "country", "channel"))
    ]
    return (
        union_all([level_rows, grand_total])
        .groupBy("level", *grouping_columns)
        .agg(
            total("gross").alias("gross_amount"),
            total("returned").alias("return_amount"),
            subtract_money(total("gross"), total("returned")).alias("net_amount"),
            total("customers").alias("customers"),
        )
    )


def _versions_by_day(history: DataFrame) -> DataFrame:
    """Convert the versions of each customer (``holder``) to daily grain, dropping superseded ones.

    A version is superseded by any later one that starts on the same day and lasts at least as long.
    """
    start_day_window = Window.partitionBy("holder", "from_day")
    covering_window = start_day_window.orderBy(
        F.desc_nulls_first("until_day")
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        history.groupBy(
            F.col("customer_id").alias("holder"),
            ceil_to_date(START).alias("from_day"),
            ceil_to_date(END).alias("until_day"),
        )
        .agg(F.max(F.struct(START, "loyalty_tier")).alias("version"))
        .filter("until_day IS NULL OR from_day < until_day")
        .repartition("holder")
        .withColumn("latest", F.max("version").over(covering_window))
        .filter(F.col("version") == F.col("latest"))
    )


def sales_by_historical_tier(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate monthly net sales by the customer's tier at the start of the sale date.

    Sales and versions are both reduced to daily grain before the join, so the work per customer
    is bounded by the number of days rather than the number of rows.
    """
    daily_sales = facts.groupBy("customer_id", "sale_date").agg(
        F.count("*").alias("rows"), F.sum(net_amount()).alias("net")
    )
    join_condition = F.expr(
        "holder = customer_id AND from_day <= sale_date"
        " AND (until_day IS NULL OR sale_date < until_day)"
    )
    return (
        daily_sales.join(_versions_by_day(history), join_condition, "left")
        .groupBy(*daily_sales.columns)
        .agg(F.max("version").alias("version"))
        .groupBy(
            month_of("sale_date").alias("month"),
            F.col("version").isNotNull().alias("has_profile"),
            F.col("version.loyalty_tier").alias("loyalty_tier"),
        )
        .agg(total("rows").alias("row_count"), total("net").alias("net_amount"))
    )
