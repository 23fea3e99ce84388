"""Audit silver sales for late arrivals, corrections and id collisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.functions.money import subtract_money, total
from tillhouse.functions.sales import SALE_ID, net_amount
from tillhouse.functions.utc import DAY, periods_between
from tillhouse.functions.values import all_not_null
from tillhouse.operators.latest import VERSION, latest_by
from tillhouse.operators.neighbours import with_previous

# Columns compared between consecutive versions of a sale to detect corrections.
_COMPARED_COLUMNS = (
    "sale_ts",
    "product_id",
    "store_id",
    "customer_id",
    "quantity",
    "sale_amount",
    "is_return",
)


def compute_arrival_lags(silver_df: DataFrame) -> DataFrame:
    """Count rows by source and whole days from sale to ingestion, bucketing negative lags as -1.

    ``first_deliveries`` excludes resends and corrections. To size the merge's lookback window, use
    the lag at which ``cumulative_share`` reaches the required coverage.
    """
    lag_days = periods_between("sale_ts", VERSION, DAY)
    lags_df = silver_df.withColumn(
        "lag_days", F.when(lag_days < 0, -1).otherwise(lag_days)
    )
    group_keys = ("source_system", "lag_days")
    # Aggregate duplicates before ranking so that each task shuffles only a few rows per id.
    version_rank = F.rank().over(
        Window.partitionBy(F.xxhash64(SALE_ID), SALE_ID).orderBy(VERSION)
    )
    first_deliveries_df = (
        lags_df.groupBy(SALE_ID, VERSION, *group_keys)
        .agg(F.count("*").alias("firsts"))
        .withColumn("place", version_rank)
        .filter(F.col("place") == 1)
    )
    counts_df = (
        union_all(
            [
                lags_df.select(*group_keys, F.lit(1).alias("rows")),
                first_deliveries_df.select(*group_keys, "firsts"),
            ]
        )
        .groupBy(*group_keys)
        .agg(
            total("rows").alias("row_count"), total("firsts").alias("first_deliveries")
        )
        .filter(all_not_null("lag_days"))
    )
    source_window = Window.partitionBy("source_system")
    cumulative_share = F.sum("row_count").over(
        source_window.orderBy("lag_days")
    ) / F.sum("row_count").over(source_window)
    return counts_df.withColumn("cumulative_share", cumulative_share)


def find_corrections(silver_df: DataFrame) -> DataFrame:
    """Return each version that differs from the previous one, with changed columns and net change."""
    versions_df = latest_by(silver_df, [SALE_ID, VERSION]).withColumn(
        "net", net_amount()
    )
    previous = F.col("previous")
    changed_columns = (
        F.when(~F.col(name).eqNullSafe(previous[name]), name)
        for name in _COMPARED_COLUMNS
    )
    return (
        with_previous(versions_df, [SALE_ID], VERSION, [*_COMPARED_COLUMNS, "net"])
        .filter(previous.isNotNull())
        .select(
            SALE_ID,
            VERSION,
            previous[VERSION].alias("previous_ingested"),
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
            subtract_money(F.col("net"), previous["net"]).alias("net_change"),
        )
        .filter(F.col("changed_columns") != "")
    )


def find_id_collisions(silver_df: DataFrame) -> DataFrame:
    """Return the ids used by both channels, for which deduplication keeps only one sale."""

    def is_from_source(source: str) -> Column:
        return F.col("source_system") == source

    def get_latest_record(source: str) -> Column:
        return F.max(F.when(is_from_source(source), F.struct(VERSION, "sale_amount")))

    id_summary_df = silver_df.groupBy(F.xxhash64(SALE_ID), SALE_ID).agg(
        F.count_if(is_from_source("POS")).alias("pos_rows"),
        F.count_if(is_from_source("ECOM")).alias("ecom_rows"),
        get_latest_record("POS").alias("pos"),
        get_latest_record("ECOM").alias("ecom"),
    )
    pos, ecom = F.col("pos"), F.col("ecom")
    later_source = (
        F.when(pos[VERSION] > ecom[VERSION], "POS")
        .when(pos[VERSION] < ecom[VERSION], "ECOM")
        .otherwise("tie")
    )
    return id_summary_df.filter(all_not_null("pos", "ecom")).select(
        SALE_ID,
        "pos_rows",
        "ecom_rows",
        pos[VERSION].alias("pos_last_ingested"),
        ecom[VERSION].alias("ecom_last_ingested"),
        pos["sale_amount"].alias("pos_amount"),
        ecom["sale_amount"].alias("ecom_amount"),
        later_source.alias("later_source"),
    )
