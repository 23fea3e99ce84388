"""Stage customer exports as typed profiles, handling field names that vary between exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.payloads import field, with_fields
from tillhouse.functions.values import (
    all_not_null,
    first_number,
    record_hash,
    to_date,
    to_instant,
)
from tillhouse.sources.payload_feed import PayloadFeed
from tillhouse.tables import CRM_RAW

CRM_FEED = PayloadFeed("CRM", CRM_RAW, id_key="customer_id", time_key="updated_at")

# Field names that exports have used for the loyalty tier, in order of precedence.
TIER_KEYS = ("membership_tier", "loyalty_tier", "loyalty_status")

# Input columns of the record hash, in order. Stored hashes depend on this list.
TRACKED_COLUMNS = ("customer_id", "country", "registration_date", "loyalty_tier")


def stage_customers(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return one profile per raw row whose payload is a JSON object with a customer ID.

    A missing or unparseable ``updated_at`` falls back to the ingestion timestamp. With ``strict``,
    an unparseable value fails the job instead.
    """
    keys = ["customer_id", "country", "registration_date", "updated_at", *TIER_KEYS]
    updated_ts = F.coalesce(to_instant(field("updated_at")), "ingestion_timestamp")
    return (
        with_fields(raw_df, keys)
        .filter(CRM_FEED.is_loadable(strict))
        .select(
            first_number(field("customer_id")).alias("customer_id"),
            field("country").alias("country"),
            to_date(field("registration_date")).alias("registration_date"),
            F.coalesce(*map(field, TIER_KEYS)).alias("loyalty_tier"),
            updated_ts.alias("profile_updated_ts"),
            "ingestion_timestamp",
        )
    )


def profile_updates(staged_df: DataFrame) -> DataFrame:
    """Convert staged profiles into customer history updates with a record hash.

    Rows with a null ``customer_id`` are dropped: they never match, so every run would insert them.
    """
    return (
        staged_df.filter(all_not_null("customer_id"))
        .withColumn("record_hash", record_hash(*TRACKED_COLUMNS))
        .withColumnRenamed("profile_updated_ts", "effective_start")
    )
