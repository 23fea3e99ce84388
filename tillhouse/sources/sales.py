"""Standardise POS events and e-commerce orders into a common transaction schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.payloads import field, with_fields
from tillhouse.functions.sales import SALE_ID
from tillhouse.functions.utc import utc_date
from tillhouse.functions.values import (
    first_number,
    equals_ignore_case,
    to_instant,
    to_integer,
    to_money,
)
from tillhouse.operators.latest import latest_by
from tillhouse.policies import ONLINE_STORE_ID
from tillhouse.sources.payload_feed import PayloadFeed
from tillhouse.tables import ECOM_RAW, POS_RAW, SILVER_TRANSACTIONS


@dataclass(frozen=True)
class SalesFeed(PayloadFeed):
    """Payload field mapping for a sales channel. Without a store key, it uses the online store."""

    amount_key: str
    return_key: str
    return_word: str
    store_key: str | None

    def _parse(self, raw_df: DataFrame) -> DataFrame:
        keys = (
            self.id_key,
            self.time_key,
            self.amount_key,
            self.return_key,
            self.store_key,
        )
        return with_fields(
            raw_df, ["product_id", "customer_id", "quantity", *filter(None, keys)]
        )

    def _typed(self, parsed_df: DataFrame) -> DataFrame:
        store_id = (
            first_number(field(self.store_key))
            if self.store_key
            else F.lit(ONLINE_STORE_ID)
        )
        typed_df = parsed_df.select(
            field(self.id_key).alias("transaction_id"),
            to_instant(field(self.time_key)).alias("sale_ts"),
            to_integer(field("product_id")).alias("product_id"),
            store_id.alias("store_id"),
            first_number(field("customer_id")).alias("customer_id"),
            F.coalesce(to_integer(field("quantity")), F.lit(1)).alias("quantity"),
            to_money(field(self.amount_key)).alias("sale_amount"),
            equals_ignore_case(field(self.return_key), self.return_word).alias(
                "is_return"
            ),
            F.lit(self.source_system).alias("source_system"),
            "ingestion_timestamp",
        )
        return SILVER_TRANSACTIONS.conform(
            typed_df.withColumn("sale_date", utc_date("sale_ts"))
        )

    def standardise(self, raw_df: DataFrame, strict: bool = False) -> DataFrame:
        """Return one silver row per raw row whose payload is a JSON object with an ID.

        Accepts batch or streaming input. Missing and unparseable values become null, except
        quantity, which defaults to 1. With ``strict``, an unparseable sale timestamp fails the job.
        """
        return self._typed(self._parse(raw_df).filter(self.is_loadable(strict)))

    def standardise_all(self, raw_df: DataFrame) -> DataFrame:
        """Like ``standardise``, but keep the rows it would drop, with a null ID."""
        return self._typed(self._parse(raw_df))


POS_FEED = SalesFeed(
    source_system="POS",
    raw_table=POS_RAW,
    id_key="transaction_id",
    time_key="timestamp",
    amount_key="amount",
    return_key="event_type",
    return_word="return",
    store_key="store_id",
)

ECOM_FEED = SalesFeed(
    source_system="ECOM",
    raw_table=ECOM_RAW,
    id_key="order_id",
    time_key="timestamp",
    amount_key="total_amount",
    return_key="is_return",
    return_word="true",
    store_key=None,
)

SALES_FEEDS = (POS_FEED, ECOM_FEED)


def latest_versions(transactions_df: DataFrame) -> DataFrame:
    """Return the latest version of each transaction; both channels share one ID namespace."""
    return latest_by(transactions_df, [SALE_ID])
