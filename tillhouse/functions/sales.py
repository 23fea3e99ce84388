"""Business definitions for transaction rows, shared by all jobs."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero
from tillhouse.policies import ACTIVE_MONTHS, ONLINE_STORE_ID

SALE_ID = "transaction_id"


def is_purchase() -> Column:
    """Return whether ``is_return`` is false; as a filter, this also drops rows where it is null."""
    return F.col("is_return") == F.lit(False)


def is_recent(as_of: date) -> Column:
    """Return whether a sale is recent enough to keep its customer active; future dates count."""
    return F.col("sale_date") >= F.add_months(F.lit(as_of), -ACTIVE_MONTHS)


def signed(column: str) -> Column:
    """Negate a quantity or amount on rows where ``is_return`` is true."""
    return F.when(F.col("is_return"), -F.col(column)).otherwise(F.col(column))


def net_amount() -> Column:
    """Return a row's contribution to net sales, treating a null amount as 0."""
    return coalesce_zero(signed("sale_amount"))


def channel() -> Column:
    """Return ``online`` for the web shop and ``store`` otherwise, including for unknown stores."""
    return F.when(F.col("store_id") == ONLINE_STORE_ID, "online").otherwise("store")
