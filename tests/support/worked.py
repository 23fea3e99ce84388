"""Helpers for hand-computed test cases: build input tables and format query results as text."""

from collections.abc import Callable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support.building import december, make_sale
from tests.support.comparing import in_order, rows_of
from tests.support.odd_tables import write_table
from tillhouse import tables

_TABLES = {
    "gold": tables.GOLD_TRANSACTIONS,
    "silver": tables.SILVER_TRANSACTIONS,
    "history": tables.CUSTOMER_HISTORY,
    "stock": tables.SILVER_INVENTORY,
    "tills": tables.POS_RAW,
    "orders": tables.ECOM_RAW,
    "exports": tables.CRM_RAW,
    "counts": tables.INVENTORY_RAW,
}


def _parse_date(text: str | None) -> date | None:
    """Parse an ISO date, defaulting to 2024 if the year is omitted."""
    return text and date.fromisoformat(text if len(text) > 5 else f"2024-{text}")


def _parse_midnight(text: str | None) -> datetime | None:
    return text and datetime.combine(_parse_date(text), datetime.min.time(), UTC)


def _to_decimal(amount: int | str | None) -> Decimal | None:
    return None if amount is None else Decimal(amount)


def bought(
    day, amount=10, *, by=1, product=1, store=1, units=1, sale_id="x", **others
) -> dict:
    """Build a purchase row for the fact table."""
    ids = {"customer_id": by, "product_id": product, "store_id": store}
    return make_sale(
        sale_id,
        sale_date=_parse_date(day),
        sale_amount=_to_decimal(amount),
        quantity=units,
        **ids,
        **others,
    )


def make_return(day, amount=10, **others) -> dict:
    """Build a return row for the fact table."""
    return bought(day, amount, is_return=True, **others)


def version(
    customer_id, start="2023-01-01", end=None, tier="Gold", country="DE", **others
) -> dict:
    """Build an SCD2 customer history row, marked as current if ``end`` is None."""
    return {
        "customer_id": customer_id,
        "country": country,
        "registration_date": _parse_date(others.pop("registered", "2023-01-01")),
        "loyalty_tier": tier,
        "effective_start": _parse_midnight(start),
        "effective_end": _parse_midnight(end),
        "is_current": end is None,
        "record_hash": "",
        "ingestion_timestamp": december(1),
    } | others


def make_stock_count(day, units, price=2, *, product=1, landed=1) -> dict:
    """Build an inventory snapshot row for store 1."""
    return {
        "snapshot_date": _parse_date(day),
        "store_id": 1,
        "product_id": product,
        "quantity_on_hand": units,
        "price": _to_decimal(price),
        "ingestion_timestamp": december(landed),
    }


def _format_value(value) -> str:
    if isinstance(value, datetime):
        return f"{value:%m-%dT%H}"
    if isinstance(value, date):
        return value.isoformat().removeprefix("2024-")
    if isinstance(value, Decimal):
        return f"{value.normalize():f}"
    return (
        "-"
        if value is None
        else f"{value:.4g}" if isinstance(value, float) else str(value)
    )


def make_query_runner(spark: SparkSession, data_dir: Path) -> Callable[..., list[str]]:
    """Return a function that runs a query on the given rows and formats the result as text.

    Nulls are shown as ``-``, and the year is omitted from dates in 2024.
    """

    def run_query(
        query: Callable[..., DataFrame], ordered: bool = False, **rows_by_table: list
    ) -> list[str]:
        for name, table in _TABLES.items():
            write_table(data_dir, table, rows_by_table.get(name, []))
        rows = (in_order if ordered else rows_of)(query(spark, str(data_dir)))
        return [" ".join(map(_format_value, row)) for row in rows]

    return run_query
