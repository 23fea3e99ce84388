"""Table definitions for the raw, standardised (silver) and published (gold) layers."""

from dataclasses import replace

from tillhouse.functions.money import MONEY
from tillhouse.functions.utc import month_of, utc_date
from tillhouse.storage.table import Table

POS_RAW = Table(
    "pos_raw",
    {
        "source_system": "string",
        "payload": "string",
        "ingestion_timestamp": "timestamp",
        "ingestion_date": "date",
    },
    partition="ingestion_date",
    derive=lambda: utc_date("ingestion_timestamp"),
)

ECOM_RAW = replace(
    POS_RAW, name="ecom_raw", columns={"file_name": "string", **POS_RAW.columns}
)

CRM_RAW = Table(
    "crm_raw",
    {
        "file_name": "string",
        "source_system": "string",
        "payload": "string",
        "file_date": "date",
        "ingestion_timestamp": "timestamp",
    },
    partition="file_date",
)

INVENTORY_RAW = replace(CRM_RAW, name="inventory_raw")

CRM_QUARANTINE = Table(
    "crm_quarantine",
    {
        "file_name": "string",
        "reason": "string",
        "header": "string",
        "line": "string",
        "file_date": "date",
        "ingestion_timestamp": "timestamp",
    },
    partition="file_date",
)

INVENTORY_QUARANTINE = replace(CRM_QUARANTINE, name="inventory_quarantine")

SILVER_TRANSACTIONS = Table(
    "silver_transactions",
    {
        "transaction_id": "string",
        "sale_ts": "timestamp",
        "sale_date": "date",
        "product_id": "bigint",
        "store_id": "bigint",
        "customer_id": "bigint",
        "quantity": "bigint",
        "sale_amount": MONEY,
        "is_return": "boolean",
        "source_system": "string",
        "ingestion_timestamp": "timestamp",
    },
    partition="sale_date",
    cluster=("store_id", "product_id", "customer_id"),
    identity=("transaction_id", "ingestion_timestamp", "source_system"),
)

CUSTOMER_HISTORY = Table(
    "customer_profiles_scd",
    {
        "customer_id": "bigint",
        "country": "string",
        "registration_date": "date",
        "loyalty_tier": "string",
        "effective_start": "timestamp",
        "effective_end": "timestamp",
        "is_current": "boolean",
        "record_hash": "string",
        "ingestion_timestamp": "timestamp",
    },
    partition="start_date",
    derive=lambda: utc_date("effective_start"),
    cluster=("customer_id",),
    identity=("customer_id", "record_hash", "is_current"),
)

SILVER_INVENTORY = Table(
    "silver_inventory",
    {
        "snapshot_date": "date",
        "product_id": "bigint",
        "store_id": "bigint",
        "product_name": "string",
        "quantity_on_hand": "bigint",
        "price": MONEY,
        "ingestion_timestamp": "timestamp",
    },
    partition="snapshot_date",
    cluster=("store_id", "product_id"),
)

GOLD_TRANSACTIONS = Table(
    "gold_transactions",
    {
        name: data_type
        for name, data_type in SILVER_TRANSACTIONS.columns.items()
        if name not in ("sale_ts", "source_system")
    },
    partition="sale_date",
    cluster=("product_id", "store_id", "customer_id"),
    identity=("transaction_id", "ingestion_timestamp"),
)

# Merged fact records that fail a data quality check and are quarantined instead of published.
GOLD_QUARANTINE = Table(
    "gold_quarantine",
    {**GOLD_TRANSACTIONS.columns, "failed_checks": "array<string>"},
    partition="month",
    derive=lambda: month_of("sale_date"),
    identity=GOLD_TRANSACTIONS.identity,
)

GOLD_PROFILES = Table(
    "gold_customer_profiles",
    {
        "customer_id": "bigint",
        "country": "string",
        "registration_date": "date",
        "loyalty_tier": "string",
        "is_active": "boolean",
    },
    cluster=("country", "loyalty_tier"),
)

PROFILE_QUARANTINE = Table(
    "profile_quarantine", {**GOLD_PROFILES.columns, "failed_checks": "array<string>"}
)

RAW_LAYER = (
    POS_RAW,
    ECOM_RAW,
    CRM_RAW,
    INVENTORY_RAW,
    CRM_QUARANTINE,
    INVENTORY_QUARANTINE,
)
SILVER_LAYER = (SILVER_TRANSACTIONS, CUSTOMER_HISTORY, SILVER_INVENTORY)
GOLD_LAYER = (GOLD_TRANSACTIONS, GOLD_PROFILES)
ALL_LAYERS = (*RAW_LAYER, *SILVER_LAYER, *GOLD_LAYER)
