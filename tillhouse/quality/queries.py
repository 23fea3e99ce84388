"""Data quality checks and audits, each run on a folder of Parquet tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.history import current_rows
from tillhouse.periods import AS_OF, AS_OF_DATE, MONITORING_START, MONITORING_END, YEAR
from tillhouse.quality import (
    checks,
    delivery_audits,
    fact_audits,
    history_audit,
    raw_audits,
)
from tillhouse.quality.cleanup import clean_up_facts
from tillhouse.quality.liveness import FEED_ALERTS, RAW_TABLES, check_feeds
from tillhouse.sources.folder import TableSource, create_warehouse, read_table
from tillhouse.tables import (
    CRM_RAW,
    CUSTOMER_HISTORY,
    ECOM_RAW,
    GOLD_TRANSACTIONS,
    INVENTORY_RAW,
    POS_RAW,
    SILVER_TRANSACTIONS,
)


def dq_report(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Report PASS or FAIL for each of the six checks on the facts and the current profiles.

    Sales must have an id, a customer, no negative amount and, for purchases, a positive quantity.
    Ids must be unique and tiers must be valid. The quality gate applies the same six checks.
    """
    profiles = current_rows(read_table(spark, tables, CUSTOMER_HISTORY))
    return checks.check_report(read_table(spark, tables, GOLD_TRANSACTIONS), profiles)


def dq_violations(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return the fact rows that fail a check.

    Feed owners can use these to correct their data. A row is listed once for each check that it
    fails, and all rows with a duplicate id are included.
    """
    return checks.TRANSACTION_CHECKS.violations(
        read_table(spark, tables, GOLD_TRANSACTIONS)
    )


def dq_issues_by_load(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Summarise check violations by ingestion date and channel.

    Distinguishes a single bad load from a recurring problem, and shows the net amount affected.
    """
    return fact_audits.issues_by_load(read_table(spark, tables, GOLD_TRANSACTIONS))


def gold_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rows that fail a check and return the cleaned fact table.

    Unblocks publication when existing defects fail the quality gate. Duplicate ids keep their
    latest version, unless it fails another check.
    """
    warehouse = create_warehouse(spark, folder, GOLD_TRANSACTIONS)
    clean_up_facts(warehouse)
    return warehouse.read(GOLD_TRANSACTIONS)


def finance_reconciliation(
    spark: SparkSession, folder: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Store and return the reconciliation of deduplicated silver against gold.

    Supports daily finance sign-off. For each sale date and channel it gives both layers' row counts
    and net sales, and whether they balance, differ or exist in only one layer.
    """
    warehouse = create_warehouse(spark, folder, SILVER_TRANSACTIONS, GOLD_TRANSACTIONS)
    fact_audits.store_reconciliation(warehouse, as_of)
    return warehouse.read(fact_audits.RECONCILIATIONS).drop("run_date")


def bronze_load_balance(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Account for every raw sales row as dropped, superseded or surviving.

    Shows that no rows are silently lost: per source and load date, the three counts add up to the
    raw row count. One row survives per id, across both channels and all dates.
    """
    pos_raw = read_table(spark, tables, POS_RAW)
    return raw_audits.reconcile_raw_loads(pos_raw, read_table(spark, tables, ECOM_RAW))


def bronze_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the raw rows that a load drops or that fail a strict load.

    Loads silently skip invalid payloads, so they are stored here for the feed owner with a reject
    reason: not a JSON object, a missing id, or an unparseable timestamp.
    """
    warehouse = create_warehouse(spark, folder, POS_RAW, ECOM_RAW, CRM_RAW)
    raw_audits.quarantine_rejects(warehouse)
    return warehouse.read(raw_audits.RAW_REJECTS)


def payload_schema_drift(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return the fields that each feed sends, and when they were first and last seen.

    Helps detect a renamed field before staging fills with nulls. No schema is assumed: every
    top-level key is counted, with its share of the feed's payloads.
    """
    raw_tables = {
        "POS": POS_RAW,
        "ECOM": ECOM_RAW,
        "CRM": CRM_RAW,
        "ERP": INVENTORY_RAW,
    }
    return raw_audits.profile_payload_fields(
        {s: read_table(spark, tables, t) for s, t in raw_tables.items()}
    )


def scd2_integrity(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return customers who lack a contiguous history with exactly one current version.

    These defects duplicate or drop sales in every join with the history. Each customer is listed
    with counts of current rows, reversed intervals, overlaps and gaps.
    """
    return history_audit.find_invalid_histories(
        read_table(spark, tables, CUSTOMER_HISTORY)
    )


def orphan_customers(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return customers who have sales but no current profile.

    Their sales are missing from every customer report. ``has_history`` distinguishes a closed
    profile from one that never arrived.
    """
    facts = read_table(spark, tables, GOLD_TRANSACTIONS)
    return fact_audits.find_customers_without_profile(
        facts, read_table(spark, tables, CUSTOMER_HISTORY)
    )


def store_volume_anomalies(
    spark: SparkSession, tables: TableSource, year: int = YEAR
) -> DataFrame:
    """Return store days whose row count suggests a missing or duplicate load.

    A day is flagged if it differs from the same-weekday mean of the previous eight weeks by more
    than four times the square root of that mean. Days with no rows are also evaluated.
    """
    return fact_audits.find_anomalous_store_days(
        read_table(spark, tables, GOLD_TRANSACTIONS), year
    )


def lookback_misses(
    spark: SparkSession, tables: TableSource, as_of: datetime = AS_OF
) -> DataFrame:
    """Return transactions that are incorrect in gold and too old for the daily merge to repair.

    They are missing from gold or newer in silver, and left the lookback window before being
    merged. ``gold_repair`` backfills them.
    """
    silver = read_table(spark, tables, SILVER_TRANSACTIONS)
    return fact_audits.find_missed_by_lookback(
        silver, read_table(spark, tables, GOLD_TRANSACTIONS), as_of
    )


def late_arrival_profile(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return the distribution of sales arrival lag for each source.

    Helps size the lookback window: counts rows by whole days between sale and ingestion, with the
    cumulative share at each lag.
    """
    return delivery_audits.compute_arrival_lags(
        read_table(spark, tables, SILVER_TRANSACTIONS)
    )


def transaction_corrections(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return an audit trail of what each correction changed.

    Explains why a figure was restated. Each delivery is compared with the previous one for its id
    and listed with the changed fields and the effect on net sales. Unchanged resends are excluded.
    """
    return delivery_audits.find_corrections(
        read_table(spark, tables, SILVER_TRANSACTIONS)
    )


def cross_source_id_collisions(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return ids used by both the POS and e-commerce feeds.

    Deduplication treats these as versions of one sale and keeps only the latest, so each row here
    is likely a lost sale. The latest amount from each source is included.
    """
    return delivery_audits.find_id_collisions(
        read_table(spark, tables, SILVER_TRANSACTIONS)
    )


def untraced_facts(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return fact rows that match no delivery in silver, such as manual edits.

    A row has no delivery, a different ingestion timestamp, or altered values. It is repairable if
    silver holds a later version for a repair to merge; otherwise no merge will ever overwrite it.
    """
    silver = read_table(spark, tables, SILVER_TRANSACTIONS)
    return fact_audits.find_unmatched_facts(
        read_table(spark, tables, GOLD_TRANSACTIONS), silver
    )


def quiet_feed_alerts(
    spark: SparkSession,
    folder: str,
    first: datetime = MONITORING_START,
    last: datetime = MONITORING_END,
) -> DataFrame:
    """Run hourly freshness checks and return the alerts raised for stale feeds.

    Checks run on a schedule, so they also detect a feed that never resumes. An alert is cleared by
    the first check that finds fresh rows.
    """
    warehouse = create_warehouse(spark, folder, *RAW_TABLES.values())
    check_feeds(warehouse, first, last)
    return warehouse.read(FEED_ALERTS)
