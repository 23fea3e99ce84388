"""Quarantine invalid rows from the gold tables so that the valid rows can be published.

Resending a sale can correct a bad value, but never removes a duplicate or a row with a null id.
Without cleanup, those rows would block publication indefinitely. Every row ends up in either its
table or that table's quarantine, never both.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import select_constants, union_all
from tillhouse.functions.money import MONEY, total
from tillhouse.functions.sales import net_amount
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.facts import read_facts_with_quarantine
from tillhouse.quality.checks import ID_UNIQUE, PROFILE_CHECKS, TRANSACTION_CHECKS
from tillhouse.quality.gate import get_published_snapshot
from tillhouse.sources.sales import latest_versions
from tillhouse.storage.scratch import scratch_tables
from tillhouse.storage.table import INSERTED, REMOVED
from tillhouse.storage.warehouse import Warehouse
from tillhouse.tables import (
    GOLD_LAYER,
    GOLD_PROFILES,
    GOLD_QUARANTINE,
    GOLD_TRANSACTIONS,
    PROFILE_QUARANTINE,
)


def _symmetric_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    signed_df = left_df.withColumn("sign", F.lit(1)).unionByName(
        right_df.withColumn("sign", F.lit(-1))
    )
    count_diffs_df = signed_df.groupBy(*left_df.columns).agg(
        F.sum("sign").alias("balance")
    )
    return count_diffs_df.filter("balance != 0").drop("balance")


def clean_up_facts(warehouse: Warehouse) -> None:
    """Move invalid fact rows to quarantine, recording the checks they failed.

    For a duplicate id, one row of the latest version is kept if it passes the other checks. Merges
    still treat the quarantine as part of the table: they never restore a version that it contains
    or supersedes, and a newer version replaces the quarantined row.
    """
    with warehouse.draft() as draft, scratch_tables(warehouse.spark) as materialise:
        valid_df, invalid_df = TRANSACTION_CHECKS.split(
            read_facts_with_quarantine(draft.before, flag="withheld")
        )
        invalid_df = materialise(invalid_df)
        failures_df = invalid_df.drop("withheld")
        is_duplicate = F.array_contains("failed_checks", ID_UNIQUE)
        duplicates_df = failures_df.filter(is_duplicate)
        valid_latest_df, _ = TRANSACTION_CHECKS.split(
            materialise(latest_versions(duplicates_df.drop("failed_checks")))
        )
        rejected_duplicates_df = duplicates_df.exceptAll(
            valid_latest_df.withColumn("failed_checks", F.lit([ID_UNIQUE]))
        )
        desired_quarantine_df = failures_df.filter(~is_duplicate).union(
            materialise(rejected_duplicates_df)
        )
        current_quarantine_df = draft.read(GOLD_QUARANTINE)
        # Wrap the key in a struct to make the join null-safe.
        version_key = F.struct(*GOLD_TRANSACTIONS.identity).alias("version")
        changed_keys_df = materialise(
            _symmetric_difference(desired_quarantine_df, current_quarantine_df)
            .select(version_key)
            .distinct()
        )
        # A valid row has a unique id, so it never moves unless it is currently quarantined.
        fact_removals_df = GOLD_TRANSACTIONS.conform(invalid_df.filter("NOT withheld"))
        fact_inserts_df = (
            valid_df.filter("withheld").drop("withheld").union(valid_latest_df)
        )
        changes_by_table = {
            GOLD_TRANSACTIONS: (fact_removals_df, fact_inserts_df),
            GOLD_QUARANTINE: (current_quarantine_df, desired_quarantine_df),
        }
        for table, (removals_df, inserts_df) in changes_by_table.items():
            dfs_by_action = {REMOVED: removals_df, INSERTED: inserts_df}
            changes_df = union_all(
                df.select("*", version_key, F.lit(action).alias("action"))
                for action, df in dfs_by_action.items()
            )
            draft.amend(
                table,
                materialise(
                    lookup_join(changes_df, changed_keys_df, ["version"], "left_semi")
                ),
            )


def clean_up_profiles(warehouse: Warehouse) -> None:
    """Move invalid profiles to quarantine until the next profile refresh."""
    with warehouse.draft() as draft:
        valid_df, invalid_df = PROFILE_CHECKS.split(draft.read(GOLD_PROFILES))
        if not invalid_df.isEmpty():
            draft.replace(GOLD_PROFILES, valid_df)
            draft.append(PROFILE_QUARANTINE, invalid_df)


def publication_report(warehouse: Warehouse) -> DataFrame:
    """Return a single row showing whether the latest gold tables are published.

    The row also includes the published snapshot's table metrics and quarantine counts.
    """
    latest_snapshot = warehouse.snapshot()
    published_snapshot = get_published_snapshot(warehouse)
    is_current = all(
        published_snapshot.segments(table) == latest_snapshot.segments(table)
        for table in GOLD_LAYER
    )
    metrics = {
        "fact_rows": (GOLD_TRANSACTIONS, F.count("*")),
        "quarantined_facts": (GOLD_QUARANTINE, F.count("*")),
        "net_amount": (GOLD_TRANSACTIONS, total(net_amount()).cast(MONEY)),
        "profile_rows": (GOLD_PROFILES, F.count("*")),
        "quarantined_profiles": (PROFILE_QUARANTINE, F.count("*")),
        "active_profiles": (GOLD_PROFILES, F.count_if("is_active")),
    }
    metric_columns = (
        published_snapshot.read(table).agg(agg_expr).scalar().alias(name)
        for name, (table, agg_expr) in metrics.items()
    )
    is_published = F.lit(published_snapshot.version > 0 and is_current).alias(
        "published"
    )
    return select_constants(warehouse.spark, is_published, *metric_columns)
