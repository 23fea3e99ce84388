"""The six data quality checks shared by reports, the publication gate and the stream monitor."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_all
from tillhouse.operators.lookup import (
    MAX_BROADCAST_BYTES,
    lookup_join,
    broadcast_if_small,
)
from tillhouse.operators.sieve import split_by_bloom_filter

# Check names as they appear in reports and alerts.
ID_NOT_NULL = "transactions_transaction_id_not_null"
CUSTOMER_NOT_NULL = "transactions_customer_id_not_null"
AMOUNT_NOT_NEGATIVE = "transactions_sale_amount_non_negative"
QUANTITY_POSITIVE = "transactions_quantity_positive"
ID_UNIQUE = "transactions_no_duplicate_transaction_id"
TIER_VALID = "customer_profiles_loyalty_tier_valid"

# This many duplicate values, at up to about 100 bytes each, can be broadcast without a Bloom filter.
FEW_REPEATS = MAX_BROADCAST_BYTES // 128


@dataclass(frozen=True)
class CheckSuite:
    """Data quality checks for one table, keyed by check name.

    ``offends`` maps each name to a SQL predicate that is true for invalid rows; a null result passes.
    ``unique`` maps each name to a column that must be unique; repeated nulls count as duplicates.
    """

    offends: Mapping[str, str]
    unique: Mapping[str, str] = field(default_factory=dict)

    def issue_counts(self, rows: DataFrame) -> DataFrame:
        """Count failures per row-level check in one pass, and duplicate values per uniqueness check."""
        counts = [
            _issue_count_struct(name, F.count_if(F.expr(rule)))
            for name, rule in self.offends.items()
        ]
        count_dfs = [rows.agg(F.array(*counts).alias("counts"))] + [
            _find_duplicate_values(rows, column).agg(
                F.array(_issue_count_struct(name, F.count("*"))).alias("counts")
            )
            for name, column in self.unique.items()
        ]
        return union_all(count_dfs).select(F.inline("counts"))

    def _with_failed(self, rows: DataFrame) -> DataFrame:
        failed_checks = [
            F.when(F.expr(rule), name) for name, rule in self.offends.items()
        ]
        flagged_df = rows
        for name, column in self.unique.items():
            duplicates_df = broadcast_if_small(_find_duplicate_values(rows, column))
            # Wrap the key in a struct to make the join null-safe.
            join_key = F.struct(column).alias("_value")
            lookup_df = duplicates_df.select(join_key, F.lit(name).alias(name))
            candidates_df, unique_df = split_by_bloom_filter(
                flagged_df, duplicates_df, [column], duplicates_df.count(), FEW_REPEATS
            )
            joined_df = lookup_join(
                candidates_df.withColumn("_value", join_key), lookup_df, ["_value"]
            )
            flagged_df = union_all([joined_df.drop("_value"), unique_df])
            failed_checks.append(F.col(name))
        is_valid = F.coalesce(*failed_checks).isNull().alias("passes")
        return flagged_df.select(
            *rows.columns, F.array(*failed_checks).alias("failed"), is_valid
        )

    def violations(self, rows: DataFrame) -> DataFrame:
        """Return one row per input row and failed check, including every occurrence of a duplicate."""
        return (
            self._with_failed(rows)
            .filter(~F.col("passes"))
            .select(F.explode("failed").alias("check_name"), *rows.columns)
            .filter(F.col("check_name").isNotNull())
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into valid rows and invalid rows with their ``failed_checks``."""
        flagged_df = self._with_failed(rows)
        is_valid = F.col("passes")
        failed_checks = F.array_compact("failed").alias("failed_checks")
        invalid_df = flagged_df.filter(~is_valid).select(*rows.columns, failed_checks)
        return flagged_df.filter(is_valid).select(rows.columns), invalid_df


def _issue_count_struct(name: str, count: Column) -> Column:
    return F.struct(F.lit(name).alias("check_name"), count.alias("issue_count"))


def _find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(column).count().filter(F.col("count") > 1).select(column)


TRANSACTION_CHECKS = CheckSuite(
    offends={
        ID_NOT_NULL: "transaction_id IS NULL",
        CUSTOMER_NOT_NULL: "customer_id IS NULL",
        AMOUNT_NOT_NEGATIVE: "sale_amount < 0",
        QUANTITY_POSITIVE: "NOT is_return AND coalesce(quantity, 0) <= 0",
    },
    unique={ID_UNIQUE: "transaction_id"},
)

# The loyalty programme has three tiers; a null tier is also valid.
PROFILE_CHECKS = CheckSuite(
    offends={TIER_VALID: "loyalty_tier NOT IN ('Gold', 'Silver', 'Bronze')"}
)


def status(issue_count: Column) -> Column:
    """Return PASS if the issue count is zero, otherwise FAIL."""
    return F.when(issue_count == 0, "PASS").otherwise("FAIL")


def check_report(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each check's status and issue count, ordered by PASS first, then descending count."""
    counts_df = TRANSACTION_CHECKS.issue_counts(transactions).unionByName(
        PROFILE_CHECKS.issue_counts(profiles)
    )
    return (
        counts_df.select(
            "check_name", status(F.col("issue_count")).alias("status"), "issue_count"
        )
        .repartition(1)
        .sortWithinPartitions(F.desc("status"), F.desc("issue_count"), "check_name")
    )
