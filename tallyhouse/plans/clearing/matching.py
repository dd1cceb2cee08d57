"""Reconcile payments with their clearing records and ledger entries.

Records and entries are aggregated per payment before joining to avoid row fan-out and join skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import CLEARING, FEE_COLUMNS, LEDGER_ENTRIES, PAYMENTS
from tallyhouse.functions.common import (
    any_of,
    differs_or_null,
    first_match,
    any_null,
    all_not_null,
)
from tallyhouse.functions.money import (
    MONEY_TOTAL_TYPE,
    exact_sum,
    zero_if_null,
    signed_amount,
)
from tallyhouse.plans.clearing.fees import with_shares
from tallyhouse.plans.exception_queue import open_exceptions
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.vocabulary import CLEARED_STATES


def find_coverage_gaps(payments: DataFrame, clearing: DataFrame) -> DataFrame:
    """Find cleared payments with no clearing record, and clearing records with no cleared payment."""
    record_counts = (
        clearing.filter(all_not_null("payment_id"))
        .groupBy("payment_id")
        .agg(F.count("*").alias("records"))
    )
    is_cleared = F.col("status").isin("CLEARED", "SETTLED")
    gap_rules = {
        "NOT_IN_CLEARING": is_cleared & any_null("records"),
        "NO_PAYMENT": any_null("status"),
        "PAYMENT_NOT_CLEARED": ~is_cleared & all_not_null("records"),
    }
    classified = payments.join(record_counts, "payment_id", "full").select(
        "payment_id",
        first_match(gap_rules).alias("problem"),
        "status",
        zero_if_null("records").alias("clearing_records"),
    )
    return classified.filter(all_not_null("problem"))


def find_purchase_mismatches(
    payments: DataFrame, clearing: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compare payments with purchase records and return the first failed check for each mismatched payment ID."""
    purchases = (
        clearing.filter(
            all_not_null("payment_id") & (F.col("transaction_type") == "PURCHASE")
        )
        .groupBy("payment_id")
        .agg(
            F.count("*").alias("records"),
            F.max("currency").alias("cleared_currency"),
            exact_sum("gross_amount").alias("cleared_amount"),
            *(F.sum(fee).alias(fee) for fee in FEE_COLUMNS),
        )
    )
    joined = with_shares(
        payments.join(purchases, "payment_id", "full"),
        "captured_amount",
        categories,
        prefix="due_",
    )
    expects_record = F.col("status").isin(*CLEARED_STATES)
    mismatch_rules = {
        "MISSING_RECORD": any_null("records"),
        "MISSING_PAYMENT": any_null("status"),
        "DUPLICATE": F.col("records") > 1,
        "STATUS_MISMATCH": ~expects_record,
        "CURRENCY_MISMATCH": differs_or_null("currency", "cleared_currency"),
        "AMOUNT_MISMATCH": differs_or_null("captured_amount", "cleared_amount"),
        "FEE_MISMATCH": any_of(
            differs_or_null(fee, f"due_{fee}") for fee in FEE_COLUMNS
        ),
    }
    classified = joined.filter(expects_record | all_not_null("records")).select(
        "payment_id",
        first_match(mismatch_rules).alias("problem"),
        zero_if_null("records").alias("record_count"),
        "captured_amount",
        "cleared_amount",
    )
    return classified.filter(all_not_null("problem"))


def reconcile_three_way(
    payments: DataFrame, clearing: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compare each cleared payment's net amount across the payment record, the clearing files and the ledger."""
    join_keys = ["payment_id", "currency"]
    affects_principal = F.col("journal_type").isin("CAPTURE", "REFUND", "REVERSAL")
    issuer_entries = entries.filter(
        (F.col("account_code") == "DUE_FROM_ISSUER") & affects_principal
    )
    net_amounts = (
        payments.filter(F.col("status").isin(*CLEARED_STATES))
        .join(
            clearing.groupBy(join_keys).agg(
                exact_sum("gross_amount").alias("clearing_net")
            ),
            join_keys,
            "left",
        )
        .join(
            issuer_entries.groupBy(join_keys).agg(
                exact_sum(signed_amount()).alias("ledger_net")
            ),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            (zero_if_null("captured_amount") - zero_if_null("refunded_amount"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("payment_net"),
            *(
                zero_if_null(name).alias(name)
                for name in ("clearing_net", "ledger_net")
            ),
        )
    )
    clearing_matches, ledger_matches = (
        F.col(name) == F.col("payment_net") for name in ("clearing_net", "ledger_net")
    )
    verdict_rules = {
        "MATCHED": clearing_matches & ledger_matches,
        "CLEARING_DIFFERS": ledger_matches,
        "LEDGER_DIFFERS": clearing_matches,
    }
    return net_amounts.withColumn(
        "verdict", first_match(verdict_rules, otherwise="BOTH_DIFFER")
    )


def find_clearing_exceptions(lake: Lakehouse) -> DataFrame:
    payments = read_silver(lake, PAYMENTS)
    clearing = read_silver(lake, CLEARING)
    return find_purchase_mismatches(
        payments, clearing, lake.input("merchant_categories")
    )


def clearing_coverage(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check that every cleared payment has a clearing record, and vice versa."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return find_coverage_gaps(read_silver(lake, PAYMENTS), read_silver(lake, CLEARING))


def clearing_exceptions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reconcile payments with their delivered purchase records, and open an exception for each new mismatch."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return open_exceptions(
        lake, "clearing", find_clearing_exceptions(lake), ["payment_id", "problem"]
    )


def three_way_match(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check that each cleared payment's net amount matches across the payment record, clearing files and ledger."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return reconcile_three_way(
        *(
            read_silver(lake, dataset)
            for dataset in (PAYMENTS, CLEARING, LEDGER_ENTRIES)
        )
    )
