"""Audit charged fees against the fee schedule and measure the error from rounding each fee independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import CLEARING, FEE_COLUMNS, PAYMENTS
from tallyhouse.functions.common import any_of, all_not_null
from tallyhouse.functions.money import MONEY_TOTAL_TYPE, calculate_fee, total
from tallyhouse.operators.rules import find_violations
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.plans.clearing.fees import with_shares
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.policy import DEFAULT_RATES, FeeRates
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import measure


def audit_fees(
    clearing: DataFrame, merchants: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one row per complete record and violated rule, with the overcharge against the merchant's fee schedule."""
    complete_records = clearing.filter(
        all_not_null("currency", "transaction_type", *CLEARING.money)
    )
    records_with_mcc = salted_lookup(
        complete_records, measure(merchants.select("merchant_id", "mcc")), "merchant_id"
    )
    is_refund = F.col("transaction_type") == "REFUND"
    rules = {
        "GROSS_SIGN": is_refund != (F.col("gross_amount") < 0),
        "FEE_SIGN": F.when(is_refund, F.greatest(*FEE_COLUMNS) > 0).otherwise(
            F.least(*FEE_COLUMNS) < 0
        ),
        "OFF_SCHEDULE": any_of(
            F.col(name) != F.col(f"due_{name}") for name in FEE_COLUMNS
        ),
    }
    overcharge = sum(F.col(name) - F.col(f"due_{name}") for name in FEE_COLUMNS).cast(
        MONEY_TOTAL_TYPE
    )
    violations = find_violations(
        with_shares(records_with_mcc, "gross_amount", categories, prefix="due_"),
        rules,
        name="problem",
    )
    return violations.select(
        "clearing_record_id",
        "problem",
        "merchant_id",
        "currency",
        overcharge.alias("overcharge"),
    )


def compute_rounding_differences(
    payments: DataFrame, rates: FeeRates = DEFAULT_RATES
) -> DataFrame:
    """Compare the sum of independently rounded fees and margin with the merchant discount, per date and currency."""
    discount, interchange, scheme, margin = (
        calculate_fee("captured_amount", F.lit(rate))
        for rate in (rates.discount, rates.interchange, rates.scheme, rates.margin)
    )
    captured_payments = payments.filter(F.col("captured_amount") > 0).withColumns(
        {"discount": discount, "leak": interchange + scheme + margin - discount}
    )
    rounding_diff = F.col("leak")
    return captured_payments.groupBy("business_date", "currency").agg(
        F.count("*").alias("payment_count"),
        F.count_if(rounding_diff != 0).alias("leaking_count"),
        total("discount").alias("discount_total"),
        total(rounding_diff, rounding_diff > 0).alias("money_created"),
        total(-rounding_diff, rounding_diff < 0).alias("money_lost"),
        total(rounding_diff).alias("net_leak"),
    )


def clearing_fee_audit(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Audit delivered clearing records for incorrect signs and fees that differ from the merchant's fee schedule."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return audit_fees(
        read_silver(lake, CLEARING),
        lake.input("merchants"),
        lake.input("merchant_categories"),
    )


def fee_rounding_leak(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Measure the rounding gains and losses that would arise if the acquirer's margin were not the residual."""
    return compute_rounding_differences(
        read_silver(Lakehouse(spark, data_dir, lake_dir), PAYMENTS)
    )
