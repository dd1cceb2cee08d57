"""Detect payments that are individually valid but hold or charge more of a cardholder's funds than they should."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import PAYMENTS
from tallyhouse.functions.common import all_not_null
from tallyhouse.functions.dates import interval_literal, millis_between
from tallyhouse.functions.money import total
from tallyhouse.operators.groups import OrderedGroups
from tallyhouse.plans.service_views import OPERATION_ORDER, select_operations
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.sources.lakehouse import Lakehouse

SALE = ("card_id", "merchant_id", "amount", "currency")


def find_duplicate_approvals(operations: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find approvals within ``max_gap`` of the previous approval for the same card, merchant, amount and currency.

    A duplicate with the same payment ID holds the funds twice. With a different ID (``new_payment``), the sale can
    also be captured twice.
    """
    approved_operations = operations.filter(F.col("approved") & all_not_null(*SALE))
    approvals = select_operations(
        approved_operations, "AUTHORIZE", "payment_id", "occurred_at", *SALE
    )
    approvals_by_sale = OrderedGroups.of(
        approvals, SALE, OPERATION_ORDER, drop_copies=True
    )
    previous_payment_id = F.col("earlier.payment_id")
    previous_time = F.col("earlier.occurred_at")
    is_duplicate = F.col("occurred_at") <= previous_time + interval_literal(max_gap)
    return (
        approvals_by_sale.with_latest_before(
            earlier=F.struct("payment_id", "occurred_at")
        )
        .rows()
        .filter(is_duplicate)
        .select(
            "operation_id",
            "payment_id",
            previous_payment_id.alias("earlier_payment_id"),
            *SALE,
            millis_between(previous_time, "occurred_at").alias("gap_ms"),
            (F.col("payment_id") != previous_payment_id).alias("new_payment"),
        )
    )


def summarise_partial_captures(payments: DataFrame) -> DataFrame:
    """Count partial captures and sum the uncaptured amount per merchant and currency."""
    uncaptured_amount = F.col("authorized_amount") - F.col("captured_amount")
    merchant_totals = (
        payments.filter(all_not_null(uncaptured_amount))
        .groupBy("merchant_id", "currency")
        .agg(
            F.count("*").alias("capture_count"),
            F.count_if(uncaptured_amount > 0).alias("partial_count"),
            total("authorized_amount").alias("authorized_amount"),
            total(uncaptured_amount).alias("unused_amount"),
        )
    )
    return merchant_totals.filter("partial_count > 0")


def duplicate_charges(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, minutes: int = 10
) -> DataFrame:
    """Find likely duplicate charges: sales resubmitted with a new idempotency key, which key checks cannot detect."""
    return find_duplicate_approvals(
        Lakehouse(spark, data_dir, lake_dir).input("payment_operations"),
        timedelta(minutes=minutes),
    )


def partial_captures(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report merchants that authorise more than they capture, placing unnecessary holds on customer funds."""
    return summarise_partial_captures(
        read_silver(Lakehouse(spark, data_dir, lake_dir), PAYMENTS)
    )
