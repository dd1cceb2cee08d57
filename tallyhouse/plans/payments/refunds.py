"""Validate refunds. A payment may have multiple partial refunds, but their total cannot exceed the captured amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import PAYMENTS
from tallyhouse.functions.common import first_match, holds, any_null, not_in
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.operators.allowance import ALLOWANCE_ROWS, draw_down
from tallyhouse.operators.groups import OrderedGroups
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.service_views import OPERATION_ORDER, select_operations
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import measure


def validate_refunds(operations: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each distinct refund request with its verdict and the payment's inclusive running total of accepted refunds."""
    requests = select_operations(
        operations, "REFUND", "payment_id", "occurred_at", "amount", "currency"
    ).distinct()
    payment_lookup = payments.select(
        "payment_id",
        "status",
        "captured_amount",
        F.col("currency").alias("payment_currency"),
    )
    amount = F.col("amount")
    captured_amount = F.col("captured_amount")
    is_accepted = F.col("granted")
    rejection_rules = {
        "NO_PAYMENT": any_null("status"),
        "CURRENCY_MISMATCH": F.col("currency") != F.col("payment_currency"),
        "NOT_SETTLED": not_in("status", ("SETTLED", "REFUNDED"))
        | any_null(captured_amount),
        "NOT_POSITIVE": ~holds(amount > 0),
    }
    validated_requests = lookup_join(requests, payment_lookup, "payment_id").select(
        "payment_id",
        *OPERATION_ORDER,
        amount,
        captured_amount,
        first_match(rejection_rules).alias("refusal"),
    )
    requests_by_payment = OrderedGroups.of(
        measure(validated_requests), ["payment_id"], OPERATION_ORDER, ALLOWANCE_ROWS
    )
    cumulative_refunded = F.col("drawn_before") + F.when(is_accepted, amount).otherwise(
        0
    )
    return (
        draw_down(
            requests_by_payment, F.when(any_null("refusal"), amount), captured_amount
        )
        .rows()
        .select(
            "operation_id",
            "payment_id",
            F.coalesce(
                "refusal", F.when(is_accepted, "ACCEPTED").otherwise("OVER_CAP")
            ).alias("verdict"),
            cumulative_refunded.cast(MONEY_TYPE).alias("refunded_after"),
            (is_accepted & (cumulative_refunded == captured_amount)).alias("completes"),
        )
    )


def refund_cap_check(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check refund requests in order against the captured amount. Rejected requests do not count towards the cap."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return validate_refunds(
        lake.input("payment_operations"), read_silver(lake, PAYMENTS)
    )
