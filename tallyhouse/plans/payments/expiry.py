"""Expire uncaptured authorisations. A hold moves no funds, so releasing it posts no ledger entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import PAYMENTS
from tallyhouse.functions.dates import DAY, timestamp_literal, interval_literal
from tallyhouse.functions.ids import id_shard, uuid7
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.policy import RETAIL_VALIDITY, TRAVEL_VALIDITY
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.table import Table

SWEPT_PAYMENTS = "payments/swept"
EXPIRY_EVENTS = "audit/expiry_events"


def with_expiry(payments: DataFrame, categories: DataFrame, as_of: str) -> DataFrame:
    """Return AUTHORIZED payments with their expiry time, ``new_status`` and released amount."""
    authorized = lookup_join(
        payments.filter(F.col("status") == "AUTHORIZED"),
        categories.select("mcc", "travel"),
        "mcc",
    )
    validity_days = F.when(F.col("travel"), TRAVEL_VALIDITY.days).otherwise(
        RETAIL_VALIDITY.days
    )
    expires_at = F.col("authorized_at") + interval_literal(DAY) * validity_days
    is_expired = expires_at < timestamp_literal(as_of)
    return authorized.withColumns(
        {
            "validity_days": validity_days,
            "expires_at": expires_at,
            "new_status": F.when(is_expired, "EXPIRED").otherwise("AUTHORIZED"),
            "released_amount": zero_if_null(
                F.when(is_expired, F.col("authorized_amount"))
            ),
        }
    )


def expiry_events(expired_payments: DataFrame, as_of: str) -> DataFrame:
    """Build one audit event per expiry. IDs depend only on the payment and expiry time, so reruns are idempotent."""
    return expired_payments.select(
        uuid7("expires_at", "payment_id", "new_status").alias("audit_event_id"),
        F.coalesce("correlation_id", "payment_id").alias("correlation_id"),
        F.lit("PAYMENT").alias("entity_type"),
        F.col("payment_id").alias("entity_id"),
        F.col("new_status").alias("action"),
        F.lit("SYSTEM").alias("actor_type"),
        F.lit("expiry-sweep").alias("actor_id"),
        F.format_string("not captured within %d days", "validity_days").alias("reason"),
        F.to_json(F.struct("released_amount", "currency")).alias("payload"),
        timestamp_literal(as_of).alias("occurred_at"),
        timestamp_literal(as_of).alias("published_at"),
    )


def _swept_payments_table(lake: Lakehouse) -> Table:
    """Return the payments copy that sweeps update in place of Silver, reloading it when Bronze has new data."""
    table = lake.table(SWEPT_PAYMENTS, id_shard("payment_id"))
    if not lake.current(SWEPT_PAYMENTS, [PAYMENTS]):
        watermarks = lake.bronze_marks([PAYMENTS])
        table.replace(read_silver(lake, PAYMENTS), "LOAD", watermarks)
    return table


def authorization_expiry_sweep(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    as_of: str = "2026-04-23T00:00:00",
) -> DataFrame:
    """Expire and audit authorisations still uncaptured after 7 days (30 for travel), as of a UTC timestamp."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    table = _swept_payments_table(lake)
    payments = table.read()
    payments_with_expiry = with_expiry(
        payments, lake.input("merchant_categories"), as_of
    )
    expired_payments = payments_with_expiry.filter(F.col("new_status") == "EXPIRED")
    # Write audit events first: if the run fails before the upsert, a retry finds the same payments and event IDs.
    lake.table(EXPIRY_EVENTS).append_new(
        expiry_events(expired_payments, as_of), ["audit_event_id"]
    )
    table.upsert(
        expired_payments.withColumn("status", F.col("new_status")).select(
            payments.columns
        ),
        PAYMENTS.key,
    )
    return payments_with_expiry.select(
        "payment_id",
        "validity_days",
        "expires_at",
        "new_status",
        "released_amount",
        "currency",
    )
