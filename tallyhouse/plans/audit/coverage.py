"""Check that every payment status change caused by an operation has exactly one audit event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.common import first_match, all_not_null
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.payments.replay import judge_operations
from tallyhouse.plans.service_views import select_entity_events
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.vocabulary import AUTHORIZED_STATES

# Statuses reachable only through an operation. The service can decline, fail or expire a payment without one.
OPERATION_STATES = (*AUTHORIZED_STATES, "REVERSED", "REFUNDED")


def find_audit_gaps(validated_operations: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile accepted operations with audit events per payment and status, and return the mismatches."""
    transitions = validated_operations.filter(
        F.col("verdict") == "ACCEPTED"
    ).withColumnRenamed("status_after", "status")
    audited = select_entity_events(events, "PAYMENT").select(
        "audit_event_id", "payment_id", F.col("action").alias("status")
    )
    mismatch_rules = {
        "NOT_AUDITED": F.count("audit_event_id") == 0,
        "NO_OPERATION": F.count("operation_id") == 0,
        "AUDITED_AGAIN": F.count("audit_event_id") > 1,
    }
    return (
        union_all([transitions, audited.distinct()])
        .filter(F.col("status").isin(*OPERATION_STATES))
        .groupBy("payment_id", "status")
        .agg(
            first_match(mismatch_rules).alias("problem"),
            F.count("audit_event_id").alias("event_count"),
        )
        .filter(all_not_null("problem"))
    )


def audit_coverage(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find status changes with missing or duplicate audit events, and audit events with no matching operation."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return find_audit_gaps(
        judge_operations(lake.input("payment_operations")), lake.input("audit_events")
    )
