"""Validate payment states in the audit trail against the state machine and the exported payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import PAYMENTS
from tallyhouse.functions.common import first_match, holds, any_null
from tallyhouse.operators.groups import OrderedGroups
from tallyhouse.operators.state_machine import StateMachine
from tallyhouse.plans.service_views import EVENT_ORDER, select_entity_events
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.vocabulary import PAYMENT_TRANSITIONS, PAYMENT_STATES, TERMINAL_STATES

PAYMENT_LIFE_CYCLE = StateMachine(PAYMENT_TRANSITIONS, start=None)


def find_illegal_transitions(events: DataFrame) -> DataFrame:
    """Find payment events that are illegal transitions from the previous event, whether or not that one was legal."""
    events_by_payment = OrderedGroups.of(
        select_entity_events(events, "PAYMENT"),
        ["payment_id"],
        EVENT_ORDER,
        drop_copies=True,
    )
    action = F.col("action")
    transitions = events_by_payment.with_latest_before(from_status=action).rows()
    return transitions.filter(
        ~PAYMENT_LIFE_CYCLE.allows(F.col("from_status"), action)
    ).select(
        "audit_event_id",
        "payment_id",
        "from_status",
        action.alias("to_status"),
        "occurred_at",
    )


def compare_with_export(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each payment's latest audited status with its export. STALE means the export has an earlier status."""
    audit_summary = (
        select_entity_events(events, "PAYMENT")
        .filter(F.col("action").isin(*PAYMENT_STATES))
        .groupBy("payment_id")
        .agg(
            F.max(F.struct(*EVENT_ORDER, "action")).alias("latest"),
            F.collect_set("action").alias("states"),
        )
    )
    audit_status = F.col("latest.action")
    export_status = F.col("status")
    verdict_rules = {
        "NOT_AUDITED": any_null(audit_status),
        "NOT_EXPORTED": any_null(export_status),
        "CURRENT": audit_status == export_status,
        "STALE": F.array_contains("states", export_status),
    }
    return audit_summary.join(payments, "payment_id", "full").select(
        "payment_id",
        audit_status.alias("audit_status"),
        F.col("latest.occurred_at").alias("changed_at"),
        export_status.alias("export_status"),
        holds(audit_status.isin(*TERMINAL_STATES)).alias("is_terminal"),
        first_match(verdict_rules, otherwise="CONFLICT").alias("verdict"),
    )


def illegal_transitions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find transitions in the audit trail that the payment state machine does not allow."""
    return find_illegal_transitions(
        Lakehouse(spark, data_dir, lake_dir).input("audit_events")
    )


def payment_current_state(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each payment's latest audited status and flag mismatches with the exported table."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return compare_with_export(lake.input("audit_events"), read_silver(lake, PAYMENTS))
