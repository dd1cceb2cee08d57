"""Reasons and latency for payment approvals and declines, derived from the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_business_date, millis_between
from tallyhouse.functions.json_text import (
    as_integer,
    as_text,
    as_string_array,
    parse_json_fields,
    get_json_field,
)
from tallyhouse.plans.service_views import select_entity_events
from tallyhouse.sources.lakehouse import Lakehouse

DECISIONS = ("AUTHORIZED", "DECLINED")
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def summarise_decisions(events: DataFrame) -> DataFrame:
    """Count decisions and average their risk scores by date, issuer response code and triggered risk rule.

    The response code, score and rules are extracted before deduplication to avoid shuffling full payloads.
    """
    payment_events = select_entity_events(
        events,
        "PAYMENT",
        parse_json_fields("payload", ["issuer", "risk"]).alias("payload"),
    )
    issuer = F.col("payload.issuer")
    risk = F.col("payload.risk")
    decisions = payment_events.filter(F.col("action").isin(*DECISIONS)).select(
        "audit_event_id",
        to_business_date("occurred_at").alias("business_date"),
        "action",
        as_text(get_json_field(issuer, "responseCode")).alias("response_code"),
        as_integer(get_json_field(risk, "score")).alias("score"),
        F.array_distinct(as_string_array(get_json_field(risk, "rules"))).alias("rules"),
    )
    return (
        decisions.distinct()
        .withColumn("rule_id", F.explode_outer("rules"))
        .groupBy("business_date", "action", "response_code", "rule_id")
        .agg(F.count("*").alias("event_count"), F.avg("score").alias("mean_score"))
    )


def estimate_latency_percentiles(events: DataFrame) -> DataFrame:
    """Estimate receipt-to-decision latency percentiles per business date, merging sketches to avoid a full sort."""
    action = F.col("action")
    occurred_at = F.col("occurred_at")
    payments = (
        select_entity_events(events, "PAYMENT")
        .filter(action.isin("RECEIVED", *DECISIONS))
        .groupBy("payment_id")
        .agg(
            F.min(F.when(action == "RECEIVED", occurred_at)).alias("received_at"),
            F.min(F.when(action != "RECEIVED", occurred_at)).alias("decided_at"),
        )
        .filter(F.col("decided_at") >= F.col("received_at"))
        .withColumn("latency", millis_between("received_at", "decided_at"))
    )
    estimates = F.percentile_approx(
        "latency", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return payments.groupBy(to_business_date("received_at").alias("business_date")).agg(
        F.count("*").alias("payment_count"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        F.max("latency").alias("max_ms"),
    )


def decision_explanations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Break down daily approvals and declines by issuer response code and triggered risk rule."""
    return summarise_decisions(
        Lakehouse(spark, data_dir, lake_dir).input("audit_events")
    )


def approx_decision_latency(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the daily p50, p95 and p99 payment decision latency."""
    return estimate_latency_percentiles(
        Lakehouse(spark, data_dir, lake_dir).input("audit_events")
    )
