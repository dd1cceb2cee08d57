"""Idempotency key checks. The first request claims its key for a day, so a retry cannot move funds twice."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.common import first_match, holds, all_not_null
from tallyhouse.functions.dates import interval_literal
from tallyhouse.functions.json_text import to_canonical_json, parse_json_fields
from tallyhouse.operators.groups import OrderedGroups
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.leases import MAX_LEASE_GROUP_ROWS, assign_leases
from tallyhouse.operators.ranking import keep_first_per_key
from tallyhouse.plans.gateway.validation import PAYMENTS_ENDPOINT
from tallyhouse.policy import IDEMPOTENCY_RETENTION
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import checkpoint

MAX_KEY_LENGTH = 255
CLAIM_KEY = ("idempotency_key", "endpoint")

# Body fields that define the requested operation and are included in the request hash.
FINGERPRINT_FIELDS = (
    "cardId",
    "merchantId",
    "terminalId",
    "amount",
    "currency",
    "reason",
)


def classify_calls(
    requests: DataFrame, retention: timedelta = IDEMPOTENCY_RETENTION
) -> DataFrame:
    """Return each payment request with its ``verdict`` and the ID of the request that claimed its key."""
    payment_requests = requests.filter(F.col("endpoint").startswith(PAYMENTS_ENDPOINT))
    key = F.col("idempotency_key")
    has_valid_key = holds(key.rlike(r"\S") & (F.length(key) <= MAX_KEY_LENGTH))
    canonical_body = F.concat_ws(
        ",", *(to_canonical_json(F.col("body")[name]) for name in FINGERPRINT_FIELDS)
    )
    hashed_requests = (
        payment_requests.filter(has_valid_key)
        .withColumn("body", parse_json_fields("body", FINGERPRINT_FIELDS))
        .select(
            *CLAIM_KEY,
            "received_at",
            "request_id",
            "completed_at",
            F.sha2(canonical_body, 256).alias("request_hash"),
        )
    )
    requests_by_key = OrderedGroups.of(
        hashed_requests, CLAIM_KEY, ["received_at", "request_id"], MAX_LEASE_GROUP_ROWS
    )
    is_new = F.col("takes_lease")
    claim = F.when(is_new, F.struct("request_id", "request_hash", "completed_at"))
    verdict_rules = {
        "NEW": is_new,
        "CONFLICT": F.col("request_hash") != F.col("claim.request_hash"),
        "REPLAY": F.col("claim.completed_at") <= F.col("received_at"),
    }
    classified = (
        assign_leases(requests_by_key, retention)
        .with_latest_before(claim=claim)
        .rows()
        .select(
            *hashed_requests.columns,
            first_match(verdict_rules, otherwise="IN_PROGRESS").alias("verdict"),
            F.coalesce(claim, "claim")["request_id"].alias("claim_request_id"),
        )
    )
    return union_all(
        [
            classified,
            payment_requests.filter(~has_valid_key).select(
                "request_id", F.lit("INVALID_KEY").alias("verdict")
            ),
        ]
    )


def get_latest_claims(
    classified: DataFrame, retention: timedelta = IDEMPOTENCY_RETENTION
) -> DataFrame:
    """Return the latest claim for each key. A claim is COMPLETED if and only if ``completed_at`` is set."""
    return keep_first_per_key(
        classified.filter(F.col("verdict") == "NEW"), CLAIM_KEY, [F.desc("received_at")]
    ).select(
        *CLAIM_KEY,
        "request_id",
        "request_hash",
        F.when(all_not_null("completed_at"), "COMPLETED")
        .otherwise("IN_PROGRESS")
        .alias("status"),
        "completed_at",
        (F.col("received_at") + interval_literal(retention)).alias("expires_at"),
    )


def idempotency_verdicts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Classify requests as a first use, safe retry or conflicting reuse of their key, and store the claims."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    classified = checkpoint(classify_calls(lake.input("api_requests")))
    lake.table("gateway/claims").replace(get_latest_claims(classified))
    return classified.select("request_id", "verdict", "claim_request_id")
