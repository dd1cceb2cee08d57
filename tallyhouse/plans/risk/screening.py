"""Usability and risk checks applied to an authorisation request before it is sent to the issuer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.common import (
    ColumnOrName,
    all_matches,
    as_column,
    first_match,
    holds,
    any_null,
    all_not_null,
    map_values,
)
from tallyhouse.functions.dates import (
    to_business_date,
    business_window,
    card_expired_on,
    timestamp_literal,
    interval_literal,
    current_run_timestamp,
)
from tallyhouse.functions.money import MONEY_TOTAL_TYPE, is_yen
from tallyhouse.operators.groups import OrderedGroups
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.operators.timeline import Contribution, with_active_totals
from tallyhouse.plans.cards.life_cycle import read_current_cards
from tallyhouse.plans.service_views import OPERATION_ORDER, select_operations, terminals
from tallyhouse.policy import DEFAULT_LIMITS, RiskLimits
from tallyhouse.sources.lakehouse import Lakehouse

VELOCITY_PERIOD = timedelta(hours=1)

# Risk score points per rule. One exceeded limit triggers a review; two, or an unusable card, trigger a decline.
RULE_POINTS = {
    "AMOUNT_CEILING": 50,
    "VELOCITY_COUNT": 40,
    "VELOCITY_VALUE": 40,
    "CARD_NOT_USABLE": 100,
}
DECLINE_THRESHOLD = 80
MAX_SCORE = 100

# The API error code for each rejection reason.
ERROR_CODES = {
    "CARD_NOT_FOUND": "ENTITY_NOT_FOUND",
    "MERCHANT_NOT_FOUND": "ENTITY_NOT_FOUND",
    "TERMINAL_NOT_FOUND": "ENTITY_NOT_FOUND",
    "CARD_NOT_ACTIVE": "CARD_NOT_USABLE",
    "CARD_EXPIRED": "CARD_NOT_USABLE",
    "MERCHANT_NOT_ACTIVE": "BUSINESS_RULE_VIOLATION",
}


def positive_yen_amount() -> Column:
    """Return the amount that counts towards JPY limits, or null unless it is a positive JPY amount."""
    return F.when(is_yen() & (F.col("amount") > 0), F.col("amount"))


def card_rejection_rules(
    status: ColumnOrName, business_date: ColumnOrName
) -> dict[str, Column]:
    """Return the rejection rules for an existing card on a business date, in priority order."""
    return {
        "CARD_NOT_ACTIVE": as_column(status) != "ACTIVE",
        "CARD_EXPIRED": card_expired_on(business_date),
    }


def _with_card(
    requests: DataFrame, cards: DataFrame, keys_like: DataFrame
) -> DataFrame:
    card_states = cards.select(
        "card_id", F.col("status").alias("card_status"), "expiry_year", "expiry_month"
    )
    enriched = salted_lookup(requests, card_states, "card_id", keys_like=keys_like)
    return enriched.withColumn("business_date", to_business_date("occurred_at"))


def decide_usability(
    operations: DataFrame, cards: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Label each distinct authorisation request USABLE or with its first failed card, merchant or terminal check."""
    required_columns = (
        "payment_id",
        "card_id",
        "merchant_id",
        "terminal_id",
        "occurred_at",
    )
    raw_requests = select_operations(operations, "AUTHORIZE", *required_columns)
    merchant_statuses = merchants.select(
        "merchant_id", F.col("status").alias("merchant_status")
    )
    known_terminals = (
        terminals(merchants)
        .select("terminal_id", F.lit(True).alias("listed"))
        .distinct()
    )
    rejection_rules = {
        "CARD_NOT_FOUND": any_null("card_status"),
        "MERCHANT_NOT_FOUND": any_null("merchant_status"),
        "TERMINAL_NOT_FOUND": all_not_null("terminal_id") & any_null("listed"),
        **card_rejection_rules("card_status", "business_date"),
        "MERCHANT_NOT_ACTIVE": F.col("merchant_status") != "ACTIVE",
    }
    requests = salted_lookup(
        _with_card(raw_requests.distinct(), cards, raw_requests),
        merchant_statuses,
        "merchant_id",
        keys_like=raw_requests,
    )
    decisions = salted_lookup(
        requests, known_terminals, "terminal_id", keys_like=raw_requests
    ).select(
        "operation_id",
        "payment_id",
        "business_date",
        first_match(rejection_rules, otherwise="USABLE").alias("decision"),
    )
    return decisions.withColumn("error_code", map_values("decision", ERROR_CODES))


def apply_risk_rules(
    operations: DataFrame, cards: DataFrame, limits: RiskLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return card velocity, fired rules, risk score and decision for each distinct authorisation with a card ID."""
    requests = select_operations(
        operations,
        "AUTHORIZE",
        "card_id",
        "occurred_at",
        positive_yen_amount().alias("yen"),
    )
    per_card = OrderedGroups.of(
        requests.filter(all_not_null("card_id")),
        ["card_id"],
        OPERATION_ORDER,
        drop_copies=True,
    )
    _, day_end = business_window(to_business_date("occurred_at"))
    velocity_metrics = {
        "hour_count": Contribution(
            F.lit(1), until=F.col("occurred_at") + interval_literal(VELOCITY_PERIOD)
        ),
        "day_value": Contribution(F.col("yen"), until=day_end),
    }
    rules = {
        "AMOUNT_CEILING": F.col("yen") > limits.amount_ceiling,
        "VELOCITY_COUNT": F.col("hour_count") > limits.hourly_count,
        "VELOCITY_VALUE": F.col("day_value") > limits.daily_value,
        "CARD_NOT_USABLE": ~holds(
            (F.col("card_status") == "ACTIVE") & ~card_expired_on("business_date")
        ),
    }
    points = sum(
        F.when(condition, RULE_POINTS[name]).otherwise(0)
        for name, condition in rules.items()
    )
    scored = _with_card(
        with_active_totals(per_card, velocity_metrics), cards, requests
    ).withColumns(
        {
            "rules_fired": all_matches(rules),
            "risk_score": F.least(points, F.lit(MAX_SCORE)),
        }
    )
    score = F.col("risk_score")
    decision = first_match(
        {"DECLINE": score >= DECLINE_THRESHOLD, "REVIEW": score > 0},
        otherwise="APPROVE",
    )
    return scored.select(
        "operation_id",
        "card_id",
        "hour_count",
        F.col("day_value").cast(MONEY_TOTAL_TYPE),
        "rules_fired",
        decision.alias("decision"),
        score,
        "occurred_at",
        "business_date",
    )


def usability_decisions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Decide for every authorisation request whether its card and merchant may transact."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return decide_usability(
        lake.input("payment_operations"),
        read_current_cards(lake),
        lake.input("merchants"),
    )


def risk_decisions(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    amount_ceiling: int = DEFAULT_LIMITS.amount_ceiling,
    hourly_count: int = DEFAULT_LIMITS.hourly_count,
    daily_value: int = DEFAULT_LIMITS.daily_value,
) -> DataFrame:
    """Screen authorisations against the risk limits and persist each decision for auditability."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    limits = RiskLimits(amount_ceiling, hourly_count, daily_value)
    decisions = apply_risk_rules(
        lake.input("payment_operations"), read_current_cards(lake), limits
    )
    stored = lake.store(
        "risk/decisions",
        decisions.withColumn("decided_at", timestamp_literal(current_run_timestamp())),
        "business_date",
    )
    return stored.drop("occurred_at", "business_date", "decided_at")
