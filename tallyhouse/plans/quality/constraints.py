"""Validate the payment service's row-level database constraints with a single scan per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import vocabulary
from tallyhouse.contract import PAYMENTS
from tallyhouse.functions.cards import MASKED_PAN_PATTERN
from tallyhouse.functions.common import any_of, any_null, not_in, all_not_null
from tallyhouse.functions.dates import EXPIRY_YEARS
from tallyhouse.functions.money import has_valid_minor_units
from tallyhouse.functions.text import (
    COUNTRY_PATTERN,
    CURRENCY_PATTERN,
    EMAIL_PATTERN,
    MCC_PATTERN,
    matches,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.rules import find_violations
from tallyhouse.plans.clearing.fees import rate_problems
from tallyhouse.plans.service_views import terminals
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.sources.lakehouse import Lakehouse

MAX_REASON_LENGTH = 200


def check_payments(payments: DataFrame) -> DataFrame:
    """Return one row per Silver payment and violated constraint."""
    authorized, captured, refunded = map(
        F.col, ("authorized_amount", "captured_amount", "refunded_amount")
    )
    status, authorized_at, captured_at = map(
        F.col, ("status", "authorized_at", "captured_at")
    )
    rules = {
        "AMOUNT_NOT_POSITIVE": F.col("amount") <= 0,
        "AUTHORIZED_RANGE": authorized <= 0,
        "CAPTURED_RANGE": (captured <= 0)
        | (all_not_null(captured) & any_null(authorized)),
        "REFUNDED_RANGE": any_null(refunded)
        | (refunded < 0)
        | ((refunded > 0) & any_null(captured)),
        "MINOR_UNITS": any_of(~has_valid_minor_units(name) for name in PAYMENTS.money),
        "CAPTURE_MISSING": status.isin(*vocabulary.CAPTURED_STATES)
        & any_null(captured, captured_at),
        "AUTHORIZATION_MISSING": status.isin(*vocabulary.AUTHORIZED_STATES)
        & any_null(authorized, authorized_at),
        "RISK_DECISION": not_in("risk_decision", vocabulary.RISK_DECISIONS),
        "RISK_SCORE": ~F.col("risk_score").between(0, 100),
        "MCC_SHAPE": ~matches("mcc", MCC_PATTERN),
        "TIME_ORDER": (
            (authorized_at < F.col("created_at"))
            | (captured_at < authorized_at)
            | (all_not_null(captured_at) & any_null(authorized_at))
        ),
    }
    return find_violations(payments, rules).select(
        "payment_id", "violation", "source_file"
    )


def check_operations(operations: DataFrame) -> DataFrame:
    """Return one row per operation and violated constraint. Only violations are shuffled for deduplication."""
    operation_type = F.col("operation_type")
    rules = {
        "UNKNOWN_TYPE": not_in(operation_type, vocabulary.OPERATION_TYPES),
        "AMOUNT_MISSING": operation_type.isin("AUTHORIZE", "REFUND")
        & any_null("amount"),
        "AMOUNT_NOT_POSITIVE": F.col("amount") <= 0,
        "MINOR_UNITS": all_not_null("currency") & ~has_valid_minor_units("amount"),
        "CURRENCY_SHAPE": ~matches("currency", CURRENCY_PATTERN),
        "AUTH_CODE": (operation_type == "AUTHORIZE")
        & (F.col("approved") != all_not_null("auth_code")),
        "REASON_MISSING": operation_type.isin("REFUND", "REVERSE") & any_null("reason"),
        "REASON_TOO_LONG": F.length("reason") > MAX_REASON_LENGTH,
    }
    return (
        find_violations(operations, rules)
        .select("operation_id", "violation", "payment_id", operation_type)
        .distinct()
    )


def check_master_data(
    cards: DataFrame, accounts: DataFrame, merchants: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the entity, ID and column of each invalid value. The value is omitted because it may be a PAN."""

    def check_entity(
        entity: str, df: DataFrame, id_column: str, rules: Mapping[str, Column]
    ) -> DataFrame:
        violations = find_violations(df.filter(all_not_null(id_column)), rules)
        return violations.select(F.lit(entity), id_column, "violation").toDF(
            "entity", "entity_id", "column_name"
        )

    card_rules = {
        "status": not_in("status", vocabulary.CARD_STATUSES),
        "card_scheme": not_in("card_scheme", vocabulary.CARD_SCHEMES),
        "pan_masked": ~matches("pan_masked", MASKED_PAN_PATTERN),
        "expiry_month": ~F.col("expiry_month").between(1, 12),
        "expiry_year": ~F.col("expiry_year").between(*EXPIRY_YEARS),
    }
    account_rules = {
        "status": not_in("status", vocabulary.ACCOUNT_STATUSES),
        "account_type": not_in("account_type", vocabulary.ACCOUNT_TYPES),
        "currency": ~matches("currency", CURRENCY_PATTERN),
        "balance": ~has_valid_minor_units("balance"),
        "email": ~matches("email", EMAIL_PATTERN),
    }
    merchant_rules = {
        "status": not_in("status", vocabulary.MERCHANT_STATUSES),
        "mcc": ~matches("mcc", MCC_PATTERN),
        "country": ~matches("country", COUNTRY_PATTERN),
        "settlement_currency": ~matches("settlement_currency", CURRENCY_PATTERN),
    }
    terminal_rules = {"status": not_in("status", vocabulary.TERMINAL_STATUSES)}
    return union_all(
        [
            check_entity("CARD", cards, "card_id", card_rules),
            check_entity("ACCOUNT", accounts, "account_id", account_rules),
            check_entity("MERCHANT", merchants, "merchant_id", merchant_rules),
            check_entity(
                "TERMINAL", terminals(merchants), "terminal_id", terminal_rules
            ).distinct(),
            check_entity("CATEGORY", categories, "mcc", rate_problems()),
        ]
    )


def payment_constraint_violations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find Silver payments that passed the quarantine rules but violate the source database's constraints."""
    return check_payments(read_silver(Lakehouse(spark, data_dir, lake_dir), PAYMENTS))


def operation_constraint_violations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find operations that violate the payment service's table constraints."""
    return check_operations(
        Lakehouse(spark, data_dir, lake_dir).input("payment_operations")
    )


def master_data_violations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check cards, accounts, merchants, terminals and fee rates for malformed codes before they are loaded."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return check_master_data(
        *map(lake.input, ("cards", "accounts", "merchants", "merchant_categories"))
    )
