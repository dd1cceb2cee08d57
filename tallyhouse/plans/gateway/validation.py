"""Validate and fingerprint payment request bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.common import first_match, holds, not_in
from tallyhouse.functions.ids import UUID_PATTERN
from tallyhouse.functions.json_text import (
    as_integer,
    as_number,
    as_text,
    count_decimal_places,
    is_missing_or_null,
    parse_json_fields,
)
from tallyhouse.functions.money import format_money, is_yen, format_money_with_currency
from tallyhouse.functions.text import CURRENCY_PATTERN, matches
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.vocabulary import CURRENCIES

PAYMENTS_ENDPOINT = "POST /payments"
AMOUNT_LIMIT = 10**14

_STRING_FIELDS = ("cardId", "merchantId", "terminalId", "currency")

# Canonical JSON template used to compute the request hash.
_CANONICAL_BODY = (
    '{"cardId":"%s","merchantId":"%s","terminalId":%s,"amount":%s,"currency":"%s"}'
)


def validate_payment_requests(requests: DataFrame) -> DataFrame:
    """Return each payment creation request with its verdict and, if VALID, its amount and canonical body hash."""
    payment_requests = requests.filter(F.col("endpoint") == PAYMENTS_ENDPOINT)
    body = F.col("members")
    parsed = payment_requests.withColumn(
        "members", parse_json_fields("body", (*_STRING_FIELDS, "amount"))
    ).select(
        "request_id",
        *(as_text(body[name]).alias(name) for name in _STRING_FIELDS),
        is_missing_or_null(body["terminalId"]).alias("online"),
        as_number(body["amount"]).alias("amount"),
        (as_number(body["amount"], "double") > 0).alias("positive"),
        F.when(
            as_integer(body["amount"]).isNull(), count_decimal_places("body", "amount")
        ).alias("places"),
    )
    amount = F.col("amount")
    is_well_formed = (
        matches("cardId", UUID_PATTERN)
        & matches("merchantId", UUID_PATTERN)
        & (F.col("online") | matches("terminalId", UUID_PATTERN))
        & F.col("positive")
        & (amount < AMOUNT_LIMIT)
        & matches("currency", CURRENCY_PATTERN)
    )
    rejection_rules = {
        "VALIDATION_FAILED": ~holds(is_well_formed),
        "UNSUPPORTED_CURRENCY": not_in("currency", CURRENCIES),
        "INVALID_MINOR_UNITS": F.col("places") > F.when(is_yen(), 0).otherwise(2),
    }
    terminal_json = F.coalesce(
        F.concat(F.lit('"'), F.lower("terminalId"), F.lit('"')), F.lit("null")
    )
    canonical_body = F.format_string(
        _CANONICAL_BODY,
        F.lower("cardId"),
        F.lower("merchantId"),
        terminal_json,
        format_money(amount),
        "currency",
    )
    is_valid = F.col("verdict") == "VALID"
    return parsed.withColumn(
        "verdict", first_match(rejection_rules, otherwise="VALID")
    ).select(
        "request_id",
        "verdict",
        F.when(is_valid, format_money_with_currency(amount)).alias("amount_text"),
        F.when(is_valid, F.sha2(canonical_body, 256)).alias("request_hash"),
    )


def payment_request_validation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate the JSON bodies of payment requests, and fingerprint the valid ones independently of formatting."""
    return validate_payment_requests(
        Lakehouse(spark, data_dir, lake_dir).input("api_requests")
    )
