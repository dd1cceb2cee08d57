"""Bulk card enrolment.

Each card number (PAN) is tokenised and masked in the task that reads it. The raw PAN is never shuffled,
checkpointed or stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigurationError
from tallyhouse.functions.cards import (
    PAN_PATTERN,
    derive_hmac_pads,
    mask_pans,
    tokenise_pan,
)
from tallyhouse.functions.common import first_match, any_null, all_not_null, record
from tallyhouse.functions.dates import is_valid_expiry
from tallyhouse.functions.ids import uuid7
from tallyhouse.functions.json_text import as_integer, as_text, parse_json_fields
from tallyhouse.functions.text import matches
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import keep_first_per_key
from tallyhouse.plans.cards.life_cycle import cards_table
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.vocabulary import CARD_SCHEMES

# Table mapping each enrolled card to its originating request.
ENROLMENTS = "cards/enrolments"

TOKEN_KEY_ENV_VAR = "TALLYHOUSE_TOKEN_KEY"

# Publicly known key for the sample data. It is insecure and only used as a fallback in trial runs.
EXAMPLE_KEY = "example-token-key"

# Maps each column to its JSON field in the request body and the parser for that field.
_REQUEST_FIELDS = {
    "account_id": ("accountId", as_text),
    "pan": ("pan", as_text),
    "card_scheme": ("cardScheme", as_text),
    "expiry_month": ("expiryMonth", as_integer),
    "expiry_year": ("expiryYear", as_integer),
}


def tokenise_requests(requests: DataFrame, token_key: str) -> DataFrame:
    """Parse enrolment requests, replacing each PAN with a token and a masked PAN.

    All body fields of an invalid request are set to null, because any of them could contain the PAN.
    """
    # Pass the key as data through a scalar subquery. A literal would leak into query plans and event logs.
    hmac_pads = create_small_dataframe(
        requests.sparkSession, [(derive_hmac_pads(token_key),)], "pads binary"
    ).scalar()
    body = parse_json_fields("body", [field for field, _ in _REQUEST_FIELDS.values()])
    parsed = requests.filter(F.col("endpoint") == "POST /cards").select(
        "request_id", "received_at", body.alias("body")
    )
    flattened = parsed.withColumns(
        {
            name: parse(F.col("body")[field])
            for name, (field, parse) in _REQUEST_FIELDS.items()
        }
    )
    is_valid = (
        all_not_null("account_id")
        & matches("pan", PAN_PATTERN)
        & F.col("card_scheme").isin(*CARD_SCHEMES)
        & is_valid_expiry("expiry_year", "expiry_month")
    )
    card_fields = {name: F.col(name) for name in _REQUEST_FIELDS if name != "pan"}
    card_fields |= {
        "card_token": tokenise_pan("pan", hmac_pads),
        "pan_masked": mask_pans("pan"),
    }
    return flattened.select(
        "request_id",
        "received_at",
        F.when(is_valid, record(**card_fields)).alias("card"),
    ).select("request_id", "received_at", "card.*")


def validate_enrolments(
    requests: DataFrame, accounts: DataFrame, cards: DataFrame, token_key: str
) -> DataFrame:
    """Assign a ``verdict`` to each enrolment request. Only the earliest valid request for a new PAN is ISSUED."""
    known_accounts = accounts.select("account_id", F.lit(True).alias("has_account"))
    joined = lookup_join(
        tokenise_requests(requests, token_key), known_accounts, "account_id"
    )
    enrolments = checkpoint(
        joined.withColumn(
            "account_id", F.when(F.col("has_account"), F.col("account_id"))
        )
    )
    valid_requests = enrolments.filter(all_not_null("card_token", "has_account"))
    deduplicated = keep_first_per_key(
        valid_requests, ["card_token"], ["received_at", "request_id"]
    )
    issued = deduplicated.join(
        cards.select("card_token").distinct(), "card_token", "left_anti"
    )
    rejection_rules = {
        "VALIDATION_FAILED": any_null("card_token"),
        "ENTITY_NOT_FOUND": any_null("has_account"),
        "ALREADY_REGISTERED": any_null("issued"),
    }
    flagged = enrolments.join(
        issued.select("request_id", F.lit(True).alias("issued")), "request_id", "left"
    )
    return flagged.withColumn(
        "verdict", first_match(rejection_rules, otherwise="ISSUED")
    ).drop("has_account", "issued")


def build_issued_cards(enrolments: DataFrame) -> DataFrame:
    """Return a card row and request ID for each ISSUED request. ``issuer_id`` is null because requests omit it."""
    return enrolments.filter(F.col("verdict") == "ISSUED").select(
        "request_id",
        uuid7("received_at", "card_token").alias("card_id"),
        "account_id",
        F.lit(None).cast("string").alias("issuer_id"),
        "card_token",
        "pan_masked",
        "card_scheme",
        F.col("expiry_month").cast("int"),
        F.col("expiry_year").cast("int"),
        F.lit("ACTIVE").alias("status"),
        F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"),
    )


def get_token_key(is_trial: bool) -> str:
    token_key = os.environ.get(TOKEN_KEY_ENV_VAR, EXAMPLE_KEY if is_trial else None)
    if token_key is None:
        raise ConfigurationError(
            f"set {TOKEN_KEY_ENV_VAR} to enrol cards in a lakehouse that is kept"
        )
    return token_key


def enrol_cards(lake: Lakehouse, token_key: str) -> DataFrame:
    """Append new cards from the gateway log to the cards table and return every request with its verdict."""
    table = cards_table(lake)
    enrolments = checkpoint(
        validate_enrolments(
            lake.input("api_requests"), lake.input("accounts"), table.read(), token_key
        )
    )
    issued_cards = build_issued_cards(enrolments)
    lake.table(ENROLMENTS).append_new(
        issued_cards.select("card_id", "request_id"), ["card_id"]
    )
    table.append(issued_cards.drop("request_id"))
    return enrolments


def card_tokenisation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Enrol cards from the gateway log, once per PAN, tokenising with the key in ``$TALLYHOUSE_TOKEN_KEY``."""
    enrolments = enrol_cards(
        Lakehouse(spark, data_dir, lake_dir), get_token_key(is_trial=not lake_dir)
    )
    return enrolments.select("request_id", "verdict", "card_token", "pan_masked")
