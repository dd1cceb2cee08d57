"""Register merchants and terminals in bulk, using the validation rules the service applies to individual requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.common import first_match, holds, not_in
from tallyhouse.functions.text import CURRENCY_PATTERN, MCC_PATTERN, matches
from tallyhouse.operators.joins import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.vocabulary import CURRENCIES

MERCHANTS = "merchants/registered"
TERMINALS = "merchants/terminals"
REFUSED = "refused_registrations"

REGISTERED = "REGISTERED"
LONGEST_NAME, LONGEST_TERMINAL_REF = 200, 50


def _is_valid_text(column_name: str, max_length: int) -> Column:
    return holds(
        F.col(column_name).rlike(r"\S") & (F.length(column_name) <= max_length)
    )


def validate_merchants(merchants: DataFrame) -> DataFrame:
    """Add a validation ``verdict`` to each merchant and uppercase its country code."""
    is_well_formed = (
        _is_valid_text("legal_name", LONGEST_NAME)
        & matches("mcc", MCC_PATTERN)
        & matches("country", "[A-Za-z]{2}")
        & matches("settlement_currency", CURRENCY_PATTERN)
    )
    rejection_rules = {
        "VALIDATION_FAILED": ~holds(is_well_formed),
        "UNSUPPORTED_CURRENCY": not_in("settlement_currency", CURRENCIES),
    }
    return merchants.withColumns(
        {
            "verdict": first_match(rejection_rules, REGISTERED),
            "country": F.upper("country"),
        }
    )


def validate_terminals(validated_merchants: DataFrame) -> DataFrame:
    """Return one row per terminal, numbered from 1, with its ``verdict``. References must be unique per merchant."""
    exploded = validated_merchants.select(
        "*", F.posexplode("terminals").alias("index", "terminal")
    )
    terminal_no = (F.col("index") + 1).alias("terminal_no")
    terminals = exploded.select(
        "merchant_id", terminal_no, "terminal.*", "country", "verdict"
    )
    first_terminal_no = F.min("terminal_no").over(
        Window.partitionBy("merchant_id", "terminal_ref")
    )
    rejection_rules = {
        "VALIDATION_FAILED": ~_is_valid_text("terminal_ref", LONGEST_TERMINAL_REF),
        "ENTITY_NOT_FOUND": F.col("verdict") != REGISTERED,
        "BUSINESS_RULE_VIOLATION": F.col("terminal_no") > first_terminal_no,
    }
    return terminals.withColumn("verdict", first_match(rejection_rules, REGISTERED))


def merchant_onboarding(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Idempotently register the merchants and terminals that pass the onboarding rules, and return all verdicts."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    is_accepted = F.col("verdict") == REGISTERED
    merchants = validate_merchants(lake.input("merchants"))
    terminals = checkpoint(validate_terminals(merchants))
    verdicts = union_all(
        [merchants.withColumn("terminal_no", F.lit(0)), terminals]
    ).select(
        "merchant_id",
        "terminal_no",
        "terminal_ref",
        "verdict",
        F.when(is_accepted, F.col("country")).alias("country"),
    )
    accepted_merchants = merchants.filter(is_accepted).drop("terminals", "verdict")
    accepted_terminals = terminals.filter(is_accepted).select(
        "merchant_id", "terminal_id", "terminal_ref", "status"
    )
    run_concurrently(
        spark,
        partial(lake.table(MERCHANTS).append_new, accepted_merchants, ["merchant_id"]),
        partial(
            lake.table(TERMINALS).append_new,
            accepted_terminals,
            ["merchant_id", "terminal_ref"],
        ),
        partial(
            lake.report,
            REFUSED,
            verdicts.filter(~is_accepted),
            "merchants or terminals were refused",
        ),
    )
    return verdicts
