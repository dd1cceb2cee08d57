"""The cards table: the single source of truth for card decisions, written by the enrolment and expiry jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.common import first_match, all_not_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.cards.enrolment import ENROLMENTS, enrol_cards, get_token_key
from tallyhouse.plans.cards.life_cycle import read_current_cards, expire_cards
from tallyhouse.plans.risk.screening import card_rejection_rules
from tallyhouse.sources.lakehouse import Lakehouse


def card_register(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    business_date: str = "2026-05-01",
) -> DataFrame:
    """Run enrolment and expiry, then list every card with its origin and whether it is usable for payments."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    as_of_date = date.fromisoformat(business_date)
    enrol_cards(lake, get_token_key(is_trial=not lake_dir))
    expire_cards(lake, as_of_date)
    cards = read_current_cards(lake).join(
        lake.table(ENROLMENTS).read(), "card_id", "left"
    )
    return lookup_join(
        cards, lake.input("accounts").select("account_id", "customer_id"), "account_id"
    ).select(
        F.when(all_not_null("request_id"), "ENROLLED")
        .otherwise("DELIVERED")
        .alias("origin"),
        F.coalesce(F.col("request_id").cast("string"), "card_id").alias("source_id"),
        "card_id",
        "account_id",
        "customer_id",
        "card_token",
        "status",
        first_match(
            card_rejection_rules("status", F.lit(as_of_date)), otherwise="USABLE"
        ).alias("decision"),
    )
