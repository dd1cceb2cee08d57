"""Payment-level tables for analysts: a wide fact table and a masked extract per acquirer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import PAYMENTS
from tallyhouse.functions.cards import mask_pans, redact_unless_masked
from tallyhouse.functions.common import all_not_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.plans.cards.life_cycle import read_current_cards
from tallyhouse.plans.service_views import deduplicate_cards_by_token, terminals
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import measure
from tallyhouse.sources.table import Table

AUDIENCE_SHARDS = 256


def enrich_payments(
    payments: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    categories: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Enrich payments with card, account, merchant, category and terminal attributes, which are null when unmatched.

    Each dimension is reduced to one row per key and joined to its parent before the join to payments. Hot merchant,
    terminal and card keys are detected in ``keys_like`` (``payments`` by default) and salted.
    """
    card_dim = lookup_join(
        deduplicate_cards_by_token(cards).select(
            "card_token", "card_id", F.col("status").alias("card_status"), "account_id"
        ),
        accounts.select(
            "account_id", "customer_id", F.col("status").alias("account_status")
        ),
        "account_id",
    )
    merchant_dim = lookup_join(
        merchants, categories.select("mcc", "category_name"), "mcc"
    ).select(
        "merchant_id",
        "legal_name",
        F.col("status").alias("merchant_status"),
        F.col("mcc").alias("merchant_mcc"),
        "category_name",
    )
    terminal_dim = (
        terminals(merchants)
        .groupBy("merchant_id", "terminal_id")
        .agg(F.min("terminal_ref").alias("terminal_ref"))
    )
    salted_join = partial(
        salted_lookup, keys_like=payments if keys_like is None else keys_like
    )
    enriched = salted_join(
        salted_join(payments, terminal_dim, "merchant_id", "terminal_id"),
        card_dim,
        "card_token",
    )
    return salted_join(enriched, merchant_dim, "merchant_id").select(
        "payment_id",
        "amount",
        "currency",
        "card_id",
        "card_status",
        "customer_id",
        "account_status",
        *merchant_dim.columns[1:],
        "terminal_ref",
    )


def mask_for_analysts(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Drop card tokens, mask card numbers and set each payment's ``audience`` to its merchant's acquirer."""
    audiences = merchants.filter(all_not_null("acquirer_id")).select(
        "merchant_id", F.col("acquirer_id").alias("audience")
    )
    return salted_lookup(
        payments, measure(audiences), "merchant_id", how="inner"
    ).select(
        "payment_id",
        "audience",
        "merchant_id",
        "business_date",
        "amount",
        "currency",
        "status",
        redact_unless_masked("pan_masked").alias("pan_masked"),
        *(mask_pans(name).alias(name) for name in ("auth_code", "decline_reason")),
    )


def _analyst_extract_table(lake: Lakehouse) -> Table:
    return lake.table(
        "analytics/analyst_payments", F.pmod(F.hash("audience"), F.lit(AUDIENCE_SHARDS))
    )


def read_audience_payments(lake: Lakehouse, audience: str) -> DataFrame:
    """Read the rows of the stored extract that the given acquirer's analysts may access."""
    return _analyst_extract_table(lake).find("audience", audience)


def payment_enrichment(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the wide payment fact table without dropping or duplicating payments."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    dimensions = map(lake.input, ("accounts", "merchants", "merchant_categories"))
    return enrich_payments(
        read_silver(lake, PAYMENTS),
        read_current_cards(lake),
        *dimensions,
        keys_like=lake.raw(PAYMENTS),
    )


def analyst_payment_view(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the extract that gives each acquirer's analysts their own merchants' payments, with card numbers masked."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    extract = mask_for_analysts(read_silver(lake, PAYMENTS), lake.input("merchants"))
    return _analyst_extract_table(lake).replace(extract).read(spark)
