"""Account and customer metrics. Each rollup level (payment to card to account) is aggregated before it is joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal, interval_literal
from tallyhouse.functions.money import is_yen, zero_if_null, total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.cards.life_cycle import read_current_cards
from tallyhouse.plans.payments.replay import REBUILD_COLUMNS, rebuild_payments
from tallyhouse.plans.service_views import select_operations
from tallyhouse.policy import RETAIL_VALIDITY
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import checkpoint


def compute_active_holds(operations: DataFrame, as_of: str) -> DataFrame:
    """Return the count and amount of uncaptured, unexpired authorisations per card and currency.

    Only payments with an approval in the last week can have an active hold, so only those are replayed.
    """
    validity_range = timestamp_literal(as_of) - interval_literal(
        RETAIL_VALIDITY
    ), timestamp_literal(as_of)
    recent_ids = (
        operations.filter(
            F.col("approved") & F.col("occurred_at").between(*validity_range)
        )
        .select("payment_id")
        .distinct()
    )
    histories = checkpoint(
        lookup_join(
            operations.select(*REBUILD_COLUMNS),
            recent_ids,
            "payment_id",
            how="left_semi",
        )
    )
    has_hold = (F.col("status") == "AUTHORIZED") & F.col("created_at").between(
        *validity_range
    )
    return (
        rebuild_payments(histories)
        .filter(has_hold)
        .groupBy("card_id", F.col("currency").alias("hold_currency"))
        .agg(F.count("*").alias("holds"), F.sum("authorized_amount").alias("held"))
    )


def subtract_holds(
    accounts: DataFrame, cards: DataFrame, holds: DataFrame
) -> DataFrame:
    """Subtract holds from each account's balance. Foreign-currency holds are counted but not converted or deducted."""
    card_holds = lookup_join(
        holds, cards.select("card_id", "account_id"), "card_id", how="inner"
    )
    account_holds = lookup_join(
        card_holds, accounts.select("account_id", "currency"), "account_id", how="inner"
    )
    is_account_currency = F.col("hold_currency") == F.col("currency")
    hold_totals = account_holds.groupBy("account_id").agg(
        F.sum(F.when(is_account_currency, F.col("holds"))).alias("hold_count"),
        total("held", is_account_currency).alias("held_amount"),
        F.sum(F.when(~is_account_currency, F.col("holds"))).alias("foreign_holds"),
    )
    return accounts.join(hold_totals, "account_id", "left").select(
        "account_id",
        "currency",
        "balance",
        *(zero_if_null(name).alias(name) for name in hold_totals.columns[1:]),
        (F.col("balance") - zero_if_null("held_amount")).alias("available"),
        (F.col("status") == "ACTIVE").alias("usable"),
    )


def summarise_customers(
    accounts: DataFrame, cards: DataFrame, operations: DataFrame
) -> DataFrame:
    """Aggregate accounts, cards and approved authorisations per customer."""
    approvals = select_operations(
        operations.filter("approved"),
        "AUTHORIZE",
        "card_id",
        "amount",
        "currency",
        "occurred_at",
    )
    card_totals = (
        approvals.distinct()
        .groupBy("card_id")
        .agg(
            F.count("*").alias("approved_count"),
            total("amount", is_yen()).alias("approved_jpy"),
            F.max("occurred_at").alias("last_approved_at"),
        )
    )
    active_count = F.count_if(F.col("status") == "ACTIVE")
    spending_aggs = [
        zero_if_null(F.sum("approved_count")).alias("approved_count"),
        total("approved_jpy").alias("approved_jpy"),
        F.max("last_approved_at").alias("last_approved_at"),
    ]
    account_totals = (
        cards.join(card_totals, "card_id", "left")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("card_count"),
            active_count.alias("active_cards"),
            *spending_aggs,
        )
    )
    return (
        accounts.join(account_totals, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.min(F.lower("email")).alias("email"),
            F.count("*").alias("account_count"),
            active_count.alias("active_accounts"),
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("card_count", "active_cards")
            ),
            *spending_aggs,
        )
    )


def available_balances(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    as_of: str = "2026-05-01T00:00:00",
) -> DataFrame:
    """Compute each account's available balance (settled balance minus card holds) as of a UTC timestamp."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    holds = compute_active_holds(lake.input("payment_operations"), as_of)
    return subtract_holds(lake.input("accounts"), read_current_cards(lake), holds)


def customer_portfolio(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Summarise each customer's accounts, cards and approved spending."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return summarise_customers(
        lake.input("accounts"),
        read_current_cards(lake),
        lake.input("payment_operations"),
    )
