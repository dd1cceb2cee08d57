"""Ledger close: post the outstanding journals for payments and executed settlements."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import LEDGER_ENTRIES, PAYMENTS
from tallyhouse.functions.common import map_values
from tallyhouse.functions.dates import business_window
from tallyhouse.functions.ids import uuid7
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.analytics.dashboards import compute_account_balances
from tallyhouse.plans.clearing.journals import leg, missing_journals, post
from tallyhouse.plans.settlement.execution import execute_as_recorded
from tallyhouse.plans.silver.balance import find_unbalanced
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.plans.silver.merge import refresh_silver
from tallyhouse.plans.silver.rules import is_internal_posting
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.vocabulary import YEN

# The receivable or payable account that holds each bank type's balance until it is settled in cash.
AMOUNTS_DUE = {"ISSUER": "DUE_FROM_ISSUER", "ACQUIRER": "DUE_TO_ACQUIRER"}


def build_settlement_journals(positions: DataFrame) -> DataFrame:
    """Build a two-leg journal per executed bank position, clearing its receivable or payable against cash."""
    net = F.col("net_amount")
    due_account = map_values("participant_type", AMOUNTS_DUE)
    cash_side, due_side = (
        F.when(is_debit, "DEBIT").otherwise("CREDIT") for is_debit in (net > 0, net < 0)
    )
    _, cut_off = business_window("business_date")
    return positions.filter(
        (F.col("status") == "EXECUTED") & due_account.isNotNull() & (net != 0)
    ).select(
        uuid7(cut_off, "settlement_id").alias("journal_id"),
        F.col("settlement_id").alias("correlation_id"),
        F.lit("SETTLEMENT").alias("journal_type"),
        F.inline(
            F.array(
                leg(cash_side, "SETTLEMENT_CLEARING", F.abs(net)),
                leg(due_side, due_account, F.abs(net)),
            )
        ),
        F.lit(YEN).alias("currency"),
        "business_date",
    )


def ledger_close(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Post the missing journals for payments and executed settlements, and return the resulting account balances."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    ledger = lake.bronze(LEDGER_ENTRIES)
    positions, _ = run_concurrently(
        spark,
        lambda: execute_as_recorded(lake),
        lambda: refresh_silver(lake, datasets=[LEDGER_ENTRIES]),
    )
    existing = read_silver(lake, LEDGER_ENTRIES)
    payment_journals = missing_journals(
        read_silver(lake, PAYMENTS), existing, lake.input("merchant_categories")
    )
    settlement_journals = build_settlement_journals(positions).join(
        existing.filter(is_internal_posting()), "journal_id", "left_anti"
    )
    post(ledger, union_all([payment_journals, settlement_journals]))
    refresh_silver(lake, datasets=[LEDGER_ENTRIES])

    entries = read_silver(lake, LEDGER_ENTRIES)
    direction = F.col("direction")
    lake.report(
        "unbalanced_at_close",
        find_unbalanced(entries),
        "journals still do not balance",
        logging.ERROR,
    )
    posting_aggregates = {
        "posted_count": F.count_if(is_internal_posting()),
        "posted_debits": total(
            "amount", is_internal_posting() & (direction == "DEBIT")
        ),
        "posted_credits": total(
            "amount", is_internal_posting() & (direction == "CREDIT")
        ),
    }
    return compute_account_balances(entries, **posting_aggregates).select(
        "account_code",
        "currency",
        "business_date",
        "entry_count",
        *posting_aggregates,
        "closing_balance",
    )
