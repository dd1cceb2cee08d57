"""Check that the settlement bank's statements balance, and reconcile them with clearing records and the ledger."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import CLEARING, LEDGER_ENTRIES, SETTLEMENT
from tallyhouse.functions.common import (
    differs_or_null,
    first_match,
    holds,
    any_null,
    all_not_null,
    map_values,
)
from tallyhouse.functions.money import (
    MONEY_TOTAL_TYPE,
    is_yen,
    zero_if_null,
    signed_amount,
    total,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.exception_queue import open_exceptions
from tallyhouse.plans.settlement.netting import (
    NETTING_COLUMNS,
    POSITION_KEY,
    net_positions,
    settled_by_bank,
)
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.plans.silver.conform import typed_columns, filter_valid_rows
from tallyhouse.plans.silver.rules import get_active_rules
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.vocabulary import YEN

# Maps each ledger account to the participant type that settles it. The participant's payments are credited to it.
SETTLEMENT_ACCOUNTS = {
    "DUE_FROM_ISSUER": "ISSUER",
    "DUE_TO_ACQUIRER": "ACQUIRER",
    "SETTLEMENT_CLEARING": "NETWORK",
}


def check_settlement_balance(lines: DataFrame) -> DataFrame:
    """Sum the amounts paid and received per business date and currency, and flag whether they net to zero."""
    net = F.col("net_amount")
    return lines.groupBy("business_date", "currency").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("participant_type") == "NETWORK").alias("network_lines"),
        total(net, net > 0).alias("paid"),
        total(-net, net < 0).alias("received"),
        total(net).alias("net_total"),
        (total(net) == 0).alias("conserved"),
    )


def find_statement_differences(
    positions: DataFrame, lines: DataFrame, valid_raw_lines: DataFrame
) -> DataFrame:
    """Return the first mismatch between positions and cleaned statement lines for each bank and date.

    Network lines are excluded because the bank may book the network under several ids. The raw lines are needed to
    detect duplicate settlements, since Silver keeps only the latest.
    """
    join_keys = list(POSITION_KEY)
    is_bank = F.col("participant_type").isin("ISSUER", "ACQUIRER")
    internal = positions.filter(is_bank).select(
        *join_keys,
        F.col("net_amount").alias("internal_net"),
        F.col("transaction_count").alias("legs"),
    )
    duplicate_flags = (
        valid_raw_lines.withColumns(typed_columns(SETTLEMENT))
        .groupBy(join_keys)
        .agg((F.min("settlement_id") != F.max("settlement_id")).alias("settled_twice"))
    )
    external = lines.filter(is_bank).join(duplicate_flags, join_keys, "left")
    mismatch_conditions = {
        "MISSING_EXTERNAL": any_null("settlement_id"),
        "MISSING_INTERNAL": any_null("legs"),
        "DUPLICATE": F.col("settled_twice"),
        "CURRENCY_MISMATCH": differs_or_null("currency", F.lit(YEN)),
        "AMOUNT_MISMATCH": differs_or_null("net_amount", "internal_net"),
        "COUNT_MISMATCH": differs_or_null("transaction_count", "legs"),
        "STATUS_MISMATCH": differs_or_null("status", F.lit("EXECUTED")),
    }
    compared = internal.join(external, join_keys, "full").select(
        *join_keys,
        first_match(mismatch_conditions).alias("problem"),
        "internal_net",
        F.col("net_amount").cast(MONEY_TOTAL_TYPE).alias("external_net"),
        (zero_if_null("net_amount") - zero_if_null("internal_net")).alias("difference"),
    )
    return compared.filter(all_not_null("problem"))


def find_settlement_exceptions(lake: Lakehouse) -> DataFrame:
    raw_lines = lake.raw(SETTLEMENT)
    nettable = read_silver(lake, CLEARING).filter(
        is_yen() & all_not_null(*NETTING_COLUMNS)
    )
    settled = nettable.join(
        settled_by_bank(lake.raw(CLEARING), raw_lines),
        "clearing_record_id",
        "left_semi",
    )
    valid_lines = filter_valid_rows(
        raw_lines, SETTLEMENT, get_active_rules(lake, SETTLEMENT)
    )
    return find_statement_differences(
        net_positions(settled), read_silver(lake, SETTLEMENT), valid_lines
    )


def reconcile_with_ledger(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare the net of executed statement lines with settlement journals per date, currency and participant type.

    The ``difference`` is split into ``unexecuted_net`` (on the statement, but not yet paid) and the
    ``unexplained`` remainder.
    """
    group_keys = ("business_date", "currency", "participant_type")
    is_executed = holds(F.col("status") == "EXECUTED")
    posted = entries.filter(F.col("journal_type") == "SETTLEMENT").withColumns(
        {
            "participant_type": map_values("account_code", SETTLEMENT_ACCOUNTS),
            "credited": -signed_amount(),
        }
    )
    statement_net = total("net_amount", is_executed)
    ledger_net = total("credited")
    unexecuted_net = total("net_amount", ~is_executed)
    return (
        union_all(
            [
                lines.select(*group_keys, "status", "net_amount"),
                posted.select(*group_keys, "credited"),
            ]
        )
        .groupBy(*group_keys)
        .agg(
            statement_net.alias("statement_net"),
            ledger_net.alias("ledger_net"),
            (ledger_net - statement_net).alias("difference"),
            unexecuted_net.alias("unexecuted_net"),
            (ledger_net - statement_net - unexecuted_net).alias("unexplained"),
        )
    )


def settlement_conservation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check that the statements net to zero per business date and currency, and report those that do not."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    daily_totals = checkpoint(check_settlement_balance(read_silver(lake, SETTLEMENT)))
    lake.report(
        "unconserved_dates",
        daily_totals.filter("NOT conserved"),
        "settlement dates do not net to zero",
        logging.ERROR,
    )
    return daily_totals


def settlement_exceptions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Recompute net positions from settled clearing records, and open an exception for each statement mismatch."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return open_exceptions(
        lake, "settlement", find_settlement_exceptions(lake), [*POSITION_KEY, "problem"]
    )


def settlement_ledger_tie_out(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reconcile the cash movements on the bank's statements with the ledger's settlement journals."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return reconcile_with_ledger(
        read_silver(lake, SETTLEMENT), read_silver(lake, LEDGER_ENTRIES)
    )
