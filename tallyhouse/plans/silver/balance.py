"""Check the ledger invariant: debits equal credits for every journal and currency.

Unbalanced journals are never quarantined, because removing them would make an incorrect ledger appear balanced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import UnbalancedLedgerError
from tallyhouse.functions.cards import mask_pans
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import lookup_join

JOURNAL_KEY = ("journal_id", "currency")
MAX_REPORTED_JOURNALS = 5


def debits_and_credits() -> list[Column]:
    """Return the ``debits`` and ``credits`` aggregates over ledger entries. A side with no entries sums to 0."""
    direction = F.col("direction")
    return [
        total("amount", direction == "DEBIT").alias("debits"),
        total("amount", direction == "CREDIT").alias("credits"),
    ]


def imbalance() -> Column:
    return (F.col("debits") - F.col("credits")).alias("imbalance")


def find_unbalanced(entries: DataFrame) -> DataFrame:
    """Return the journals that are unbalanced in any currency, aggregating across batches and dates."""
    journals = entries.groupBy(*JOURNAL_KEY).agg(
        *debits_and_credits(), F.count("*").alias("entry_count")
    )
    return journals.select(
        *JOURNAL_KEY, "debits", "credits", imbalance(), "entry_count"
    ).filter("imbalance != 0")


def describe_unbalanced(unbalanced: DataFrame) -> str | None:
    """Return an error message listing the first few unbalanced journals, or None if there are none."""
    sample = unbalanced.orderBy(*JOURNAL_KEY).limit(MAX_REPORTED_JOURNALS)
    rows = sample.select(mask_pans("journal_id"), "imbalance", "currency").collect()
    details = ", ".join(
        f"{journal_id} (off by {amount} {currency})"
        for journal_id, amount, currency in rows
    )
    return f"journals do not balance, among them {details}" if rows else None


def require_balanced(entries: DataFrame) -> None:
    """Raise :class:`UnbalancedLedgerError` if any journal is unbalanced."""
    if failure := describe_unbalanced(find_unbalanced(entries)):
        raise UnbalancedLedgerError(failure)


def with_balance_flag(entries: DataFrame, unbalanced: DataFrame) -> DataFrame:
    """Add ``journal_balanced`` to each entry."""
    join_key = F.struct(*JOURNAL_KEY)
    unbalanced_flags = unbalanced.select(
        join_key.alias("_journal"), F.lit(False).alias("journal_balanced")
    )
    flagged = lookup_join(
        entries.withColumn("_journal", join_key), unbalanced_flags, "_journal"
    )
    return flagged.drop("_journal").fillna({"journal_balanced": True})
