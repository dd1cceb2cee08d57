"""Quarantine rules for each dataset, in evaluation order.

Rules run on the raw strings, so that an invalid value is reported before a cast turns it into a null. A null violates
only the rules that require a value. Where a cheap string check can decide a rule, it comes first and short-circuits
parsing for most rows.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse import vocabulary
from tallyhouse.contract import (
    CLEARING,
    LEDGER_ENTRIES,
    PAYMENTS,
    POSTINGS_PREFIX,
    RESCUED_DATA_COLUMN,
    SETTLEMENT,
    GROSS_SPLIT_COLUMNS,
    Dataset,
)
from tallyhouse.functions.cards import MASKED_PAN_PATTERN
from tallyhouse.functions.common import any_of, holds, any_null, not_in, all_not_null
from tallyhouse.functions.money import is_yen
from tallyhouse.functions.text import (
    is_null_or_empty,
    matches,
    read_date,
    read_money,
    read_time,
)
from tallyhouse.operators.rules import RuleSet
from tallyhouse.session import once_per_application
from tallyhouse.sources.lakehouse import Lakehouse


def malformed(dataset: Dataset) -> Column:
    return all_not_null(RESCUED_DATA_COLUMN) | any_null(dataset.id_column)


def unreadable(name: str, read: Callable[[str], Column] = read_money) -> Column:
    return all_not_null(name) & any_null(read(name))


def negative(name: str) -> Column:
    return F.col(name).startswith("-") & (read_money(name) < 0)


def fractional_yen(name: str) -> Column:
    raw_amount = F.col(name)
    return (
        is_yen()
        & raw_amount.contains(".")
        & raw_amount.rlike(r"\.0*[1-9]")
        & all_not_null(read_money(name))
    )


def exceeds(name: str, limit_column: str) -> Column:
    return (F.col(name) != F.col(limit_column)) & (
        read_money(name) > read_money(limit_column)
    )


def sum_mismatch(
    total_column: str, plus: Sequence[str], minus: Sequence[str] = ()
) -> Column:
    """Flag rows with a non-null total that differs from the sum of its terms or has an unparseable term."""
    terms = [*map(read_money, plus), *(-read_money(name) for name in minus)]
    is_mismatch = reduce(operator.add, terms) != read_money(total_column)
    return all_not_null(total_column) & F.coalesce(
        is_mismatch, any_of(map(unreadable, (*plus, *minus)))
    )


def _payment_rules() -> dict[str, Column]:
    return {
        "MALFORMED_ROW": malformed(PAYMENTS),
        "MISSING_REQUIRED_FIELD": any_null("amount", "currency", "status"),
        "UNMASKED_PAN": ~matches("pan_masked", MASKED_PAN_PATTERN),
        "UNKNOWN_CURRENCY": not_in("currency", vocabulary.CURRENCIES),
        "MALFORMED_AMOUNT": unreadable("amount"),
        "NEGATIVE_AMOUNT": negative("amount"),
        "INVALID_MINOR_UNITS": fractional_yen("amount"),
        "UNKNOWN_STATUS": not_in("status", vocabulary.PAYMENT_STATES),
        "MISSING_DECLINE_REASON": (F.col("status") == "DECLINED")
        & is_null_or_empty("decline_reason"),
        "AUTHORIZED_EXCEEDS_REQUESTED": exceeds("authorized_amount", "amount"),
        "CAPTURED_EXCEEDS_AUTHORIZED": exceeds("captured_amount", "authorized_amount"),
        "REFUNDED_EXCEEDS_CAPTURED": exceeds("refunded_amount", "captured_amount"),
        "MALFORMED_TIMESTAMP": unreadable("created_at", read_time),
        "MALFORMED_BUSINESS_DATE": unreadable("business_date", read_date),
    }


def is_internal_posting() -> Column:
    """Flag ledger entries posted by this library rather than ingested from a delivered file."""
    return holds(F.col("source_file").startswith(POSTINGS_PREFIX))


def _ledger_rules() -> dict[str, Column]:
    """Build the ledger rules. Internal postings may keep fractional yen, as dropping a leg unbalances the journal."""
    return {
        "MALFORMED_ROW": malformed(LEDGER_ENTRIES),
        "MISSING_REQUIRED_FIELD": any_null("journal_id", "amount", "direction"),
        "UNKNOWN_CURRENCY": not_in("currency", vocabulary.CURRENCIES),
        "MALFORMED_AMOUNT": unreadable("amount"),
        "NEGATIVE_AMOUNT": negative("amount"),
        "INVALID_MINOR_UNITS": fractional_yen("amount") & ~is_internal_posting(),
        "UNKNOWN_DIRECTION": not_in("direction", vocabulary.DIRECTIONS),
    }


def _clearing_rules() -> dict[str, Column]:
    return {
        "MALFORMED_ROW": malformed(CLEARING),
        "UNKNOWN_CURRENCY": not_in("currency", vocabulary.CURRENCIES),
        "MALFORMED_AMOUNT": unreadable("gross_amount"),
        "UNKNOWN_TRANSACTION_TYPE": not_in(
            "transaction_type", vocabulary.TRANSACTION_TYPES
        ),
        "FEE_RECONCILIATION_FAILED": sum_mismatch(
            "gross_amount", plus=GROSS_SPLIT_COLUMNS
        ),
    }


def _settlement_rules() -> dict[str, Column]:
    return {
        "MALFORMED_ROW": malformed(SETTLEMENT),
        "UNKNOWN_CURRENCY": not_in("currency", vocabulary.CURRENCIES),
        "MALFORMED_AMOUNT": unreadable("net_amount"),
        "UNKNOWN_PARTICIPANT_TYPE": not_in(
            "participant_type", vocabulary.PARTICIPANT_TYPES
        ),
        "UNKNOWN_STATUS": not_in("status", vocabulary.SETTLEMENT_STATUSES),
        "NET_DOES_NOT_RECONCILE": sum_mismatch(
            "net_amount", plus=["gross_debits"], minus=["gross_credits"]
        ),
        "EXECUTED_WITHOUT_TIMESTAMP": (F.col("status") == "EXECUTED")
        & is_null_or_empty("executed_at"),
    }


_RULES = {
    PAYMENTS: _payment_rules,
    LEDGER_ENTRIES: _ledger_rules,
    CLEARING: _clearing_rules,
    SETTLEMENT: _settlement_rules,
}


@once_per_application
def standard_rules(dataset: Dataset) -> RuleSet:
    """Return a dataset's built-in rules, which apply in every lake. Add custom rules with :func:`register_rule`."""
    return RuleSet(_RULES[dataset]())


def get_active_rules(lake: Lakehouse, dataset: Dataset) -> RuleSet:
    """Return the standard rules, followed by the custom rules registered with the lake."""
    rules = standard_rules(dataset)
    for name, condition in lake.added_rules(dataset).items():
        rules = rules.plus(name, F.expr(condition))
    return rules


def register_rule(
    lake: Lakehouse, dataset: Dataset, name: str, violation_sql: str
) -> None:
    """Register a rule that quarantines raw rows matching a SQL condition in this lake's future builds and refreshes.

    Tables built without the rule become stale, and the next refresh rebuilds them. Registration is idempotent.
    A name that is already in use, or a condition that Spark cannot evaluate on the raw columns, is rejected.
    """
    if lake.added_rules(dataset).get(name) != violation_sql:
        extended_rules = get_active_rules(lake, dataset).plus(
            name, F.expr(violation_sql)
        )
        lake.raw(dataset).limit(0).select(extended_rules.first_broken).collect()
        lake.add_rule(dataset, name, violation_sql)
