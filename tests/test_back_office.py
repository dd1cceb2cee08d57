"""Test that clearing, posting and settlement are idempotent, including after a crash or with concurrent runs."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from tallyhouse.plans.clearing.matching import clearing_exceptions
from tallyhouse.plans.exception_queue import resolve_exceptions, unresolved_exceptions
from tallyhouse.plans.settlement.statements import settlement_exceptions
from tallyhouse.sources.inputs import create_small_dataframe
from tests.rows import (
    LATER_INGESTED_AT,
    card,
    category,
    clearing,
    make_ledger_entry,
    make_merchant,
    make_payment,
    run,
    make_settlement_row,
    values,
)


def simulate_crash(*_):
    raise SystemExit


def test_exceptions_are_opened_once_and_stay_resolved(lake_with):
    lake = lake_with(
        raw_payments=[make_payment("a"), make_payment("b")],
        raw_settlement=[make_settlement_row(business_date=None)],
    )
    run(clearing_exceptions, lake)
    resolutions_df = unresolved_exceptions(lake, "clearing").filter("payment_id = 'a'")
    resolutions_df = resolutions_df.withColumns(
        {"resolved_by": F.lit("operator"), "resolution": F.lit("cleared by hand")}
    )
    assert [resolve_exceptions(lake, "clearing", resolutions_df) for _ in range(2)] == [
        1,
        0,
    ]
    assert run(clearing_exceptions, lake).count() == 2
    assert values(unresolved_exceptions(lake, "clearing"), "payment_id", "problem") == {
        ("b", "MISSING_RECORD"): 1
    }

    for _ in range(2):
        run(settlement_exceptions, lake)
    assert values(unresolved_exceptions(lake, "settlement"), "problem") == {
        "MISSING_INTERNAL": 1
    }


class FakeBank:
    """Fake settlement bank that rejects the first N attempts of given participants and pays each instruction ID once."""

    def __init__(self, **rejection_counts):
        self.refusals, self.paid = rejection_counts, {}

    def __call__(self, instructions_df):
        responses = []
        for row in instructions_df.collect():
            if row.attempts > self.refusals.get(row.participant_id, 0):
                self.paid[row.instruction_id] = row.participant_id
            responses.append((row.instruction_id, row.instruction_id in self.paid))
        return create_small_dataframe(
            instructions_df.sparkSession,
            responses,
            "instruction_id string, paid boolean",
        )
