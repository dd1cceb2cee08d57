"""Tests for the Gold reconciliation scorecard on valid and invalid input."""

import pytest

from tallyhouse.contract import CLEARING
from tallyhouse.plans.quality.scorecard import CHECKS, reconciliation_scorecard
from tallyhouse.sources.table import Table
from tests.rows import (
    LATER_INGESTED_AT,
    PAN,
    INGESTED_AT,
    collect_by_key,
    clearing,
    format_csv,
    make_ledger_entry,
    file_name,
    landing_lines,
    make_payment,
    run,
    make_valid_raw_tables,
    make_settlement_row,
    values,
)


def test_valid_data_passes_all_nine_checks(lake_with):
    assert values(
        run(reconciliation_scorecard, lake_with(**make_valid_raw_tables())), "verdict"
    ) == {"PASS": 9}


def test_all_nine_checks_can_fail_at_once(lake_with):
    # Every row is deliberately invalid, and the PAN is synthetic.
    lake = lake_with(
        raw_payments=[
            make_payment("uncleared", auth_code=PAN),
            make_payment("uncleared", auth_code=PAN, ingested_at=LATER_INGESTED_AT),
        ],
        raw_ledger_entries=[make_ledger_entry(journal_id=PAN)],
        raw_clearing=[clearing(scheme_fee="16", issuer_id=PAN)],
        raw_settlement=[make_settlement_row(batch_id=None)],
        landing_lines=landing_lines({file_name("clearing"): CLEARING.header}),
    )
    expected = dict.fromkeys(CHECKS, 1) | {"MASKING": 2}
    assert (
        collect_by_key(run(reconciliation_scorecard, lake), "check_name", "offenders")
        == expected
    )
    for check_name, count in expected.items():
        violations = lake.table(f"scorecard/{check_name.lower()}").read().collect()
        assert len(violations) == count
        assert PAN not in str(violations)
