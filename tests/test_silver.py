"""Tests for Silver validation rules, row count reconciliation, PAN masking and ledger balance checks."""

import logging

import pytest
from pyspark.sql import functions as F

from tallyhouse.contract import CLEARING, DATASETS, LEDGER_ENTRIES, PAYMENTS, SETTLEMENT
from tallyhouse.errors import UnbalancedLedgerError
from tallyhouse.plans.bronze.file_audits import flag_late_files
from tallyhouse.plans.settlement.statements import check_settlement_balance
from tallyhouse.plans.silver.balance import require_balanced
from tallyhouse.plans.silver.build import (
    build_silver,
    quarantine_payments,
    read_quarantine,
    read_silver,
    silver_build,
)
from tallyhouse.plans.silver.conform import conform, quarantine
from tallyhouse.plans.silver.faults import summarise_fault_outcomes, inject_faults
from tallyhouse.plans.silver.recovery import reconcile_versions, undo_last_change
from tallyhouse.plans.silver.rules import standard_rules
from tests.rows import (
    LATER_INGESTED_AT,
    MASKED_PAN,
    PAN,
    collect_by_key,
    clearing,
    make_ledger_entry,
    create_table_df,
    make_payment,
    run,
    make_valid_raw_tables,
    make_settlement_row,
    values,
)

# One deliberately invalid row per rule, keyed by the first rule it fails.
INVALID_ROWS_BY_TABLE = {
    PAYMENTS: {
        "MALFORMED_ROW": make_payment(rescued_data="cut", currency="ZZZ"),
        "MISSING_REQUIRED_FIELD": make_payment(status=None),
        "UNMASKED_PAN": make_payment(pan_masked=PAN),
        "UNKNOWN_CURRENCY": make_payment(currency="jpy"),
        "MALFORMED_AMOUNT": make_payment(amount="5,000"),
        "NEGATIVE_AMOUNT": make_payment(amount="-5000"),
        "INVALID_MINOR_UNITS": make_payment(amount="5000.00001"),
        "UNKNOWN_STATUS": make_payment(status="PAID"),
        "MISSING_DECLINE_REASON": make_payment(status="DECLINED", decline_reason=""),
        "AUTHORIZED_EXCEEDS_REQUESTED": make_payment(authorized_amount="10000"),
        "CAPTURED_EXCEEDS_AUTHORIZED": make_payment(captured_amount="5001"),
        "REFUNDED_EXCEEDS_CAPTURED": make_payment(refunded_amount="5001"),
        "MALFORMED_TIMESTAMP": make_payment(created_at="2026-02-30T00:00:00Z"),
        "MALFORMED_BUSINESS_DATE": make_payment(business_date="02/03/2026"),
    },
    LEDGER_ENTRIES: {
        "MALFORMED_ROW": make_ledger_entry(None),
        "MISSING_REQUIRED_FIELD": make_ledger_entry(journal_id=None),
        "UNKNOWN_CURRENCY": make_ledger_entry(currency="ZZZ"),
        "MALFORMED_AMOUNT": make_ledger_entry(amount="9" * 15),
        "NEGATIVE_AMOUNT": make_ledger_entry(amount="-1"),
        "INVALID_MINOR_UNITS": make_ledger_entry(amount="0.5"),
        "UNKNOWN_DIRECTION": make_ledger_entry(direction="debit"),
    },
    CLEARING: {
        "MALFORMED_ROW": clearing(None),
        "UNKNOWN_CURRENCY": clearing(currency=""),
        "MALFORMED_AMOUNT": clearing(gross_amount="NULL"),
        "UNKNOWN_TRANSACTION_TYPE": clearing(transaction_type="SALE"),
        "FEE_RECONCILIATION_FAILED": clearing(scheme_fee="16"),
    },
    SETTLEMENT: {
        "MALFORMED_ROW": make_settlement_row(settlement_id=None),
        "UNKNOWN_CURRENCY": make_settlement_row(currency="ZZZ"),
        "MALFORMED_AMOUNT": make_settlement_row(net_amount="-"),
        "UNKNOWN_PARTICIPANT_TYPE": make_settlement_row("BANK"),
        "UNKNOWN_STATUS": make_settlement_row(status="DONE"),
        "NET_DOES_NOT_RECONCILE": make_settlement_row(
            gross_debits=None, gross_credits="x"
        ),
        "EXECUTED_WITHOUT_TIMESTAMP": make_settlement_row(executed_at=None),
    },
}


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_each_rule_quarantines_its_invalid_row(spark, dataset):
    table = f"raw_{dataset.name}"
    rows = [
        row | {"source_file": reason}
        for reason, row in INVALID_ROWS_BY_TABLE[dataset].items()
    ]
    quarantined_df = quarantine(
        create_table_df(spark, table, rows + make_valid_raw_tables()[table]), dataset
    )
    assert collect_by_key(quarantined_df, "source_file", "reason") == {
        name: name for name in standard_rules(dataset).names
    }


def test_deduplication_keeps_latest_valid_record_regardless_of_row_order(spark):
    rows = [
        make_payment("later", status="CAPTURED"),
        make_payment("later", status="SETTLED", ingested_at=LATER_INGESTED_AT),
        make_payment("invalid", status="CAPTURED"),
        make_payment("invalid", status="PAID", ingested_at=LATER_INGESTED_AT),
        make_payment("file", status="SETTLED", source_file="a"),
        make_payment("file", status="CAPTURED", source_file="b"),
        make_payment("text", status="SETTLED", merchant_id=None),
        make_payment("text", status="CAPTURED"),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        statuses = collect_by_key(
            conform(create_table_df(spark, "raw_payments", input_rows), PAYMENTS),
            "payment_id",
            "status",
        )
        assert statuses == {
            "later": "SETTLED",
            "invalid": "CAPTURED",
            "file": "SETTLED",
            "text": "SETTLED",
        }


def test_stored_quarantine_masks_pans(lake_with, caplog):
    # The synthetic token contains a PAN-like digit sequence; the rows deliberately leak the test PAN.
    token = f"tok_a{PAN}{'b' * 23}"
    unmasked_row = make_payment(
        pan_masked=PAN, decline_reason=f"card{PAN}", card_token=token
    )
    lake = lake_with(
        raw_payments=[
            unmasked_row,
            make_payment(
                "shifted", card_token=PAN, mcc=PAN, rescued_data=f"shifted,{PAN},"
            ),
        ]
    )
    run(quarantine_payments, lake)
    rows_by_reason = {
        row.reason: row for row in lake.table("quarantine/payments").read().collect()
    }
    assert PAN not in str(rows_by_reason).replace(token, "") + caplog.text
    assert rows_by_reason["UNMASKED_PAN"].card_token == token
    assert rows_by_reason["MALFORMED_ROW"].rescued_data == f"shifted,{MASKED_PAN},"
    assert rows_by_reason["MALFORMED_ROW"].quarantined_at
    assert [
        record.levelno for record in caplog.records if "ALERT" in record.message
    ] == [logging.CRITICAL]


def test_unbalanced_ledger_is_not_published_and_does_not_block_other_datasets(
    spark, lake_with, caplog
):
    lake = lake_with(**make_valid_raw_tables())
    assert values(run(silver_build, lake), "published") == {True: 4}

    unbalanced_entries = [
        make_ledger_entry(f"x{i}", journal_id=f"lone{i}") for i in range(7)
    ]
    lake.bronze(LEDGER_ENTRIES).append(
        create_table_df(
            spark,
            "raw_ledger_entries",
            [*unbalanced_entries, make_ledger_entry(amount="-1")],
        )
    )
    lake.bronze(PAYMENTS).append(
        create_table_df(
            spark,
            "raw_payments",
            [make_payment(), make_payment("p2"), *[make_payment(None)] * 2],
        )
    )
    summary = collect_by_key(
        run(silver_build, lake),
        "dataset",
        "rows_in",
        "rows_clean",
        "rows_quarantined",
        "published",
    )
    assert (summary["payments"], summary["ledger_entries"]) == (
        (5, 2, 2, True),
        (10, 9, 1, False),
    )
    assert lake.table("silver/ledger_entries").read().count() == 2
    assert lake.table("quarantine/ledger_entries").read().count() == 0
    assert read_silver(lake, LEDGER_ENTRIES).count() == 9
    assert "lone4" in caplog.text
    assert "lone5" not in caplog.text


def test_stored_silver_is_invalidated_by_same_size_input_replacement(lake_with):
    lake = lake_with(raw_payments=[make_payment("p1")])
    original_size = lake.input_bytes("raw_payments")
    build_silver(lake, "payments")
    lake = lake_with(raw_payments=[make_payment("p2")])
    assert lake.input_bytes("raw_payments") == original_size
    assert values(read_silver(lake, PAYMENTS), "payment_id") == {"p2": 1}


def test_stored_quarantine_masks_pans_in_every_column_and_preserves_totals(lake_with):
    short_pan = PAN[:14]
    rows = [
        make_payment(rescued_data="cut") | {column: short_pan}
        for column in (*PAYMENTS.columns, "rescued_data", "source_file")
    ]
    lake = lake_with(raw_payments=rows)
    assert short_pan not in str(run(quarantine_payments, lake).collect())
    assert short_pan not in str(lake.table("quarantine/payments").read().collect())
    assert values(read_quarantine(lake, PAYMENTS), "amount_held") == {
        5000: len(rows) - 1,
        int(short_pan): 1,
    }


def test_stored_silver_is_read_with_pruning_and_without_a_shuffle(lake_with, capsys):
    lake = lake_with(raw_payments=[make_payment()])
    build_silver(lake, "payments")
    read_silver(lake, PAYMENTS).filter("status = 'SETTLED'").select("amount").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<amount:decimal(18,4),status:string>" in plan
    assert "EqualTo(status,SETTLED)" in plan
    assert "Exchange" not in plan


def test_injected_faults_are_detected(spark):
    faults = [
        "DUPLICATE",
        "MISSING",
        "NEGATIVE",
        "CURRENCY",
        "PAN",
        "TRUNCATED",
        "EXTRA_COLUMN",
        "LATE",
    ]
    clean_df = create_table_df(
        spark, "raw_payments", [make_payment(name) for name in [*faults, "untouched"]]
    )
    corrupted_df = inject_faults(
        clean_df, PAYMENTS, {fault: F.col("payment_id") == fault for fault in faults}
    )
    assert set(values(summarise_fault_outcomes(corrupted_df, PAYMENTS))) == {
        ("NONE", "KEPT", 1),
        ("DUPLICATE", "KEPT", 1),
        ("DUPLICATE", "DEDUPLICATED", 1),
        ("LATE", "KEPT", 1),
        ("NEGATIVE", "NEGATIVE_AMOUNT", 1),
        ("CURRENCY", "UNKNOWN_CURRENCY", 1),
        ("PAN", "UNMASKED_PAN", 1),
        ("TRUNCATED", "MALFORMED_ROW", 1),
        ("EXTRA_COLUMN", "MALFORMED_ROW", 1),
    }
    files_df = corrupted_df.select("fault", F.col("source_file").alias("file_name"))
    assert values(flag_late_files(files_df).filter("late"), "fault") == {"LATE": 1}


def test_balance_checks_detect_faults_that_pass_row_validation(spark):
    entries_df, settlement_df = (
        create_table_df(spark, table, make_valid_raw_tables()[table])
        for table in ("raw_ledger_entries", "raw_settlement")
    )
    require_balanced(conform(entries_df, LEDGER_ENTRIES))
    unbalanced_df = inject_faults(
        entries_df, LEDGER_ENTRIES, {"OFF_BY_ONE": F.col("direction") == "CREDIT"}
    )
    with pytest.raises(UnbalancedLedgerError, match=r"j1 \(off by -1.0000 JPY\)"):
        require_balanced(conform(unbalanced_df, LEDGER_ENTRIES))
    incomplete_df = inject_faults(
        settlement_df, SETTLEMENT, {"MISSING": F.col("participant_type") == "NETWORK"}
    )
    assert values(
        check_settlement_balance(conform(incomplete_df, SETTLEMENT)),
        "net_total",
        "conserved",
    ) == {(15, False): 1}


def test_bad_load_is_rolled_back_to_previous_version(lake_with):
    lake = lake_with(raw_clearing=[clearing(), clearing("c2", currency=None)])
    table = lake.table("copy")
    expected_df = read_silver(lake, CLEARING)
    table.replace(expected_df)
    with pytest.raises(ValueError, match="no earlier version"):
        undo_last_change(table)
    table.append(expected_df.filter("currency IS NULL"))
    undo_last_change(table)
    report_df = reconcile_versions(table, expected_df, CLEARING)
    assert report_df.count() == 6
    assert values(report_df.filter("NOT reconciles")) == {
        (1, None, "APPEND", 2, 1, 10_000, False): 1
    }
