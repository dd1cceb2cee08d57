"""Test that the bronze layer ingests each file once, preserves the raw data and supports time travel."""

import csv

import pytest

from tallyhouse.contract import PAYMENTS
from tallyhouse.plans.bronze.file_audits import schema_drift
from tallyhouse.plans.bronze.history import read_bronze_as_of, bronze_history
from tallyhouse.plans.bronze.redelivery import redelivery_parity
from tallyhouse.plans.bronze.versioned_read import versioned_payments_read
from tests.rows import (
    LATER_INGESTED_AT,
    INGESTED_AT,
    collect_by_key,
    clearing,
    format_csv,
    file_name,
    landing_lines,
    make_payment,
    run,
    values,
)

NEW_BATCH_ID = "B20260303001"
OLD = file_name("payments")
NEW = file_name("payments", "2026-03-03", NEW_BATCH_ID)


@pytest.fixture
def landing(tmp_path):
    def write_files(files):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir(exist_ok=True)
        for name, text in files.items():
            (landing_dir / name).write_text(text, newline="")
        return str(landing_dir)

    return write_files


def get_results_by_file(report):
    return {
        file.file_name: (file.verdict, file.rows_ingested, file.rows_rescued)
        for file in report.files
    }


def test_bronze_can_be_read_as_of_a_version(lake_with):
    rows = [
        make_payment("a"),
        make_payment("b", source_file=NEW),
        make_payment("b", source_file=NEW),
        make_payment("c", ingested_at=LATER_INGESTED_AT),
    ]
    lake = lake_with(raw_payments=rows)
    assert collect_by_key(
        run(bronze_history, lake), "version", "rows_added", "rows_total"
    ) == {0: (1, 1), 1: (2, 3), 2: (1, 4)}
    assert [
        read_bronze_as_of(lake, PAYMENTS, version).count() for version in range(3)
    ] == [1, 3, 4]
    with pytest.raises(ValueError, match="no version 3"):
        read_bronze_as_of(lake, PAYMENTS, 3)


def test_modified_redelivery_is_detected_and_not_ingested(lake_with):
    csv_text = format_csv(
        PAYMENTS.columns,
        [make_payment("a"), make_payment("a"), make_payment("b", amount="5001")],
    )
    lake = lake_with(
        raw_payments=[make_payment("a"), make_payment("b")],
        landing_lines=landing_lines({OLD: csv_text}),
    )
    assert values(run(redelivery_parity, lake)) == {
        (OLD, "payments", 3, 2, 15001, 10000, 2, 1, False): 1
    }
    assert lake.raw(PAYMENTS).count() == 2


def test_schema_drift_is_reported_and_file_remains_readable(lake_with, caplog):
    csv_text = format_csv(["channel", *PAYMENTS.columns], [make_payment(channel="web")])
    lake = lake_with(landing_lines=landing_lines({OLD: csv_text}))
    assert values(
        run(schema_drift, lake), "drift", "added_columns", "needs_version_bump"
    ) == {("REORDERED", "channel", True): 1}
    assert "1 files depart" in caplog.text
    assert values(
        run(versioned_payments_read, lake), "payment_id", "extras", "malformed"
    ) == {("p1", "channel=web", False): 1}
    assert set(PAYMENTS.columns) < set(
        lake.table("bronze/payments_by_header").read().columns
    )
