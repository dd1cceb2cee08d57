"""Tests that steps in a run share landing file reads and Bronze row counts without changing their results."""

from tallyhouse.catalogue import get_job_options
from tallyhouse.contract import CLEARING, PAYMENTS
from tallyhouse.plans.bronze.file_audits import list_known_files, late_files
from tallyhouse.plans.bronze.loads import summarise_bronze_loads
from tallyhouse.plans.bronze.redelivery import compare_redeliveries
from tallyhouse.plans.file_trail import landing_to_gold
from tallyhouse.plans.quality.scorecard import CHECKS, reconciliation_scorecard
from tallyhouse.sources.landing import LandingFolder, SharedRecords
from tests.rows import (
    LATER_INGESTED_AT,
    collect_by_key,
    clearing,
    format_csv,
    file_name,
    landing_lines,
    make_payment,
    run,
    values,
)


def test_landing_to_gold_reads_each_file_once_per_run(lake_with, monkeypatch):
    records = [
        clearing(),
        clearing(),
        clearing("c2", merchant_id="two\nlines"),
        clearing(None),
    ]
    files = {
        file_name("clearing"): format_csv(CLEARING.columns, records) + "\n",
        file_name("payments", version=2): format_csv(
            PAYMENTS.columns, [make_payment()]
        ),
    }
    lake = lake_with(landing_lines=landing_lines(files))
    reads = []
    original_lines = LandingFolder.lines

    def spy_on_lines(landing, names):
        reads.append(sorted(names))
        return original_lines(landing, reads[-1])

    monkeypatch.setattr(LandingFolder, "lines", spy_on_lines)
    report_df = run(landing_to_gold, lake)
    assert collect_by_key(
        report_df,
        "dataset",
        "source_rows",
        "bronze_rows",
        "quarantine_rows",
        "silver_rows",
    ) == {
        "clearing": (4, 4, 1, 2),
        "payments": (1, 0, 0, 0),
    }
    assert lake.table("scorecard/count").read().count() == 0
    assert reads == [sorted(files)]


def test_shared_records_return_requested_files_including_new_arrivals(spark, tmp_path):
    first_file, second_file, new_file = (
        file_name("clearing", f"2026-03-0{day}") for day in (1, 2, 3)
    )
    shared_records = SharedRecords(spark, str(tmp_path))
    assert shared_records.of([]).count() == 0
    (tmp_path / first_file).write_text("first\n")
    (tmp_path / second_file).write_text("second\n")
    assert values(shared_records.of([first_file]), "record") == {"first": 1}
    (tmp_path / new_file).write_text("later\n")
    assert values(shared_records.of([second_file, new_file]), "record") == {
        "second": 1,
        "later": 1,
    }


def test_comparing_only_row_count_mismatches_matches_filtered_full_comparison(
    lake_with,
):
    rows_by_day = {
        "2026-03-01": [clearing("changed", merchant_id="two\nlines")],
        "2026-03-02": [clearing(), clearing(), clearing(None, gross_amount=None)],
        "2026-03-03": [],
    }
    files = {
        file_name("clearing", day): format_csv(CLEARING.columns, rows)
        for day, rows in rows_by_day.items()
    }
    changed_file, longer_file, empty_file = files
    lake = lake_with(
        landing_lines=landing_lines(files),
        raw_clearing=[
            clearing(source_file=name)
            for name in [*files, None, file_name("clearing", "2026-02-01")]
        ],
        raw_payments=[make_payment(source_file=changed_file)],
    )
    mismatches_df = compare_redeliveries(
        lake, miscounted_in=summarise_bronze_loads(lake)
    )
    assert collect_by_key(mismatches_df, "file_name", "file_rows", "raw_rows") == {
        longer_file: (3, 1),
        empty_file: (0, 1),
    }
    assert values(mismatches_df) == values(
        compare_redeliveries(lake).filter("file_rows != raw_rows")
    )


def test_load_summary_matches_bronze_scan_with_null_lineage(lake_with):
    lineage_overrides = [
        {},
        {},
        {"ingested_at": LATER_INGESTED_AT},
        {"ingested_at": None},
        {"source_file": None},
    ]
    lake = lake_with(
        raw_clearing=[clearing(**overrides) for overrides in lineage_overrides],
        raw_payments=[make_payment(ingested_at=None)],
        landing_lines=landing_lines({"waiting": "x"}),
    )
    for loads in (None, summarise_bronze_loads(lake)):
        assert collect_by_key(
            list_known_files(lake, loads=loads), "file_name", "rows_ingested"
        ) == {
            file_name("clearing"): 3,
            file_name("payments"): 0,
            None: 1,
            "waiting": 0,
        }
        duplicate_loads_df = CHECKS["IDEMPOTENCY"](lake, loads=loads)
        assert values(duplicate_loads_df) == {("clearing", file_name("clearing"), 2): 1}
        assert bool(duplicate_loads_df.inputFiles()) == (loads is None)


def test_internal_job_parameters_are_not_cli_options():
    for job in (late_files, reconciliation_scorecard):
        assert [option.name for option in get_job_options(job)] == ["landing_dir"]
