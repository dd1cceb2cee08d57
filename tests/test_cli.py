import pytest

from tallyhouse.cli import EXIT_FAILED, EXIT_NEEDS_ATTENTION, main
from tallyhouse.plans.cards.enrolment import TOKEN_KEY_ENV_VAR
from tests.rows import (
    BUSINESS_DATE,
    clearing,
    format_csv,
    make_ledger_entry,
    file_name,
    make_payment,
    values,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.cli.build_session", lambda: spark)


def test_job_accepts_options_and_writes_output(spark, lake_with, tmp_path):
    lake = lake_with(raw_clearing=[clearing(), clearing("c2", merchant_id="m2")])
    assert (
        main(
            [
                "top_merchants",
                "--data",
                lake.data_dir,
                "--places",
                "1",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "merchant_id") == {"m1": 1}


def test_exit_code_reflects_job_outcome(lake_with, monkeypatch):
    lake = lake_with(raw_ledger_entries=[make_ledger_entry()])
    path_args = ["--data", lake.data_dir, "--lake", lake.root]
    assert (
        main(["silver_build", *path_args, "--dataset", "ledger_entries"])
        == EXIT_NEEDS_ATTENTION
    )
    monkeypatch.setenv(TOKEN_KEY_ENV_VAR, " ")
    assert main(["card_tokenisation", *path_args]) == EXIT_FAILED
