"""Tests that landing files are parsed according to RFC 4180, even across input splits."""

import csv
import random
from collections import Counter

import pytest

from tallyhouse.contract import SETTLEMENT
from tallyhouse.functions.csv_text import BOM
from tallyhouse.operators.groups import GROUP_ROWS_SETTING
from tallyhouse.plans.bronze.file_audits import profile_landing_files
from tallyhouse.sources.landing import LandingFolder, parse_contract_rows
from tests.rows import (
    collect_by_key,
    format_csv,
    file_name,
    landing_lines,
    make_payment,
    run,
    settings,
    values,
)

SETTLEMENT_FILE_NAME = file_name("settlement")


def generate_special_char_records(count):
    """Generate synthetic records whose fields contain quotes, commas and line breaks."""
    rng = random.Random(11)
    fragments = ["a", "é", " ", ",", '"', "\n", "\n\n", "\r\n", "\nplain\n"]
    return [
        {
            name: "".join(rng.choices(fragments, k=rng.choice([0, 1, 3]))) or None
            for name in SETTLEMENT.columns
        }
        for _ in range(count)
    ]


def read_landing_rows(spark, folder):
    return values(
        parse_contract_rows(
            LandingFolder(spark, str(folder)).records([SETTLEMENT_FILE_NAME]),
            SETTLEMENT,
        )
    )


def to_expected_rows(records):
    return Counter((*record.values(), None, SETTLEMENT_FILE_NAME) for record in records)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_parses_quoted_fields_that_span_input_splits(spark, tmp_path, ending):
    records = generate_special_char_records(80)
    (tmp_path / SETTLEMENT_FILE_NAME).write_text(
        BOM + format_csv(SETTLEMENT.columns, records, ending).removesuffix(ending),
        newline="",
    )
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": 301, GROUP_ROWS_SETTING: 100}
    ):
        assert read_landing_rows(spark, tmp_path) == to_expected_rows(records)


def test_folder_profile_matches_landing_lines_profile(spark, lake_with, tmp_path):
    contents = [
        prefix + "héader\r\n\nlone\rcr" + suffix
        for prefix in ("", BOM)
        for suffix in ("", "\r", "\n", "\n\n")
    ]
    files = {
        f"odd [name] {index}%.txt": content for index, content in enumerate(contents)
    }
    lake = lake_with(landing_lines=landing_lines(files))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, content in files.items():
        (landing_dir / name).write_bytes(content.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 7}):
        assert values(profile_landing_files(lake, str(landing_dir))) == values(
            profile_landing_files(lake)
        )


def test_unbalanced_quote_affects_only_adjacent_lines(spark, tmp_path):
    # Deliberately malformed: a quote in an unquoted field, a line truncated in a quoted field, and an unclosed quote.
    content = 'header\n5" nail,x\ncut,"here\nnext,"a, b",x\nlong,"one\ntwo",x\nplain\nlast,"open\nend'
    (tmp_path / "file").write_text(content)
    assert collect_by_key(
        LandingFolder(spark, str(tmp_path)).records(["file"]), "line_no", "record"
    ) == {
        1: "header",
        2: '5" nail,x',
        3: 'cut,"here\nnext,"a, b",x',
        5: 'long,"one\ntwo",x',
        7: "plain",
        8: 'last,"open',
        9: "end",
    }
