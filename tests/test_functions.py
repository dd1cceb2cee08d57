"""Tests for column expressions, using hand-computed values and the Python standard library as references."""

import csv
import hmac
import io
import json
import random
import re
import uuid
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.contract import PAYMENTS
from tallyhouse.errors import ConfigurationError
from tallyhouse.functions import (
    cards,
    csv_text,
    dates,
    file_names,
    ids,
    json_text,
    money,
    text,
)
from tallyhouse.functions.common import record
from tallyhouse.policy import BANK_HOLIDAYS, DEFAULT_RATES, FeeRates
from tests.rows import MASKED_PAN, PAN, START_TIME, evaluate, settings

AMOUNT_SCHEMA = "value decimal(18,4), currency string"
TIMESTAMP_SCHEMA = "value timestamp_ntz"


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("read", "readable", "unreadable"),
    [
        (
            text.read_money,
            {
                "5000": Decimal(5000),
                "-0.00005": Decimal("-0.0001"),
                "0" * 50 + "1": Decimal(1),
            },
            [
                "",
                " 5",
                "5\n",
                "+5",
                "5.",
                ".5",
                "1e3",
                "５",
                "1,000",
                "99999999999999.99995",
                "9" * 60,
            ],
        ),
        (
            text.read_integer,
            {"007": 7, "-999999999": -999_999_999},
            ["1234567890", "1.0", "-"],
        ),
        (
            text.read_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2026-02-29", "2026-3-2", "0000-01-01", "2026-03-02T"],
        ),
        (
            text.read_time,
            {"2026-03-08T02:30:00Z": datetime(2026, 3, 8, 2, 30)},
            [
                "2026-03-02T24:00:00Z",
                "2026-03-02T00:00:60Z",
                "2026-03-02 00:00:00",
                "2026-03-02T00:00:00+09:00",
            ],
        ),
    ],
)
def test_parsers_accept_only_contract_formats(spark, ansi, read, readable, unreadable):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(spark, read("value"), [*readable, *unreadable, None])
    assert actual == [*readable.values(), *[None] * (len(unreadable) + 1)]


def test_fee_split_is_exact_for_every_amount(spark):
    rates = (DEFAULT_RATES.discount, DEFAULT_RATES.interchange, DEFAULT_RATES.scheme)
    minor_units = {"JPY": Decimal(1), "USD": Decimal("0.01")}
    cases = [
        (count * unit, currency)
        for currency, unit in minor_units.items()
        for count in range(-600, 5001)
    ]
    split_expr = record(**money.split_fees("value", *map(F.lit, rates)))
    actual = dict(
        zip(cases, evaluate(spark, split_expr, cases, AMOUNT_SCHEMA), strict=True)
    )
    for (gross, currency), split in actual.items():
        discount, interchange, scheme = (
            (gross * rate).quantize(minor_units[currency], ROUND_HALF_UP)
            for rate in rates
        )
        assert split == (
            interchange,
            scheme,
            discount - interchange - scheme,
            gross - discount,
        )
    assert actual[5000, "JPY"] == (100, 15, 50, 4835)


def test_money_is_formatted_with_currency_decimal_places(spark):
    cases = [
        (Decimal("5000.00"), "JPY"),
        (Decimal("-0.4"), "JPY"),
        (Decimal("12.5"), "USD"),
        (Decimal("1.005"), "EUR"),
    ]
    assert evaluate(
        spark, money.format_money_with_currency("value"), cases, AMOUNT_SCHEMA
    ) == ["5000 JPY", "0 JPY", "12.50 USD", "1.01 EUR"]
    assert evaluate(
        spark, money.has_valid_minor_units("value"), cases, AMOUNT_SCHEMA
    ) == [True, False, True, False]


def test_require_currency_raises_on_mismatch(spark):
    jpy_amount = money.require_currency("value", "currency", F.lit("JPY")) + 1
    assert evaluate(spark, jpy_amount, [(Decimal(1), "JPY")], AMOUNT_SCHEMA) == [2]
    with pytest.raises(PySparkException, match="cannot combine USD with JPY"):
        evaluate(spark, jpy_amount, [(Decimal(1), "USD")], AMOUNT_SCHEMA)


@pytest.mark.parametrize(
    "rates", [("0.01", "0.02", "0"), ("1.1", "0", "0"), ("0.03", "-0.01", "0")]
)
def test_invalid_fee_rates_are_rejected(rates):
    with pytest.raises(ValueError, match="rates must lie"):
        FeeRates(*map(Decimal, rates))


def test_business_dates_use_tokyo_time_and_roll_over_at_cut_off(spark):
    hours = (datetime(2026, 3, 7) + timedelta(hours=hour) for hour in range(72))
    timestamps = [
        hour + timedelta(microseconds=offset) for hour in hours for offset in (-1, 0)
    ]
    business_date = dates.to_business_date("value")
    date_fields = F.struct(
        business_date,
        dates.is_before_cut_off("value"),
        *dates.business_window(business_date),
    )
    for timestamp, (actual_date, before_cut_off, start, end) in zip(
        timestamps,
        evaluate(spark, date_fields, timestamps, TIMESTAMP_SCHEMA),
        strict=True,
    ):
        local_time = timestamp.replace(tzinfo=UTC).astimezone(ZoneInfo("Asia/Tokyo"))
        assert (actual_date, before_cut_off) == (
            local_time.date() + timedelta(days=local_time.hour >= 22),
            local_time.hour < 22,
        )
        assert start <= timestamp < end == start + timedelta(days=1)


def test_settlement_date_is_next_banking_day(spark):
    days = [date(2026, 3, 1) + timedelta(days=offset) for offset in range(90)]
    banking_days = [
        day for day in days if day.weekday() < 5 and day not in BANK_HOLIDAYS
    ]
    expected = [
        min(banking_day for banking_day in banking_days if banking_day > day)
        for day in days[:80]
    ]
    assert (
        evaluate(spark, dates.settlement_date("value"), days[:80], "value date")
        == expected
    )


def test_card_is_valid_through_expiry_month(spark):
    expiries = [(2028, 2), (2028, 1), (2027, 13), (28, 2)]
    schema = "expiry_year int, expiry_month int"
    assert evaluate(spark, dates.last_valid_day(), expiries, schema) == [
        date(2028, 2, 29),
        date(2028, 1, 31),
        None,
        None,
    ]
    assert evaluate(
        spark, dates.card_expired_on(F.lit(date(2028, 2, 29))), expiries, schema
    ) == [False, True, True, True]


def test_uuid7_ids_are_valid_ordered_and_deterministic(spark):
    timestamps = [START_TIME + timedelta(milliseconds=step * 37) for step in range(200)]
    uuids = evaluate(spark, ids.uuid7("value", "value"), timestamps, TIMESTAMP_SCHEMA)
    assert (
        uuids
        == sorted(set(uuids))
        == evaluate(spark, ids.uuid7("value", "value"), timestamps, TIMESTAMP_SCHEMA)
    )
    assert {
        (uuid.UUID(value).version, uuid.UUID(value).variant) for value in uuids
    } == {(7, uuid.RFC_4122)}
    assert evaluate(spark, ids.uuid7_time("value"), uuids) == timestamps


def test_uuid7_time_is_null_for_non_uuid7_values(spark):
    inputs = [
        "9b1deb4d-3b7d-4bad-9bdd-2b0d7b3dcb6d",
        "FFFFFFFF-FFFF-7FFF-FFFF-FFFFFFFFFFFF",
        "no id",
    ]
    uuid_fields = F.struct(
        ids.uuid_version("value"), ids.uuid_variant("value"), ids.uuid7_time("value")
    )
    assert evaluate(spark, uuid_fields, inputs) == [
        (4, 2, None),
        (7, 3, None),
        (None, None, None),
    ]


def test_file_names_are_formatted_and_parsed(spark):
    name_expr = file_names.format_contract_file_name(
        PAYMENTS, "value", ids.format_batch_id("value", 7)
    )
    (file_name,) = evaluate(spark, name_expr, [date(2026, 3, 2)], "value date")
    assert file_name == "payments_2026-03-02_B20260302007_v1.csv"
    names = [file_name, file_name + ".tmp", file_name + "\n", "x" + file_name]
    expected = ["B20260302007", None, None, None]
    assert (
        evaluate(spark, file_names.extract_file_name_part("value", "batch_id"), names)
        == expected
    )
    assert [
        file_names.parse_file_name(name).get("batch_id") for name in names
    ] == expected


def test_every_sequence_of_13_to_19_digits_is_masked(spark):
    def mask_match(match):
        digits = match[0]
        return (
            digits[:6] + "*" * (len(digits) - 10) + digits[-4:]
            if 13 <= len(digits) <= 19
            else digits
        )

    # Synthetic digit sequences of each length, on their own and in pairs.
    sequences = [(PAN * 2)[:length] for length in range(27)]
    inputs = [
        first + separator + second
        for first in sequences
        for separator in ("", "-", "x*")
        for second in sequences
    ]
    masked = evaluate(spark, cards.mask_pans("value"), inputs)
    assert masked == [re.sub("[0-9]+", mask_match, value) for value in inputs]
    assert evaluate(spark, cards.mask_pans("value"), masked) == masked


def test_redacts_everything_except_masked_pans(spark):
    actual = evaluate(
        spark,
        cards.redact_unless_masked("value"),
        [MASKED_PAN, PAN, MASKED_PAN + "\n", None],
    )
    assert actual == [MASKED_PAN, *[cards.REDACTED] * 3]


# Dummy keys that are shorter than, equal to and longer than the SHA-256 block size.
@pytest.mark.parametrize("key", ["test-kéy", "k" * 64, "k" * 65])
def test_token_is_hmac_of_pan(spark, key):
    token = cards.tokenise_pan("value", F.lit(cards.derive_hmac_pads(key)))
    assert evaluate(spark, token, [PAN]) == [
        "tok_" + hmac.new(key.encode(), PAN.encode(), "sha256").hexdigest()[:40]
    ]


def test_blank_hmac_key_is_rejected():
    with pytest.raises(ConfigurationError):
        cards.derive_hmac_pads(" \t")


def test_csv_records_match_python_csv_module(spark):
    rng = random.Random(3)
    rows = [
        tuple("".join(rng.choices('a ,"\r\n\\é#', k=rng.randrange(6))) for _ in "abc")
        for _ in range(3000)
    ]
    rows.append(('",' * 50_000, "", "end"))

    def to_csv_record(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    records = list(map(to_csv_record, rows))
    record_expr = csv_text.join_fields(map(csv_text.quoted_if_needed, "abc"))
    assert evaluate(spark, record_expr, rows, "a string, b string, c string") == records
    assert evaluate(spark, csv_text.split_record("value"), records) == list(
        map(list, rows)
    )
    parsed = evaluate(spark, csv_text.parse_record("value", "abc"), records)
    assert parsed == [(*(field or None for field in row), None) for row in rows]


def test_is_json_object_matches_python_json_module(spark):
    def is_object(document):
        try:
            return isinstance(json.loads(document, parse_constant=int), dict)
        except ValueError:
            return False

    # A synthetic document, deliberately corrupted at every position in several ways.
    valid_json = '{"a": [1, -2.5e3, {"b": null}], "c": "x\\n\\u00e9", "a": true}'
    edits = ["", *"{}[],:\"\\'0x \t"]
    documents = [
        valid_json[:pos] + edit + valid_json[pos + skip :]
        for pos in range(len(valid_json) + 1)
        for edit in edits
        for skip in (0, 1)
    ]
    documents += [
        "",
        "null",
        "[]",
        f"[{valid_json}]",
        f"{valid_json},{valid_json}",
        f"{valid_json}]",
        '{"a":NaN}',
        '{"_seal":"x"}',
        "{'a':1}",
    ]
    results = evaluate(spark, json_text.is_json_object("value"), documents)
    assert [
        document
        for document, result in zip(documents, results, strict=True)
        if result != is_object(document)
    ] == []


def test_equivalent_json_values_share_canonical_form(spark):
    equivalence_classes = [
        ["100", "100.0", "1e2", "1000E-1"],
        ['"100"', '"\\u0031\\u0030\\u0030"'],
        ["0.1", "0.10", "1e-1"],
        ["0", "-0.0", "0e5"],
        ['{"x":1,"y":2}', '{ "y": 2.0, "x": 1 }'],
        ["12345678901234567.01"],
        ["12345678901234567.02"],
        ["null"],
    ]
    canonical_expr = json_text.to_canonical_json(
        json_text.parse_json_fields("value", ["a"])["a"]
    )
    actual = [
        set(evaluate(spark, canonical_expr, [f'{{"a":{value}}}' for value in variants]))
        for variants in equivalence_classes
    ]
    assert list(map(len, actual)) == [1] * len(equivalence_classes)
    assert len(set().union(*actual)) == len(equivalence_classes)
    assert set(evaluate(spark, canonical_expr, ["{}", None, '{"a":1'])) == actual[-1]
