"""Test that the scanner flags known patterns and random strings but not prose, digests or identifiers. All credentials are fake."""

import base64
import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyhouse.errors import ConfigurationError
from tallyhouse.llm.secret_scan import SecretScanner, find_secrets
from tallyhouse.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, locate, read_ranks
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

HEX = "0123456789abcdef" * 2
RANDOM_KEY = "q7ZxK9vB2mWpL4tRj8NcYh3G"


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(
        read_ranks("byte_bpe_50k.tiktoken"), min_length=20, max_chars_per_token=2.0
    )


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("\N{GRINNING FACE}é API_KEY': 'made.up-1'", [("assign", 3, 23)]),
        (
            "password=short passwd\t=longenough pa\N{LATIN SMALL LETTER LONG S}sword=longenough",
            [],
        ),
        ("token=token:12345678", []),
        (f'token = "{HEX}"', [("assign", 0, 41), ("hex", 9, 41)]),
        (f"x{HEX[1:]} x{HEX}0x", [("hex", 34, 67)]),
        ("AKIAMADEUP12345 xAKIAMADEUP123456y", [("access", 17, 33)]),
        (f"use {RANDOM_KEY}.", [("random", 4, 28)]),
        (
            f"https://example.com/{'application/' * 6}{RANDOM_KEY}/messages",
            [("random", 92, 116)],
        ),
        (f"made_up_{RANDOM_KEY}", [("random", 0, 32)]),
        (f"{'production_' * 6}{RANDOM_KEY}", [("random", 66, 90)]),
        (
            f"https://example.com/organisation/repository/development/history/commits/{HEX.upper()}",
            [],
        ),
        (f"secret: {RANDOM_KEY}", [("assign", 0, 32)]),
        (f"{HEX.upper()} sha384-{RANDOM_KEY} 019cac00-1b2d-7e4f-8a90-3c5d7e9f1a2b", []),
        (
            "AbstractSingletonProxyFactoryBean XQZ_KFJ_WVX_PQZ_JJX_42 /usr/lib/x86_64/qzx2/vvk tzpfxqzvkwjtzpfxqzvk",
            [],
        ),
    ],
)
def test_scan_returns_expected_spans(scanner, text, spans):
    assert scanner.scan(pa.array([text])) == [spans]


def test_detects_nearly_all_random_keys(scanner):
    keys = [
        base64.b64encode(random.Random(seed).randbytes(18 + seed % 30)).decode()
        for seed in range(500)
    ]
    detected_spans = scanner.scan(pa.array([f"it is {key} now" for key in keys]))
    assert (
        sum(
            spans == [("random", 6, 6 + len(key))]
            for key, spans in zip(keys, detected_spans, strict=True)
        )
        >= 495
    )


def test_scans_full_text_of_every_row(spark):
    long_text = generate_text(1, 200_000) + f" {RANDOM_KEY}"
    result_rows = find_secrets(
        documents(spark, [*EDGE_CASE_ROWS, (1, long_text)])
    ).collect()
    expected_span = ("random", len(long_text) - len(RANDOM_KEY), len(long_text))
    assert Counter((row.doc_id, *row.spans) for row in result_rows) == Counter(
        [(1, expected_span), *(row[:1] for row in EDGE_CASE_ROWS)]
    )
    assert find_secrets(documents(spark, [])).count() == 0


def test_bare_file_name_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    assert locate("some/own.tiktoken").name == "own.tiktoken"
    with pytest.raises(ConfigurationError):
        locate("own.tiktoken")
