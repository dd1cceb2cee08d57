"""Detect credentials in text using known patterns and the tokenizer compression ratio.

A vocabulary trained on prose and code averages three or more characters per token on either, but has no long tokens
for random strings. A long run of key-like characters with few characters per token is therefore reported, unless it
matches a digest or identifier format, which can look random without being secret. If a run as a whole is not
random, the segments between its separators are tested, so that a long path or prefix cannot mask a key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import annotate
from tallyhouse.llm.tasks import share
from tallyhouse.llm.vocabularies import read_ranks

RANDOM = "random"

# Maps each kind of secret to its regex and the minimum length of the capture group. Spans with the same start are
# listed in this order.
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

# Public strings that look random: MD5, SHA-1 and SHA-2 digests in hex, subresource integrity values, UUIDs and ULIDs.
_DIGEST_PATTERN = "|".join(
    [
        *(f"[0-9a-fA-F]{{{bits // 4}}}" for bits in (128, 160, 224, 256, 384, 512)),
        "(?:md5|sha1|sha256|sha384|sha512)-.+",
        "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
        "0[0-9A-HJKMNP-TV-Z]{25}",
    ]
)
# Identifiers and paths: single-case or camel-case words with optional numeric suffixes, joined by separators.
_IDENTIFIER_PATTERN = "(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+|[A-Z]++)?+[0-9]*+"
_ALLOWLIST_PATTERN = re.compile(
    f"{_DIGEST_PATTERN}|{_IDENTIFIER_PATTERN}(?:[_/+-]{_IDENTIFIER_PATTERN})*+=*"
)

# The pre-tokenisation regex that public byte-level BPE vocabularies apply before merging bytes.
_PRETOKENISE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CHARACTER_BATCH_SIZE = 1024

Span = tuple[str, int, int]


def find_secrets(
    docs: DataFrame,
    vocabulary: str = "byte_bpe_50k.tiktoken",
    min_length: int = 20,
    max_chars_per_token: float = 2.0,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the secret ``spans`` for every row, including duplicates.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Each of ``KNOWN_SECRET_PATTERNS``
    yields its full leftmost matches. Kind ``random`` marks additional strings of at least ``min_length`` characters
    that fall below ``max_chars_per_token`` under the ``.tiktoken`` vocabulary. Spans are ordered by start, then by
    kind, with ``random`` last. Null and empty texts have no spans. Texts are never truncated, null ids are passed
    through, extra columns are ignored, and empty input returns no rows.
    """
    broadcast_scanner = share(
        docs.sparkSession,
        SecretScanner(read_ranks(vocabulary), min_length, max_chars_per_token),
    )
    schema = "spans array<struct<kind:string, start:bigint, end:bigint>>"
    return annotate(docs, lambda texts: [broadcast_scanner.value.scan(texts)], schema)


@dataclass(frozen=True)
class SecretScanner:
    """Scans batches of texts. Only texts that match an Arrow regex prefilter are converted to Python strings."""

    ranks: dict[bytes, int]
    min_length: int
    max_chars_per_token: float

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        patterns = [
            self._candidates.pattern,
            *(pattern for pattern, _ in KNOWN_SECRET_PATTERNS.values()),
        ]
        candidate_mask = np.logical_or.reduce(
            [
                pc.match_substring_regex(texts, pattern).fill_null(False)
                for pattern in patterns
            ]
        )
        return [
            self._spans(texts[row].as_py()) if is_candidate else []
            for row, is_candidate in enumerate(candidate_mask)
        ]

    def chars_per_token(self, text: str) -> float:
        chunks = (
            text[start : start + _CHARACTER_BATCH_SIZE]
            for start in range(0, len(text), _CHARACTER_BATCH_SIZE)
        )
        return len(text) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def _spans(self, text: str) -> list[Span]:
        known_spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in KNOWN_SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        return sorted(
            [*known_spans, *self._random_spans(text, known_spans)],
            key=lambda span: span[1],
        )

    def _random_spans(self, text: str, known_spans: list[Span]) -> Iterator[Span]:
        reported_mask = np.zeros(len(text), bool)
        for _, start, end in known_spans:
            reported_mask[start:end] = True
        for candidate in self._candidates.finditer(text):
            if _ALLOWLIST_PATTERN.fullmatch(candidate[0]):
                continue
            segments = self._parts.finditer(text, *candidate.span())
            for match in (
                [candidate]
                if self._is_random(candidate)
                else filter(self._is_random, segments)
            ):
                if not reported_mask[match.start() : match.end()].all():
                    yield RANDOM, *match.span()

    def _is_random(self, match: re.Match) -> bool:
        return (
            not _ALLOWLIST_PATTERN.fullmatch(match[0])
            and self.chars_per_token(match[0]) < self.max_chars_per_token
        )

    @cached_property
    def _candidates(self) -> re.Pattern:
        return re.compile(f"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}")

    @cached_property
    def _parts(self) -> re.Pattern:
        return re.compile(f"[A-Za-z0-9+]{{{self.min_length},}}={{0,2}}")

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "secrets",
            pat_str=_PRETOKENISE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
