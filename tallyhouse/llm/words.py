"""Tokenize a batch of texts into words, stored as offsets into one byte buffer to avoid per-word Python objects."""

from __future__ import annotations

import string
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import (
    to_binary_array,
    sliding_uint64,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
    get_offsets_and_bytes,
)

SPACE = ord(" ")
SPANS_TYPE = "array<struct<start:bigint, end:bigint>>"

_MAX_VECTORISED_WORD_BYTES = 64
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_lowercase_table(word_chars: str) -> bytes:
    return bytes(
        byte if byte > 0x7F or chr(byte) in word_chars else SPACE for byte in range(256)
    ).lower()


# Translation tables for ``bytes.translate`` that map every word delimiter to a space.
NORMALISE_WHITESPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LETTERS = _build_lowercase_table(string.ascii_letters)
LETTERS_AND_DIGITS = _build_lowercase_table(string.ascii_letters + string.digits)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``bounds[t]`` to ``bounds[t+1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = NORMALISE_WHITESPACE
    ) -> Words:
        """Split texts into words. A null text yields no words."""
        offsets, data = get_offsets_and_bytes(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b" "
            )
        )
        data = data.translate(translation_table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts)

    def cut(self, max_bytes: int) -> Words:
        """Split words longer than ``max_bytes`` into chunks, leaving the others unchanged."""
        num_chunks = -((self.starts - self.ends) // max_bytes)
        if num_chunks.max(initial=1) == 1:
            return self
        starts = np.repeat(self.starts, num_chunks) + max_bytes * expand_ranges(
            np.zeros_like(num_chunks), num_chunks
        )
        ends = np.minimum(starts + max_bytes, np.repeat(self.ends, num_chunks))
        return replace(
            self,
            starts=starts,
            ends=ends,
            bounds=lengths_to_offsets(num_chunks)[self.bounds],
        )

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the words at ``indices`` (all words by default)."""
        return self._words_and_gaps.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return 64-bit hashes of the words at ``indices`` (all words by default)."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - starts
        hashes = lengths.astype(np.uint64) * _ODD_MULTIPLIER
        pending = np.flatnonzero(lengths <= _MAX_VECTORISED_WORD_BYTES)
        offset = 0
        while len(pending):
            remaining_bytes = lengths[pending] - offset
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
            hashes[pending] = mix64(
                hashes[pending] ^ self._octets[starts[pending] + offset] << excess_bits
            )
            pending = pending[remaining_bytes > 8]
            offset = offset + 8
        for i in np.flatnonzero(lengths > _MAX_VECTORISED_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[starts[i] : starts[i] + lengths[i]]
            )
        return hashes

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within one text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Group sorted word ranges into one list per text, with indices relative to that text's first word."""
        text_ids = self.owners[starts]
        spans = pa.StructArray.from_arrays(
            [starts - self.bounds[text_ids], ends - self.bounds[text_ids]],
            ["start", "end"],
        )
        return to_list_array(np.bincount(text_ids, minlength=len(self.counts)), spans)

    @cached_property
    def _octets(self) -> np.ndarray:
        return sliding_uint64(self.data)

    @cached_property
    def _words_and_gaps(self) -> pa.Array:
        return to_binary_array(
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
            self.data,
        )


def extended(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend the polynomial hash of each sequence by one word."""
    return sequence_hashes * _ODD_MULTIPLIER + word_hashes


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Hash the window of ``width`` words beginning at each index in ``starts``."""
    hashes = word_hashes[starts]
    for offset in range(1, width):
        hashes = extended(hashes, word_hashes[offset:][starts])
    return hashes
