"""Encoding texts with a tokenizer of the ``tokenizers`` library, asking it about each distinct word only once.

A plain byte-level tokenizer never merges across the places where its pre-tokenizer always splits. Texts are cut at a
few kinds of those places, and the ids of the parts are remembered. Any other tokenizer is given whole texts.
"""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import to_binary_array, get_offsets_and_bytes

_MEMORY_BYTES = 40 << 20
_PARTS_AT_ONCE = 4096


class Encoder:
    """Encodes as ``Tokenizer.encode(text, add_special_tokens=False)`` does, without truncation or padding."""

    def __init__(self, definition: str) -> None:
        settings = json.loads(definition)
        splitter = settings.get("pre_tokenizer") or {}
        self._definition = definition
        self._added_tokens = [
            token["content"] for token in settings.get("added_tokens", ())
        ]
        self._can_cut = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not (
                splitter.get("add_prefix_space")
                or settings.get("normalizer")
                or settings["model"].get("dropout")
            )
        )
        self._known_parts = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self.highest_id = max(Tokenizer.from_str(definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each text start, followed by their total, and all ids. Null is the empty text."""
        texts = texts.fill_null("")
        offsets, data = get_offsets_and_bytes(texts)
        cuts = self._cuts(texts, offsets, np.frombuffer(data, np.uint8))
        encoded = to_binary_array(cuts, data).dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return (
            ids.offsets.to_numpy()[np.searchsorted(cuts, offsets)].astype(np.int64),
            ids.flatten().to_numpy(),
        )

    def _cuts(
        self, texts: pa.Array, offsets: np.ndarray, data: np.ndarray
    ) -> np.ndarray:
        cut = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            ascii_only = data < 0x80
            letter = (data | 0x20) - np.uint8(ord("a")) < 26
            visible = (data > 0x20) & ascii_only
            space = data == 0x20
            newline = data == 0x0A
            # No white space starts with these bytes, which lead the two-byte letters of most alphabets.
            starts_word = visible | ((data >= 0xC3) & (data <= 0xDF))
            cut[1:-1] = (letter[:-1] & ascii_only[1:] & ~letter[1:]) | (
                visible[:-1] & newline[1:]
            )
            cut[:-2] |= space[:-1] & starts_word[1:]
            cut[2:-1] |= visible[:-2] & newline[1:-1] & starts_word[2:]
            for token in self._added_tokens:
                for text in np.flatnonzero(pc.match_substring(texts, token)):
                    cut[offsets[text] : offsets[text + 1]] = False
        cut[offsets] = True
        return np.flatnonzero(cut)

    def _ids_of(self, parts: pa.Array) -> pa.Array:
        """Look distinct parts up and encode new ones. A full memory keeps its older half: common words come early."""
        while self._known_parts.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            half = len(self._known_parts) // 2
            self._known_parts, self._known_ids = (
                self._known_parts[:half],
                self._known_ids[:half],
            )
        matches = pc.index_in(self._known_parts, parts)
        places = np.full(len(parts), -1)
        places[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        new = parts.filter(places < 0)
        places[places < 0] = len(self._known_parts) + np.arange(len(new))
        batches = (
            new[first : first + _PARTS_AT_ONCE]
            for first in range(0, len(new), _PARTS_AT_ONCE)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._ask_tokenizer, batches)]
        )
        self._known_parts = pa.concat_arrays([self._known_parts, new])
        return self._known_ids.take(places)

    def _ask_tokenizer(self, parts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            parts.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._known_ids.type)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, while the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
