"""Normalise leetspeak, letter spacing and repeated characters using noisy-channel decoding.

Each byte of a token has a few candidate decodings: itself, a lookalike letter, a word boundary, or padding to drop.
The channel model assigns a cost to each candidate, and the character model scores the resulting letters. The Viterbi
algorithm finds the minimum-cost path through this lattice, in batches of thousands of distinct tokens.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
    get_offsets_and_bytes,
    runs,
)
from tallyhouse.llm.character_model import (
    BOUNDARY,
    NUM_CONTEXTS,
    STEPS_PER_NAT,
    BYTE_TO_SYMBOL,
    SYMBOLS,
)
from tallyhouse.llm.words import Words

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "#": "h",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "li",
}
# Characters inserted between letters to obfuscate a word, and the character used to mask a vowel.
FILLERS, BLANK = " .,-_*~'/", "*"

# Channel model costs, in nats.
_IMITATION = 2.0
_BLANKED_VOWEL = 3.0
_DOUBLING = 4.0
_STRETCHING = 0.25
_LONE_FILLER, _INTERLEAVED_FILLER = 1.0, 0.5
_STRAY_SYMBOL, _STRAY_DIGIT = 2.5, 4.5
_PUNCTUATION = "!(*"
# Fillers that end a word unless interleaved, e.g. a possessive apostrophe or the wider gap between spaced-out words.
_SEPARATORS = " '/"

# Byte contexts: first in a run, second of a pair, a repeat in a longer run, or a filler between single characters.
_BYTE_CONTEXTS = _FIRST, _DOUBLED, _STRETCHED, _INTERLEAVED = range(4)
_DROPPED, _IMPOSSIBLE = 0, -1

_REPEATED_NON_ASCII_PATTERN = re.compile(r"([^\x00-\x7F])\1{2,}")

_MIN_SPACED_LETTERS = 3
_MAX_LATTICE_LENGTH = 64
_LATTICE_BATCH_SIZE = 8192
_COST_BITS = 16


def deobfuscate_words(texts: pa.Array, character_costs: np.ndarray) -> pa.ListArray:
    """Return each text's most likely words, lowercased and without numbers or punctuation. Null texts have no words."""
    tokens = _join_spaced_letters(Words.of(pc.utf8_lower(texts)))
    encoded = tokens.strings().dictionary_encode()
    decoded_words = Words.of(
        _decode(
            _normalise_tokens(encoded.dictionary.cast(pa.string())), character_costs
        )
    )
    token_words = to_list_array(
        decoded_words.counts, decoded_words.strings().cast(pa.string())
    ).take(encoded.indices)
    return to_list_array(
        np.diff(token_words.offsets.to_numpy()[tokens.bounds]), token_words.flatten()
    )


def get_candidate_decodings(character: str, byte_context: int) -> dict[str, float]:
    """Map a byte's candidate decodings to channel costs. The literal decoding is first; an empty one drops the byte."""
    candidates = {character if BYTE_TO_SYMBOL[ord(character)] != BOUNDARY else " ": 0.0}
    if character in LOOKALIKES and character not in _PUNCTUATION:
        candidates[" "] = _STRAY_DIGIT if character.isdigit() else _STRAY_SYMBOL
    candidates |= dict.fromkeys(LOOKALIKES.get(character, ""), _IMITATION)
    if character == BLANK and byte_context in (_FIRST, _INTERLEAVED):
        candidates |= dict.fromkeys("aeiou", _BLANKED_VOWEL)
    if byte_context == _INTERLEAVED:
        candidates[""] = _INTERLEAVED_FILLER
    elif character in FILLERS and character not in _SEPARATORS:
        candidates[""] = _LONE_FILLER if byte_context == _FIRST else 0.0
    elif byte_context != _FIRST and character.isascii():
        candidates[""] = _DOUBLING if byte_context == _DOUBLED else _STRETCHING
    return candidates


@cache
def _build_channel_model() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of candidate output bytes and their costs, indexed by ``byte_context * 256 + byte``."""
    rows = [
        get_candidate_decodings(chr(byte), byte_context)
        for byte_context in _BYTE_CONTEXTS
        for byte in range(256)
    ]
    shape = len(rows), max(map(len, rows))
    outputs = np.zeros(shape, np.uint8)
    costs = np.full(shape, _IMPOSSIBLE)
    for row, candidates in enumerate(rows):
        outputs[row, : len(candidates)] = [
            ord(candidate) if candidate else _DROPPED for candidate in candidates
        ]
        costs[row, : len(candidates)] = [
            round(cost * STEPS_PER_NAT) for cost in candidates.values()
        ]
    return outputs, costs


def _join_spaced_letters(words: Words) -> Words:
    """Merge each run of single characters into one token, so the decoder can drop the spaces between them."""
    data = np.frombuffer(words.data, np.uint8)
    lengths = words.ends - words.starts
    first_byte = data[words.starts]
    last_byte = data[words.ends - 1]
    both_letters = (np.minimum(first_byte, last_byte) >= ord("a")) & (
        np.maximum(first_byte, last_byte) <= ord("z")
    )
    is_single = (lengths == 1) | ((lengths == 2) & ~both_letters)
    starts, sizes = runs(is_single, words.owners)
    is_start = ~np.repeat(is_single[starts] & (sizes >= _MIN_SPACED_LETTERS), sizes)
    is_start[starts] = True
    return Words(
        words.data,
        words.starts[is_start],
        words.ends[np.roll(is_start, -1)],
        lengths_to_offsets(is_start)[words.bounds],
    )


def _normalise_tokens(tokens: pa.Array) -> pa.Array:
    """Apply NFKC normalisation to styled letters and replace other non-ASCII symbols, visible or not, with fillers.

    The character model cannot distinguish letters outside a-z, so their repeats are collapsed here, before decoding.
    """
    is_non_ascii = pc.invert(pc.string_is_ascii(tokens))
    composed = (
        unicodedata.normalize("NFKC", token)
        for token in tokens.filter(is_non_ascii).to_pylist()
    )
    collapsed = pa.array(
        [_REPEATED_NON_ASCII_PATTERN.sub(r"\1", token) for token in composed],
        pa.string(),
    )
    cleaned = pc.replace_substring(
        pc.utf8_lower(collapsed), "\N{RIGHT SINGLE QUOTATION MARK}", "'"
    )
    normalised = pc.replace_with_mask(
        tokens,
        is_non_ascii,
        pc.replace_substring_regex(cleaned, r"[^\pL\pM\x00-\x7F]", "."),
    )
    return pc.ascii_trim(normalised, ".,")


def _decode(tokens: pa.Array, character_costs: np.ndarray) -> pa.Array:
    """Return each token's minimum-cost decoding. Tokens without letters, such as numbers, use the literal decoding."""
    offsets, raw = get_offsets_and_bytes(tokens)
    data = np.frombuffer(raw, np.uint8)
    token_indices = lengths_to_segment_ids(np.diff(offsets))
    observed = _classify_byte_contexts(data, token_indices) * 256 + data

    outputs, costs = _build_channel_model()
    decoded = outputs[observed, 0]
    is_ambiguous = (
        np.bincount(token_indices, costs[observed, 1] != _IMPOSSIBLE, len(tokens)) > 0
    )
    to_decode = np.flatnonzero(
        is_ambiguous
        & (np.bincount(token_indices, BYTE_TO_SYMBOL[data], len(tokens)) > 0)
    )
    lattices = Words(
        raw, offsets[to_decode], offsets[to_decode + 1], np.array([0, len(to_decode)])
    ).cut(_MAX_LATTICE_LENGTH)
    for batch_start in range(0, len(lattices), _LATTICE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _LATTICE_BATCH_SIZE)
        _viterbi(
            observed,
            lattices.starts[batch],
            lattices.ends[batch],
            character_costs,
            decoded,
        )
    is_emitted = decoded != _DROPPED
    return to_binary_array(lengths_to_offsets(is_emitted)[offsets], decoded[is_emitted])


def _classify_byte_contexts(data: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
    """Classify each byte's context in its token. Fillers are interleaved if a matching gap is one character away."""
    starts, sizes = runs(data, token_indices)
    byte_contexts = np.repeat(np.minimum(sizes - 1, _STRETCHED), sizes)
    byte_contexts[starts] = _FIRST

    is_filler = np.isin(data, list(FILLERS.encode()))
    starts, sizes = runs(is_filler, token_indices)
    gaps = starts[is_filler[starts]]
    widths = sizes[is_filler[starts]]
    characters_before = lengths_to_offsets(~is_filler & (data & 0xC0 != 0x80))[gaps]
    _, run_lengths = runs(
        token_indices[gaps],
        data[gaps],
        widths,
        characters_before - np.arange(len(gaps)),
    )
    is_interleaved = np.repeat(run_lengths > 1, run_lengths)
    byte_contexts[expand_ranges(gaps[is_interleaved], widths[is_interleaved])] = (
        _INTERLEAVED
    )
    return byte_contexts


def _viterbi(
    observed: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    character_costs: np.ndarray,
    decoded: np.ndarray,
) -> None:
    """Write the minimum-cost path for each observation range into ``decoded``. States are character model contexts."""
    outputs, channel_costs = _build_channel_model()
    lattice = np.arange(len(starts))
    position = starts
    context = np.zeros_like(lattice)
    cost = np.zeros_like(lattice)
    active = lattice
    backpointers = []
    while len(active):
        states, candidates = np.nonzero(
            channel_costs[observed[position[active]]] != _IMPOSSIBLE
        )
        parent = active[states]
        lattice = lattice[parent]
        position = position[parent]
        context = context[parent]
        output = outputs[observed[position], candidates]
        symbol = BYTE_TO_SYMBOL[output]
        is_emitted = output != _DROPPED
        is_last = position + 1 == ends[lattice]
        ngram = context * SYMBOLS + symbol
        context = np.where(
            is_emitted, ngram % NUM_CONTEXTS * (symbol != BOUNDARY), context
        )
        cost = (
            cost[parent]
            + channel_costs[observed[position], candidates]
            + character_costs[ngram] * is_emitted
        )
        cost += character_costs[context * SYMBOLS + BOUNDARY] * is_last
        context *= ~is_last

        state = lattice * NUM_CONTEXTS + context
        order = np.argsort(state << _COST_BITS | cost, kind="stable")
        best = order[runs(state[order])[0]]
        backpointers.append(
            (parent[best], position[best], output[best], np.flatnonzero(is_last[best]))
        )
        lattice = lattice[best]
        position = position[best] + 1
        context = context[best]
        cost = cost[best]
        active = np.flatnonzero(~is_last[best])

    path_states = np.empty(0, np.int64)
    for parent, position, output, final_states in reversed(backpointers):
        path_states = np.concatenate([path_states, final_states])
        decoded[position[path_states]] = output[path_states]
        path_states = parent[path_states]
