"""Multi-pattern matching (Wu and Manber, 1994) over words instead of characters.

The block of words at a cursor is looked up in a shift table, which gives how far the cursor can advance without
passing the end of a pattern. Where the shift is zero, the block's hash selects a bucket of candidate patterns, the
prefix hash filters them, and an exact word comparison verifies each match. Skipped words are never hashed.
Many cursors advance in lockstep, each over its own range of the text, so every step is one vectorised operation.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
    runs,
)
from tallyhouse.llm.words import Words, extended

_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 128
_SLOTS_PER_PATTERN = 16
_COMPARISON_BATCH_SIZE = 1_000_000


class WuManber:
    """Matcher for equal-length patterns, given as distinct rows of ``patterns`` that index into ``vocabulary``."""

    def __init__(
        self, patterns: np.ndarray, vocabulary: pa.Array, vocabulary_hashes: np.ndarray
    ) -> None:
        self.length = patterns.shape[1]
        self._patterns = patterns
        self._vocabulary = vocabulary
        self._block = min(_BLOCK_WORDS, (self.length + 1) // 2)

        def hash_blocks_ending_at(end: int) -> np.ndarray:
            return mix64(
                reduce(
                    extended,
                    vocabulary_hashes[patterns[:, end - self._block + 1 : end + 1].T],
                )
            )

        self._shifts = np.full(
            _SLOTS_PER_PATTERN * len(patterns) + 1021,
            self.length - self._block + 1,
            np.uint16,
        )
        for end in range(self._block - 1, self.length):
            self._shifts[self._slots(hash_blocks_ending_at(end))] = (
                self.length - 1 - end
            )
        keys = _bucket_keys(
            hash_blocks_ending_at(self.length - 1),
            hash_blocks_ending_at(self._block - 1),
        )
        self._by_bucket = np.argsort(keys, kind="stable")
        self._keys = keys[self._by_bucket]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the pattern index of every match, including overlapping matches."""
        ends = self.possible_ends(words)
        ends = ends[words.owners[ends] == words.owners[ends - self.length + 1]]
        starts = ends - self.length + 1
        keys = _bucket_keys(
            self._blocks_ending(words, ends),
            self._blocks_ending(words, starts + self._block - 1),
        )
        bucket_starts = np.searchsorted(self._keys, keys, "left")
        sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        batches = np.split(
            np.arange(len(sizes)),
            runs(lengths_to_offsets(sizes)[:-1] // _COMPARISON_BATCH_SIZE)[0][1:],
        )
        matches = [
            self._confirm(
                words,
                starts[batch][lengths_to_segment_ids(sizes[batch])],
                self._by_bucket[expand_ranges(bucket_starts[batch], sizes[batch])],
            )
            for batch in batches
        ]
        return tuple(np.concatenate(matches, axis=1))

    def possible_ends(self, words: Words) -> np.ndarray:
        """Return candidate match ends: the word indices where a cursor finds a shift of zero."""
        cursors = np.arange(self.length - 1, len(words), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(words))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(self._blocks_ending(words, cursors))]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _confirm(
        self, words: Words, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for offset in range(self.length):
            expected = self._vocabulary.take(self._patterns[pattern_ids, offset])
            is_match = pc.equal(words.strings(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _blocks_ending(self, words: Words, ends: np.ndarray) -> np.ndarray:
        indices = ends + np.arange(1 - self._block, 1)[:, None]
        return mix64(
            reduce(extended, words.hashes(indices.ravel()).reshape(indices.shape))
        )

    def _slots(self, block_hashes: np.ndarray) -> np.ndarray:
        return block_hashes % np.uint64(len(self._shifts))


def _bucket_keys(suffix_hashes: np.ndarray, prefix_hashes: np.ndarray) -> np.ndarray:
    """Build sort keys that bucket patterns by suffix hash and order each bucket by prefix hash."""
    return (suffix_hashes << np.uint64(32)) | (prefix_hashes >> np.uint64(32))
