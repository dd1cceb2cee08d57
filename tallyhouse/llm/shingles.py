"""Word shingle sets: construction, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.arrays import (
    to_binary_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    expand_ranges,
    get_offsets_and_bytes,
    runs,
)
from tallyhouse.llm.words import Words, window_hashes

# Similarity bounds are widened by this tolerance so that rounding error never determines whether a pair matches.
ROUNDING_TOLERANCE = 1e-9

_SHINGLES_IN_CACHE = 32_768
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ShingleSets:
    """Non-empty shingle sets. Set ``s`` is stored as sorted 64-bit hashes in ``values[offsets[s]:offsets[s+1]]``."""

    offsets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of ``width``-word shingles. A shorter text, even with no words, yields one shingle."""
        words = Words.of(texts)
        hashes = words.hashes()
        sizes = np.maximum(words.counts - width + 1, 1)
        offsets = lengths_to_offsets(sizes)
        values = np.zeros(offsets[-1], np.uint64)
        for length in range(1, width + 1):
            text_indices = np.flatnonzero(np.minimum(words.counts, width) == length)
            window_starts = expand_ranges(
                words.bounds[text_indices], sizes[text_indices]
            )
            values[expand_ranges(offsets[text_indices], sizes[text_indices])] = mix64(
                window_hashes(hashes, window_starts, length)
            )
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        distinct_indices, _ = runs(values, lengths_to_segment_ids(sizes))
        return cls(np.searchsorted(distinct_indices, offsets), values[distinct_indices])

    @classmethod
    def from_binary(cls, sets: pa.Array) -> ShingleSets:
        offsets, data = get_offsets_and_bytes(sets)
        return cls(offsets // 8, np.frombuffer(data, np.uint64))

    def to_binary(self) -> pa.Array:
        return to_binary_array(8 * self.offsets, self.values)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit hash of each set."""
        return [
            xxhash.xxh3_128_digest(self.values[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]

    def samples(self, n_hashes: int) -> np.ndarray:
        """Return ``n_hashes`` MinHash values per set. Two sets' collision probability is their Jaccard similarity."""
        multipliers = mix64(np.arange(1, n_hashes + 1)).astype(np.uint32) | np.uint32(1)
        signatures = np.empty((n_hashes, len(self.sizes)), np.uint32)
        for first_set, n_sets in zip(
            *runs(self.offsets[:-1] // _SHINGLES_IN_CACHE), strict=True
        ):
            offsets = self.offsets[first_set : first_set + n_sets + 1]
            values = self.values[offsets[0] : offsets[-1]].astype(np.uint32)
            starts = offsets[:-1] - offsets[0]
            for multiplier, min_hashes in zip(
                multipliers, signatures[:, first_set : first_set + n_sets], strict=True
            ):
                np.minimum.reduceat(values * multiplier, starts, out=min_hashes)
        return np.ascontiguousarray(signatures.T)

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise Jaccard similarities between the sets indexed by ``left`` and by ``right``.

        Intersection sizes are products of incidence matrices over the shingles that occur in multiple sets. Columns are
        ordered by the first set containing them, so each product involves few sets unless the sets really are similar.
        """
        order = np.argsort(self.values, kind="stable")
        set_ids = lengths_to_segment_ids(self.sizes)[order]
        starts, counts = runs(self.values[order])
        shared_shingles = np.flatnonzero(counts > 1)
        shared_shingles = shared_shingles[
            np.argsort(set_ids[starts[shared_shingles]], kind="stable")
        ]
        intersection_sizes = np.zeros((len(left), len(right)))
        for batch_start in range(0, len(shared_shingles), _COLUMN_BATCH_SIZE):
            columns = shared_shingles[batch_start : batch_start + _COLUMN_BATCH_SIZE]
            incidence = np.zeros((len(self.sizes), len(columns)), bool)
            incidence[
                set_ids[expand_ranges(starts[columns], counts[columns])],
                lengths_to_segment_ids(counts[columns]),
            ] = True
            active_mask = incidence.any(axis=1)
            left_matrix, right_matrix = (
                incidence[side[active_mask[side]]].astype(np.float32)
                for side in (left, right)
            )
            intersection_sizes[np.ix_(active_mask[left], active_mask[right])] += (
                left_matrix @ right_matrix.T
            )
        return intersection_sizes / (
            np.add.outer(self.sizes[left], self.sizes[right]) - intersection_sizes
        )
