"""NumPy and Arrow helpers for ragged arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive elements that are equal on all keys."""
    size = len(keys[0])
    is_run_start = np.ones(size, bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=size)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open ranges and return them sorted. Ranges that are only adjacent are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] >= running_max_end[:-1]
    return starts[is_range_start], running_max_end[np.roll(is_range_start, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the data."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


def union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union-find: merge the sets of each left/right pair in place. ``parents`` maps elements to their set's minimum."""
    while (needs_merge := parents[left] != parents[right]).any():
        left = parents[left[needs_merge]]
        right = parents[right[needs_merge]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != (grandparents := parents[parents])).any():
            parents[:] = grandparents


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """Build a binary array from the slices between consecutive offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the offsets and concatenated bytes of a string or binary array, which must not contain nulls."""
    if not len(strings):
        return np.zeros(1, np.int64), b""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return offsets - offsets[0], data[offsets[0] : offsets[-1]].to_pybytes()
