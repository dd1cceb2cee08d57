"""Bit-pack token ids at a fixed width of up to 32 bits. Id ``i`` starts at bit ``i * width``, LSB first."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import sliding_uint64


def min_bit_width(max_id: int) -> int:
    """Return the minimum number of bits needed to store ids from 0 to ``max_id``."""
    return max(max_id.bit_length(), 1)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each, vectorised over blocks of eight ids, which fill exactly ``width`` bytes."""
    if not 0 < width <= 32 or (
        len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << width
    ):
        raise ValueError(f"the ids do not fit {width} bits")
    blocks = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((width, len(blocks)), np.uint8)
    for position in range(8):
        byte_offset, bit_offset = divmod(position * width, 8)
        shifted = blocks[:, position].astype(np.uint64) << np.uint64(bit_offset)
        for byte_index in range((bit_offset + width + 7) // 8):
            packed[byte_offset + byte_index] |= (
                shifted >> np.uint64(8 * byte_index)
            ).astype(np.uint8)
    return packed.T.tobytes()[: (len(ids) * width + 7) // 8]


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at ``[start, stop)`` as little-endian 32-bit integers, reading only the bytes for that range."""
    first_byte, first_bit = divmod(start * width, 8)
    bit_offsets = first_bit + width * np.arange(stop - start)
    windows = sliding_uint64(packed[first_byte : (stop * width + 7) // 8])[
        bit_offsets >> 3
    ]
    return (windows >> (bit_offsets & 7).view(np.uint64)).astype("<u4") & np.uint32(
        (1 << width) - 1
    )
