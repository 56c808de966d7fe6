"""Bit packing for fixed-width integers, least significant bit first."""

from __future__ import annotations

import numpy as np

MAX_WIDTH = 32


def min_bit_width(n_values: int) -> int:
    """Return the minimum bit width needed to represent ``n_values`` distinct values."""
    return max((n_values - 1).bit_length(), 1)


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack values into ``width`` bits each. Eight values fill exactly ``width`` bytes, so each lane has a fixed shift."""
    if (
        not 1 <= width <= MAX_WIDTH
        or len(values)
        and (values.min() < 0 or int(values.max()) >> width)
    ):
        raise ValueError(f"the values do not fit into {width} bits")
    lanes = np.zeros((-(-len(values) // 8), 8), np.uint64)
    lanes.ravel()[: len(values)] = values
    packed = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        n_bytes = (shift + width + 7) // 8
        packed[:, byte : byte + n_bytes] |= (
            (lanes[:, lane, None] << shift).astype("<u8").view(np.uint8)[:, :n_bytes]
        )
    return packed.tobytes()[: (len(values) * width + 7) // 8]


def unpack_bits(payload: bytes, width: int, start: int, count: int) -> np.ndarray:
    """Unpack ``count`` values starting at index ``start``, reading only the bytes that contain them."""
    first_byte, first_bit = divmod(start * width, 8)
    end_byte = ((start + count) * width + 7) // 8
    if end_byte > len(payload):
        raise ValueError("the payload ends before the last of the values")
    padded = bytes(payload[first_byte:end_byte]) + bytes(8)
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    bit_offsets = first_bit + width * np.arange(count)
    return (
        (words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)) & (2**width - 1)
    ).astype(np.uint32)
