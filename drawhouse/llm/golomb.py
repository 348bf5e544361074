"""Golomb coding for sorted integers, with a power-of-two divisor (Rice coding).

Values are delta-encoded: all remainders are stored first in binary, followed by all quotients in
unary. Storing them separately allows vectorised decoding in NumPy. ``n`` uniformly distributed
values below ``u`` take about ``log2(u / n) + 1.5`` bits each.
"""

import struct

import numpy as np

# Header fields: value count and remainder width in bits.
_HEADER = struct.Struct("<IB")


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative integers sorted in ascending order. Duplicates are allowed."""
    deltas = np.diff(values.astype(np.int64), prepend=0)
    if (deltas < 0).any():
        raise ValueError("the values must be sorted and not negative")
    mean_delta = int(deltas.sum()) // max(1, len(deltas))
    width = max(0, mean_delta.bit_length() - 1)
    binary = np.unpackbits(deltas.astype(">u8").view(np.uint8)).reshape(-1, 64)[
        :, 64 - width :
    ]
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    unary = np.zeros(stop_positions.max(initial=-1) + 1, np.uint8)
    unary[stop_positions] = 1
    return (
        _HEADER.pack(len(deltas), width)
        + np.packbits(np.append(binary, unary)).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back into sorted integers."""
    count, width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    binary = np.zeros((count, 64), np.uint8)
    binary[:, 64 - width :] = bits[: count * width].reshape(count, width)
    remainders = np.packbits(binary).view(">u8").astype(np.int64)
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
