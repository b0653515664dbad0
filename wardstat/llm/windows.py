"""Sliding windows over the bytes of a text, for hashed n-grams and content-defined cuts."""

from __future__ import annotations

import numpy as np

#: An odd constant (2^64 divided by the golden ratio) that spreads values over the upper bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def byte_windows(data: bytes, width: int) -> np.ndarray:
    """The hash of the `width` bytes (8 at most) that start at each byte; the text ends in spaces."""
    n = len(data)
    eighths = n // 8 + 1
    padded = np.frombuffer(data + b" " * 16, np.uint8)
    found = np.empty(eighths * 8, np.uint64)
    for k in range(8):
        found[k::8] = padded[k : k + eighths * 8].view("<u8")
    found = found[:n]
    found &= np.uint64((1 << 8 * width) - 1)
    found *= SPREAD
    return found
