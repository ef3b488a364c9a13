"""Hashes of many spans of a batch of texts at once, with numpy."""

from __future__ import annotations

import numpy as np

# An odd multiplier and its inverse modulo 2**64, as all arithmetic here is.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers = {INVERSE: np.ones(1, np.uint64), BASE: np.ones(1, np.uint64)}
# A fixed random value for each byte.
_BYTES = np.random.default_rng(20).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _power(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        factors = np.full(1 << (size - 1).bit_length(), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Spans:
    """Hashes of any spans ``[start, end)`` of one byte array.

    Equal bytes have equal hashes wherever they stand, since each prefix sum
    weighs a byte by its position and a span's sum is moved back to 0."""

    def __init__(self, body: np.ndarray):
        self.sums = np.zeros(len(body) + 1, np.uint64)
        np.cumsum(_BYTES[body] * _power(INVERSE, len(body)), out=self.sums[1:])
        self.back = _power(BASE, len(body) + 1)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z read as a-z, and where each text's words
    begin among them.  ASCII white space separates words."""
    lower = np.where((body >= 65) & (body <= 90), body + 32, body).astype(np.uint8)
    inside = np.zeros(len(body) + 1, bool)
    inside[:-1] = (body != 32) & ((body < 9) | (body > 13))
    before = np.concatenate([[False], inside[:-1]])
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    breaks = ~inside
    breaks[offsets] = True
    stops = np.flatnonzero(breaks)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    return Spans(lower).hash(starts, ends), np.searchsorted(starts, offsets)
