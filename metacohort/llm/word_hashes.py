"""Hashes of all words of many texts at once, with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_powers: dict[tuple[int, bool], np.ndarray] = {}


def powers(base: np.uint64, n: int, inverse: bool = False) -> np.ndarray:
    """``base`` (odd) to the powers 0 to n-1 modulo 2**64, or their inverses."""
    key = (int(base), inverse)
    if key not in _powers or len(_powers[key]) < n:
        factor = np.uint64(pow(int(base), -1, 2**64)) if inverse else base
        steps = np.full(max(n, 1 << 20), factor, np.uint64)
        steps[0] = 1
        _powers[key] = np.multiply.accumulate(steps)
    return _powers[key][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


class Rolling:
    """Hashes of any stretch ``[a, b)`` of a row of values."""

    def __init__(self, values: np.ndarray, base: np.uint64 = BASES[0]):
        self.base, n = base, len(values) + 1
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * powers(base, n)[:-1], out=self.sums[1:])

    def hash(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.sums[b] - self.sums[a]) * powers(self.base, len(self.sums), inverse=True)[a]


@dataclass
class Words:
    """The words between white space of some texts, in order."""

    hashes: np.ndarray
    size: np.ndarray  # in bytes
    text: np.ndarray  # the index of each word's text
    line: np.ndarray  # the number of its line in that text, from 0


def words(texts: list[str], ignore_case: bool = False) -> Words:
    """All words of ``texts``; with ``ignore_case``, A-Z count as a-z."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    joined = b"\n".join(raw) + b"\n"
    data = np.frombuffer(joined.lower() if ignore_case else joined, np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edges[::2], edges[1::2]  # the last byte is white space, so every word ends
    first = np.cumsum([0] + [len(r) + 1 for r in raw])
    text = np.searchsorted(first, start, side="right") - 1
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, start) - np.searchsorted(breaks, first)[text]
    return Words(mix(Rolling(_BYTE[data]).hash(start, end) + (end - start).astype(np.uint64)), end - start, text, line)
