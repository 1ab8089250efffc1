"""Encode texts through their distinct pieces: each piece is encoded once and then looked up."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np


class _Numbering(dict):
    """Gives every new key the next number and lists it in ``new``."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = n = len(self)
        self.new.append(piece)
        return n


class PieceStore:
    """Ids of pieces seen so far; starts afresh beyond ``max_ids`` ids, so its memory is bounded."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], max_ids: int = 4_000_000):
        self.encode, self.max_ids = encode, max_ids
        self._clear()

    def _clear(self) -> None:
        self.known = _Numbering()
        self.ids, self.begin = array("i"), array("q", [0])

    def lookup(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The ids of every text, given as its pieces."""
        if len(self.ids) > self.max_ids:
            self._clear()
        sizes = [len(pieces) for pieces in texts]
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, sum(sizes))
        new, self.known.new = self.known.new, []
        for ids in self.encode(new):
            self.ids.extend(ids)
            self.begin.append(len(self.ids))
        begin = np.frombuffer(self.begin, np.int64)
        first, size = begin[at], begin[at + 1] - begin[at]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        places = np.repeat(first - (ends - size), size) + np.arange(total)
        out = np.frombuffer(self.ids, np.int32)[places] if total else np.empty(0, np.int32)
        cuts = np.concatenate([[0], ends])[np.cumsum([0, *sizes])]
        return [out[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def in_groups(texts: list[str | None], max_chars: int = 1_000_000) -> Iterable[list[str]]:
    """Consecutive texts (null: empty) in groups of about ``max_chars`` characters."""
    group, chars = [], 0
    for t in texts:
        group.append(t or "")
        chars += len(t or "")
        if chars >= max_chars:
            yield group
            group, chars = [], 0
    if group:
        yield group
