"""A double-array trie over many-valued symbols, built and walked with numpy."""

from __future__ import annotations

import numpy as np

_SPREAD = 0x9E3779B1
#: Children of a state that share a base, on average, in states that have many.
_SHARE = 3


def _families(size: np.ndarray):
    """Families of equal size together, the largest first: the size and the families."""
    for s in np.unique(size)[::-1]:
        if s:
            yield int(s), np.flatnonzero(size == s)


class Trie:
    """Distinct phrases of equal length, each a row of 64-bit symbols.

    ``check[base + symbol]`` names the base that a child was entered with, and
    ``child`` is its state.  States with many children own several bases, among
    which symbols are dealt, so that free places are soon found.
    """

    def __init__(self, phrases: np.ndarray):
        self.symbols = np.unique(phrases)
        codes = np.searchsorted(self.symbols, phrases)
        n, self.length = phrases.shape
        width = max(1, len(self.symbols))
        state, states, edges = np.zeros(n, np.int64), 1, []
        for k in range(self.length):
            step, state = np.unique(state * width + codes[:, k], return_inverse=True)
            edges.append((step // width, step % width))
            self.last = states  # the first state of the last level
            state = state + states
            states += len(step)
        self.phrase = np.empty(n, np.int64)  # of every state of the last level
        self.phrase[state - self.last] = np.arange(n)
        parent, code = (np.concatenate(x) for x in zip(*edges))
        self._place(parent, code, states)

    def _place(self, parent: np.ndarray, code: np.ndarray, states: int) -> None:
        children = np.bincount(parent, minlength=states)
        self.deal = ((1 << np.ceil(np.log2(np.maximum(children / _SHARE, 1))).astype(np.int64)) - 1).astype(np.int32)
        self.first = np.cumsum(self.deal + 1, dtype=np.int64) - self.deal - 1
        owner = self.first[parent] + (code & self.deal[parent])
        order = np.argsort(owner, kind="stable")
        size = np.bincount(owner, minlength=int(self.first[-1] + self.deal[-1] + 1))
        start = np.cumsum(size) - size
        room = 1 << int(max(len(self.symbols), 1.6 * len(code), 2) - 1).bit_length()
        self.mask = room - 1
        self.base = np.zeros(len(size), np.int32)
        self.check, self.child = np.full(room, -1, np.int32), np.zeros(room, np.int32)
        claim, rng = np.empty(room, np.int32), np.random.default_rng(1)
        for s, waiting in _families(size):
            while len(waiting):
                edge = order[start[waiting][:, None] + np.arange(s)]
                base = rng.integers(0, room, len(waiting))
                slot = self._slot(base[:, None], code[edge])
                claim[slot] = np.arange(len(waiting))[:, None]
                fits = ((self.check[slot] < 0) & (claim[slot] == np.arange(len(waiting))[:, None])).all(axis=1)
                self.base[waiting[fits]] = base[fits]
                self.check[slot[fits]] = waiting[fits][:, None]
                self.child[slot[fits]] = edge[fits] + 1  # states are numbered as their edges, after the root
                waiting = waiting[~fits]

    def _slot(self, base: np.ndarray, code: np.ndarray) -> np.ndarray:
        return (base + code * _SPREAD) & self.mask

    def find(self, text: np.ndarray, piece: np.ndarray, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases start in ``text`` (symbols) within one ``piece``, and which phrases; only places ``at`` are tried, if given."""
        at = np.arange(max(0, len(text) - self.length + 1)) if at is None else at
        at = at[piece[at] == piece[at + self.length - 1]] if len(self.symbols) else at[:0]
        state = np.zeros(len(at), np.int64)
        for k in range(self.length):
            symbol = np.searchsorted(self.symbols, text[at + k])
            symbol[symbol == len(self.symbols)] = 0
            on = self.symbols[symbol] == text[at + k]
            at, state, symbol = at[on], state[on], symbol[on]
            base = self.first[state] + (symbol & self.deal[state])
            slot = self._slot(self.base[base].astype(np.int64), symbol)
            on = self.check[slot] == base
            at, state = at[on], self.child[slot[on]].astype(np.int64)
        return at, self.phrase[state - self.last]
