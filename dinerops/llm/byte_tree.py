"""Context-tree weighting over bytes, as array operations.

Every byte is eight binary decisions.  A decision is a node: the bytes before it (its
context, up to `DEPTH` of them) and the bits of the byte decided so far.  Each node
counts zeros and ones.  The Krichevsky-Trofimov estimate turns counts into a
probability, and context-tree weighting mixes the estimates of all context lengths by
how well each explained the training text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH = 5  # bytes of context
_HALF = np.log(0.5)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series after a shift by 6."""
    shift = np.zeros_like(x)
    for k in range(6):
        shift += np.log(x + k)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a run of bits under the Krichevsky-Trofimov estimator."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _merge(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], *(np.add.reduceat(v[order], first) for v in values)


def nodes_of(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The deepest nodes: key (context bytes, then the bits so far), zeros and ones.

    A gram holds DEPTH context bytes, the latest last, and then the byte that followed.
    """
    context, symbol = grams >> 8, grams & 255
    keys, zeros, ones = [], [], []
    for k in range(8):
        bit = (symbol >> (7 - k)) & 1
        keys.append((context << 8) | (1 << k) | (symbol >> (8 - k)))
        zeros.append(np.where(bit == 0, counts, 0))
        ones.append(np.where(bit == 1, counts, 0))
    return _merge(np.concatenate(keys), np.concatenate(zeros), np.concatenate(ones))


class Level(NamedTuple):
    """The nodes of one depth in order of their keys, weighed from below."""

    depth: int
    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    stop: np.ndarray  # share of the node's own estimate against those of longer contexts
    total: np.ndarray  # log probability of everything at and below the node


class Mixed(NamedTuple):
    """The nodes of one depth, mixed from above."""

    depth: int
    key: np.ndarray
    one: np.ndarray  # probability of a one where the tree goes no deeper
    before: np.ndarray  # what this and all shorter contexts give to that of a longer one
    reach: np.ndarray  # weight left to longer contexts


def _parent(key: np.ndarray, depth: int) -> np.ndarray:
    """The nodes with one byte of context less."""
    return ((key >> 8) & ((1 << (8 * (depth - 1))) - 1)) << 8 | (key & 255)


def merged_above(level: Level) -> tuple[np.ndarray, ...]:
    """Key, zeros, ones and log probability of everything below, for the nodes one depth up."""
    return _merge(_parent(level.key, level.depth), level.zeros, level.ones, level.total)


def weigh(
    depth: int, key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, top: int
) -> list[Level]:
    """Weigh all levels from `depth` up to `top`, which comes first in the result."""
    levels = []
    while True:
        own = block_probability(zeros, ones)
        total = own if below is None else np.logaddexp(own, below) + _HALF
        stop = np.ones(len(key)) if below is None else np.exp(own + _HALF - total)
        levels.append(Level(depth, key, zeros, ones, stop, total))
        if depth == top:
            return levels[::-1]
        key, zeros, ones, below = merged_above(levels[-1])
        depth -= 1


def mix(levels: list[Level], above: Mixed | None = None) -> list[Mixed]:
    """Mix the estimates of the levels, the shortest contexts first, into those `above`."""
    out = []
    for depth, key, zeros, ones, stop, _ in levels:
        if above is None:
            before, weight = np.zeros(len(key)), np.ones(len(key))
        else:
            at = np.searchsorted(above.key, _parent(key, depth))
            before, weight = above.before[at], above.reach[at]
        estimate = (ones + 0.5) / (zeros + ones + 1.0)
        above = Mixed(
            depth, key, before + weight * estimate, before + weight * stop * estimate, weight * (1 - stop)
        )
        out.append(above)
    return out


def log10(levels: list[Mixed], grams: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each gram after the bytes before it.

    The deepest node that the tree has decides; a decision it has never seen is even.
    """
    context, symbol = grams >> 8, grams & 255
    out = np.zeros(len(grams))
    for k in range(8):
        prefix = (1 << k) | (symbol >> (8 - k))
        one = np.full(len(grams), 0.5)
        open_ = np.arange(len(grams))
        for level in levels[::-1]:
            if not len(level.key) or not len(open_):
                continue
            want = (context[open_] & ((1 << (8 * level.depth)) - 1)) << 8 | prefix[open_]
            at = np.minimum(np.searchsorted(level.key, want), len(level.key) - 1)
            hit = level.key[at] == want
            one[open_[hit]] = level.one[at[hit]]
            open_ = open_[~hit]
        out += np.log10(np.where((symbol >> (7 - k)) & 1, one, 1 - one))
    return out


class Known:
    """Values of the most frequent grams; others are not a number."""

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.values = grams[order], values[order]

    def __getstate__(self) -> dict:
        return {"grams": self.grams, "values": self.values}

    def lookup(self, grams: np.ndarray) -> np.ndarray:
        """The value of each gram, through a table in which each worker keeps what it has found."""
        if not hasattr(self, "held"):
            self.held = np.full(1 << 21, -1, dtype=np.int64), np.zeros(1 << 21)
        keys, values = self.held
        slot = ((grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).view(np.int64)
        out = values[slot]
        missed = np.flatnonzero(keys[slot] != grams)
        if len(missed):
            new = grams[missed]
            found = np.full(len(new), np.nan)
            if len(self.grams):
                at = np.minimum(np.searchsorted(self.grams, new), len(self.grams) - 1)
                found = np.where(self.grams[at] == new, self.values[at], np.nan)
            out[missed] = found
            # Of grams that share a slot the last one stays, in both arrays.
            keys[slot[missed]] = new
            values[slot[missed]] = found
        return out
