"""Back-off n-gram probabilities in sorted arrays, for several models side by side."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted keys in sorted keys, and whether each is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class BackoffTable:
    """Natural log probabilities of a symbol after up to ``order - 1`` others; one column per model.

    An n-gram is an integer that holds its last symbol in the lowest ``bits`` bits. ``grams[n]`` has the
    sorted n-grams of length n and their log probabilities, ``contexts[n]`` the sorted contexts of length
    n and the log weight that a model gives to shorter contexts there. ``unseen`` is the log probability
    of a symbol that no model has met, before the weights.
    """

    bits: int
    order: int
    unseen: np.ndarray
    grams: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    contexts: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def mask(self, n: int) -> int:
        return (1 << self.bits * n) - 1

    def score(self, keys: np.ndarray) -> np.ndarray:
        """Log probability of each n-gram's last symbol after the others; a row per key."""
        out = np.zeros((len(keys), len(self.unseen)), np.float32)
        left = np.arange(len(keys))
        for n in range(self.order, 0, -1):
            own = keys[left] & self.mask(n)
            grams, logs = self.grams[n]
            at, there = find(grams, own)
            out[left[there]] += logs[at[there]]
            left, own = left[~there], own[~there]
            if n > 1:
                contexts, weights = self.contexts[n - 1]
                at, there = find(contexts, own >> self.bits)
                out[left[there]] += weights[at[there]]
        out[left] += self.unseen
        return out


def packed(symbols: np.ndarray, starts: np.ndarray, bits: int, order: int) -> np.ndarray:
    """The n-gram that ends at each symbol. Texts begin at ``starts``; zeros stand before each."""
    keys = symbols.astype(np.int64)
    for back in range(1, order):
        keys[back:] |= symbols[:-back].astype(np.int64) << bits * back
    for ahead in range(order - 1):
        at = starts + ahead
        at = at[(at < len(keys)) & (ahead < np.diff(np.append(starts, len(keys))))]
        keys[at] &= (1 << bits * (ahead + 1)) - 1
    return keys
