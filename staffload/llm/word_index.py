"""FM-index over sequences of word numbers: finds where phrases occur without scanning.

The index holds the Burrows-Wheeler transform of the text in a wavelet tree, which
counts any word's occurrences before any place, and every ``SAMPLE``-th suffix position.
A phrase is searched backwards, word by word; its occurrences are then traced to the
next sampled position. All phrases and occurrences advance together in whole arrays.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the length compared.

    Only suffixes that still tie with others are sorted again.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    rank = np.empty(n, np.int64)
    group = np.maximum.accumulate(np.where(np.concatenate(([True], ranked[1:] != ranked[:-1])), np.arange(n), 0))
    rank[order] = group
    length = 1
    while True:
        alone = np.ones(n, bool)
        alone[1:] = group[1:] != group[:-1]
        alone[:-1] &= group[1:] != group[:-1]
        tied = np.flatnonzero(~alone)
        if not len(tied):
            return order
        later = order[tied] + length
        key = np.where(later < n, rank[np.minimum(later, n - 1)], -1)
        within = np.lexsort((key, group[tied]))
        order[tied] = order[tied][within]
        key, mine = key[within], group[tied]
        new = np.ones(len(tied), bool)
        new[1:] = (mine[1:] != mine[:-1]) | (key[1:] != key[:-1])
        group[tied] = np.maximum.accumulate(np.where(new, tied, 0))
        rank[order[tied]] = group[tied]
        length *= 2


class WaveletTree:
    """Counts how often a value stands before a place, one bit of the value per level."""

    def __init__(self, values: np.ndarray, bits: int):
        self.bits = bits
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        for level in reversed(range(bits)):
            bit = (values >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))).astype(np.int32))
            self.zeros.append(int(len(values) - bit.sum()))
            values = np.concatenate((values[bit == 0], values[bit == 1]))

    def rank(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            one = (value >> level & 1).astype(bool)
            place = np.where(one, zeros + ones[place], place - ones[place])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return place - start

    def at(self, place: np.ndarray) -> np.ndarray:
        value = np.zeros_like(place)
        for ones, zeros in zip(self.ones, self.zeros):
            one = ones[place + 1] > ones[place]
            value = value * 2 + one
            place = np.where(one, zeros + ones[place], place - ones[place])
        return value


class WordIndex:
    """Index of ``text``, word numbers from 1 up. 0 marks the end of the text and nothing else."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_order(text)
        bits = max(1, int(text.max()).bit_length())
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=1 << bits))))
        self.tree = WaveletTree(text[order - 1], bits)
        self.sampled = order % SAMPLE == 0
        self.position = order[self.sampled]
        self.samples = np.concatenate(([0], np.cumsum(self.sampled)))

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``phrases`` the range of suffixes that start with it; a phrase with a word that the text lacks has an empty range."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.sampled))
        for words in phrases.T[::-1]:
            known = (words > 0) & (words < len(self.before) - 1) & (low < high)
            word = np.where(known, words, 0)
            low = np.where(known, self.before[word] + self.tree.rank(word, low), 0)
            high = np.where(known, self.before[word] + self.tree.rank(word, high), 0)
        return low, high

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Where in the text the given suffixes start."""
        found, steps = np.empty(len(suffix), np.int64), np.zeros(len(suffix), np.int64)
        left = np.arange(len(suffix))
        while len(left):
            done = self.sampled[suffix[left]]
            here = left[done]
            found[here] = self.position[self.samples[suffix[here]]] + steps[here]
            left = left[~done]
            word = self.tree.at(suffix[left])
            suffix = suffix.copy()
            suffix[left] = self.before[word] + self.tree.rank(word, suffix[left])
            steps[left] += 1
        return found
