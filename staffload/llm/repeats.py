"""Periodic runs of words in whole texts, and the texts with each run cut down to its first period.

A run is a longest stretch of words in which every word equals the one ``period`` places
before it. Each run contains a Lyndon word, one that is smaller than all its own endings, as
its period, in the order of words or in the reversed one. So the runs follow from the longest
Lyndon word at each place under both orders, which the grouping phase of Baier's suffix sorter
yields by itself. Each of these roots is extended in both directions by the longest common
extension with its neighbour one period on.

Words outside stretches that occur twice in a text can't be part of a run; they are left out first.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffload.llm import arrays

RUN = "struct<start: bigint, length: bigint, period: bigint>"
#: Prefix hashes are polynomials at these points modulo these primes, together 62 bits.
POINTS = ((1_288_490_189, 2_147_483_647), (1_735_418_113, 2_147_483_629))


def lyndon_words(letters: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place; no word goes on past the next place in ``first``.

    Places are grouped by what they start with, at first a letter. From the highest group down, a
    finished word is joined to the nearest unfinished place on its left, which moves to a new group
    just above its old one. Every place is finished once, so the work is linear.
    """
    n = len(letters)
    left, right = np.arange(-1, n), np.arange(1, n + 2)  # the last entry takes what is written to place -1
    left[first], right[np.append(first[1:], n) - 1] = -1, -1
    left, right = left.tolist(), right.tolist()
    order = np.argsort(letters, kind="stable")
    bounds = np.flatnonzero(np.diff(letters[order], prepend=-1))
    places = [part.tolist() for part in np.split(order, bounds[1:])]
    group = np.searchsorted(letters[order[bounds]], letters).tolist()
    count = len(places)
    size = [1] * count
    above, below = [*range(1, count), -1], [*range(-1, count - 1)]
    now = count - 1
    while now >= 0:
        joined: dict[int, int] = {}
        for place in places[now]:
            if group[place] == now:
                before, after = left[place], right[place]
                right[before], left[after] = after, before
                joined[before] = joined.get(before, 0) + 1
        joined.pop(-1, None)
        moved = defaultdict(list)
        for place, times in joined.items():
            moved[times, group[place]].append(place)
        for times, old in sorted(moved, reverse=True):
            made, higher = len(places), above[old]
            places.append(moved[times, old])
            size.append(size[old] + times * size[now])
            above.append(higher)
            below.append(old)
            above[old] = below[higher] = made
            for place in moved[times, old]:
                group[place] = made
        now = below[now]
    return np.array(size)[np.array(group)]


class Extensions:
    """Longest common extensions within one array of letters, by prefix hashes."""

    def __init__(self, letters: np.ndarray):
        self.tables = []
        for point, prime in POINTS:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(letters):
                powers = np.concatenate((powers, powers * (powers[-1] * point % prime) % prime))
            sums = np.cumsum((letters + 1) * powers[: len(letters)] % prime) % prime
            self.tables.append((np.concatenate(([0], sums)), powers, prime))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` letters from ``a`` and from ``b`` on are the same; a < b."""
        same = np.ones(len(a), bool)
        for sums, powers, prime in self.tables:
            same &= (sums[a + length] - sums[a]) % prime * powers[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return same

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many letters, ``most`` at most, are the same from ``a`` and ``b`` on (step 1) or before them (step -1)."""
        found = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            rows = np.flatnonzero(found + (1 << bit) <= most)
            known = found[rows]
            begin = known if step > 0 else -known - (1 << bit)
            found[rows] += self.equal(a[rows] + begin, b[rows] + begin, np.full(len(rows), 1 << bit)) * (1 << bit)
        return found


def repeated_places(words: arrays.Words, size: int) -> np.ndarray:
    """Which words stand in a stretch of ``size`` words that its text has twice."""
    n = len(words.code)
    code = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        code = arrays.scramble(code * arrays.FACTOR + words.code[k : k + len(code)])
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = np.flatnonzero(text[: len(code)] == text[n - len(code) :])
    code = arrays.scramble(code[inside] + text[inside].astype(np.uint64))
    # Counting in a small table first leaves few stretches to sort.
    slot = (code >> np.uint64(42)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slot, minlength=1)[slot] > 1)
    _, which, times = np.unique(code[maybe], return_inverse=True, return_counts=True)
    begin = inside[maybe[times[which] > 1]]
    depth = np.zeros(n + 1, np.int64)
    depth[begin] += 1
    depth[begin + size] -= 1
    return np.cumsum(depth)[:-1] > 0


def find_runs(words: arrays.Words, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start (counted over all texts), length and period of every run, ordered by start, then period."""
    # A run repeats at least half of ``shortest`` words one period on.
    place = np.flatnonzero(repeated_places(words, (shortest + 1) // 2))
    if not len(place):
        return place, place, place
    _, letters = np.unique(words.code[place], return_inverse=True)
    opens = np.ones(len(place), bool)
    opens[1:] = np.diff(place) > 1
    opens |= np.isin(place, words.first)
    first = np.flatnonzero(opens)
    stretch = np.cumsum(opens) - 1
    begin, end = first[stretch], np.append(first[1:], len(place))[stretch]
    extensions = Extensions(letters)
    found = []
    for ordered in (letters, letters.max() - letters):
        period = lyndon_words(ordered, first)
        root = np.arange(len(place))
        root = root[root + period < end]
        root = root[letters[root] == letters[root + period[root]]]
        period = period[root]
        after = extensions.common(root, root + period, end[root] - root - period, 1)
        before = extensions.common(root, root + period, root - begin[root], -1)
        length = before + period + after
        long = length >= np.maximum(shortest, 2 * period)
        found.append(np.stack((place[root - before], length, period))[:, long])
    runs = np.unique(np.concatenate(found, axis=1), axis=1)
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


def _collapsed(raw: np.ndarray, words: arrays.Words, dropped: np.ndarray) -> pa.Array:
    """Each text's words that aren't dropped, with one space between them. The first word is never dropped."""
    start, end = words.start[~dropped], words.end[~dropped]
    leads = np.zeros(len(words.code) + 1, bool)
    leads[words.first] = True
    start = start - ~leads[:-1][~dropped]  # white space stands before every other word; one byte of it is kept
    edge = np.zeros(len(raw) + 1, np.int8)
    np.add.at(edge, start, 1)
    np.add.at(edge, end, -1)
    kept = np.cumsum(edge[:-1], dtype=np.int8) > 0
    upto = np.concatenate(([0], np.cumsum(np.bincount(np.searchsorted(words.first, np.flatnonzero(~dropped), "right") - 1, weights=end - start, minlength=len(words.first) - 1).astype(np.int64))))
    text = np.where(arrays.SPACED[raw], raw, np.uint8(32))[kept]
    return pa.LargeStringArray.from_buffers(len(upto) - 1, pa.py_buffer(upto), pa.py_buffer(text))


def collapse_runs(keyed: DataFrame, shortest: int = 12) -> DataFrame:
    """``(key, n_words, runs, text)`` for ``keyed(key, text)``.

    ``runs`` lists the start (a word number from 0), length and period in words of every run of at
    least ``shortest`` words and two periods, by start, then period. A run's period is its smallest,
    and no run can be made longer with that period. ``text`` has the text's words, one space between
    them, without those that any run holds after its first period. Words are split at ASCII white
    space and compared exactly. A null or blank text has no words, no runs and an empty text.
    Repeated rows and keys all stay; an empty table gives an empty result.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw, at = arrays.raw_bytes(batch.column(1))
        words = arrays.split_words(raw, at, lower=False)
        start, length, period = find_runs(words, shortest)
        depth = np.zeros(len(words.code) + 1, np.int64)
        np.add.at(depth, start + period, 1)
        np.add.at(depth, start + length, -1)
        text = np.searchsorted(words.first, start, "right") - 1
        runs = pa.StructArray.from_arrays([pa.array(start - words.first[text]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32()), runs)
        columns = [batch.column(0), pa.array(np.diff(words.first)), runs, _collapsed(raw, words, np.cumsum(depth)[:-1] > 0).cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["key", "n_words", "runs", "text"])

    schema = keyed.select("key", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(f"array<{RUN}>").alias("runs"), "text").schema
    return keyed.select("key", "text").mapInArrow(arrays.per_tile(work), schema)
