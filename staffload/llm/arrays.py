"""Vectorised word splitting and hashing over Arrow text columns.

A word is a maximal run of bytes that a table marks as word bytes, so words
never need decoding and every byte is touched a fixed number of times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes handled at once; bounds the working arrays whatever the batch holds.
TILE = 1 << 20
#: Texts handled at once: below 2 ** ROW_BITS, so a text's number fits beside a hash in 64 bits.
ROW_BITS = 14
FACTOR = np.uint64(0x9E3779B97F4A7C15 | 5)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
#: A-Z become a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Word bytes: everything but space and the controls tab to carriage return.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: Word bytes: digits, letters, and all bytes of characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class Words(NamedTuple):
    """Words of consecutive texts: text i has the words first[i] to first[i + 1]."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray


_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, TILE + 1)
        up, down = np.full(size, FACTOR), np.full(size, INVERSE)
        up[0] = down[0] = 1
        _powers[:] = [np.multiply.accumulate(up), np.multiply.accumulate(down)]
    return _powers[0], _powers[1]


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values whose output bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and ends. Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def hashed(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes wherever they stand."""
    up, down = powers(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    return scramble((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def split_words(raw: np.ndarray, at: np.ndarray, word_bytes: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Split texts (``raw_bytes``) into words and hash them, A-Z lower-cased unless ``lower`` is off."""
    n = len(raw)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(at), np.int64), none, none, np.zeros(0, np.uint64))
    inside = word_bytes[raw]
    joined = inside[1:] & inside[:-1]
    cuts = at[(at > 0) & (at < n)] - 1
    joined[cuts] = False
    start = np.flatnonzero(inside & ~np.concatenate(([False], joined)))
    end = np.flatnonzero(inside & ~np.concatenate((joined, [False]))) + 1
    code = np.empty(len(start), np.uint64)
    done = 0
    while done < len(start):  # tiles end between words, so a word is hashed in one piece
        base = start[done]
        upto = max(done + 1, int(np.searchsorted(end, base + TILE, "right")))
        part = raw[base : end[upto - 1]]
        code[done:upto] = hashed(LOWER[part] if lower else part, start[done:upto] - base, end[done:upto] - base)
        done = upto
    return Words(np.searchsorted(start, at), start, end, code)


def tiles(texts: pa.Array, limit: int = TILE) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes and at most 10,000 texts; a longer text stands alone."""
    _, at = raw_bytes(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, min(lo + 10_000, int(np.searchsorted(at, at[lo] + limit, "right")) - 1))
        yield lo, hi
        lo = hi


def per_tile(work: Callable[[pa.RecordBatch], pa.RecordBatch | None], text: int = 1):
    """A ``mapInArrow`` function that applies ``work`` to slices whose text column is about one tile long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in tiles(batch.column(text)):
                if (made := work(batch.slice(lo, hi - lo))) is not None:
                    yield made

    return run


def as_shingle(code: np.ndarray) -> np.ndarray:
    """The hash that ``shingles`` gives a single word, from the word's own hash."""
    return scramble(code) >> np.uint64(ROW_BITS) << np.uint64(ROW_BITS)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct ``size``-word shingles, and where each text's begin.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    count = np.diff(words.first)
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    at = np.concatenate(([0], np.cumsum(made)))
    row = np.repeat(np.arange(len(count)), made)
    begin = words.first[row] + np.arange(at[-1]) - at[row]
    last = words.first[row + 1]
    code = np.zeros(len(row), np.uint64)
    for k in range(size):
        there = begin + k < last
        word = words.code[np.where(there, begin + k, 0)] if len(words.code) else code
        code = scramble(code * FACTOR + np.where(there, word, np.uint64(k + 1)))
    # The text's number goes above the hash, so one sort both groups and orders.
    mixed = np.sort((row.astype(np.uint64) << np.uint64(64 - ROW_BITS)) | (code >> np.uint64(ROW_BITS)))
    new = np.ones(len(mixed), bool)
    new[1:] = mixed[1:] != mixed[:-1]
    mixed = mixed[new]
    owner = (mixed >> np.uint64(64 - ROW_BITS)).astype(np.int64)
    return mixed << np.uint64(ROW_BITS), np.searchsorted(owner, np.arange(len(count) + 1))
