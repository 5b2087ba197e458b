"""Adaptive context-mixing range coder for blocks of token ids.

Three predictions are kept for the next id: what followed the two ids before it
(order 2), what followed the one before it (order 1), and what is common in the block
(order 0). One symbol says which of them is right or else how common the id is. The
symbol's probabilities adapt, and they depend on how often the predictions have been
right lately, which mixes the three. An id that no prediction gave also has its place
among the ids that are about as common, in plain bits after the block's coded symbols.

A header lists the ids of all blocks from the most common one down. Each block starts
from the state that the header gives and carries a checksum, so with the header any
block can be read alone. All blocks of a call advance together, one id at a time, which turns the
coder's steps into operations on whole arrays.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids in a block. Short blocks let more of them advance together.
BLOCK = 1024
TOTAL_BITS = 12
TOTAL = 1 << TOTAL_BITS
RATE = 5
TABLE_BITS = 10
ORDERS = 3
SYMBOLS = 15
CONTEXTS = 32
#: First rank and plain bits of each symbol; the symbols of the predictions have neither.
FIRST = np.array([0] * ORDERS + [0, *(1 << k for k in range(3, 14))])
BITS = np.array([0] * ORDERS + [3, *range(3, 13), 16])
#: The symbol of each rank that no prediction gives.
SIZE = np.repeat(np.arange(ORDERS, SYMBOLS), np.diff(np.append(FIRST[ORDERS:], 1 << 16))).astype(np.uint8)
#: Share of the frequencies that a prediction starts with, out of ``TOTAL``.
HOPE = 128
#: Blocks whose plain bits are put together at once.
TOGETHER = 256
#: Rank that stands for "no prediction yet"; ids are below it.
NONE = 65535


def _targets() -> np.ndarray:
    """For each symbol the cumulative frequencies that adaptation moves towards."""
    edge = np.arange(SYMBOLS + 1)
    return np.stack([np.where(edge > s, TOTAL - SYMBOLS + edge, edge) for s in range(SYMBOLS)]).astype(np.int16)


TARGETS = _targets()


class _Model:
    """Predictions and symbol frequencies of all blocks; the same for coding and decoding."""

    def __init__(self, lanes: int, edges: np.ndarray):
        self.lane = np.arange(lanes)
        self.edges = np.tile(edges, (lanes * CONTEXTS, 1))
        # Each entry is a predicted id, times four, plus how far it is trusted (0 to 3).
        self.table = np.full((lanes << TABLE_BITS) * 2 + lanes, NONE * 4, np.int32)
        self.slots = np.stack([self.lane, self.lane, self.lane + (lanes << TABLE_BITS) * 2])
        self.base = self.lane << TABLE_BITS
        self.last, self.before = np.zeros(lanes, np.uint32), np.zeros(lanes, np.uint32)

    def predict(self) -> None:
        mask = (1 << TABLE_BITS) - 1
        one = self.last * 40503
        self.slots[0] = self.base + (((one + self.before * 60493) >> 5) & mask)
        self.slots[1] = self.base + ((one >> 4) & mask) + (len(self.lane) << TABLE_BITS)
        self.entry = self.table.take(self.slots)
        self.guess, self.trust = self.entry >> 2, self.entry & 3
        self.row = self.lane * CONTEXTS + (self.trust[0] * 8 + self.trust[1] * 2 + (self.trust[2] >> 1))
        self.now = self.edges.take(self.row, axis=0)

    def span(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the symbol's share of the frequencies begins, and how large it is."""
        at = self.lane * (SYMBOLS + 1) + symbol
        below = self.now.take(at).astype(np.int64)
        return below, self.now.take(at + 1) - below

    def update(self, ids: np.ndarray, symbol: np.ndarray) -> None:
        self.edges[self.row] = self.now + ((TARGETS.take(symbol, axis=0) - self.now) >> RATE)
        wrong = np.where(self.trust > 0, self.entry - 1, ids * 4)
        for slots, entry in zip(self.slots, np.where(self.guess == ids, self.entry + (self.trust < 3), wrong)):
            self.table[slots] = entry
        self.before, self.last = self.last, ids.astype(np.uint32)


class _Writer:
    """One range coder per block. A carry stays in its 16-bit digit until ``finish``."""

    def __init__(self, lanes: int, steps: int):
        self.low = np.zeros(lanes, np.int64)
        self.range = np.full(lanes, 1 << 32, np.int64)
        self.digits = np.zeros((steps + 4, lanes), np.int32)
        self.n = np.zeros(lanes, np.int64)

    def put(self, below: np.ndarray, size: np.ndarray) -> None:
        unit = self.range >> TOTAL_BITS
        self.low += unit * below
        self.range = unit * size
        full = np.flatnonzero(self.range < 1 << 16)
        low, n = self.low[full], self.n[full]
        self.digits[n, full] = low >> 16
        self.n[full] = n + 1
        self.low[full] = (low & 0xFFFF) << 16
        self.range[full] <<= 16

    def finish(self) -> list[bytes]:
        lanes = np.arange(len(self.low))
        for digit in (self.low >> 16, self.low & 0xFFFF):
            self.digits[self.n, lanes] = digit
            self.n += 1
        digits = self.digits[: self.n.max()]
        carry = np.zeros(len(lanes), np.int32)
        for row in digits[::-1]:
            row += carry
            np.right_shift(row, 16, out=carry)
            row &= 0xFFFF
        columns = np.ascontiguousarray(digits.T.astype("<u2"))
        return [columns[k, : self.n[k]].tobytes() for k in lanes]


class _Reader:
    def __init__(self, blocks: list[bytes]):
        self.digits, self.start = _side_by_side(blocks)
        self.code = (self.digits[self.start] << 16) | self.digits[self.start + 1]
        self.range = np.full(len(blocks), 1 << 32, np.int64)
        self.next = self.start + 2

    def value(self) -> np.ndarray:
        self.unit = self.range >> TOTAL_BITS
        return np.minimum(self.code // self.unit, TOTAL - 1)

    def take(self, below: np.ndarray, size: np.ndarray) -> None:
        self.code -= self.unit * below
        self.range = self.unit * size
        full = np.flatnonzero(self.range < 1 << 16)
        at = self.next[full]
        self.code[full] = (self.code[full] << 16) | self.digits[at]
        self.next[full] = at + 1
        self.range[full] <<= 16


def _side_by_side(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 16-bit digits of all parts, with room after each one, and where each part starts."""
    size = np.array([len(x) // 2 + 4 for x in parts])
    return np.frombuffer(b"".join(x + bytes(8) for x in parts), "<u2").astype(np.int64), np.cumsum(size) - size


def _plain_bits(ranks: np.ndarray, symbols: np.ndarray) -> list[bytes]:
    """For each block (a row), the places of ranks behind their symbol's first one, as bits from high to low."""
    bits = BITS[symbols]
    upto = np.cumsum(bits, axis=1)
    words = (upto[:, -1] >> 4) + 2
    first = np.cumsum(words) - words
    at = upto - bits
    shifted = (ranks - FIRST[symbols]) * (bits > 0) << (32 - (at & 15) - bits)
    word = ((at >> 4) + first[:, None]).ravel()
    total = int(words.sum())
    # No two values share a bit, so sums only put them side by side.
    digits = np.bincount(word, (shifted >> 16).ravel(), total) + np.bincount(word + 1, (shifted & 0xFFFF).ravel(), total)
    data = digits.astype("<u2").tobytes()
    return [data[2 * a : 2 * b] for a, b in zip(first.tolist(), (first + (upto[:, -1] + 15 >> 4)).tolist())]


def _start(shares: np.ndarray) -> np.ndarray:
    """The frequencies that blocks start with, from how often each symbol is needed without predictions (0 to 255)."""
    rest = TOTAL - ORDERS * HOPE - SYMBOLS
    sizes = np.concatenate((np.full(ORDERS, HOPE), shares * rest // max(1, int(shares.sum())))) + 1
    return np.concatenate(([0], np.cumsum(sizes[:-1]), [TOTAL])).astype(np.int16)


def _sealed(data: bytes) -> bytes:
    return data + zlib.crc32(data).to_bytes(4, "little")


def encode(ids: np.ndarray) -> list[bytes]:
    """The header of ``ids`` (below 65,535) and their blocks of ``BLOCK`` ids.

    The header has a share for each symbol of ``SIZE``, then the distinct ids, common ones first.
    A block has the number of its coded digits, those digits and plain bits. Each part ends with
    a crc32 of itself.
    """
    if not len(ids):
        return []
    times = np.bincount(ids)
    common = np.argsort(-times, kind="stable")[: np.count_nonzero(times)]
    rank = np.zeros(len(times), np.int32)
    rank[common] = np.arange(len(common))
    steps = min(BLOCK, len(ids))
    lanes = -(-len(ids) // steps)
    blocks = np.zeros((lanes, steps), np.int32)  # the last block is filled up with zeros
    blocks.reshape(-1)[: len(ids)] = rank[ids]
    grid = np.ascontiguousarray(blocks.T)
    symbols = SIZE[grid]
    needed = np.bincount(SIZE[: len(common)], times[common], SYMBOLS)[ORDERS:]
    shares = np.ceil(255 * needed / needed.max()).astype(np.uint8)
    model, out = _Model(lanes, _start(shares.astype(np.int64))), _Writer(lanes, steps)
    for now, symbol in zip(grid, symbols):
        model.predict()
        for k in reversed(range(ORDERS)):
            np.copyto(symbol, k, where=model.guess[k] == now)
        out.put(*model.span(symbol))
        model.update(now, symbol)
    del grid
    plain = [x for k in range(0, lanes, TOGETHER) for x in _plain_bits(blocks[k : k + TOGETHER], symbols.T[k : k + TOGETHER])]
    header = _sealed(shares.tobytes() + common.astype("<u2").tobytes())
    return [header, *(_sealed((len(coded) // 2).to_bytes(2, "little") + coded + bits) for coded, bits in zip(out.finish(), plain))]


def decode(parts: list[bytes], count: int) -> np.ndarray:
    """The ``count`` ids of ``encode``'s parts. A damaged one raises ``ValueError``."""
    if not count:
        return np.zeros(0, np.int32)
    for k, part in enumerate(parts):
        if zlib.crc32(part[:-4]) != int.from_bytes(part[-4:], "little"):
            raise ValueError(f"block {k} is damaged: its checksum differs")
    header, *blocks = parts
    split = SYMBOLS - ORDERS
    common = np.frombuffer(header[split:-4], "<u2").astype(np.int32)
    ends = [2 + 2 * int.from_bytes(block[:2], "little") for block in blocks]
    source = _Reader([block[2:end] for block, end in zip(blocks, ends)])
    model = _Model(len(blocks), _start(np.frombuffer(header[:split], np.uint8).astype(np.int64)))
    plain, start = _side_by_side([block[end:-4] for block, end in zip(blocks, ends)])
    pairs = (plain[:-1] << 16) | plain[1:]
    at = start << 4

    grid = np.zeros((min(BLOCK, count), len(blocks)), np.int32)
    for now in grid:
        model.predict()
        symbol = np.add.reduce(model.now[:, 1:SYMBOLS] <= source.value().astype(np.int16)[:, None], axis=1, dtype=np.uint8)
        source.take(*model.span(symbol))
        bits = BITS.take(symbol)
        place = (pairs.take(at >> 4) >> (32 - (at & 15) - bits)) & ((1 << bits) - 1)
        at += bits
        now[:] = np.choose(np.minimum(symbol, ORDERS), (*model.guess, FIRST.take(symbol) + place))
        model.update(now, symbol)
    return common[grid.T.reshape(-1)[:count]]
