"""Subword ids of whole texts, each distinct word encoded once per worker."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa

from staffload.llm import arrays

SLOT_BITS = 20
#: Ids remembered before a worker starts over; bounds its memory.
POOL = 1 << 22
#: Pieces encoded in one string, whose ids are told apart by the space that starts each piece.
TOGETHER = 256

_loaded: dict[str, Subwords] = {}


def load(path: str) -> Subwords:
    """This worker's encoder for a tokenizer file."""
    if path not in _loaded:
        _loaded[path] = Subwords(path)
    return _loaded[path]


class Subwords:
    """Encodes texts exactly as the tokenizer does, by pieces that it always splits.

    A byte-level tokenizer never joins a word to the white space after it, so a text
    may be cut there, and each distinct piece needs encoding only once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:  # the tokenizer file is installed beside the library on every worker
            self.tokenizer = Tokenizer.from_str(file.read())
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.spaced = np.zeros(self.size, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.reset()

    def reset(self) -> None:
        self.key = np.zeros(1 << SLOT_BITS, np.uint64)
        self.begin = np.zeros(1 << SLOT_BITS, np.int64)
        self.length = np.zeros(1 << SLOT_BITS, np.int32)
        self.pool = np.zeros(1 << 16, np.int32)
        self.used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start and end."""
        raw, at = arrays.raw_bytes(texts)
        if not len(raw):
            return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
        space = ~arrays.SPACED[raw]
        # White space starts a piece if what stands before is surely none: a printable
        # ASCII character, or a two-byte character from U+00C0 on.
        solid = (raw > 32) & (raw < 127)
        solid[1:] |= (raw[1:] >= 128) & (raw[:-1] >= 0xC3) & (raw[:-1] < 0xE0)
        cut = np.zeros(len(raw) + 1, bool)
        cut[1:-1] = space[1:] & solid[:-1]
        cut[at] = True
        edges = np.flatnonzero(cut)
        start, end = edges[:-1], edges[1:]
        begin, length = self.find(raw, start, end)
        upto = np.concatenate(([0], np.cumsum(length)))
        ids = self.pool[np.repeat(begin - upto[:-1], length) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(start, at)]

    def find(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.used > POOL:
            self.reset()
        code = arrays.hashed(raw, start, end) | np.uint64(1)
        slot = (code >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        begin, length = self.begin[slot], self.length[slot]
        missing = np.flatnonzero(self.key[slot] != code)
        if len(missing):
            new, first, which = np.unique(code[missing], return_index=True, return_inverse=True)
            data = raw.tobytes()
            ids, starts, sizes = self.encode_pieces([data[a:b] for a, b in zip(start[missing[first]].tolist(), end[missing[first]].tolist())])
            starts += self.used
            upto = self.used + len(ids)
            if upto > len(self.pool):
                self.pool = np.concatenate((self.pool, np.zeros(max(len(self.pool), upto - len(self.pool)), np.int32)))
            self.pool[self.used : upto] = ids
            self.used = upto
            begin[missing], length[missing] = starts[which], sizes[which]
            slot = (new >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            self.key[slot], self.begin[slot], self.length[slot] = new, starts, sizes
        return begin, length

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces, and where each piece's ids start and how many there are."""
        plain = np.fromiter((x[0] == 32 and len(x) > 1 and x.count(b" ") == 1 for x in pieces), bool, len(pieces))
        worded = [pieces[k] for k in np.flatnonzero(plain)]
        joined = [b"".join(worded[k : k + TOGETHER]).decode() for k in range(0, len(worded), TOGETHER)]
        alone = [pieces[k].decode() for k in np.flatnonzero(~plain)]
        made = [x.ids for x in self.tokenizer.encode_batch_fast(joined + alone, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(made[: len(joined)]), np.int32)
        rest = np.fromiter(chain.from_iterable(made[len(joined) :]), np.int32)
        starts, sizes = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        starts[plain] = np.flatnonzero(self.spaced[flat])
        sizes[plain] = np.diff(np.append(starts[plain], len(flat)))
        sizes[~plain] = [len(ids) for ids in made[len(joined) :]]
        starts[~plain] = len(flat) + np.cumsum(sizes[~plain]) - sizes[~plain]
        return np.concatenate((flat, rest)), starts, sizes
