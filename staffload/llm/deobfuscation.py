"""Restoring disguised words: digits and symbols for letters, drawn-out letters, spaced letters.

A disguised word is read as the output of a noisy channel. Each written character may
stand for some letters, repeat the letter before it, or be filler. The likeliest
letters under a character language model are found with the Viterbi algorithm, for
all words of one length at once. Spaced letters may spell several words, so what they
restore to is split into the likeliest words.
"""

from __future__ import annotations

import re

import numpy as np

from staffload.llm import arrays

#: Which letters a written character may stand for.
READS_AS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}
FILLER = ".-_*' "
#: Log probabilities of the channel.
DRAWN_OUT, DROPPED, SWAPPED, IMPOSSIBLE = np.log(0.3), np.log(0.05), np.log(0.5), -1e9
#: Longer words are no disguised words; they stay as they are.
LONGEST = 36
#: Written characters of spaced letters that are restored together; longer runs are restored in halfway overlapping windows.
WINDOW = 96
#: Log probability of an unknown word, and of each of its letters.
UNHEARD, UNHEARD_LETTER = -8.0, -3.0
EDGE = 26

LETTER = np.zeros(256, bool)
LETTER[97:123] = True
STANDS_IN = np.zeros(256, bool)
STANDS_IN[[ord(c) for c in READS_AS]] = True
WRITTEN = LETTER | STANDS_IN
WRITTEN[65:91] = True


def _channel() -> np.ndarray:
    """Log probability of writing a byte for each letter; filler and stand-ins may also mean nothing."""
    table = np.full((256, EDGE), IMPOSSIBLE)
    table[np.arange(97, 123), np.arange(26)] = 0
    for written, letters in READS_AS.items():
        table[ord(written), [ord(c) - 97 for c in letters]] = SWAPPED
    return table


CHANNEL = _channel()
MAY_DROP = np.full(256, IMPOSSIBLE)
MAY_DROP[[ord(c) for c in READS_AS]] = DROPPED
MAY_DROP[[ord(c) for c in FILLER]] = 0


def letter_model(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Log probabilities of a letter after another; row and column ``EDGE`` stand for the word's ends."""
    counts = np.full((27, 27), 0.1)
    for word, weight in zip(words, weights):
        codes = [EDGE, *(ord(c) - 97 for c in word if "a" <= c <= "z"), EDGE]
        np.add.at(counts, (codes[:-1], codes[1:]), weight)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def restore(words: list[bytes], model: np.ndarray, longest: int = LONGEST, drawn_out: float = DRAWN_OUT) -> list[bytes]:
    """The likeliest letters of each lower-case written word; ``drawn_out`` is the log probability of a mere repetition."""
    out = list(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths[(lengths > 0) & (lengths <= longest)]):
        rows = np.flatnonzero(lengths == n)
        text = np.frombuffer(b"".join(words[k] for k in rows), np.uint8).reshape(-1, n)
        for k, restored in zip(rows, _viterbi(text, model, drawn_out)):
            out[k] = restored
    return out


def _viterbi(text: np.ndarray, model: np.ndarray, drawn_out: float) -> list[bytes]:
    n, length = text.shape
    row = np.arange(n)
    score = np.full((n, 27), IMPOSSIBLE)
    score[:, EDGE] = 0
    came = np.zeros((length, n, 27), np.int8)  # the letter before, or -1 if the character adds none
    for k in range(length):
        written = text[:, k]
        step = score[:, :, None] + model[None, :, :EDGE]
        best = step.argmax(axis=1)
        fresh = np.full((n, 27), IMPOSSIBLE)
        fresh[:, :EDGE] = np.take_along_axis(step, best[:, None, :], axis=1)[:, 0] + CHANNEL[written]
        silent = MAY_DROP[written]
        if k:
            silent = np.where(written == text[:, k - 1], np.maximum(silent, drawn_out), silent)
        stay = score + silent[:, None]
        came[k, :, :EDGE] = np.where(stay[:, :EDGE] > fresh[:, :EDGE], -1, best)
        came[k, :, EDGE] = -1
        score = np.maximum(stay, fresh)
    state = (score + model[:, EDGE]).argmax(axis=1)
    letters = np.zeros((length, n), np.uint8)
    for k in reversed(range(length)):
        before = came[k, row, state]
        letters[k] = np.where(before >= 0, state + 97, 0)
        state = np.where(before >= 0, before, state)
    return [column[column > 0].tobytes() for column in letters.T]


def undoubled(word: bytes) -> bytes:
    """The word with each repeated character written once."""
    return re.sub(rb"(.)\1+", rb"\1", word)


def readings(words: list[bytes], model: np.ndarray, known: dict[bytes, float], single: dict[bytes, bytes]) -> list[set[bytes]]:
    """What each disguised word may mean: repetitions taken as drawn out, and taken as double letters.

    A reading that is no known word gives way to one that differs in double letters only (``single``
    has the known words by their undoubled form).
    """
    both = zip(restore(words, model), restore(words, model, drawn_out=IMPOSSIBLE))
    return [{word if word in known else single.get(undoubled(word), word) for word in pair} for pair in both]


def split_letters(letters: bytes, known: dict[bytes, float]) -> list[bytes]:
    """The likeliest words that ``letters`` spell, by the log probabilities of ``known`` words."""
    best, came = [0.0], [0]
    for end in range(1, len(letters) + 1):
        ways = [(best[at] + known.get(letters[at:end], UNHEARD + UNHEARD_LETTER * (end - at)), at) for at in range(end)]
        score, at = max(ways)
        best.append(score)
        came.append(at)
    words, end = [], len(letters)
    while end:
        words.append(letters[came[end] : end])
        end = came[end]
    return words[::-1]


def spelled(run: bytes, model: np.ndarray, known: dict[bytes, float]) -> set[bytes]:
    """The words of a run of spaced letters; words cut by a window's end are left to the next window."""
    found: set[bytes] = set()
    for at in range(0, max(1, len(run) - WINDOW // 2), WINDOW // 2):
        words = split_letters(restore([run[at : at + WINDOW]], model, WINDOW)[0], known)
        found.update(words[at > 0 : len(words) - (at + WINDOW < len(run))])
    return found


def disguised(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray, list[bytes]]:
    """The texts (by number) and written forms of words that look disguised, then those of spaced letters.

    Disguised words mix letters with digits or symbols in any place, or have a letter three
    times in a row; of a character drawn out further, two are kept. Spaced letters are three or
    more single letters, digits or symbols one character apart, at least one of them a letter.
    """
    none = np.zeros(0, np.int64)
    if len(raw) < 3:
        return none, [], none, []
    low = arrays.LOWER[raw]
    letter = LETTER[low]
    inside = WRITTEN[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    again = np.zeros(len(raw), bool)
    again[2:] = (low[2:] == low[1:-1]) & (low[2:] == low[:-2])

    def some(marks: np.ndarray) -> np.ndarray:
        upto = np.concatenate(([0], np.cumsum(marks)))
        return upto[end] - upto[start]

    letters = some(letter)
    drawn_out = np.zeros(len(raw), bool)
    drawn_out[2:] = again[2:] & letter[2:]
    marked = np.flatnonzero((letters > 0) & ((letters < end - start) | (some(drawn_out) > 0)))
    data = low.tobytes()
    words = [re.sub(rb"(.)\1{2,}", rb"\1\1", data[a:b]) for a, b in zip(start[marked].tolist(), end[marked].tolist())]
    # Single characters that follow each other two characters apart, within one text.
    single = start[end - start == 1]
    text = np.searchsorted(at, single, "right")
    linked = np.concatenate(([False], (np.diff(single) == 2) & (np.diff(text) == 0))) if len(single) else np.zeros(0, bool)
    opens = np.flatnonzero(~linked)
    closes = np.append(opens[1:], len(single))[: len(opens)] - 1
    upto = np.concatenate(([0], np.cumsum(letter[single])))
    long = (closes - opens >= 2) & (upto[closes + 1] > upto[opens])
    begin, finish = single[opens[long]], single[closes[long]] + 1
    runs = [bytes(c if k % 2 == 0 else 32 for k, c in enumerate(data[a:b])) for a, b in zip(begin.tolist(), finish.tolist())]
    return np.searchsorted(at, start[marked], "right") - 1, words, np.searchsorted(at, begin, "right") - 1, runs
