"""Exact document counts of the words that many documents contain.

A word in at least a given share of all documents is in at least that share of the
documents of some task. So one pass collects each task's frequent words and a second
counts just those. The result has a proven bound: at most the mean number of distinct
words per document divided by the share.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staffload.llm import arrays

COUNTS = "word long, docs long, words long"


def _counted(batches: Iterator[pa.RecordBatch], known: np.ndarray | None) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Texts read, distinct words, and in how many texts and how often each stands."""
    texts = 0
    code, docs, words = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for lo, hi in arrays.tiles(batch.column(0)):
            split = arrays.split_words(*arrays.raw_bytes(batch.column(0).slice(lo, hi - lo)))
            owner, found = np.repeat(np.arange(hi - lo), np.diff(split.first)), split.code
            texts += hi - lo
            if known is not None:
                place = np.minimum(np.searchsorted(known, found), len(known) - 1)
                keep = known[place] == found
                owner, found = owner[keep], found[keep]
            order = np.argsort(found, kind="stable")  # keeps texts in order within a word
            owner, found = owner[order], found[order]
            new = np.concatenate(([True], found[1:] != found[:-1]))[: len(found)]
            begin = np.flatnonzero(new)
            if len(begin):
                other = new.copy()
                other[1:] |= owner[1:] != owner[:-1]
                every = np.concatenate((code, found[begin]))
                per_doc = np.concatenate((docs, np.add.reduceat(other.astype(np.int64), begin)))
                per_word = np.concatenate((words, np.diff(np.append(begin, len(found)))))
                code, which = np.unique(every, return_inverse=True)
                docs, words = (np.bincount(which, weights=x).astype(np.int64) for x in (per_doc, per_word))
    return texts, code, docs, words


def _batch(code: np.ndarray, docs: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(docs), pa.array(words)], ["word", "docs", "words"])


class Frequent(NamedTuple):
    """``rows`` and ``words`` count everything; ``code`` has the frequent words' hashes in
    order, ``docs`` in how many rows each stands, and ``times`` how often in total."""

    rows: int
    words: int
    code: np.ndarray
    docs: np.ndarray
    times: np.ndarray


def frequent_words(texts: DataFrame, share: float) -> Frequent:
    """The words in at least ``share`` of the rows of ``texts``, which has one column."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, code, docs, words = _counted(batches, None)
        often = docs >= share * n
        yield _batch(code[often], docs[often], words[often])
        yield _batch(np.zeros(1, np.uint64), np.array([n]), np.array([words.sum()]))

    rows = texts.mapInArrow(candidates, COUNTS).groupBy("word").agg({"docs": "sum", "words": "sum"}).toPandas()
    code = rows["word"].to_numpy(np.int64).view(np.uint64)
    total, all_words = (int(rows[c][code == 0].sum()) for c in ("sum(docs)", "sum(words)"))
    known = np.sort(code[code != 0])
    if not len(known):
        return Frequent(total, all_words, known, np.zeros(0, np.int64), np.zeros(0, np.int64))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _batch(*_counted(batches, known)[1:])

    rows = texts.mapInArrow(exact, COUNTS).groupBy("word").agg({"docs": "sum", "words": "sum"}).toPandas()
    code = rows["word"].to_numpy(np.int64).view(np.uint64)
    docs, words = rows["sum(docs)"].to_numpy(np.int64), rows["sum(words)"].to_numpy(np.int64)
    chosen = np.flatnonzero(docs >= share * total)
    chosen = chosen[np.argsort(code[chosen])]
    return Frequent(total, all_words, code[chosen], docs[chosen], words[chosen])
