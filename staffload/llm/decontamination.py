"""Benchmark phrases in training texts, found through an FM-index of each shard.

A phrase is any ``window`` consecutive words of a benchmark item, or the whole item if
it is shorter. Words that no phrase contains can't be part of a match, so they only
separate the stretches that go into a shard's index. Phrases are searched in blocks of
bounded size, and each shard is a slice of the texts, so memory has a bound on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffload.llm import arrays
from staffload.llm.tables import read_table
from staffload.llm.word_index import WordIndex

WINDOW = 10
#: Words of benchmark text searched at once.
BLOCK_WORDS = 1 << 20


class Phrases(NamedTuple):
    """Distinct phrases, grouped by length, with the items that contain them."""

    vocabulary: np.ndarray
    shortest: int
    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    names: list[str]


def phrases_of(items: list[tuple[str, str | None]], window: int) -> Phrases:
    raw, at = arrays.raw_bytes(pa.array([text for _, text in items], pa.string()))
    words = arrays.split_words(raw, at, arrays.ALPHANUMERIC)
    vocabulary, number = np.unique(words.code, return_inverse=True)
    count = np.diff(words.first)
    groups = []
    for length in np.unique(np.minimum(count[count > 0], window)):
        rows = np.flatnonzero(np.minimum(count, window) == length)
        made = count[rows] - length + 1
        item = np.repeat(rows, made)
        begin = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made) + words.first[item]
        phrase, which = np.unique(number[begin[:, None] + np.arange(length)] + 2, axis=0, return_inverse=True)
        by_phrase = np.argsort(which.reshape(-1), kind="stable")
        groups.append((phrase, np.searchsorted(which.reshape(-1)[by_phrase], np.arange(len(phrase) + 1)), item[by_phrase]))
    return Phrases(vocabulary, min((p.shape[1] for p, _, _ in groups), default=0), groups, [str(name) for name, _ in items])


def _ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for size[0] numbers, then the same for each next entry."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def find_phrases(words: arrays.Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges (from, to) in which a phrase occurs, and the pairs (text, item) that meet."""
    none = np.zeros(0, np.int64)
    if not len(words.code) or not phrases.groups:
        return none, none, none, none
    number = np.searchsorted(phrases.vocabulary, words.code)
    number[number == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[number] == words.code
    # Stretches of known words within one text; those shorter than any phrase stay out.
    opens, closes, _ = _runs(known, words.first)
    long = closes - opens >= phrases.shortest
    opens, size = opens[long], (closes - opens)[long]
    if not len(opens):
        return none, none, none, none
    source = _ragged(opens, size + 1)
    text = np.ones(len(source), np.int64)
    inside = np.ones(len(source), bool)
    inside[np.cumsum(size + 1) - 1] = False
    text[inside] = number[source[inside]] + 2
    index = WordIndex(text)
    starts, ends, docs, items = [], [], [], []
    for phrase, item_at, item in phrases.groups:
        low, high = index.search(phrase)
        hits = high - low
        begin = source[index.locate(_ragged(low, hits))]
        which = np.repeat(np.arange(len(phrase)), hits)
        starts.append(begin)
        ends.append(begin + phrase.shape[1])
        owners = item_at[which + 1] - item_at[which]
        doc = np.searchsorted(words.first, begin, "right") - 1
        pairs = np.unique(np.repeat(doc, owners) * len(phrases.names) + item[_ragged(item_at[which], owners)])
        docs.append(pairs // len(phrases.names))
        items.append(pairs % len(phrases.names))
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(docs), np.concatenate(items)


def _runs(covered: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of covered words within each text: their starts and ends, and where each text's runs begin."""
    edge = np.zeros(len(covered) + 1, bool)
    edge[first] = True
    before, after = np.concatenate(([False], covered[:-1])), np.concatenate((covered[1:], [False]))
    start = np.flatnonzero(covered & (edge[:-1] | ~before))
    end = np.flatnonzero(covered & (edge[1:] | ~after)) + 1
    return start, end, np.searchsorted(start, first)


def _add_spans(phrases: Phrases):
    """Add one block's finds to (key, text, n_words, starts, ends, items); spans count words within a text."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw, at = arrays.raw_bytes(batch.column(1))
        words = arrays.split_words(raw, at, arrays.ALPHANUMERIC)
        starts, ends, docs, items = find_phrases(words, phrases)
        depth = np.zeros(len(words.code) + 1, np.int64)
        for column, found, step in ((3, starts, 1), (4, ends, -1)):
            known = batch.column(column)
            owner = np.repeat(words.first[:-1], np.diff(known.offsets.to_numpy()))
            np.add.at(depth, np.concatenate((found, owner + known.flatten().to_numpy())), step)
        start, end, run_at = _runs(np.cumsum(depth)[:-1] > 0, words.first)
        owner = np.repeat(words.first[:-1], np.diff(run_at))
        run_at = pa.array(run_at.astype(np.int32))
        named = batch.column(5).to_pylist()
        for doc, item in zip(docs.tolist(), items.tolist()):
            named[doc].append(phrases.names[item])
        columns = [*batch.columns[:2], pa.array(np.diff(words.first)), pa.ListArray.from_arrays(run_at, pa.array(start - owner)), pa.ListArray.from_arrays(run_at, pa.array(end - owner)), pa.array(named, pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return arrays.per_tile(work)


def phrase_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of about ``BLOCK_WORDS`` words; at least one, so that texts' words are always counted."""
    block: list[tuple[str, str | None]] = []
    words = 0
    for name, text in benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator():
        block.append((name, text))
        words += len(text or "") // 2 + 1
        if words >= BLOCK_WORDS:
            yield phrases_of(block, window)
            block, words = [], 0
    yield phrases_of(block, window)


def find_spans(keyed: DataFrame, benchmark: DataFrame, item_col: str, item_text_col: str, window: int, then=None, schema=None) -> DataFrame:
    """``(key, text, n_words, starts, ends, items)`` for ``keyed(key, text)``, or what ``then`` makes of these batches.

    All phrase blocks are searched by one Python worker per task, one after the other.
    """
    empty = F.array().cast("array<long>")
    rows = keyed.select("key", "text", F.lit(0).cast("long").alias("n_words"), empty.alias("starts"), empty.alias("ends"), F.array().cast("array<string>").alias("items"))
    steps = [_add_spans(phrases) for phrases in phrase_blocks(benchmark, item_col, item_text_col, window)]
    if then is not None:
        steps.append(then)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps:
            batches = step(batches)
        return batches

    return rows.mapInArrow(run, schema or rows.schema)


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, starts, ends, items)`` for every row of ``docs``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    ``starts`` and ``ends`` are the merged word ranges that benchmark phrases cover, counted
    from 0, ``items`` the distinct benchmark items found, sorted as texts. Null and empty texts
    have no words; items without words are never found, nor are those with a null id. Repeated
    rows and items count as they stand. Without benchmark items nothing is found.
    Other columns are ignored.
    """
    named = benchmark.where(F.col(item_col).isNotNull())
    found = find_spans(docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")), named, item_col, item_text_col, window)
    return found.select(F.col("key").alias(id_col), "n_words", "starts", "ends", F.array_sort(F.array_distinct("items")).alias("items"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        starts, ends = batch.column(3), batch.column(4)
        for k in np.flatnonzero(np.diff(starts.offsets.to_numpy())).tolist():
            raw, at = arrays.raw_bytes(batch.column(1).slice(k, 1))
            words = arrays.split_words(raw, at, arrays.ALPHANUMERIC)
            kept, done = [], 0
            for start, end in zip(starts[k].as_py(), ends[k].as_py()):
                kept.append(raw[done : words.start[start]].tobytes())
                done = words.end[end - 1]
            texts[k] = b"".join([*kept, raw[done:].tobytes()]).decode()
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["document", "cleaned"])


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` with every word that a benchmark phrase covers cut from the text; nothing else changes."""
    columns = docs.columns
    others = F.struct(*[F.col(f"`{c}`") for c in columns if c != text_col], F.lit(0).alias("."))  # never an empty struct
    keyed = docs.select(others.alias("key"), F.col(f"`{text_col}`").alias("text"))
    schema = keyed.select(F.col("key").alias("document"), F.col("text").alias("cleaned")).schema
    cut = find_spans(keyed, benchmark.where(F.col(item_col).isNotNull()), item_col, item_text_col, window, _cut, schema)
    return cut.select(*[F.col("cleaned" if c == text_col else f"document.`{c}`").alias(c) for c in columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark phrases, and which items those are from."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
