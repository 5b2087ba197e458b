"""Toxicity scores: restore disguised words, then score the words of the restored text.

The scorer is a logistic regression on which words a text contains. It and the
character model that restores words learn from all labelled texts: Spark counts their
words and fits the regression, and only tables of a bounded number of words are collected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffload.llm import arrays
from staffload.llm.deobfuscation import disguised, letter_model, readings, spelled, undoubled
from staffload.llm.id_filter import likely_wanted
from staffload.llm.tables import read_table, stored

#: Words that stand more than twice in so many bytes of text help to restore disguised ones.
SLICE = 1 << 20
#: Words that the scorer knows.
FEATURES = 512
#: A word must stand in so many differing texts to count.
LEAST_TEXTS = 5
#: Weight of the penalty on squared word weights, against the log likelihood of all texts.
PENALTY = 0.3


class Scorer(NamedTuple):
    words: np.ndarray  # sorted word hashes
    weights: np.ndarray
    bias: float
    letters: np.ndarray
    spoken: dict[bytes, float] = {}  # log probabilities of words, by which spaced letters are split
    single: dict[bytes, bytes] = {}  # the likeliest word for each undoubled form


def _restored_words(texts: pa.Array, scorer: Scorer | None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, word hash) of all words, with the restored forms of disguised ones."""
    raw, at = arrays.raw_bytes(texts)
    words = arrays.split_words(raw, at, arrays.ALPHANUMERIC)
    owner, code = np.repeat(np.arange(len(texts)), np.diff(words.first)), words.code
    if scorer is not None:
        hidden_in, hidden, spaced_in, spaced = disguised(raw, at)
        distinct = list(set(hidden))
        words_of = dict(zip(distinct, readings(distinct, scorer.letters, scorer.spoken, scorer.single)))
        runs_of = {run: spelled(run, scorer.letters, scorer.spoken) for run in set(spaced)}
        found = [(k, word) for k, x in zip(hidden_in.tolist(), hidden) for word in words_of[x]]
        found += [(k, word) for k, x in zip(spaced_in.tolist(), spaced) for word in runs_of[x]]
        if found:
            ends = np.cumsum([len(word) for _, word in found])
            made = arrays.hashed(np.frombuffer(b"".join(word for _, word in found), np.uint8), np.concatenate(([0], ends[:-1])), ends)
            owner, code = np.concatenate((owner, [k for k, _ in found])), np.concatenate((code, made))
    return owner, code


def _present(owner: np.ndarray, code: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, known word) pairs."""
    place = np.minimum(np.searchsorted(words, code), len(words) - 1)
    known = words[place] == code
    pairs = np.unique(owner[known] * len(words) + place[known])
    return pairs // len(words), pairs % len(words)


def _differing(labelled: DataFrame) -> DataFrame:
    """``(label, text)`` of ``labelled(id, label, text)`` with near copies of one label left out, so none outweighs the rest."""

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        # The smallest hash of three words in a row is a one-number sketch: near copies nearly always share it.
        sets, first = arrays.shingles(arrays.split_words(*arrays.raw_bytes(batch.column(2))), 3)
        smallest = np.zeros(len(batch), np.uint64)
        some = np.diff(first) > 0
        smallest[some] = sets[first[:-1][some]]
        return batch.append_column("sketch", pa.array(smallest.view(np.int64)))

    schema = labelled.select("*", F.lit(0).cast("long").alias("sketch")).schema
    groups = labelled.mapInArrow(arrays.per_tile(sketch, text=2), schema).groupBy("sketch", "label")
    return groups.agg(F.min(F.struct("id", "text")).alias("first")).select("label", "first.text")


def _word_counts(texts: DataFrame) -> DataFrame:
    """Per lower-case word of ``texts(label, text)``: how often it stands there, in how many texts, and in how many toxic ones."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw, at = arrays.raw_bytes(batch.column(1))
        split = arrays.split_words(raw, at, arrays.ALPHANUMERIC)
        _, begin, which, times = np.unique(split.code, return_index=True, return_inverse=True, return_counts=True)
        data = arrays.LOWER[raw].tobytes()
        words = [data[a:b] for a, b in zip(split.start[begin].tolist(), split.end[begin].tolist())]
        pairs = np.unique(which * len(batch) + np.repeat(np.arange(len(batch)), np.diff(split.first)))
        word, toxic = pairs // len(batch), batch.column(0).to_numpy()[pairs % len(batch)]
        found = np.bincount(word, minlength=len(words)), np.bincount(word, weights=toxic, minlength=len(words)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *map(pa.array, (times, *found))], ["word", "times", "texts", "toxic"])

    counts = texts.select("label", "text").mapInArrow(arrays.per_tile(count), "word binary, times long, texts long, toxic long")
    return counts.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("times", "texts", "toxic")])


def _codes(words: list[bytes]) -> np.ndarray:
    """The hash of each lower-case word."""
    ends = np.cumsum([len(word) for word in words])
    return arrays.hashed(np.frombuffer(b"".join(words), np.uint8), np.concatenate(([0], ends[:-1])), ends)


def _fit(texts: DataFrame, rows: int, words: np.ndarray) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression of the labels of ``texts(label, text)`` on the words in them."""

    def known(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, place = _present(*_restored_words(batch.column(1), None), words)
        at = np.searchsorted(owner, np.arange(len(batch) + 1))
        names = pa.array(place).cast(pa.string())
        return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(at, pa.int32()), names)], ["label", "words"])

    seen = stored(texts.select("label", "text").mapInArrow(arrays.per_tile(known), "label int, words array<string>"), "toxicity-words")
    vectors = CountVectorizerModel.from_vocabulary([str(k) for k in range(len(words))], "words", "features")
    fitted = LogisticRegression(regParam=PENALTY / rows, standardization=False).fit(vectors.transform(seen))
    return fitted.coefficients.toArray(), float(fitted.intercept)


def fit_scorer(labelled: DataFrame) -> Scorer:
    """Fit the scorer to all rows of ``labelled(id, label, text)``; label 1 is toxic, 0 is not."""
    texts = stored(_differing(labelled), "toxicity-texts")
    rows, toxic, size = texts.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    share = toxic / max(1, rows)
    none = Scorer(np.zeros(1, np.uint64), np.zeros(1), float(np.log((share + 1e-3) / (1 - share + 1e-3))), letter_model([], np.zeros(0)))
    if toxic in (0, rows):
        return none
    counts = stored(_word_counts(texts), "toxicity-counts")
    expected = F.col("texts") * share
    surprise = F.abs(F.col("toxic") - expected) / F.sqrt(expected * (1 - share) + 1)
    telling = counts.where(F.col("texts") >= LEAST_TEXTS).orderBy(surprise.desc(), "word").limit(FEATURES).toPandas()
    if telling.empty:
        return none
    telling["code"] = _codes([bytes(word) for word in telling["word"]])
    telling = telling.sort_values("code")
    words = telling["code"].to_numpy()
    weights, bias = _fit(texts, rows, words)
    often = counts.where(F.col("times") > 2 * max(1, size / SLICE)).toPandas()
    return Scorer(words, weights, bias, *_letters(often, telling.assign(weight=np.maximum(weights - 1, 0))))


def train(texts: list[str | None], toxic: np.ndarray) -> Scorer:
    """Fit the scorer to texts at hand."""
    rows = [(k, int(label), text) for k, (label, text) in enumerate(zip(toxic, texts))]
    return fit_scorer(SparkSession.active().createDataFrame(rows, "id long, label int, text string"))


def _letters(often: pd.DataFrame, telling: pd.DataFrame) -> tuple[np.ndarray, dict[bytes, float], dict[bytes, bytes]]:
    """Letter and word probabilities for disguised words: half from common words, half from those that speak for toxicity."""
    weight = {bytes(word): float(x) for word, x in zip(telling["word"], telling["weight"]) if x > 0}
    rare = telling[telling["weight"] > 0]
    times = {bytes(word): int(n) for table in (often, rare) for word, n in zip(table["word"], table["times"])}
    names = sorted(times)
    shares = np.array([times[x] for x in names]) / max(1, sum(times.values()))
    telling_shares = np.array([weight.get(x, 0.0) for x in names]) / max(1e-9, sum(weight.values()))
    both = shares + telling_shares
    spoken = {name: float(np.log(share / 2)) for name, share in zip(names, both)}
    single = {undoubled(word): word for word in sorted(spoken, key=spoken.__getitem__)}
    return letter_model([name.decode() for name in names], 1000 * both), spoken, single


def scores(texts: pa.Array, scorer: Scorer) -> np.ndarray:
    """The probability that each text is toxic."""
    owner, code = _restored_words(texts, scorer)
    rows, features = _present(owner, code, scorer.words)
    total = np.bincount(rows, weights=scorer.weights[features], minlength=len(texts)) + scorer.bias
    return 1 / (1 + np.exp(-total))


def train_scorer(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Scorer:
    """Train on all labelled documents for which ``usable`` (an expression on the id) holds."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.where(usable) if usable is not None else known
    known = known.select(F.col(id_col).alias("id"), F.col(label_col).cast("boolean").cast("int").alias("label"))
    texts = docs.select(F.xxhash64(id_col).alias("hash"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Only labelled texts move. The join is always a merge, as there may be many labels.
    labelled = likely_wanted(texts, known.select(F.xxhash64("id"))).join(known.hint("merge"), "id")
    return fit_scorer(labelled.select("id", "label", "text"))


def toxicity(keyed: DataFrame, scorer: Scorer) -> DataFrame:
    """``(key, score)`` for ``keyed(key, text)``: the probability that the text is toxic.

    Null and empty texts get the score of a text without known words. Every row is scored by
    itself, so repeated rows have equal scores. An empty table gives an empty result.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(1), scorer))], ["key", "score"])

    schema = keyed.select("key", F.lit(0.0).alias("score")).schema
    return keyed.select("key", "text").mapInArrow(arrays.per_tile(work), schema)


def held_out(id_col: str = "doc_id") -> Column:
    """One row in five, which training never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a scorer that never saw the held-out rows."""
    docs = read_table(spark, data_dir, "documents")
    scorer = train_scorer(docs, read_table(spark, data_dir, "labels"), ~held_out())
    scored = toxicity(docs.select(F.col("doc_id").alias("key"), "text"), scorer)
    return scored.select(F.col("key").alias("doc_id"), held_out("key").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, scorer: Scorer, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, unchanged."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(scores(batch.column(at), scorer) < limit))

    at = docs.columns.index(text_col)
    return docs.mapInArrow(arrays.per_tile(work, text=at), docs.schema)
