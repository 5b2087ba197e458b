"""Licence notices in documents: a trained paragraph classifier, confirmed against templates.

A multinomial logistic regression on sparse word n-grams names the licence family of each
paragraph. It is trained on disturbed copies of the templates below and on paragraphs of the
corpus, which form the class "unknown". Its probabilities are calibrated on held-out copies,
and a prediction only counts if the paragraph also contains most of a template's word pairs.
Notices that are wrapped over several lines are looked for in each line joined with what follows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffload.llm import arrays
from staffload.llm.tables import read_table

#: Short notices by which texts name their licence, by family.
TEMPLATES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the License"],
    "mit": ["Released under the MIT License", "Licensed under the MIT license", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "gpl": ["licensed under the GNU General Public License, version 3", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "bsd": ["Licensed under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "mpl-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "all-rights-reserved": ["All rights reserved"],
}
UNKNOWN = "unknown"
FAMILIES = [*TEMPLATES, UNKNOWN]
#: Paragraphs of the corpus to train on, at most; those with the smallest hashes.
SAMPLE = 4000
COPIES = 60
#: Least share of a template's word pairs that a paragraph must contain.
CONFIRMED = 0.8


class Classifier(NamedTuple):
    features: np.ndarray  # sorted hashes of single words and word pairs
    weights: np.ndarray  # one row per feature, then one for the number of other words and one constant
    scale: float  # divides the scores, so that probabilities match how often they are right
    templates: list[tuple[int, np.ndarray]]  # family, places of the template's pairs among the features


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash) of all words and word pairs, and the number of words of each text."""
    words = arrays.split_words(*arrays.raw_bytes(texts), arrays.ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    pair = arrays.scramble(words.code[:-1] + arrays.FACTOR * words.code[1:])
    joined = owner[1:] == owner[:-1]
    return np.concatenate((owner, owner[:-1][joined])), np.concatenate((words.code, pair[joined])), np.diff(words.first)


def _matrix(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the texts with any known feature, and their rows of the feature matrix."""
    owner, code, size = _features(texts)
    place = np.minimum(np.searchsorted(features, code), len(features) - 1)
    known = features[place] == code
    rows, which = np.unique(owner[known], return_inverse=True)
    out = np.zeros((len(rows), len(features) + 2), np.float32)
    out[which, place[known]] = 1
    out[:, -2] = np.log1p(size[rows]) / 4
    out[:, -1] = 1
    return rows, out


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def train(paragraphs: list[str]) -> Classifier:
    """Train on disturbed template copies against ``paragraphs``, which are taken as unknown unless they hold a template."""
    r = np.random.default_rng(7)
    flat = [(k, text) for k, texts in enumerate(TEMPLATES.values()) for text in texts]
    features = np.unique(_features(pa.array([text for _, text in flat]))[1])
    templates = []
    for family, text in flat:
        _, code, size = _features(pa.array([text]))
        templates.append((family, np.searchsorted(features, np.unique(code[size[0] :]))))
    filler = [word for text in paragraphs[:500] for word in text.split()[:50]] or ["text"]
    texts, labels = [], []
    for family, text in flat:
        for _ in range(COPIES):
            words = [word for word in text.split() if r.random() > 0.05]
            before, after = (list(r.choice(filler, r.integers(0, 30))) for _ in range(2))
            texts.append(" ".join([*before, *words, *after]))
            labels.append(family)
    others = paragraphs + [" ".join(r.permutation(text.split())) for _, text in flat for _ in range(COPIES // 4)]
    rows, x = _matrix(pa.array(others, pa.string()), features)
    plain = rows[~_matching(templates, x).any(axis=1)]
    texts += [others[k] for k in plain]
    labels += [len(TEMPLATES)] * len(plain)
    rows, x = _matrix(pa.array(texts, pa.string()), features)
    y = np.eye(len(FAMILIES), dtype=np.float32)[np.array(labels)[rows]]
    fit = r.random(len(x)) < 0.8
    weights = np.zeros((x.shape[1], len(FAMILIES)), np.float32)
    speed = np.zeros_like(weights)
    for _ in range(400):
        slope = x[fit].T @ (y[fit] - _softmax(x[fit] @ weights)) / fit.sum() - 1e-4 * weights
        speed = 0.9 * speed + slope
        weights += 0.5 * speed
    scores = x[~fit] @ weights
    scales = np.array([0.5, 0.7, 1, 1.4, 2, 3])
    loss = [-np.log((_softmax(scores / s) * y[~fit]).sum(axis=1) + 1e-9).mean() if len(scores) else 0 for s in scales]
    return Classifier(features, weights, float(scales[int(np.argmin(loss))]), templates)


def _matching(templates: list[tuple[int, np.ndarray]], x: np.ndarray) -> np.ndarray:
    """Which families have a template of which each row contains enough word pairs."""
    out = np.zeros((len(x), len(TEMPLATES)), bool)
    for family, pairs in templates:
        out[:, family] |= x[:, pairs].mean(axis=1) >= CONFIRMED
    return out


def _named(classifier: Classifier, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the texts that carry a notice, their families and probabilities."""
    rows, x = _matrix(texts, classifier.features)
    chance = _softmax(x @ classifier.weights / classifier.scale)
    chance[:, :-1] *= _matching(classifier.templates, x)
    best = chance[:, :-1].argmax(axis=1)
    chance = chance[np.arange(len(best)), best]
    return rows[chance >= 0.5], best[chance >= 0.5], chance[chance >= 0.5]


def _wrapped(classifier: Classifier, raw: np.ndarray, at: np.ndarray, edges: np.ndarray, whole: set[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines in which a notice starts that ends in a later line, with families and probabilities.

    ``whole`` has the (line, family) of notices within one line, which aren't reported again.
    """
    words = arrays.split_words(raw, at, arrays.ALPHANUMERIC)
    pair = arrays.scramble(words.code[:-1] + arrays.FACTOR * words.code[1:])
    telling = np.unique(np.concatenate([classifier.features[pairs] for _, pairs in classifier.templates]))
    upto = np.concatenate(([0], np.cumsum(np.isin(pair, telling)), [0]))
    first = np.searchsorted(words.start, edges)
    # A notice that starts in a line ends before the longest template's length after it.
    longest = max(len(pairs) for _, pairs in classifier.templates) + 1
    text = np.searchsorted(at, edges[:-1], "right") - 1
    last = np.minimum(first[1:] + longest - 1, words.first[text + 1])
    least = min(int(np.ceil(CONFIRMED * len(pairs))) for _, pairs in classifier.templates)
    lines = np.flatnonzero((first[1:] > first[:-1]) & (last > first[1:]))
    lines = lines[upto[last[lines] - 1] - upto[first[lines]] >= least]
    data = raw.tobytes()

    def joined(begin: np.ndarray, end: np.ndarray) -> pa.Array:
        return pa.array([data[words.start[a] : words.end[b - 1]].decode() for a, b in zip(begin.tolist(), end.tolist())], pa.string())

    rows, family, chance = _named(classifier, joined(first[lines], last[lines]))
    lines = lines[rows]
    # If the following lines match without this one, the notice starts there.
    later, x = _matrix(joined(first[lines + 1], last[lines]), classifier.features)
    starts = np.ones(len(lines), bool)
    starts[later] = ~_matching(classifier.templates, x)[np.arange(len(later)), family[later]]
    starts &= np.array([(line, kind) not in whole for line, kind in zip(lines.tolist(), family.tolist())], bool)
    return lines[starts], family[starts], chance[starts]


def _scan(classifier: Classifier):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1)
        raw, at = arrays.raw_bytes(texts)
        edges = np.unique(np.concatenate((at, np.flatnonzero(raw == 10) + 1)))
        lines = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(raw)))
        found: list[list[dict]] = [[] for _ in range(len(batch))]
        rows, best, chance = _named(classifier, lines)
        owner = np.searchsorted(at, edges[rows], "right") - 1
        wrapped, family, likely = _wrapped(classifier, raw, at, edges, set(zip(rows.tolist(), best.tolist())))
        owner = np.concatenate((owner, np.searchsorted(at, edges[wrapped], "right") - 1))
        rows, best, chance = np.concatenate((rows, wrapped)), np.concatenate((best, family)), np.concatenate((chance, likely))
        for k in np.argsort(rows, kind="stable").tolist():
            place = int(rows[k] - np.searchsorted(edges, at[owner[k]]))
            found[owner[k]].append({"paragraph": place, "family": FAMILIES[best[k]], "probability": float(chance[k])})
        kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64())]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["key", "notices"])

    return arrays.per_tile(work)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> DataFrame:
    """``(doc_id, families, notices)`` for every row of ``docs``.

    Paragraphs are lines. ``notices`` has each paragraph (counted from 0) in which a licence notice
    starts, with its family and probability; a notice may go on in the lines below. ``families`` has
    the distinct families, sorted. Null and empty texts have none. At most ``sample`` paragraphs of
    the corpus are trained on. Repeated rows are scanned alike; other columns are ignored; an empty
    table gives an empty result.
    """
    keyed = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    drawn = keyed.where("text is not null").select("text", F.xxhash64("key").alias("turn")).orderBy("turn").limit(sample // 4)
    lines = drawn.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''")
    paragraphs = [row["line"] for row in lines.orderBy(F.xxhash64("line"), "line").limit(sample).collect()]
    notices = F.array().cast("array<struct<paragraph: int, family: string, probability: double>>")
    found = keyed.mapInArrow(_scan(train(paragraphs)), keyed.select("key", notices.alias("notices")).schema)
    return found.select(F.col("key").alias(id_col), F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
