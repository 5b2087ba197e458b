"""Trained models by held-out accuracy, token files by round trip, the source mix by its sums."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staffload.llm import idcoder, subwords
from staffload.llm.curriculum import curriculum, training_order
from staffload.llm.deobfuscation import letter_model, restore
from staffload.llm.license_scan import scan_licenses
from staffload.llm.tables import read_table, shared_folder
from staffload.llm.token_files import read_token_files, token_digests, tokenizer_file, write_token_files
from staffload.llm.toxicity import toxicity, toxicity_scores, train, train_scorer

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("count", [0, 1, 4095, 4097, 9000])
def test_coded_ids_come_back(count):
    r = np.random.default_rng(count)
    for ids in (r.integers(0, 65535, count), r.integers(0, 4, count), np.full(count, 50256)):
        assert (idcoder.decode(idcoder.encode(ids), count) == ids).all()


def test_coded_ids_are_smaller_than_zipped_ones():
    texts = pq.read_table(os.path.join(SMALL, "documents.parquet"), columns=["text"])["text"].to_pylist()
    ids, at = subwords.load(tokenizer_file()).encode(pa.array(texts))
    ids = np.insert(ids, at[1:], 2).astype("<u2")
    assert sum(map(len, idcoder.encode(ids))) < len(zlib.compress(ids.tobytes()))


def test_damaged_blocks_are_noticed():
    blocks = idcoder.encode(np.arange(5000))
    blocks[1] = bytes([blocks[1][0] ^ 1]) + blocks[1][1:]
    with pytest.raises(ValueError, match="block 1"):
        idcoder.decode(blocks, 5000)


def test_pieces_encode_like_whole_texts():
    r = random.Random(1)
    marks = ["a", "b", "é", " ", "  ", "\n", "\t", " ", "　", "\x85", "12", "'s", "<|endoftext|>", "中", "\r\n", "\x00"]
    texts = ["".join(r.choice(marks) for _ in range(r.randrange(40))) for _ in range(2000)]
    encoder = subwords.load(tokenizer_file())
    ids, at = encoder.encode(pa.array(texts))
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [x.ids for x in whole]


def test_token_files_come_back_in_order(spark, odd_docs, no_docs):
    folder = shared_folder(spark, "test-files")
    write_token_files(odd_docs, folder, tokenizer_file())
    encoder = subwords.load(tokenizer_file()).tokenizer
    want = sorted((row["doc_id"], [*encoder.encode(row["text"] or "", add_special_tokens=False).ids, 2]) for row in odd_docs.collect())
    assert sorted((row["doc_id"], row["ids"]) for row in read_token_files(spark, folder).collect()) == want
    starts = sorted((row["start"], row["n_tokens"]) for row in token_digests(spark, folder).collect())
    assert [n for _, n in starts] == [len(ids) for _, ids in want]
    assert [start for start, _ in starts] == np.cumsum([0, *(len(ids) for _, ids in want[:-1])]).tolist()
    empty = shared_folder(spark, "test-files")
    write_token_files(no_docs, empty, tokenizer_file())
    assert token_digests(spark, empty).count() == 0


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    sizes = {"a": 10, "b": 400, None: 90}
    rows = [(k, " ".join(["w"] * 10), source) for k, source in enumerate(s for s, n in sizes.items() for _ in range(n // 10))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = curriculum(docs, keep=["source"]).collect()
    taken = collections.Counter()
    for row in mixed:
        taken[row["source"]] += row["taken"]
        assert row["taken"] <= 2 * row["size"] and len(row["positions"]) == math.ceil(row["taken"] / row["size"])
    # 750 words by 3 : 1 : 2; source a stops at 20, null at 180, and b takes the other 550.
    assert taken == {"a": 20, "b": 550, None: 180}
    ordered = training_order(docs)
    assert ordered.columns == docs.columns
    assert sum(len(row["text"].split()) for row in ordered.collect()) == 750
    assert curriculum(odd_docs).count() == 10 and training_order(odd_docs).columns == odd_docs.columns
    assert curriculum(no_docs).count() == 0 and training_order(no_docs).count() == 0


def test_disguised_words_are_restored():
    model = letter_model(["banana", "orange"], np.ones(2))
    assert restore([b"b4n4n4", b"baaaanana", b"o r a n g e", b"or@nge", b"x" * 40], model) == [b"banana", b"banana", b"orange", b"orange", b"x" * 40]


def test_disguises_are_scored_in_whole_texts(spark):
    r = random.Random(4)
    # Made-up texts and insults for the test.
    plain = "a the class day glass good house letter morning number open paper quiet river stone table under water window year".split()
    texts = [" ".join([*r.sample(plain, 8), *([r.choice(["moron", "worthless"])] if k % 2 else [])]) for k in range(400)]
    scorer = train(texts, np.arange(400) % 2 == 1)
    toxic = ["worthle55", "m 0 r o n", "a m o r o n", "mo" + "r" * 40 + "on", "t h e g o o d r i v e r " * 4 + "m o r o n", "m,o,r,o,n", "m0ron!"]
    clean = ["g l a s s", "good day!", "w a t e r 5", "1 2 3 4", "river22", "t h e g o o d r i v e r " * 9]
    keyed = spark.createDataFrame([(text, f"table {text} \n") for text in toxic + clean], "key string, text string")
    assert {row["key"] for row in toxicity(keyed, scorer).collect() if row["score"] >= 0.5} == set(toxic)


def test_toxicity_of_held_out_texts(spark):
    labels = read_table(spark, SMALL, "labels").withColumnRenamed("doc_id", "id")
    rows = toxicity_scores(spark, SMALL).join(labels, F.col("doc_id") == F.col("id")).collect()
    toxic = [row["predicted"] for row in rows if row["toxic"] == 1]
    clean = [row["predicted"] for row in rows if row["toxic"] == 0]
    assert sum(toxic) > 0.7 * len(toxic) and sum(clean) < 0.02 * len(clean)


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up texts for the test. One insult stands only in texts whose ids have the highest hashes.
    r = random.Random(5)
    ids = [row["id"] for row in spark.range(6_000).orderBy(F.xxhash64("id")).collect()]
    insults = ["worthless" if k < 5_500 else "moron" for k in range(6_000)]
    rows = [(id_, " ".join([*r.choices("abcdefghijklmnopqrstuvwxyz", k=12), *([insults[k]] if k % 4 == 0 else [])]), int(k % 4 == 0)) for k, id_ in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = train_scorer(docs.drop("toxic"), docs.drop("text"))
    keyed = spark.createDataFrame([("late", "a b c moron"), ("early", "a b c worthless"), ("clean", "a b c")], "key string, text string")
    assert {row["key"] for row in toxicity(keyed, scorer).collect() if row["score"] >= 0.5} == {"late", "early"}


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    scorer = train(["bad worm %d" % k if k % 2 else "good day %d" % k for k in range(60)], np.arange(60) % 2 == 1)
    keyed = odd_docs.select(F.col("doc_id").alias("key"), "text")
    assert all(0 <= row["score"] <= 1 for row in toxicity(keyed, scorer).collect())
    assert toxicity(no_docs.select(F.col("doc_id").alias("key"), "text"), scorer).count() == 0
    unlabelled = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity(keyed, train_scorer(odd_docs, unlabelled)).count() == 10


def test_wrapped_licences_are_named(spark):
    bsd = """/*
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 */"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    docs = spark.createDataFrame([(1, bsd), (2, gpl), (3, "All rights\nreserved."), (4, "All rights reserved.\nText\nmore")], "doc_id long, text string")
    found = {row["doc_id"]: [(x["paragraph"], x["family"]) for x in row["notices"]] for row in scan_licenses(docs).collect()}
    assert found == {1: [(1, "bsd")], 2: [(0, "gpl")], 3: [(0, "all-rights-reserved")], 4: [(0, "all-rights-reserved")]}


def test_licences_are_named(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "text\nReleased under the MIT License.\nmore"), (2, "under the licence of the text"), (3, "All rights reserved."), (4, None)], "doc_id long, text string")
    found = {row["doc_id"]: row["families"] for row in scan_licenses(docs).collect()}
    assert found == {1: ["mit"], 2: [], 3: ["all-rights-reserved"], 4: []}
    assert all(row["families"] == [] for row in scan_licenses(odd_docs).collect()) and scan_licenses(no_docs).count() == 0
