"""Runs of words against a search over all periods."""

import random

import numpy as np

from staffload.llm.repeats import collapse_runs, lyndon_words


def brute_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, 2 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def brute_collapsed(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in gone)


def made_up_texts():
    r = random.Random(8)
    for _ in range(600):
        words = [r.choice("ab"[: r.randrange(1, 3)]) for _ in range(r.randrange(30))]
        yield words
        block = [r.choice("abcAé") for _ in range(r.randrange(1, 9))]
        yield [*words[:9], *(block * r.randrange(1, 9))[: r.randrange(1, 60)], *words[:5]] * r.randrange(1, 3)
    one, two = ["a"], ["a", "b"]
    for _ in range(9):
        one, two = two, two + one
    yield two  # a Fibonacci word has as many runs as a text may
    yield ["ab"[bin(k).count("1") % 2] for k in range(2048)]
    yield ["x"] * 3000


def test_runs_equal_a_search_over_all_periods(spark):
    texts = list(made_up_texts())
    space = [" ", "\n", " \t ", "\r\n"]
    rows = [(k, space[k % 4] * (k % 3) + space[k % 4].join(words) + space[k % 4] * (k % 2)) for k, words in enumerate(texts)]
    keyed = spark.createDataFrame(rows, "key long, text string")
    for shortest in (12, 5):
        found = {row["key"]: row for row in collapse_runs(keyed, shortest).collect()}
        for k, words in enumerate(texts):
            want = brute_runs(words, shortest)
            assert [tuple(run) for run in found[k]["runs"]] == want
            assert (found[k]["n_words"], found[k]["text"]) == (len(words), brute_collapsed(words, want))


def test_longest_lyndon_words():
    r = np.random.default_rng(4)
    for n in range(1, 60):
        letters = r.integers(0, 3, n)
        text = letters.tolist()
        ends = [next((j for j in range(i + 1, n) if text[j:] < text[i:]), n) for i in range(n)]
        assert lyndon_words(letters, np.array([0])).tolist() == [j - i for i, j in enumerate(ends)]


def test_runs_of_odd_rows(spark, odd_docs, no_docs):
    keyed = odd_docs.selectExpr("struct(doc_id, source) AS key", "text", "size AS runs")
    found = {row["key"]["doc_id"]: row for row in collapse_runs(keyed).collect()}
    assert [len(found[k]["runs"]) for k in range(1, 10)] == [0, 0, 0, 0, 0, 1, 0, 0, 0]
    assert found[6]["runs"][0].asDict() == {"start": 0, "length": 60_000, "period": 997}
    assert found[3]["text"] == found[4]["text"] == found[5]["text"] == "" and found[7]["text"] == "Éa ünd \u00a0 中文 \U0001d6fc"
    assert collapse_runs(no_docs.selectExpr("doc_id AS key", "text")).count() == 0
