"""Near duplicates, benchmark spans, url rules and fingerprints against brute force."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa

from staffload.llm import arrays
from staffload.llm import near_duplicates as near_duplicates_module
from staffload.llm.components import components
from staffload.llm.decontamination import contamination, without_benchmark
from staffload.llm.fingerprints import edit_stability, fingerprints, likeness, marks
from staffload.llm.frequent_words import frequent_words
from staffload.llm.near_duplicates import near_duplicates
from staffload.llm.url_rules import judge_urls
from staffload.llm.word_index import WordIndex, suffix_order


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def brute_groups(texts, size, percent):
    sets = {k: shingle_set(text, size) for k, text in texts.items()}
    group = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(texts, 2):
            common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if common and 100 * common >= percent * union and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {k: (len(sets[k]), group[k]) for k in texts}


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(3)
    texts = {}
    for base in range(12):  # made-up texts and copies with more and more changed words
        words = [f"w{r.randrange(300)}" for _ in range(r.choice([3, 20, 60, 200]))]
        for copy in range(8):
            texts[base * 8 + copy] = " ".join(words)
            words[r.randrange(len(words))] = f"n{copy}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size in (4, 5):
        got = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in near_duplicates(docs, size=size).collect()}
        assert got == brute_groups(texts, size, 80)


def test_copies_that_only_resemble_their_original_are_joined(spark):
    r = random.Random(11)
    words = [f"w{k}" for k in range(200)]
    texts = {}
    for k in range(400):  # made-up copies of one text, each with five other words changed; the original has a middle id
        changed = set(r.sample(range(4, 196, 4), 5)) if k != 217 else ()
        texts[k] = " ".join(f"n{k}x{at}" if at in changed else word for at, word in enumerate(words))
    want = brute_groups(texts, 4, 80)
    assert len({group for _, group in want.values()}) == 1
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in near_duplicates(docs, size=4).collect()} == want


def test_pages_of_one_template_form_few_pairs(spark, monkeypatch):
    r = random.Random(9)
    template = [f"t{k}" for k in range(150)]

    def page(k, own):  # a made-up page: a common template with words of its own
        return " ".join([*template, *(f"p{k}x{r.randrange(1000)}" for _ in range(own))])

    texts = {k: page(k, 60 if k % 40 else 10) for k in range(400)}
    formed = []
    confirm = near_duplicates_module._confirm
    monkeypatch.setattr(near_duplicates_module, "_confirm", lambda pairs, *rest: formed.append(pairs.count()) or confirm(pairs, *rest))
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), size=4).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == brute_groups(texts, 4, 80)
    assert sum(formed) < 10 * len(texts)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    found = {row["doc_id"]: (row["component_id"], row["kept"]) for row in rows}
    assert len(rows) == 10
    assert found == {1: (1, True), 2: (1, False), 3: (3, True), 4: (4, True), 5: (5, True), 6: (6, True), 7: (7, True), 8: (1, False), 9: (9, True)}
    assert near_duplicates(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (100, 101)]
    got = {row["id"]: row["component"] for row in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 130)}}


def test_word_index_finds_every_occurrence():
    r = np.random.default_rng(1)
    text = np.concatenate([r.integers(1, 5, 400), np.full(50, 3), r.integers(1, 5, 400)])
    ended = np.append(text, 0)
    assert suffix_order(ended).tolist() == sorted(range(len(ended)), key=lambda k: ended[k:].tolist())
    index = WordIndex(text)
    for length in (1, 2, 6):
        phrases = np.array([text[k : k + length] for k in range(0, 840, 7)] + [[9] * length])
        low, high = index.search(phrases)
        for phrase, a, b in zip(phrases, low, high):
            want = [k for k in range(len(text) - length + 1) if (text[k : k + length] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want


def brute_contamination(text, items, window):
    def words(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))

    have, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        n = min(window, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for at in range(len(have) - n + 1):
                if have[at : at + n] == w[k : k + n]:
                    hit.update(range(at, at + n))
                    found.add(name)
    return len(have), hit, sorted(found)


def test_contamination_equals_brute_force(spark):
    r = random.Random(5)
    texts = [(k, " ".join(r.choice("ab aB, c É d2".split()) for _ in range(r.randrange(60)))) for k in range(60)] + [(60, None), (61, "")]
    items = [(str(k), " ".join(r.choice("ab ab c É d2".split()) for _ in range(n))) for k, n in enumerate([0, 1, 2, 3, 5, 9])] + [("x", None)]
    found = contamination(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), window=4)
    text_of = dict(texts)
    for row in found.collect():
        covered = {k for a, b in zip(row["starts"], row["ends"]) for k in range(a, b)}
        assert (row["n_words"], covered, row["items"]) == brute_contamination(text_of[row["doc_id"]], items, 4)


def test_benchmark_words_are_cut(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "four five SIX"), (None, "one two")], "item_id long, text string")
    cut = without_benchmark(odd_docs, items)
    texts = {row["doc_id"]: row["text"] for row in cut.collect()}
    assert cut.columns == odd_docs.columns and len(texts) == 9
    assert texts[1].startswith("one two three  seven") and texts[3] is None and texts[9] == "short"
    assert without_benchmark(no_docs, items).count() == 0
    assert without_benchmark(odd_docs, items.limit(0)).count() == 10
    assert {row["doc_id"]: row["n_words"] for row in contamination(odd_docs, items.limit(0)).collect()}[2] == 21


def test_url_rules_equal_direct_matching(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "a.example.net", "/en/x"), ("allow", "org", "/fr/")]
    urls = [f"{s}{h}{p}" for s in ("http://", "x", "") for h in ("net", "EXAMPLE.net", "a.example.net", "b.a.example.net", "xexample.net", "é.org", ".org", "") for p in ("", "/", "/en/", "/en/x?y", "/fr/#/en/", "?/en/")]
    pages = spark.createDataFrame([*enumerate(urls), (-1, None)], "page_id long, url string")

    def want(url):
        if "://" not in (url or ""):
            return "", "", None, "allow"
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))

    table = spark.createDataFrame(rules, "verdict string, host string, path string")
    got = {row[0]: tuple(row)[1:] for row in judge_urls(pages, table).collect()}
    assert got == {k: want(url) for k, url in [*enumerate(urls), (-1, None)]}
    assert judge_urls(pages.limit(0), table).count() == 0
    assert {row["verdict"] for row in judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def test_frequent_words_are_counted_exactly(spark):
    texts = [("a a b",), ("a c",), (None,), ("A b",)]
    found = frequent_words(spark.createDataFrame(texts, "text string").repartition(3), 0.5)
    codes = arrays.split_words(*arrays.raw_bytes(pa.array(["a", "b"]))).code
    assert (found.rows, found.words) == (4, 7)
    assert dict(zip(found.code.tolist(), zip(found.docs.tolist(), found.times.tolist()))) == {int(codes[0]): (3, 4), int(codes[1]): (2, 2)}


def test_fingerprints_of_odd_rows(odd_docs, no_docs):
    made = {row["doc_id"]: row["fingerprint"] for row in fingerprints(odd_docs).collect()}
    assert made[1] == made[8] != made[2] and made[3] == made[4] == made[5] and set(made[3]) == {"0"}
    assert fingerprints(no_docs).count() == 0 and edit_stability(no_docs).count() == 0


def test_edited_texts_follow_descending_ids(spark, odd_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    rows = sorted(edit_stability(docs).collect(), key=lambda row: -row["doc_id"])
    texts = [row["text"] or "" for row in sorted(docs.collect(), key=lambda row: -row["doc_id"])]
    for row, text, after in zip(rows, texts, texts[1:] + texts[:1]):
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_small_edits_stay_closer_than_other_texts():
    r = random.Random(2)
    one, two = (" ".join(f"{c}{r.randrange(5000)}" for _ in range(300)) for c in "xy")
    half = one[: len(one) // 2] + two[: len(one) // 2]
    rows = marks(pa.array([one, half, two]), np.zeros(0, np.uint64))
    assert likeness(rows[:1], rows[1:2])[0] > likeness(rows[:1], rows[2:])[0]
