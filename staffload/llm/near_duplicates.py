"""Near-duplicate documents: MinHash with tensored banding, then exact confirmation.

A table key normally needs several fresh min-hashes. Here two small collections
of ``HALVES`` half-keys (two min-hashes each) are combined pair by pair, so
``HALVES ** 2`` table keys cost only ``4 * HALVES`` min-hashes. Two texts meet in a
table when they share a half-key of either collection; at a similarity of 0.8
they miss each other with probability 2 * (1 - 0.8 ** 2) ** HALVES, below 1 in
10,000, and far less often above it.

Each table key has a leader, its smallest document, and every document that meets it is
compared with it first. That joins most groups at little cost. Where documents that meet are still in different groups, those that
may still be linked are found by a prefix filter on their rarest shingles. Links count only
if confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staffload.llm import arrays
from staffload.llm.components import components
from staffload.llm.id_filter import likely_wanted
from staffload.llm.tables import read_table, stored

HALVES = 10
#: Estimated similarity below the limit by which a pair may still be confirmed: over four standard deviations.
SLACK = 0.3

_random = np.random.default_rng(17)
_MASKS = _random.integers(0, 1 << 32, 4 * HALVES, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 31, 4 * HALVES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

SET_SCHEMA = "doc long, n_shingles long, set_a long, set_b long, halves array<long>"


def _describe(size: int):
    """Per text: the number of distinct shingles, a fingerprint of the set, and the half-keys."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw, at = arrays.raw_bytes(batch.column(1))
        sets, first = arrays.shingles(arrays.split_words(raw, at), size)
        count = np.diff(first)
        some = np.flatnonzero(count)
        begin = first[:-1][some]
        marks = np.zeros((len(count), 4 * HALVES), np.uint32)
        prints = np.zeros((2, len(count)), np.uint64)
        if len(some):
            short = (sets >> np.uint64(32)).astype(np.uint32)
            for k in range(4 * HALVES):
                marks[some, k] = np.minimum.reduceat((short ^ _MASKS[k]) * _FACTORS[k], begin)
            for k, salt in enumerate((1, 2)):
                prints[k, some] = np.add.reduceat(arrays.scramble(sets + np.uint64(salt)), begin)
        halves = pa.ListArray.from_arrays(
            pa.array(np.arange(len(count) + 1, dtype=np.int32) * (2 * HALVES)), pa.array(marks.view(np.int64).reshape(-1))
        )
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(count), pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)), halves],
            ["doc", "n_shingles", "set_a", "set_b", "halves"],
        )

    return arrays.per_tile(work)


def _alike(a: str, b: str, similarity: float) -> Column:
    """Whether the share of equal min-hashes, two to a half-key, leaves room for ``similarity``."""

    def equal(difference: Column) -> Column:
        return (difference.bitwiseAND(F.lit(0xFFFFFFFF)) == 0).cast("int") + (F.shiftrightunsigned(difference, 32) == 0).cast("int")

    same = F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda total, x: total + equal(x))
    return same >= 4 * HALVES * (similarity - SLACK)


def _confirmed(size: int, percent: int):
    """Keep pairs (a, b, text_a, text_b) with 100 * intersection >= percent * union."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sides = []
        for k in (2, 3):
            raw, at = arrays.raw_bytes(batch.column(k))
            sides.append(arrays.shingles(arrays.split_words(raw, at), size))
        (left, first_l), (right, first_r) = sides
        n_left, n_right = np.diff(first_l), np.diff(first_r)
        rows = np.arange(len(batch), dtype=np.uint64) << np.uint64(64 - arrays.ROW_BITS)
        down = np.uint64(arrays.ROW_BITS)
        keyed = np.concatenate((np.repeat(rows, n_left) | (left >> down), np.repeat(rows, n_right) | (right >> down)))
        keyed.sort()
        twice = keyed[1:][keyed[1:] == keyed[:-1]] >> np.uint64(64 - arrays.ROW_BITS)
        common = np.bincount(twice.astype(np.int64), minlength=len(batch))
        linked = 100 * common >= percent * (n_left + n_right - common)
        kept = batch.select([0, 1]).filter(pa.array(linked & (n_left > 0) & (n_right > 0)))
        return kept

    return arrays.per_tile(work, text=2)


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct()
    texts = stored(likely_wanted(texts, wanted).join(wanted, "doc", "left_semi"), "texts")
    both = pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_confirmed(size, percent), "a long, b long")


def _shingle_rows(size: int):
    """All shingles of each text: (doc, component, n, shingle)."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw, at = arrays.raw_bytes(batch.column(2))
        sets, first = arrays.shingles(arrays.split_words(raw, at), size)
        count = np.diff(first)
        owner = pa.array(np.repeat(np.arange(len(count)), count))
        columns = [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(np.repeat(count, count)), pa.array(sets.view(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["doc", "component", "n", "shingle"])

    return arrays.per_tile(work, text=2)


def _settle(keys: DataFrame, known: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) among documents that share a table key but no component of ``known`` yet.

    Shingles are put in one order: first those that only one component has, then the others,
    rare ones first. Two similar texts have their first common shingle near the beginning of both
    orders, at the latest where too few shingles would be left to reach the similarity. So only
    those few places are joined, and only ids move until a pair is left to confirm.
    """
    named = keys.join(known, F.col("doc") == F.col("id"), "left").select("key", "doc", F.coalesce("component", "doc").alias("component"))
    # Two documents under one key have both been compared with its leader, the smaller of them.
    apart = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low < high and n > 2")
    left = stored(named.join(apart.select("key"), "key").select("doc", "component").distinct(), "unsettled")
    unsettled = stored(likely_wanted(texts, left.select("doc")).join(left, "doc").select("doc", "component", "text"), "texts")
    rows = stored(unsettled.mapInArrow(_shingle_rows(size), "doc long, component long, n long, shingle long"), "shingles")
    shared = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("times")).where("low < high")
    rows = rows.join(shared.select("shingle", "times"), "shingle")
    of_doc = W.partitionBy("doc")
    own = F.col("n") - F.count("*").over(of_doc)
    rows = rows.withColumn("place", own + F.row_number().over(of_doc.orderBy("times", "shingle")))

    def needed(both: str) -> Column:
        """Common shingles that two sets of ``both`` shingles together need."""
        return F.ceil(F.expr(f"{percent} * ({both}) / {100 + percent}"))

    # A partner has at least ``percent`` hundredths of the shingles; the smaller set of a pair needs even more in common.
    rows = rows.where(F.expr(f"place <= n - ceil({percent} * n / 100) + 1")).select("shingle", "doc", "component", "n", "place")
    rows = stored(rows.withColumn("leads", F.col("place") <= F.col("n") - needed("2 * n") + 1), "places")
    # Pairs within a shingle's most frequent component are never formed.
    main = rows.groupBy("shingle").agg(F.mode("component", True).alias("main"), F.bool_or("leads").alias("led"), F.min("component").alias("low"), F.max("component").alias("high"))
    rows = rows.join(main.where("led and low < high").select("shingle", "main"), "shingle").withColumn("main", F.col("main") == F.col("component"))
    one = rows.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("doc", "component", "n", "place", "main", "leads")]).where("leads_a")
    two = rows.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("doc", "component", "n", "place", "main")])
    met = one.where("not main_a").join(two, "shingle").unionByName(one.where("main_a").join(two.where("not main_b"), "shingle"))
    enough = needed("n_a + n_b") - 1
    met = met.where((F.col("component_a") != F.col("component_b")) & (F.col("n_a") <= F.col("n_b")) & (F.col("place_a") + enough <= F.col("n_a")) & (F.col("place_b") + enough <= F.col("n_b")))
    pairs = met.select(F.greatest("doc_a", "doc_b").alias("a"), F.least("doc_a", "doc_b").alias("b")).distinct()
    return _confirm(pairs, texts, size, percent)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Two documents are linked when their sets of distinct ``size``-word shingles share
    at least ``percent`` hundredths of their union; ``component_id`` is the smallest id
    that links lead to, and ``kept`` marks the document with that id. Words are split at
    ASCII white space and compared with A-Z in lower case. A text of fewer words has its
    whole sequence as one shingle. Null, empty and blank texts have none and are linked
    with nothing. Rows that repeat an id are treated as one document each and end in the
    same component if their texts are alike; a null id is its own document. Other columns
    of ``docs`` are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    sets = stored(texts.mapInArrow(_describe(size), SET_SCHEMA), "sets")
    some = sets.where("n_shingles > 0 and doc is not null")
    # Documents with equal sets are one class; only the class's smallest id is compared further.
    heads = some.groupBy("set_a", "set_b").agg(F.min("doc").alias("head"), F.count("*").alias("copies"))
    copies = some.join(heads.where("copies > 1"), ["set_a", "set_b"]).where("doc != head").select(F.col("doc").alias("a"), F.col("head").alias("b"))
    copies = stored(copies.distinct(), "copies")
    classes = some.join(copies.select(F.col("a").alias("doc")), "doc", "left_anti").select("doc", "n_shingles", "halves")
    keys = classes.select("doc", F.posexplode(F.slice("halves", 1, HALVES)).alias("i", "left"), F.slice("halves", HALVES + 1, HALVES).alias("rest"))
    keys = keys.select("doc", "i", "left", F.posexplode("rest").alias("j", "right")).select("doc", F.xxhash64("i", "j", "left", "right").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most").select("key", "least")
    pairs = keys.join(leaders, "key").where("doc != least").select(F.col("doc").alias("a"), F.col("least").alias("b")).distinct()
    marks = classes.select("doc", "n_shingles", "halves")
    for end in ("a", "b"):
        pairs = pairs.join(marks.select(F.col("doc").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("halves").alias(f"m_{end}")), end)
    close = F.expr(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    pairs = pairs.where(close).where(_alike("m_a", "m_b", percent / 100)).select("a", "b")

    links = stored(_confirm(pairs, texts, size, percent), "confirmed")
    found = stored(components(links), "components")
    rest = stored(_settle(keys, found, texts, size, percent), "confirmed")
    groups = components(links.union(rest).union(copies))
    named = sets.select("doc", "n_shingles").join(groups, F.col("doc") == F.col("id"), "left")
    component = F.coalesce("component", "doc")
    return named.select(
        F.col("doc").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by four-word shingles at a similarity of 0.8."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=4)
