"""I-Match fingerprints: hashes of a document's terms within a band of document frequency.

Very common and very rare terms say little about what a document is a copy of. The terms
between them form a lexicon. A document's distinct lexicon terms are hashed once as a whole
and once for each of several random parts of the lexicon, so that a small change leaves some
hashes as they were. The parts differ in size: large ones notice small edits of short texts,
small ones survive large edits of long texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staffload.llm import arrays
from staffload.llm.frequent_words import frequent_words
from staffload.llm.tables import partitions, read_table, stored

#: Shares of all documents between which a term belongs to the lexicon.
RAREST, COMMONEST = 1 / 1000, 1 / 10
#: Texts with fewer lexicon terms are judged by all their terms.
LEAST_TERMS = 4
#: Each part holds 1/16, 1/32, ... 1/512 of the lexicon; eight parts of each size.
PARTS = np.repeat(np.arange(4, 10), 8)
_SALTS = np.random.default_rng(6).integers(0, 1 << 63, len(PARTS)).astype(np.uint64)


def lexicon(texts: DataFrame) -> np.ndarray:
    """Hashes of the terms within the band, in order; document counts cover every row."""
    found = frequent_words(texts, RAREST)
    return np.unique(arrays.as_shingle(found.code[(found.docs <= COMMONEST * found.rows) & (found.docs > 1)]))


def marks(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """One row per text: the hash of all its terms, then that of each part; 0 where it has none."""
    sets, first = arrays.shingles(arrays.split_words(*arrays.raw_bytes(texts)), 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    if len(terms):
        place = np.minimum(np.searchsorted(terms, sets), len(terms) - 1)
        inside = terms[place] == sets
        few = np.bincount(owner[inside], minlength=len(texts)) < LEAST_TERMS
        inside |= few[owner]
        sets, owner = sets[inside], owner[inside]
    out = np.zeros((len(texts), 1 + len(PARTS)), np.uint64)
    some, begin = np.unique(owner, return_index=True)
    if len(some):
        out[some, 0] = np.add.reduceat(arrays.scramble(sets), begin) | np.uint64(1)
        for k, (salt, halvings) in enumerate(zip(_SALTS, PARTS)):
            drawn = arrays.scramble(sets ^ salt)
            drawn[drawn >> np.uint64(64 - int(halvings)) != 0] = 0
            hashed = np.add.reduceat(drawn, begin)
            out[some, k + 1] = np.where(hashed > 0, (arrays.scramble(hashed) & np.uint64(0xFFFF)) | np.uint64(1), 0)
    return out


def written(rows: np.ndarray) -> list[str]:
    whole = rows[:, 0].astype(">u8").tobytes().hex()
    parts = rows[:, 1:].astype(">u2").tobytes().hex()
    width = 4 * len(PARTS)
    return [whole[16 * k : 16 * k + 16] + parts[width * k : width * k + width] for k in range(len(rows))]


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of equal hashes among those that either text has; 1 for equal term sets."""
    either = ((one > 0) | (other > 0)).sum(axis=1)
    same = ((one == other) & (one > 0)).sum(axis=1)
    return np.where(one[:, 0] == other[:, 0], 1.0, same / np.maximum(either, 1))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs``; equal texts have equal fingerprints.

    Null and empty texts have a fingerprint of zeros. Terms are compared with A-Z in lower
    case. Repeated rows and other columns make no difference to a row's fingerprint, except
    that the lexicon counts every row.
    """
    terms = lexicon(docs.select(text_col))
    keyed = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(written(marks(batch.column(1), terms)), pa.string())], ["key", "fingerprint"])

    made = keyed.mapInArrow(arrays.per_tile(work), keyed.select("key", F.lit("").alias("fingerprint")).schema)
    return made.select(F.col("key").alias(id_col), "fingerprint")


EDIT_SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
EDGE_SCHEMA = EDIT_SCHEMA + ", part int, first_text string, last_id long, last_text string"


def _compared(ids: list, texts: list[str], following: list[str], terms: np.ndarray) -> list[pa.Array]:
    """Each text against its edited form, whose later half is the start of the following text."""
    edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(texts, following)]
    own, changed, after = (marks(pa.array(x, pa.string()), terms) for x in (texts, edited, following))
    digests = [hashlib.sha256(x.encode()).hexdigest() for x in edited]
    return [pa.array(ids, pa.int64()), pa.array(list(map(len, texts)), pa.int64()), pa.array(digests, pa.string()), pa.array(written(own), pa.string()), pa.array(written(changed), pa.string()), pa.array(likeness(own, changed)), pa.array(likeness(own, after))]


def _neighbours(terms: np.ndarray):
    """Compare each row with the next; leave the last, and the first's text, for the neighbouring parts."""
    names = [x.split()[0] for x in EDGE_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last_id, last_text = None, None, None
        for batch in batches:
            for lo, hi in arrays.tiles(batch.column(1)):
                ids = batch.column(0).slice(lo, hi - lo).to_pylist()
                texts = [x or "" for x in batch.column(1).slice(lo, hi - lo).to_pylist()]
                if first is None:
                    first = texts[0]
                else:
                    ids, texts = [last_id, *ids], [last_text, *texts]
                last_id, last_text = ids[-1], texts[-1]
                if len(ids) > 1:
                    made = _compared(ids[:-1], texts[:-1], texts[1:], terms)
                    n = len(ids) - 1
                    yield pa.RecordBatch.from_arrays([*made, pa.nulls(n, pa.int32()), pa.nulls(n, pa.string()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.string())], names)
        if first is not None:
            types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
            yield pa.RecordBatch.from_arrays([*[pa.nulls(1, t) for t in types], pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([first]), pa.array([last_id], pa.int64()), pa.array([last_text])], names)

    return run


def edit_stability(docs: DataFrame) -> DataFrame:
    """How fingerprints of ``docs(doc_id, text)`` stand up to replacing the later half of each text.

    The replacement is the start of the next document in descending order of id; the first
    follows the last. ``near_edited`` is the likeness to the edited text's fingerprint,
    ``near_next`` that to the next document's. Null counts as empty, and documents that
    share an id follow each other by text.
    """
    terms = lexicon(docs.select("text"))
    order = F.col("doc_id").desc_nulls_last()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(partitions(docs.sparkSession), order).sortWithinPartitions(order, "text")
    found = stored(rows.mapInArrow(_neighbours(terms), EDGE_SCHEMA), "fingerprints")
    # One row per part is left: its last document, which the first text of the next part follows.
    parts = W.orderBy("part")
    every = parts.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    following = F.coalesce(F.lead("first_text").over(parts), F.first("first_text").over(every))
    edges = found.where("part is not null").select("last_id", "last_text", following.alias("following"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = _compared(*(batch.column(k).to_pylist() for k in range(3)), terms)
        return pa.RecordBatch.from_arrays(made, [x.split()[0] for x in EDIT_SCHEMA.split(", ")])

    columns = [x.split()[0] for x in EDIT_SCHEMA.split(", ")]
    return found.where("part is null").select(columns).union(edges.mapInArrow(arrays.per_tile(work), EDIT_SCHEMA))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they stand up to edits."""
    return edit_stability(read_table(spark, data_dir, "documents"))
