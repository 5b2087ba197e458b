"""Token-id files: whole texts as subword ids, in document order, range coded in blocks.

A file set is a Parquet table, so Spark's commit protocol decides which files count
and any Spark reader finds them. Each row holds the ids of consecutive documents:

``part``, ``row``   place of the row: rows follow each other by part, then row
``docs``, ``sizes`` the ids of its documents and how many token ids each one has
``n_ids``           token ids in the row
``blocks``          the coded blocks (see ``idcoder``), each with its checksum
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staffload.llm import arrays, idcoder, subwords
from staffload.llm.tables import partitions, read_table, shared_folder

#: A row is closed once it has so many ids; a longer document still stays in one row.
ROW_IDS = 1 << 21
BATCH_ROWS = 500
FILE_SCHEMA = "part int, row int, docs array<long>, sizes array<long>, n_ids long, blocks array<binary>"
DIGEST_SCHEMA = "part int, row int, doc long, ahead long, n_tokens long, ids_crc32 long"


def _write_rows(tokenizer: str, end_id: int):
    schema = pa.schema(
        [("part", pa.int32()), ("row", pa.int32()), ("docs", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("blocks", pa.list_(pa.binary()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The encoder goes with its task, so that later work in the same process has the memory.
        encoder, part, row = subwords.Subwords(tokenizer), TaskContext.get().partitionId(), 0
        docs: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def closed() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            values = [[part], [row], [pa.concat_arrays(docs)], [np.concatenate(sizes)], [len(flat)], [idcoder.encode(flat)]]
            for kept in (docs, sizes, ids):
                kept.clear()
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)

        for batch in batches:
            for lo, hi in arrays.tiles(batch.column(1), 1 << 20):
                made, at = encoder.encode(batch.column(1).slice(lo, hi - lo))
                ids.append(np.insert(made, at[1:], end_id).astype(np.uint16))
                sizes.append(np.diff(at) + 1)
                docs.append(batch.column(0).slice(lo, hi - lo))
                if sum(map(len, ids)) >= ROW_IDS:
                    yield closed()
                    row += 1
        if ids:
            yield closed()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2) -> None:
    """Write every whole text of ``docs`` as token ids to ``folder``, in ascending ``id_col`` order.

    Ids must be below 65,535. Each document ends with ``end_id``; a null or empty text is
    that id alone. Documents that share an id all stay, ordered by text; a null id comes
    first. An empty table gives an empty file set.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(partitions(docs.sparkSession), "doc").sortWithinPartitions("doc", "text")
    made = ordered.mapInArrow(_write_rows(tokenizer, end_id), FILE_SCHEMA)
    # Whole texts make heavy batches: send fewer rows at a time to Python while this runs.
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(name)
    conf.set(name, BATCH_ROWS)
    try:
        made.write.parquet(folder)
    finally:
        conf.set(name, before)


def _ids_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = idcoder.decode(row["blocks"], row["n_ids"])
    return ids, np.concatenate(([0], np.cumsum(np.array(row["sizes"], np.int64))))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1).to_pylist()[0]
            ids, at = _ids_of(row)
            data = memoryview(ids.astype("<u4")).cast("B")
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            n = len(crc)
            columns = [pa.array([row["part"]] * n, pa.int32()), pa.array([row["row"]] * n, pa.int32()), pa.array(row["docs"], pa.int64()), pa.array(at[:-1]), pa.array(np.diff(at)), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "row", "doc", "ahead", "n_tokens", "ids_crc32"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1).to_pylist()[0]
            ids, at = _ids_of(row)
            yield pa.RecordBatch.from_arrays([pa.array(row["docs"], pa.int64()), pa.ListArray.from_arrays(at.astype(np.int32), pa.array(ids, pa.int32()))], ["doc_id", "ids"])


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FILE_SCHEMA).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, ids)`` of every document in a file set; a damaged block fails the read."""
    return _rows(spark, folder).mapInArrow(_documents, "doc_id long, ids array<int>")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, worked out from its file set.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of its
    ids as little-endian unsigned 32-bit integers.
    """
    parts = _rows(spark, folder).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", (F.sum("n_ids").over(W.orderBy("part")) - F.col("n_ids")).alias("part_start"))
    rows = _rows(spark, folder).select("part", "row", (F.sum("n_ids").over(W.partitionBy("part").orderBy("row")) - F.col("n_ids")).alias("row_start"))
    docs = _rows(spark, folder).mapInArrow(_digests, DIGEST_SCHEMA)
    placed = docs.join(rows, ["part", "row"]).join(parts, "part")
    return placed.select(F.col("doc").alias("doc_id"), (F.col("part_start") + F.col("row_start") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files in the shared folder and describe them from those files."""
    return write_and_describe(spark, read_table(spark, data_dir, "documents"))


def write_and_describe(spark: SparkSession, docs: DataFrame) -> DataFrame:
    folder = shared_folder(spark, "token-files")
    write_token_files(docs, folder, tokenizer_file())
    return token_digests(spark, folder)
