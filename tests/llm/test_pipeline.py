"""The whole pipeline on odd rows, with columns named like those it uses itself."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from staffload.llm.tables import read_table, shared_folder

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_pipeline_on_odd_rows(spark, odd_docs):
    folder = shared_folder(spark, "test-corpus")
    extra = [F.col("text").alias("document"), F.lit(1).alias("key"), F.lit("x").alias("text_a"), F.lit(2).alias("position")]
    # The odd rows come beside a few others, from which the scorer learns.
    few = read_table(spark, SMALL, "documents").where("doc_id % 3 = 0")
    docs = few.unionByName(odd_docs.select((-F.col("doc_id")).alias("doc_id"), "text", "lang", "source", F.char_length("text").cast("long").alias("n_chars")))
    docs.select("*", *extra).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_table(spark, SMALL, name).write.parquet(f"{folder}/{name}.parquet")
    kept = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, corpus_pipeline.stored(stage(spark, kept, folder), "test-stage")
        assert kept.columns == before.columns
    described = corpus_pipeline.run(spark, folder)
    assert described.count() == kept.count() > 0
    assert {row["doc_id"] for row in kept.collect()} & {-1, -2, -8} in ({-8}, {-2}, {-1})
