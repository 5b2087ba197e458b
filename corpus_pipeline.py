"""From raw documents to token-id files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, data_dir), works on every row its predecessor kept, and is
written as Parquet before the next one starts, so a failed run loses one stage at most.
The stages limit how much the session sends to Python tasks at once, unless it has its own limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffload.llm.curriculum import training_order
from staffload.llm.decontamination import without_benchmark
from staffload.llm.near_duplicates import near_duplicates
from staffload.llm.tables import read_table, send_small_batches, stored
from staffload.llm.token_files import write_and_describe
from staffload.llm.toxicity import train_scorer, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, by a scorer trained on the labelled ones."""
    send_small_batches(spark)
    return without_toxic(docs, train_scorer(docs, read_table(spark, data_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    send_small_batches(spark)
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with benchmark passages cut from their texts."""
    send_small_batches(spark)
    cut = without_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out so that sources meet their weights."""
    return training_order(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token-id files of all documents, described by document."""
    send_small_batches(spark)
    return write_and_describe(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", cut_benchmark),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
