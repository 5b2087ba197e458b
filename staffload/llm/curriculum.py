"""Mixing sources to target weights along a training run, in DataFrame operations only.

Every source gets a share of the words to train on. Its weight may rise or fall over
the run; integrating that schedule gives the words it must have delivered by any time,
and inverting this demand gives each document its position in the run. Documents are
then range-sorted by position.

Running sums over a source are built from sums of many small hash buckets, so a source
that holds a third of all rows is never ordered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staffload.llm.tables import WORD, read_table

#: Hash buckets a source's documents are spread over for running sums.
BUCKETS = 1 << 14


def source_targets(sizes: DataFrame, weights: Sequence[float], slopes: Sequence[float], budget: float, most: float) -> DataFrame:
    """``(source, source_size, target, slope, run)`` from ``sizes(source, source_size)``.

    Sources share ``budget`` times all words by weight. None gets over ``most`` times its own
    size; what it can't take is shared by the others, again by weight. Weights and slopes are
    dealt out in the order of source names, repeating, null last. ``run`` is the sum of all targets.
    """
    named = W.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(named) - 1

    def dealt(values: Sequence[float]):
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (turn % len(values) + 1).cast("int"))

    rows = sizes.select("source", "source_size", dealt(weights).alias("weight"), dealt(slopes).alias("slope"))
    rows = rows.withColumn("cap", most * F.col("source_size")).withColumn("fills_at", F.col("cap") / F.col("weight"))
    # In the order in which sources fill up, each is full if the ones left could fill it.
    every = W.partitionBy(F.lit(1))
    ahead = every.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    rows = rows.withColumn("total", budget * F.sum("source_size").over(every)).withColumn("all_weight", F.sum("weight").over(every))
    rest = F.col("total") - F.coalesce(F.sum("cap").over(ahead), F.lit(0.0))
    rest_weight = F.col("all_weight") - F.coalesce(F.sum("weight").over(ahead), F.lit(0.0))
    rows = rows.withColumn("full", rest >= F.col("fills_at") * rest_weight)
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(every), F.lit(0.0))
    left_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", F.col("weight") * left / left_weight))
    rows = rows.select("source", "source_size", target.alias("target"), "slope")
    return rows.withColumn("run", F.sum("target").over(every))


def curriculum(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    slopes: Sequence[float] = (0.5, 0.0, -0.5),
    budget: float = 1.5,
    most: float = 2.0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, positions)`` and the columns ``keep``, one row per row of ``docs``.

    ``size`` is the number of words in the text, ``source_size`` that of its source. ``taken``
    counts the words that the mix takes from the document, repeats included: whole passes
    over the source first, then part of a pass in a fixed random order, so that a source's
    taken words add up to its target. ``positions`` has the place in the run, in words, of
    each take. A source's weight at time t of the run (0 to 1) is its weight times
    1 + slope * (2t - 1).

    Null and blank texts have size 0 and are never taken. A null source is a source of its
    own. Repeated rows count one by one. Columns of ``docs`` other than ``keep`` are ignored,
    and ``keep`` must not repeat a result's name. Reruns give the same rows.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(
        F.col(id_col).alias("doc"), F.col(source_col).alias("source"), size.alias("size"), F.xxhash64(F.col(id_col)).alias("order"), *[F.col(c).alias(f"kept_{k}") for k, c in enumerate(keep)]
    ).withColumn("bucket", F.pmod("order", F.lit(BUCKETS)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    ahead = F.sum("words").over(W.partitionBy("source").orderBy("bucket")) - F.col("words")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, slopes, budget, most)
    places = sums.select(F.col("source").alias("s"), F.col("bucket").alias("b"), ahead.alias("bucket_start"))
    places = places.join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source")
    within = W.partitionBy("source", "bucket").orderBy("order", "doc").rowsBetween(W.unboundedPreceding, 0)
    rows = rows.withColumn("upto", F.sum("size").over(within))
    rows = rows.join(places, rows.source.eqNullSafe(places.s) & (rows.bucket == places.b))
    rows = rows.withColumn("start", F.col("bucket_start") + F.col("upto") - F.col("size"))

    want = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(want / F.col("source_size"))).otherwise(0)
    part = want - passes * F.col("source_size") - F.col("start")
    rows = rows.withColumn("passes", passes).withColumn("part", F.greatest(F.lit(0), F.least("size", part)))
    takes = F.when(F.col("size") == 0, 0).otherwise(F.col("passes") + (F.col("part") > 0).cast("int")).cast("int")

    def position(k):
        """When the source's demand reaches the words ahead of this take: (1 - slope) t + slope t^2 = share."""
        share = (k * F.col("source_size") + F.col("start")) / F.col("target")
        flat = 1 - F.col("slope")
        root = F.sqrt(flat * flat + 4 * F.col("slope") * share)
        return F.when(share <= 0, 0.0).otherwise(2 * share / (flat + root)) * F.col("run")

    positions = F.when(takes > 0, F.transform(F.sequence(F.lit(0), takes - 1), position)).otherwise(F.array().cast("array<double>"))
    return rows.select(
        F.col("doc").alias(id_col), "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("part")).alias("taken"), positions.alias("positions"), *[F.col(f"kept_{k}").alias(c) for k, c in enumerate(keep)]
    )


def first_words(text, count):
    """The beginning of ``text`` with ``count`` words."""
    space = r"[\x20\x09-\x0D]+"
    pieces = F.split(text, space, count + 1 + F.when(text.rlike(r"\A[\x20\x09-\x0D]"), 1).otherwise(0))
    return F.substring(text, F.lit(1), F.char_length(text) - F.char_length(F.element_at(pieces, -1)))


def training_order(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` as the run reads them: repeated, cut or left out as the mix decides, in order of position."""
    columns = docs.columns
    named = [F.col(f"`{c}`").alias(name) for c, name in ((id_col, "doc_id"), (text_col, "text"), (source_col, "source"))]
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"), *named)
    mixed = curriculum(inner, keep=["document"], **options)
    takes = mixed.select("document", "size", "taken", F.posexplode("positions").alias("k", "position"))
    words = F.least("size", F.col("taken") - F.col("k") * F.col("size"))
    text = F.col("document")[text_col]
    cut = F.when(words < F.col("size"), first_words(text, words.cast("int"))).otherwise(text)
    rows = takes.repartitionByRange("position").sortWithinPartitions("position")
    return rows.select(*[cut.alias(c) if c == text_col else F.col("document")[c].alias(c) for c in columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a run of 1.5 times all words takes, in order of first position."""
    return curriculum(read_table(spark, data_dir, "documents")).orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")
