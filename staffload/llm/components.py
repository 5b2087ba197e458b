"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffload.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``edges(a, b)``; the component is its smallest id.

    Each pass links every id to the smallest id next to it, first over its larger
    neighbours and then over its smaller ones, until the links no longer change.
    The minimum of a hot id is combined before the shuffle, passes grow with the
    logarithm of a component's length, and each one is stored, so a lost executor
    costs one pass at most. Self-links and repeated links do no harm.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links = stored(links, "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(least.select("a", F.col("m"))).where("a != b").distinct(), "links")
    return links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct()
    )
