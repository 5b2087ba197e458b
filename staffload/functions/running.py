"""Running sums over groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Parts that a group is cut into, so that none of its tasks orders more than a small share of it.
BUCKETS = 1024


def same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """All ``keys`` are equal on both sides, null being a value too."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def with_running_start(rows: DataFrame, keys: list[str], by: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row of its group.

    Rows are ordered by a hash of ``by``, which should be unique within a group. A group is cut
    into buckets whose sums are added up first, so it never lies in one task. ``rows`` is read
    twice and should be stored.
    """
    order = F.xxhash64(by)
    rows = rows.withColumn("_value", value).withColumn("_bucket", F.pmod(order, F.lit(BUCKETS)))
    sums = rows.groupBy(*keys, "_bucket").agg(F.sum("_value").alias("_sum"))
    ahead = F.sum("_sum").over(W.partitionBy(*keys).orderBy("_bucket")) - F.col("_sum")
    sums = sums.select(*keys, "_bucket", ahead.alias("_ahead"))
    within = W.partitionBy(*keys, "_bucket").orderBy(order, by).rowsBetween(W.unboundedPreceding, 0)
    rows = rows.withColumn("_upto", F.sum("_value").over(within))
    kept = [rows[c] for c in rows.columns if not c.startswith("_")]
    return rows.join(sums, same(rows, sums, [*keys, "_bucket"])).select(*kept, (F.col("_ahead") + F.col("_upto") - F.col("_value")).alias(name))
