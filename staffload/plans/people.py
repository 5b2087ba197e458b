"""A small table of who was seen in each week, from which head counts of any period follow.

Head counts of weeks can't be added up, as most people are there in all of them. So the table
keeps one distinct-count sketch per week and status, a few kilobytes each whatever the number of
people, and a period's count is that of its weeks' sketches joined together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staffload.functions.calendar import WEEK_KEYS, Period
from staffload.functions.status import SUMMARY_TYPES, TOTAL
from staffload.operators.analytics import report_weeks
from staffload.operators.approx import SKETCH_BITS
from staffload.sources.sinks import write_dataset

SEEN_SCHEMA = "year int, month int, week_number int, type string, seen binary"


def write_people_seen(utilization: DataFrame, path: str) -> None:
    """Write one row per reporting week and type with a sketch of its accounts; replaces the table."""
    types = F.explode(F.array(F.col("status"), F.lit(TOTAL))).alias("type")
    seen = utilization.select(*WEEK_KEYS, "acc", types).groupBy(*WEEK_KEYS, "type").agg(F.hll_sketch_agg("acc", SKETCH_BITS).alias("seen"))
    write_dataset(seen, path, partition_by=["year"], sort_by=["month", "week_number"], replace="all")


def read_people_seen(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEEN_SCHEMA).parquet(path)


def people_over_any_period(seen: DataFrame, period: Period | None = None) -> DataFrame:
    """About how many different people each run of consecutive reporting weeks saw, in all and per status.

    ``seen`` is the table of ``write_people_seen``; nothing else is read. A person counts under
    every status that they had in the period. Runs without anybody of a type have no row.
    """
    weeks = F.broadcast(report_weeks(seen.sparkSession, period).drop("last_day"))
    types = F.explode(F.array(*map(F.lit, SUMMARY_TYPES))).alias("type")
    rows = weeks.select("*", types).join(seen, [*WEEK_KEYS, "type"], "left")
    # Each week takes part in all runs that start no later; along a run, sketches are joined one by one.
    runs = rows.withColumn("from_index", F.explode(F.sequence(F.lit(1), "week_index")))
    upto = W.partitionBy("type", "from_index").orderBy("week_index").rowsBetween(W.unboundedPreceding, 0)
    runs = runs.withColumn("people", F.hll_sketch_estimate(F.hll_union_agg("seen").over(upto)).cast("double")).where("people > 0")
    first = weeks.select(F.col("week_index").alias("from_index"), *[F.col(k).alias(f"from_{k}") for k in WEEK_KEYS])
    return runs.join(first, "from_index").select(
        "from_year", "from_month", F.col("from_week_number").alias("from_week"),
        F.col("year").alias("to_year"), F.col("month").alias("to_month"), F.col("week_number").alias("to_week"), "type", "people",
    )
