"""Approximate counts and quantiles with bounded error.

HyperLogLog sketches (exact for small counts) and the Greenwald-Khanna sketch
behind ``percentile_approx`` are both partial aggregates, so the shuffle
carries one sketch per group and task instead of the raw keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffload.functions.calendar import WEEK_KEYS, Period
from staffload.functions.intervals import clipped_bounds
from staffload.operators.days import usable_bookings

# log2 of the distinct-count sketch's registers: a relative error of about 0.8%.
SKETCH_BITS = 14
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_total_headcount(capacity: DataFrame) -> DataFrame:
    """Estimated distinct accounts with working days in each week, from ``weekly_capacity`` rows."""
    return capacity.groupBy(*WEEK_KEYS).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("acc", SKETCH_BITS)).cast("double").alias("estimate")
    )


def effort_percentiles(utilization: DataFrame) -> DataFrame:
    """Per week: people, and approximate median and 90th percentile of effort."""
    q = F.percentile_approx("effort", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        utilization.groupBy(*WEEK_KEYS)
        .agg(F.count(F.lit(1)).alias("people"), q.alias("q"))
        .select(*WEEK_KEYS, "people", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_project_headcount(allocations: DataFrame, period: Period | None = None) -> DataFrame:
    """Per project: estimated distinct usernames booked in the period, and exact bookings.

    A booking takes part when its clipped interval is not empty, which is
    exactly when it has allocation days, so nothing is expanded.
    """
    period = period or Period.year()
    lo, hi = clipped_bounds(F.col("from_date"), F.col("to_date"), period)
    in_period = usable_bookings(allocations).filter(lo <= hi)
    return in_period.groupBy("project").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("username", SKETCH_BITS)).cast("double").alias("estimate"),
        F.count(F.lit(1)).alias("bookings"),
    )
