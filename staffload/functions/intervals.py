"""Closed date intervals: clipping to a period and expansion to days.

Intervals include both ends.  A reversed interval has no days.  Clipping to the
period happens before expansion, so an end date such as 9999-12-31 costs no more
than one ending on the period's last day, and a one-week report only expands
the days of that week.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffload.functions.calendar import Period


def clipped_bounds(lo: Column, hi: Column, period: Period) -> tuple[Column, Column]:
    """Bounds clipped to the period.  Null bounds must be resolved by the caller."""
    return (
        F.greatest(lo, F.lit(period.start)),
        F.least(hi, F.lit(period.end)),
    )


def day_sequence(lo: Column, hi: Column) -> Column:
    """Array of the dates from lo to hi, empty when reversed or a bound is null."""
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 day"))).otherwise(
        F.array().cast("array<date>")
    )


def expand_days(lo: Column, hi: Column, period: Period) -> Column:
    """Generator column of the days of [lo, hi] inside the period."""
    clo, chi = clipped_bounds(lo, hi, period)
    return F.explode(day_sequence(clo, chi))


def overlaps(lo: Column, hi: Column, period: Period) -> Column:
    """The interval [lo, hi] has at least one day inside the period.

    Filtering on it before expansion drops the other rows early; Catalyst
    moves the filter below any rebalancing of the input.
    """
    clo, chi = clipped_bounds(lo, hi, period)
    return clo <= chi
