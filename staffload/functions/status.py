"""Effort and status of a person over a span of working days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffload.functions.calendar import HOURS_PER_DAY

ALLOCATED = "Allocated"
NOT_FULL = "Not full Allocated"
IDLE = "IDLE"
TOTAL = "Total Employees"
STATUSES = [ALLOCATED, NOT_FULL, IDLE]
# Order of the rows of the written summary.
SUMMARY_TYPES = [TOTAL, ALLOCATED, NOT_FULL, IDLE]

HOURS_TYPE = "decimal(22,4)"


def capacity(working_days: Column, hours_per_day: int = HOURS_PER_DAY) -> Column:
    return (working_days * F.lit(hours_per_day)).cast(HOURS_TYPE)


def effort(hours: Column, working_days: Column, hours_per_day: int = HOURS_PER_DAY) -> Column:
    """hours / (hours_per_day * working_days) as a double, for display."""
    return hours.cast("double") / (working_days * F.lit(hours_per_day)).cast("double")


def status(hours: Column, working_days: Column, hours_per_day: int = HOURS_PER_DAY) -> Column:
    """IDLE at exactly 0 hours, Allocated at exactly full capacity, else Not full Allocated.

    Both tests compare exact decimals, so the order in which bookings were
    summed cannot change a label.  Over-booking and negative totals are
    Not full Allocated.
    """
    return (
        F.when(hours == 0, F.lit(IDLE))
        .when(hours == capacity(working_days, hours_per_day), F.lit(ALLOCATED))
        .otherwise(F.lit(NOT_FULL))
    )


# Hours are summed as exact fixed-point integers (ten-thousandths of an hour):
# long sums stay in generated code, while wide decimal sums fall back to
# arbitrary-precision objects per row.
FIXED_POINT_SCALE = 10000


def to_fixed_point(hours: Column) -> Column:
    """Exact hours (at most four decimal places) as a bigint of ten-thousandths."""
    return (hours * F.lit(FIXED_POINT_SCALE)).cast("bigint")


def from_fixed_point(units: Column) -> Column:
    """A bigint of ten-thousandths back to exact decimal hours."""
    return (units.cast("decimal(22,0)") * F.lit(1).cast("decimal(5,4)") / F.lit(FIXED_POINT_SCALE)).cast(HOURS_TYPE)
