"""Day-level tables: calendar, membership, leave, working days and bookings.

All inputs are the typed tables of ``staffload.sources.tables``.  Intervals
are clipped to the period before they are expanded, and calendar columns are
computed from the date itself, so no calendar join or broadcast is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffload.functions.calendar import Period, ReportWeek, is_weekday, week_columns
from staffload.functions.intervals import clipped_bounds, day_sequence, expand_days, overlaps
from staffload.functions.status import from_fixed_point, to_fixed_point
from staffload.operators.sql_common import TYPED_INPUTS as _T

def zero_hours() -> Column:
    return F.lit(0).cast("decimal(12,4)")

DAILY_HOURS_TYPE = "decimal(22,4)"
#: Booked hours of Monday to Sunday.
WEEK_HOURS = [f"h{k}" for k in range(7)]


def resolve_period(period: Period | None, week: ReportWeek | None = None) -> Period:
    """The period, narrowed to the days of one reporting week when given."""
    period = period or Period.year(week.year if week else 2023)
    return period.clip(week.days()) if week is not None else period


def work_calendar(spark: SparkSession, period: Period | None = None) -> DataFrame:
    """Weekdays of the period with their year, month and week of the month."""
    period = period or Period.year()
    n = max((period.end - period.start).days + 1, 0)
    day = F.date_add(F.lit(period.start), F.col("id").cast("int"))
    return (
        spark.range(n)
        .select(day.alias("day"))
        .filter(is_weekday(F.col("day")))
        .select("day", *week_columns(F.col("day")))
    )


def spell_rows(roster: DataFrame) -> DataFrame:
    """Roster rows that can hold membership days: those with an account."""
    return roster.filter(F.col("acc").isNotNull())


def spell_bounds(period: Period) -> tuple[Column, Column]:
    """Spell bounds, open ends resolved to the period's first and last day."""
    return (
        F.coalesce(F.col("member_from"), F.lit(period.start)),
        F.coalesce(F.col("member_to"), F.lit(period.end)),
    )


def typed_leave_rows(roster: DataFrame) -> DataFrame:
    """Rows whose leave applies: account, leave type and both bounds set.

    A typed leave with a missing bound is quarantined by validate_roster and
    ignored here; an untyped leave means nothing.
    """
    return roster.filter(
        F.col("acc").isNotNull()
        & F.col("off_type").isNotNull()
        & F.col("off_from").isNotNull()
        & F.col("off_to").isNotNull()
    )


def usable_bookings(allocations: DataFrame) -> DataFrame:
    """Bookings that can hold days: a username and both bounds set."""
    return allocations.filter(
        F.col("username").isNotNull() & F.col("from_date").isNotNull() & F.col("to_date").isNotNull()
    )


def membership_days(roster: DataFrame, period: Period | None = None) -> DataFrame:
    """One row per roster row and calendar day of its spell within the period."""
    period = period or Period.year()
    lo, hi = spell_bounds(period)
    return spell_rows(roster).filter(overlaps(lo, hi, period)).select(
        F.col("row_id").alias("roster_row_id"), "acc", expand_days(lo, hi, period).alias("day")
    )


def leave_days(roster: DataFrame, period: Period | None = None) -> DataFrame:
    """The distinct (account, day) pairs of typed leave within the period."""
    period = period or Period.year()
    return (
        typed_leave_rows(roster)
        .filter(overlaps(F.col("off_from"), F.col("off_to"), period))
        .select("acc", expand_days(F.col("off_from"), F.col("off_to"), period).alias("day"))
        .distinct()
    )


def working_days(roster: DataFrame, period: Period | None = None, week: ReportWeek | None = None) -> DataFrame:
    """Membership days on weekdays that are not leave days of the same account.

    Overlapping or repeated spells keep a row each.  Leave of any roster row
    of an account removes the day from all rows of that account.
    The distinct leave intervals of an account join its spells before these are
    expanded, so no day row is shuffled.
    """
    period = resolve_period(period, week)
    away = clipped_bounds(F.col("off_from"), F.col("off_to"), period)
    leave = typed_leave_rows(roster).filter(overlaps(F.col("off_from"), F.col("off_to"), period))
    leave = leave.groupBy("acc").agg(F.collect_set(F.struct(away[0].alias("lo"), away[1].alias("hi"))).alias("leave"))
    lo, hi = spell_bounds(period)
    spells = spell_rows(roster).filter(overlaps(lo, hi, period)).select("row_id", "acc", *[c.alias(n) for c, n in zip(clipped_bounds(lo, hi, period), ("lo", "hi"))])

    def worked(day: Column) -> Column:
        return is_weekday(day) & ~F.coalesce(F.exists("leave", lambda x: day.between(x["lo"], x["hi"])), F.lit(False))

    days = F.filter(day_sequence(F.col("lo"), F.col("hi")), worked)
    return spells.join(leave, "acc", "left").select(F.col("row_id").alias("roster_row_id"), "acc", F.explode(days).alias("day")).select(
        "roster_row_id", "acc", "day", *week_columns(F.col("day"))
    )


def allocation_days(allocations: DataFrame, period: Period | None = None) -> DataFrame:
    """One row per usable booking and calendar day within the period, weekends included."""
    period = period or Period.year()
    return usable_bookings(allocations).filter(overlaps(F.col("from_date"), F.col("to_date"), period)).select(
        F.col("row_id").alias("booking_row_id"),
        "username",
        "project",
        expand_days(F.col("from_date"), F.col("to_date"), period).alias("day"),
        "hours_per_day",
    )


def allocation_calendar(
    allocations: DataFrame, period: Period | None = None, week: ReportWeek | None = None
) -> DataFrame:
    """Booking days on weekdays of the period, with their reporting week.

    The join is to the calendar only, not to working days.  With ``week``
    only that week's days are expanded.
    """
    period = resolve_period(period, week)
    days = allocation_days(allocations, period).filter(is_weekday(F.col("day")))
    return days.select(
        "booking_row_id", "username", "project", "day", *week_columns(F.col("day")), "hours_per_day"
    )


def daily_hours(allocations: DataFrame, period: Period | None = None) -> DataFrame:
    """Exact booked hours per username and day, nulls as 0, duplicates adding up.

    Bookings are added up as one row per username and calendar week, which is opened into days
    at the end, so no day row is shuffled.
    """
    weeks = hours_by_calendar_week(allocations, period)
    return opened_days(weeks.groupBy("username", "monday").agg(*[F.sum(h).alias(h) for h in WEEK_HOURS]))


def hours_by_calendar_week(allocations: DataFrame, period: Period | None = None) -> DataFrame:
    """``(username, monday, h0 .. h6)``: the fixed-point hours of each usable booking on the days of each week, null on other days."""
    lo, hi = clipped_bounds(F.col("from_date"), F.col("to_date"), period or Period.year())
    units = to_fixed_point(F.coalesce(F.col("hours_per_day"), zero_hours()))
    spans = usable_bookings(allocations).where(lo <= hi).select("username", lo.alias("lo"), hi.alias("hi"), units.alias("units"))
    weeks = spans.select("*", F.explode(F.sequence(F.trunc("lo", "week"), F.trunc("hi", "week"), F.expr("interval 7 days"))).alias("monday"))
    hours = [F.when(F.date_add("monday", k).between(F.col("lo"), F.col("hi")), F.col("units")).alias(h) for k, h in enumerate(WEEK_HOURS)]
    return weeks.select("username", "monday", *hours)


def opened_days(sums: DataFrame) -> DataFrame:
    """``(username, day, hours)`` of the booked days in rows of ``hours_by_calendar_week`` that are added up."""
    opened = F.explode(F.array(*[F.struct(F.date_add("monday", k).alias("day"), F.col(h).alias("units")) for k, h in enumerate(WEEK_HOURS)])).alias("d")
    return sums.select("username", opened).where("d.units is not null").select("username", "d.day", from_fixed_point(F.col("d.units")).alias("hours"))


# Reference SQL (DuckDB, over the raw tables) for the queries of this module.

MEMBERSHIP_DAYS_SQL = _T + "\nSELECT roster_row_id, acc, day FROM mdays"
LEAVE_DAYS_SQL = _T + "\nSELECT acc, day FROM ldays"
WORKING_DAYS_SQL = _T + "\nSELECT roster_row_id, acc, day, year, month, week_number FROM wdays"
ALLOCATION_DAYS_SQL = _T + "\nSELECT booking_row_id, username, project, day, hours_per_day FROM adays"
DAILY_HOURS_SQL = _T + "\nSELECT username, day, hours FROM dhours"
ALLOCATION_CALENDAR_SQL = _T + """
SELECT d.booking_row_id, d.username, d.project, d.day, c.year, c.month, c.week_number, d.hours_per_day
FROM adays d JOIN cal c ON c.day = d.day"""
