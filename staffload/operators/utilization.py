"""Weekly utilization: booked hours against working-day capacity.

Spells, leave and bookings are read as changes: the weeks in which an interval
begins or ends, each with five slots (Monday = 0 .. Friday = 4) of spell rows,
leave and booked hours.  Changes are added up by (account, week), partly before
the shuffle, so a hot account such as a placeholder that holds a tenth of all
bookings sends at most one row per week from each map task.  Then each account's
changes are ordered and opened into all of its weeks.  So a spell of a year costs
one row until the end, and no week-level or day-level row is shuffled or held in memory.

Per slot, the day is a working day for each spell row covering it unless the
account is on leave; its booked hours count once per such spell row, which
keeps the double counting of overlapping spells that the report relies on.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staffload.functions.calendar import HOURS_PER_DAY, WEEK_KEYS, Period, ReportWeek, week_columns
from staffload.functions.intervals import clipped_bounds
from staffload.operators.sql_common import TYPED_INPUTS as _T
from staffload.functions.status import effort, from_fixed_point, status, to_fixed_point
from staffload.operators.days import (
    zero_hours,
    resolve_period,
    spell_bounds,
    spell_rows,
    typed_leave_rows,
    usable_bookings,
)

SLOTS = range(5)
#: The Monday from which calendar weeks are numbered.
FIRST_MONDAY = dt.date(1970, 1, 5)
UTILIZATION_COLUMNS = ["acc", *WEEK_KEYS, "hours", "working_days", "effort", "status"]


def _month_parts(weeks: DataFrame) -> DataFrame:
    """A row per month that the weekdays of the week from ``_mon`` on lie in, with one of its days as ``_a``."""
    friday = F.date_add(F.col("_mon"), 4)
    anchors = F.when(F.month("_mon") == F.month(friday), F.array(F.col("_mon"))).otherwise(
        F.array(F.col("_mon"), friday)
    )
    return weeks.select("*", F.explode(anchors).alias("_a"))


def week_rows(df: DataFrame, acc: str, lo: Column, hi: Column, period: Period, **values: Column) -> DataFrame:
    """Expand [lo, hi] of each row to reporting weeks, with a mask of the weekdays it covers.

    One row per interval and reporting week instead of one per day: the
    interval is clipped to the period, split at ISO-week boundaries (a week
    that spans a month end gives one row per month), and ``in0``..``in4``
    tell which of Monday..Friday of that week lie inside the interval and in
    the row's month.  A month-long booking gives about six rows, not thirty.
    """
    clo, chi = clipped_bounds(lo, hi, period)
    weeks = df.filter(clo <= chi).select(
        F.col(acc).alias("acc"), clo.alias("_lo"), chi.alias("_hi"), *[v.alias(k) for k, v in values.items()],
        F.explode(F.sequence(F.trunc(clo, "week"), F.trunc(chi, "week"), F.expr("interval 7 days"))).alias("_mon"),
    )
    parts = _month_parts(weeks)
    masks = []
    for k in SLOTS:
        day = F.date_add(F.col("_mon"), k)
        masks.append((day.between(F.col("_lo"), F.col("_hi")) & (F.month(day) == F.month("_a"))).alias(f"in{k}"))
    tagged = parts.select("acc", *week_columns(F.col("_a")), *masks, *values.keys())
    return tagged.filter(reduce(lambda a, b: a | b, [F.col(f"in{k}") for k in SLOTS]))


def _week_changes(df: DataFrame, acc: str, lo: Column, hi: Column, period: Period, **values: Column) -> DataFrame:
    """The weeks in which the days [lo, hi] of each row begin or end, and how the values of each weekday change there.

    Weeks are calendar weeks, numbered. A row has at most four such weeks, however long it is. What
    is still open in the period's last week has no end.
    """
    clo, chi = clipped_bounds(lo, hi, period)
    spans = df.filter(clo <= chi).select(
        F.col(acc).alias("acc"), *[v.alias(k) for k, v in values.items()],
        _week_of(clo).alias("_w0"), F.weekday(clo).alias("_d0"), _week_of(chi).alias("_w1"), F.weekday(chi).alias("_d1"),
    )
    begins = F.when(F.col("_d0") <= SLOTS[-1], F.col("_w0")), F.when(F.col("_d0") > 0, F.col("_w0") + 1)
    ends = F.when(F.col("_d1") < SLOTS[-1], F.col("_w1")), F.col("_w1") + 1
    weeks = F.array_distinct(F.array_compact(F.array(*begins, *ends)))
    rows = spans.select("*", F.explode(weeks).alias("week")).where(F.col("week") <= _week_of(F.lit(period.end)))
    signs = []
    for k in SLOTS:
        begins = F.col("week") == F.col("_w0") + F.when(F.col("_d0") > k, 1).otherwise(0)
        ends = F.col("week") == F.col("_w1") + F.when(F.col("_d1") >= k, 1).otherwise(0)
        signs.append((begins.cast("int") - ends.cast("int")).alias(f"_c{k}"))
    return rows.select("acc", "week", *values.keys(), *signs)


def _week_of(day: Column) -> Column:
    """Number of the calendar week of a day, counted from the one that begins on 1970-01-05."""
    return F.floor(F.datediff(day, F.lit(FIRST_MONDAY)) / 7).cast("int")


def week_slots(
    roster: DataFrame | None, allocations: DataFrame | None, period: Period, with_counts: bool = False,
    days_off: DataFrame | None = None,
) -> DataFrame:
    """Per (account, week): per weekday slot the spell count, leave flag and booked hours.

    Hours ``h0``..``h4`` are fixed-point bigints (see ``to_fixed_point``).  A
    slot without spells, leave or hours holds nulls, and a row may hold nulls only.
    Either input may be left out to get the slots of the other alone; with
    ``with_counts`` the number of booking rows per slot (``n0``..``n4``) is
    added.  ``days_off`` holds an ``(acc, day)`` row for each day that one of
    the account's spell rows does not count.
    """
    counts = {"n": F.lit(1)} if with_counts else {}
    return opened_weeks(slot_changes(roster, allocations, period, days_off, **counts), period)


def slot_changes(
    roster: DataFrame | None, allocations: DataFrame | None, period: Period, days_off: DataFrame | None = None, **counts: Column,
) -> DataFrame:
    """``(acc, week, s0, l0, h0, ..)``: how the slots of an account change in a calendar week.

    Changes of several inputs may be stored and put together before ``opened_weeks``. ``counts`` are
    more values of each booking to add up per slot.
    """
    lo, hi = spell_bounds(period)
    parts = []
    if roster is not None:
        parts += [
            _week_changes(spell_rows(roster), "acc", lo, hi, period, s=F.lit(1)),
            _week_changes(typed_leave_rows(roster), "acc", F.col("off_from"), F.col("off_to"), period, l=F.lit(1)),
        ]
    if days_off is not None:
        parts.append(_week_changes(days_off, "acc", F.col("day"), F.col("day"), period, s=F.lit(-1)))
    if allocations is not None:
        hours = to_fixed_point(F.coalesce(F.col("hours_per_day"), zero_hours()))
        parts.append(_week_changes(usable_bookings(allocations), "username", F.col("from_date"), F.col("to_date"), period, h=hours, **counts))
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    kinds = ["s", "l", "h", *counts]
    changes = changes.withColumns({c: F.lit(None).cast("bigint") for c in kinds if c not in changes.columns})
    slots = [f"{c}{k}" for k in SLOTS for c in kinds]
    return changes.groupBy("acc", "week").agg(*[F.sum(F.col(f"_c{x[1]}") * F.col(x[0])).alias(x) for x in slots])


def added_changes(changes: DataFrame) -> DataFrame:
    """Slot changes of several inputs, added up to one row per account and calendar week."""
    return changes.groupBy("acc", "week").agg(*[F.sum(c).alias(c) for c in changes.columns if c not in ("acc", "week")])


def opened_weeks(sums: DataFrame, period: Period) -> DataFrame:
    """The slots in each reporting week, from one row of changes per account and calendar week."""
    slots = [c for c in sums.columns if c not in ("acc", "week")]
    # An account's slots stay as they are from one change to the next.
    order = W.partitionBy("acc").orderBy("week")
    upto = order.rowsBetween(W.unboundedPreceding, 0)
    after = F.lead("week").over(order)
    states = sums.select("acc", "week", after.alias("_next"), *[F.nullif(F.sum(x).over(upto), F.lit(0)).alias(x) for x in slots])
    last = F.coalesce(F.col("_next") - 1, _week_of(F.lit(period.end)))
    filled = F.when(F.coalesce(*slots).isNotNull(), F.sequence("week", last))
    weeks = states.select("acc", *slots, F.explode(filled).alias("_week"))
    monday = F.date_add(F.lit(FIRST_MONDAY), F.col("_week") * 7)
    parts = _month_parts(weeks.select("acc", *slots, monday.alias("_mon")))
    inside = [F.month(F.date_add("_mon", k)) == F.month("_a") for k in SLOTS]
    return parts.select("acc", *week_columns(F.col("_a")), *[F.when(inside[int(x[1])], F.col(x)).alias(x) for x in slots])


def united_slots(slots: DataFrame) -> DataFrame:
    """Slots of several inputs or renamed accounts, added up to one row per account and week."""
    sums = [agg(f"{c}{k}").alias(f"{c}{k}") for k in SLOTS for c, agg in (("s", F.sum), ("l", F.max), ("h", F.sum))]
    return slots.groupBy("acc", *WEEK_KEYS).agg(*sums)


def slot_day(k: int) -> Column:
    """The date of weekday slot ``k`` of the reporting week in columns year, month, week_number."""
    third = F.date_add(F.make_date(F.col("year"), F.col("month"), F.lit(1)), 2)
    monday = F.date_add(F.trunc(third, "week"), (F.col("week_number") - 1) * 7)
    return F.date_add(monday, k)


def working(k: int) -> Column:
    """Working-day rows of slot ``k``: its spell rows, or 0 on leave."""
    return _working(k)


def _working(k: int) -> Column:
    return F.when(F.col(f"l{k}").isNull(), F.coalesce(F.col(f"s{k}"), F.lit(0))).otherwise(F.lit(0))


def _worked_hours(kind: str = "h") -> Column:
    """Booked hours of the slots ``kind`` on working days."""
    hours = [_working(k) * F.coalesce(F.col(f"{kind}{k}"), F.lit(0).cast("bigint")) for k in SLOTS]
    return from_fixed_point(reduce(lambda a, b: a + b, hours))


def slots_to_utilization(slots: DataFrame, hours_per_day: int = HOURS_PER_DAY) -> DataFrame:
    """Collapse weekday slots into hours, working days, effort and status; slots ``k0``..``k4`` give ``known_effort``."""
    wd = reduce(lambda a, b: a + b, [_working(k) for k in SLOTS]).cast("bigint")
    known = {"known_effort": _worked_hours("k")} if "k0" in slots.columns else {}
    out = slots.select("acc", *WEEK_KEYS, _worked_hours().alias("hours"), wd.alias("working_days"), *[v.alias(c) for c, v in known.items()])
    out = out.filter(F.col("working_days") > 0)
    return out.select(
        "acc", *WEEK_KEYS, "hours", "working_days",
        effort(F.col("hours"), F.col("working_days"), hours_per_day).alias("effort"),
        status(F.col("hours"), F.col("working_days"), hours_per_day).alias("status"),
        *[effort(F.col(c), F.col("working_days"), hours_per_day).alias(c) for c in known],
    )


def weekly_utilization(
    roster: DataFrame,
    allocations: DataFrame,
    period: Period | None = None,
    week: ReportWeek | None = None,
    hours_per_day: int = HOURS_PER_DAY,
    known: DataFrame | None = None,
) -> DataFrame:
    """Per account and reporting week: hours on working days, working days, effort, status.

    One row per account and week with at least one working day.  With
    ``week`` only that week's days are expanded; the rows equal those of the
    full-period result for that week.  ``known`` holds bookings of which the
    effort is wanted too, as ``known_effort``.
    """
    period = resolve_period(period, week)
    changes = slot_changes(roster, allocations, period)
    if known is not None:
        hours = slot_changes(None, known, period).select("acc", "week", *[F.col(f"h{k}").alias(f"k{k}") for k in SLOTS])
        changes = added_changes(changes.unionByName(hours, allowMissingColumns=True))
    return slots_to_utilization(opened_weeks(changes, period), hours_per_day)


def weekly_capacity(roster: DataFrame, period: Period | None = None, week: ReportWeek | None = None) -> DataFrame:
    """Per account and week: working days only, from the roster alone."""
    period = resolve_period(period, week)
    wd = reduce(lambda a, b: a + b, [_working(k) for k in SLOTS]).cast("bigint")
    slots = week_slots(roster, None, period)
    return slots.select("acc", *WEEK_KEYS, wd.alias("working_days")).filter(F.col("working_days") > 0)


# Reference SQL (DuckDB, over the raw tables).
WEEKLY_UTILIZATION_SQL = _T + "\nSELECT acc, year, month, week_number, hours, working_days, effort, status FROM wu"
