"""Calendar rules of the report.

Working days are Monday to Friday; there are no public holidays.  A reporting
week is the part of a calendar (ISO, Monday-based) week that lies in one
month, so a week that spans a month end is two reporting weeks.  Week 1 of a
month is the week holding the month's first weekday.  The 3rd of a month always
lies in that week, which gives a row-local formula that needs no window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 8


@dataclass(frozen=True)
class Period:
    """A closed range of calendar dates, both ends included."""

    start: dt.date
    end: dt.date

    @classmethod
    def year(cls, year: int = 2023) -> "Period":
        return cls(dt.date(year, 1, 1), dt.date(year, 12, 31))

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date) -> "Period":
        def parse(v):
            return v if isinstance(v, dt.date) else dt.date.fromisoformat(v)

        return cls(parse(start), parse(end))

    def clip(self, other: "Period") -> "Period":
        return Period(max(self.start, other.start), min(self.end, other.end))

    @property
    def empty(self) -> bool:
        return self.start > self.end


@dataclass(frozen=True)
class ReportWeek:
    """A reporting week: (year, month, week_number), week 1 to 6."""

    year: int
    month: int
    week_number: int

    def __post_init__(self):
        if not isinstance(self.month, int) or not 1 <= self.month <= 12:
            raise ValueError(f"month must be between 1 and 12, got {self.month!r}")
        if not isinstance(self.week_number, int) or not 1 <= self.week_number <= 6:
            raise ValueError(f"week_number must be between 1 and 6, got {self.week_number!r}")

    def days(self) -> Period:
        """The weekdays of this reporting week as a period (empty for a week that never occurs)."""
        first = dt.date(self.year, self.month, 1)
        third = first + dt.timedelta(days=2)
        monday = third - dt.timedelta(days=third.weekday()) + dt.timedelta(weeks=self.week_number - 1)
        nxt = dt.date(self.year + self.month // 12, self.month % 12 + 1, 1)
        last_of_month = nxt - dt.timedelta(days=1)
        start = max(monday, first)
        end = min(monday + dt.timedelta(days=4), last_of_month)
        while start <= end and start.weekday() >= 5:
            start += dt.timedelta(days=1)
        return Period(start, end)


def is_weekday(day: Column) -> Column:
    """Monday to Friday (``weekday`` is 0 for Monday, unlike ``dayofweek``)."""
    return F.weekday(day) < 5


def week_number(day: Column) -> Column:
    """Week of the month: 1 for the week of the month's first weekday."""
    first_week = F.trunc(F.date_add(F.trunc(day, "month"), 2), "week")
    this_week = F.trunc(day, "week")
    return (F.datediff(this_week, first_week) / 7 + 1).cast("int")


def week_last_day(day: Column) -> Column:
    """Last weekday of the reporting week of ``day``: its Friday or the month end."""
    friday = F.date_add(F.trunc(day, "week"), 4)
    return F.least(friday, F.last_day(day))


def week_columns(day: Column) -> list[Column]:
    """year, month and week_number of a date column."""
    return [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        week_number(day).alias("week_number"),
    ]


WEEK_KEYS = ["year", "month", "week_number"]
