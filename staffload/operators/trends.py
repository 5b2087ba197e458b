"""Where utilization is heading: lasting shifts of branches, and the hours projects will need."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffload.functions.calendar import HOURS_PER_DAY, WEEK_KEYS, Period
from staffload.functions.status import FIXED_POINT_SCALE, to_fixed_point
from staffload.operators.analytics import report_weeks
from staffload.operators.days import usable_bookings, zero_hours
from staffload.operators.lists import first_directory_rows
from staffload.operators.planning import PLACEHOLDER
from staffload.operators.quality import fold_account
from staffload.operators.utilization import SLOTS, week_rows
from staffload.session import reliable

#: What a further phase must save in squared differences.
PHASE_COST = 0.01
#: Reporting weeks ahead that are forecast, and weeks before the cutoff that are learned from.
AHEAD = 4
HISTORY_WEEKS = 26


def phase_starts(rates: np.ndarray, phase_cost: float) -> list[int]:
    """Where phases begin in the cut with the least squared differences from phase means plus ``phase_cost`` per phase."""
    n = len(rates)
    # Differences from the overall mean keep the sums small, so a constant rate costs nothing.
    sums, squares = (np.concatenate(([0.0], np.cumsum((rates - rates.mean()) ** k))) for k in (1, 2))
    best, begin = np.zeros(n + 1), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        cost = best[start] + np.maximum(spread, 0) + phase_cost
        begin[end] = cost.argmin()
        best[end] = cost.min()
    starts = [int(begin[n])]
    while starts[-1] > 0:
        starts.append(int(begin[starts[-1]]))
    return starts[::-1]


def utilization_shifts(utilization: DataFrame, roster: DataFrame, phase_cost: float = PHASE_COST, placeholder: str = PLACEHOLDER, hours_per_day: int = HOURS_PER_DAY) -> DataFrame:
    """Phases in which a branch kept one level of utilization: ``(branch, year, month, week_number, weeks, rate)``.

    The rate of a week is the booked share of all its people's capacity. A new phase begins where
    that describes the weeks better by at least ``phase_cost``. People belong to the branch of
    their first roster row, compared without case and outer blanks; null is a branch too.
    """
    branch = first_directory_rows(roster).select("acc", fold_account(F.col("branch")).alias("branch"))
    people = utilization.where(F.col("acc") != placeholder).join(branch, "acc")
    rate = F.sum("hours").cast("double") / (F.sum("working_days") * hours_per_day)
    rates = people.groupBy("branch", *WEEK_KEYS).agg(rate.alias("rate"))

    def phases(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values(WEEK_KEYS, ignore_index=True)
        starts = phase_starts(weeks["rate"].to_numpy(), phase_cost)
        found = weeks.loc[starts].copy()
        found["weeks"] = np.diff([*starts, len(weeks)])
        found["rate"] = [part.mean() for part in np.split(weeks["rate"].to_numpy(), starts[1:])]
        return found[["branch", *WEEK_KEYS, "weeks", "rate"]]

    # A branch has one row per reporting week here, about sixty a year.
    return rates.groupBy("branch").applyInPandas(phases, "branch string, year int, month int, week_number int, weeks long, rate double")


def _learned(rows: DataFrame, now: int) -> list[np.ndarray]:
    """For each week ahead, weights of (1, hours already booked, hours of last week) for the hours still to be entered, by least squares."""
    sums = []
    for k in range(1, AHEAD + 1):
        inputs = [F.lit(1.0), F.col(f"known{k}"), F.col("known0")]
        later = F.col(f"total{k}") - F.col(f"known{k}")
        over = F.col("origin") + k - 1 < now
        sums += [F.sum(F.when(over, a * b)) for a in inputs for b in (*inputs, later)]
    tables = np.array([x or 0.0 for x in rows.agg(*sums).first()]).reshape(AHEAD, 3, 4)
    return [np.linalg.lstsq(table[:, :3], table[:, 3], rcond=None)[0] for table in tables]


def project_outlook(allocations: DataFrame, cutoff: dt.datetime, history_weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Hours that each project will need in the next four reporting weeks: ``(project, year, month, week_number, hours)``.

    Only bookings entered before ``cutoff`` are used. Many bookings for a coming week are entered
    later. How many is learned from earlier weeks: what was known of them one to four weeks ahead,
    against what is known now. Projects that have a known booking get a row for each week.
    """
    known = allocations.where((F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz")) & F.col("project").isNotNull())
    today = cutoff.date()
    period = Period(today - dt.timedelta(weeks=history_weeks), today + dt.timedelta(weeks=AHEAD + 2))
    weeks = report_weeks(allocations.sparkSession, period).collect()
    now = next(w["week_index"] for w in weeks if w["last_day"] >= today)
    # A week begins when the one before it has ended.
    begins = F.array(*[F.lit(w["last_day"] + dt.timedelta(days=1)).cast("timestamp_ntz") for w in weeks[: now - 1]])

    def first_origin(created: Column) -> Column:
        """The first week at whose begin a booking was known; week 1 has no begin of its own."""
        return F.size(F.filter(begins, lambda begin: begin <= created)) + 2

    units = to_fixed_point(F.coalesce(F.col("hours_per_day"), zero_hours()))
    index = F.broadcast(report_weeks(allocations.sparkSession, period).select(*WEEK_KEYS, "week_index"))
    spans = week_rows(usable_bookings(known), "project", F.col("from_date"), F.col("to_date"), period, units=units, since=first_origin(F.col("created_at")))
    days = sum((F.col(f"in{k}").cast("int") for k in SLOTS), F.lit(0))
    booked = spans.join(index, WEEK_KEYS).groupBy(F.col("acc").alias("project"), "week_index", "since").agg(F.sum(F.col("units") * days).alias("units"))

    # Seen from the begin of week ``origin``, week_index is last week (0) or one of the next four (1 to 4).
    seen = booked.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(AHEAD)))).withColumn("origin", F.col("week_index") - F.col("ahead") + 1)
    hours = F.col("units") / FIXED_POINT_SCALE
    in_time = (F.col("since") <= F.col("origin")) | (F.col("origin") == now)
    sums = [F.sum(F.when((F.col("ahead") == k) & when, hours).otherwise(0.0)).alias(f"{name}{k}") for k in range(AHEAD + 1) for name, when in (("known", in_time), ("total", F.lit(True)))]
    seen = seen.where(F.col("origin").between(2, now)).groupBy("project", "origin").agg(*sums)
    # Projects without hours count as well, from when their first booking was entered.
    projects = known.groupBy("project").agg(F.min(first_origin(F.col("created_at"))).alias("since"))
    rows = projects.withColumn("origin", F.explode(F.sequence(F.least("since", F.lit(now)), F.lit(now)))).join(seen, ["project", "origin"], "left")
    rows = reliable(rows.fillna(0.0).drop("since"))

    forecasts = []
    for ahead, (week, weights) in enumerate(zip(weeks[now - 1 :], _learned(rows, now)), 1):
        base, more, last = (F.lit(float(x)) for x in weights)
        still = base + more * F.col(f"known{ahead}") + last * F.col("known0")
        place = [F.lit(week[k]).alias(k) for k in WEEK_KEYS]
        forecasts.append(F.struct(*place, F.greatest(F.col(f"known{ahead}") + still, F.lit(0.0)).alias("hours")))
    return rows.where(F.col("origin") == now).select("project", F.explode(F.array(*forecasts)).alias("week")).select("project", "week.*")
