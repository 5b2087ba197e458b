"""Shifts of utilization against trying every cut, and forecasts against what was booked in the end."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from staffload.functions.calendar import WEEK_KEYS
from staffload.operators.days import allocation_calendar
from staffload.operators.trends import PHASE_COST, phase_starts, project_outlook
from staffload.plans import runs

CUTOFF = dt.datetime(2023, 6, 19)


def cost(rates, starts):
    return sum(((part - part.mean()) ** 2).sum() + PHASE_COST for part in np.split(rates, starts[1:]))


def test_phases_are_the_best_of_all_cuts():
    r = np.random.default_rng(3)
    for n in [1, 2, 3, 8, 10]:
        for spread in [0.02, 0.1, 0.5]:
            rates = r.normal(0.7, spread, n)
            cuts = [[0, *c] for k in range(n) for c in combinations(range(1, n), k)]
            assert cost(rates, phase_starts(rates, PHASE_COST)) == pytest.approx(min(cost(rates, c) for c in cuts))


def test_constant_rates_are_one_phase_and_a_lasting_change_begins_another():
    assert phase_starts(np.full(59, 0.1 + 0.2), PHASE_COST) == [0]
    assert phase_starts(np.array([0.6] * 20 + [0.9] * 15), PHASE_COST) == [0, 20]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_phases_of_a_branch_cover_its_weeks(spark, name):
    path = data_dir(name)
    rows = runs.utilization_shifts(spark, path).collect()
    assert len({(r["branch"], r["year"], r["month"], r["week_number"]) for r in rows}) == len(rows) > 0
    by_branch = {}
    for r in rows:
        by_branch[r["branch"]] = by_branch.get(r["branch"], 0) + r["weeks"]
    util = runs.utilization(spark, path).where("acc != 'tbd.resource'")
    assert max(by_branch.values()) <= util.select(*WEEK_KEYS).distinct().count()
    assert all(r["rate"] is not None for r in rows)


def squares(want, got):
    return sum((want.get(k, 0.0) - got.get(k, 0.0)) ** 2 for k in want.keys() | got.keys())


def test_outlook_is_nearer_than_known_hours_and_than_last_week(spark):
    bookings = runs.allocations(spark, data_dir("sf0.01"))
    known = bookings.where(F.col("created_at") < F.lit(CUTOFF).cast("timestamp_ntz"))

    def hours(df, weeks):
        days = allocation_calendar(df).where("project is not null")
        rows = days.groupBy("project", "month", "week_number").agg(F.sum("hours_per_day").cast("double").alias("h")).collect()
        return {(r["project"], r["month"], r["week_number"]): r["h"] or 0.0 for r in rows if (r["month"], r["week_number"]) in weeks}

    weeks = [(6, 4), (6, 5), (7, 1), (7, 2)]
    found = project_outlook(bookings, CUTOFF).collect()
    got = {(r["project"], r["month"], r["week_number"]): r["hours"] for r in found}
    projects = {r["project"] for r in known.where("project is not null").select("project").distinct().collect()}
    assert set(got) == {(p, *w) for p in projects for w in weeks} and len(found) == len(got)
    want = {k: h for k, h in hours(bookings, weeks).items() if k[0] in projects}
    before = hours(known, [(6, 3)])
    last_week = {(p, *w): h for (p, _, _), h in before.items() for w in weeks}
    assert squares(want, got) < min(squares(want, hours(known, weeks)), squares(want, last_week))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_bookings_entered_later_change_no_forecast(spark, name):
    bookings = runs.allocations(spark, data_dir(name))
    known = bookings.where(F.col("created_at") < F.lit(CUTOFF).cast("timestamp_ntz"))
    a, b = ({tuple(r)[:4]: r["hours"] for r in project_outlook(x, CUTOFF).collect()} for x in (bookings, known))
    assert a == pytest.approx(b) and a


def test_outlook_of_no_bookings_is_empty(spark):
    assert project_outlook(runs.allocations(spark, data_dir("odd")).limit(0), CUTOFF).count() == 0
