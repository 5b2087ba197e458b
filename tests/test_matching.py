"""Proposals and levelling keep their laws, checked pair by pair on small tables."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import RAW_ALLOCATIONS, RAW_ROSTER
from staffload.functions.calendar import Period
from staffload.operators.days import allocation_calendar, daily_hours, working_days
from staffload.operators.matching import staffing_proposals, workload_levelling
from staffload.plans import people as E
from staffload.plans import runs
from staffload.sources.tables import typed_allocations, typed_roster

YEAR = Period.year(2023)


def made_up_tables(spark):
    """Thirty people with many short gaps, and open bookings of all lengths. All invented."""
    r = random.Random(5)

    def day():
        return dt.datetime(2022, 12, 20) + dt.timedelta(days=r.randrange(60))

    def rows(schema, values):
        return spark.createDataFrame([tuple(v.get(c) for c in schema.names) for v in values], schema)

    people = [f"p{k}" for k in range(30)]
    roster = [dict(row_id=k, acc=acc, branch=r.choice(["A", "a ", None, "B"]), member_to=dt.datetime(2023, 3, 1)) for k, acc in enumerate([*people, "tbd.resource"])]
    booked = []
    for k in range(400):
        start = day()
        who = "tbd.resource" if k % 3 == 0 else r.choice(people)
        booked.append(dict(row_id=1000 + k, username=who, project=r.choice(["X", "Y", "BENCH-0000", None]), from_date=start, to_date=start + dt.timedelta(days=r.randrange(-1, 9)), hours_per_day=r.choice([8.0, 4.0, 12.0, 0.0, None])))
    return typed_roster(rows(RAW_ROSTER, roster)), typed_allocations(rows(RAW_ALLOCATIONS, booked))


def tables_of(spark, name):
    if name == "made up":
        return made_up_tables(spark)
    return runs.roster(spark, data_dir(name)), runs.allocations(spark, data_dir(name))


@pytest.mark.parametrize("name", ["made up", "sf0.001", "odd"])
def test_no_open_booking_is_left_that_a_free_person_could_take(spark, name):
    roster, allocations = tables_of(spark, name)
    booked = {(r["username"], r["day"]) for r in daily_hours(allocations, YEAR).where("hours != 0").collect()}
    free = defaultdict(set)
    for r in working_days(roster, YEAR).select("acc", "day").distinct().collect():
        if (r["acc"], r["day"]) not in booked and r["acc"] != "tbd.resource":
            free[r["acc"]].add(r["day"])
    days = defaultdict(set)
    wanted = allocation_calendar(allocations, YEAR).where("username = 'tbd.resource' and project != 'BENCH-0000' and hours_per_day > 0")
    for r in wanted.collect():
        days[r["booking_row_id"]].add(r["day"])
    found = [(r["booking_row_id"], r["acc"]) for r in staffing_proposals(roster, allocations, YEAR).collect()]
    bookings, people = {b for b, _ in found}, {p for _, p in found}
    assert len(found) == len(bookings) == len(people) > 0
    assert all(days[b] and days[b] <= free[p] for b, p in found)
    assert not [(b, p) for b in set(days) - bookings for p in set(free) - people if days[b] <= free[p]]


@pytest.mark.parametrize("name", ["made up", "sf0.001", "odd"])
def test_levelling_moves_all_that_can_move(spark, name):
    roster, allocations = tables_of(spark, name)
    dates = working_days(roster, YEAR).drop("roster_row_id").distinct().where("acc != 'tbd.resource'")
    hours = daily_hours(allocations, YEAR).withColumnRenamed("username", "acc")
    loads = dates.join(hours, ["acc", "day"], "left").groupBy("acc", "year", "month", "week_number").agg(F.count("*").alias("days"), F.sum("hours").alias("load"))
    branch = {}
    for r in roster.where("acc is not null").orderBy("row_id").collect():
        branch.setdefault(r["acc"], r["branch"] and r["branch"].strip().lower())
    gaps, groups = {}, defaultdict(list)
    for r in loads.collect():
        week, gap = (r["year"], r["month"], r["week_number"]), (r["load"] or 0) - 8 * r["days"]
        gaps[week, r["acc"]] = max(gap, Decimal(-8 * r["days"]))
        groups[week, branch[r["acc"]]].append(gaps[week, r["acc"]])
    given, taken, moved, pairs = defaultdict(Decimal), defaultdict(Decimal), defaultdict(Decimal), set()
    rows = workload_levelling(roster, allocations, YEAR).collect()
    for r in rows:
        week = (r["year"], r["month"], r["week_number"])
        assert r["hours"] > 0 and branch[r["from_acc"]] == branch[r["to_acc"]] == r["branch"]
        given[week, r["from_acc"]] += r["hours"]
        taken[week, r["to_acc"]] += r["hours"]
        moved[week, r["branch"]] += r["hours"]
        pairs.add((week, r["from_acc"], r["to_acc"]))
    assert len(pairs) == len(rows) > 0
    assert all(amount <= gaps[key] for key, amount in given.items()) and all(amount <= -gaps[key] for key, amount in taken.items())
    for key, gap in groups.items():
        assert moved[key] == min(sum(g for g in gap if g > 0), -sum(g for g in gap if g < 0))


def test_people_of_any_period_are_within_five_percent(spark):
    d = data_dir("sf0.01")
    util = runs.utilization(spark, d).toPandas()
    weeks = sorted(set(zip(util["month"], util["week_number"])))
    place = {week: k for k, week in enumerate(weeks)}
    seen = defaultdict(set)
    for acc, month, week, status in zip(util["acc"], util["month"], util["week_number"], util["status"]):
        seen[place[month, week], status].add(acc)
        seen[place[month, week], "Total Employees"].add(acc)
    got = {((r["from_month"], r["from_week"]), (r["to_month"], r["to_week"]), r["type"]): r["people"] for r in runs.people_over_any_period(spark, d).collect()}
    want = {}
    for kind in E.SUMMARY_TYPES:
        for first in range(len(weeks)):
            people = set()
            for last in range(first, len(weeks)):
                people |= seen[last, kind]
                if people:
                    want[weeks[first], weeks[last], kind] = len(people)
    assert set(got) == set(want) and all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)
