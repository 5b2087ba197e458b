"""Laws the report must keep on the real tables, whatever the partitioning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import RAW_ALLOCATIONS, RAW_ROSTER, allocation_rows, roster_rows
from staffload.functions.calendar import Period, ReportWeek
from staffload.operators import approx as P
from staffload.operators import headcounts as H
from staffload.operators.days import working_days
from staffload.operators.utilization import weekly_capacity, weekly_utilization
from staffload.plans import runs
from staffload.sources.tables import typed_allocations, typed_roster

YEAR = Period.year(2023)
WEEK = ReportWeek(2023, 6, 3)


@pytest.fixture(scope="module")
def tables(spark):
    d = data_dir("sf0.001")
    return runs.roster(spark, d), runs.allocations(spark, d)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_status_counts_sum_to_total(tables):
    roster, allocations = tables
    util = weekly_utilization(roster, allocations, YEAR)
    s = H.weekly_summary(util).groupBy("year", "month", "week_number").pivot("type").sum("headcount").fillna(0)
    bad = s.filter(F.col("Total Employees") != F.col("Allocated") + F.col("Not full Allocated") + F.col("IDLE"))
    assert bad.count() == 0
    assert _rows(H.total_headcount(weekly_capacity(roster, YEAR))) == _rows(
        util.groupBy("year", "month", "week_number").agg(F.count(F.lit(1)).alias("headcount")))


def test_one_week_equals_filtered_year(tables):
    roster, allocations = tables
    full = H.in_week(weekly_utilization(roster, allocations, YEAR), WEEK)
    assert _rows(full) == _rows(weekly_utilization(roster, allocations, YEAR, WEEK))


def test_repartitioning_changes_nothing(tables):
    roster, allocations = tables
    base = _rows(weekly_utilization(roster, allocations, YEAR))
    shuffled = weekly_utilization(roster.repartition(7), allocations.repartition(13, "project"), YEAR)
    assert _rows(shuffled) == base


def test_splitting_a_booking_changes_nothing(spark):
    roster = typed_roster(spark.createDataFrame(roster_rows("0,ana,,,,,"), RAW_ROSTER))
    whole = allocation_rows("0,ana,P1,2023-03-01,2023-03-31,8")
    split = allocation_rows("0,ana,P1,2023-03-01,2023-03-14,8\n1,ana,P1,2023-03-15,2023-03-31,8")
    a = weekly_utilization(roster, typed_allocations(spark.createDataFrame(whole, RAW_ALLOCATIONS)), YEAR)
    b = weekly_utilization(roster, typed_allocations(spark.createDataFrame(split, RAW_ALLOCATIONS)), YEAR)
    assert _rows(a) == _rows(b)


def test_inexact_float_hours_sum_exactly(spark):
    # Made-up bookings whose float sum is not exactly 8.
    roster = typed_roster(spark.createDataFrame(roster_rows("0,ana,,,,,"), RAW_ROSTER))
    text = "\n".join(f"{i},ana,P{i},2023-03-06,2023-03-10,{h}" for i, h in enumerate(["1.1", "6.1", "0.8"]))
    allocations = typed_allocations(spark.createDataFrame(allocation_rows(text), RAW_ALLOCATIONS))
    for parts in (1, 3):
        util = weekly_utilization(roster, allocations.repartition(parts), YEAR, ReportWeek(2023, 3, 2))
        assert [r.status for r in util.collect()] == ["Allocated"]


def test_time_of_day_is_dropped(spark):
    rows = roster_rows("0,ana,2023-03-06,,,,")
    timed = [rows[0][:5] + (dt.datetime(2023, 3, 6, 9, 0),) + rows[0][6:]]
    a = working_days(typed_roster(spark.createDataFrame(rows, RAW_ROSTER)), YEAR)
    b = working_days(typed_roster(spark.createDataFrame(timed, RAW_ROSTER)), YEAR)
    assert _rows(a) == _rows(b)


def test_approximate_headcount_within_tolerance(tables):
    roster, _ = tables
    wd = working_days(roster, YEAR)
    exact = {(r.year, r.month, r.week_number): r.headcount for r in H.total_headcount(weekly_capacity(roster, YEAR)).collect()}
    est = {(r.year, r.month, r.week_number): r.estimate for r in P.approx_total_headcount(wd).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_effort_percentiles_are_actual_values_near_the_rank(tables):
    roster, allocations = tables
    util = weekly_utilization(roster, allocations, YEAR)
    pct = {(r.year, r.month, r.week_number): r for r in P.effort_percentiles(util).collect()}
    efforts = {}
    for r in util.select("year", "month", "week_number", "effort").collect():
        efforts.setdefault((r.year, r.month, r.week_number), []).append(r.effort)
    import math
    for k, values in efforts.items():
        values.sort()
        n = len(values)
        assert pct[k].people == n
        for q, got in ((0.5, pct[k].p50), (0.9, pct[k].p90)):
            target = math.ceil(q * n)
            tol = max(1, math.floor(0.01 * n))
            window = values[max(0, target - 1 - tol): target + tol]
            assert got in window


def test_project_headcount_within_tolerance(spark, tables):
    _, allocations = tables
    est = {r.project: (r.estimate, r.bookings) for r in P.approx_project_headcount(allocations, YEAR).collect()}
    days = runs.allocation_days(spark, data_dir("sf0.001"))
    exact = days.groupBy("project").agg(F.countDistinct("username").alias("n"), F.countDistinct("booking_row_id").alias("b"))
    for r in exact.collect():
        e, b = est[r.project]
        assert abs(e - r.n) <= 0.05 * r.n and b == r.b
    assert len(est) == exact.count()
