"""The report on a hand-made roster and booking list whose results were worked out by hand."""

import pytest

from fixtures import dec, golden_allocations, golden_roster
from staffload.functions.calendar import Period, ReportWeek
from staffload.operators import headcounts as H
from staffload.operators.utilization import weekly_utilization

WEEK = ReportWeek(2023, 3, 2)
YEAR = Period.year(2023)

EXPECTED = {
    "ana": (40, 5, "Allocated"), "bo": (40, 5, "Allocated"), "cy": (20, 5, "Not full Allocated"),
    "di": (60, 5, "Not full Allocated"), "ed": (0, 5, "IDLE"), "flo": (24, 3, "Allocated"),
    "hal": (16, 2, "Allocated"), "ivy": (40, 5, "Allocated"), "jo": (32, 7, "Not full Allocated"),
    "lee": (0, 5, "IDLE"), "max": (64, 8, "Allocated"),
}


@pytest.fixture(scope="module")
def inputs(spark):
    return golden_roster(spark), golden_allocations(spark)


@pytest.mark.parametrize("week", [None, WEEK])
def test_weekly_utilization(inputs, week):
    roster, allocations = inputs
    util = H.in_week(weekly_utilization(roster, allocations, YEAR, week), WEEK).collect()
    got = {r.acc: (r.hours, r.working_days, r.status) for r in util}
    assert got == {a: (dec(h), d, s) for a, (h, d, s) in EXPECTED.items()}
    jo = next(r for r in util if r.acc == "jo")
    assert jo.effort == pytest.approx(32 / 56)


def test_sparse_summary(inputs):
    roster, allocations = inputs
    week = ReportWeek(2023, 5, 1)
    summary = {r.type: r.headcount for r in H.weekly_summary(weekly_utilization(roster, allocations, YEAR, week), week).collect()}
    assert summary == {"Total Employees": 12, "IDLE": 12}


@pytest.mark.parametrize("month,week", [(0, 1), (13, 1), (3, 0), (3, 7)])
def test_week_out_of_range_is_an_error(month, week):
    with pytest.raises(ValueError):
        ReportWeek(2023, month, week)
