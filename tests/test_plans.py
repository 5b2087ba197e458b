"""Physical plan checks: built-in expressions only, no cartesian products, pruned scans."""

import re

import pytest

from conftest import data_dir
from staffload.plans import runs

BUILT_IN_ONLY = [
    "membership_days", "leave_days", "working_days", "allocation_days", "employee_directory", "daily_hours",
    "weekly_utilization", "allocation_calendar", "allocated_headcount_for_week", "total_headcount",
    "weekly_summary", "weekly_summary_for_week", "allocated_list", "not_full_list", "idle_list",
    "overbooked_weeks", "top_booked_people", "monthly_utilization", "project_weekly_hours", "ignored_hours",
    "overlapping_spells", "merged_membership_spells", "validate_allocations", "ingest_allocation_sheets",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BUILT_IN_ONLY)
def test_no_python_and_no_cartesian_product(spark, name):
    plan = plan_of(getattr(runs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_weekly_utilization_shuffles_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(runs.weekly_utilization(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = [line.split("Exchange ")[1].split(", ENSURE")[0] for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Intervals are shuffled once, as sums; only the sums then move to their account.
    assert [re.sub(r"#\d+", "", x) for x in exchanges] == ["hashpartitioning(acc, 8)", "hashpartitioning(acc, week, 8)"]
    assert "partial_sum" in plan


def test_weeks_of_a_spell_are_opened_after_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(runs.weekly_utilization(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    ahead, *shuffled = plan.split("Exchange hashpartitioning")
    assert "sequence(" in ahead and not any("sequence(" in part for part in shuffled)


def joins_of(spark, make) -> list[str]:
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return [re.sub(r"#\d+L?", "", line) for line in plan_of(make()).splitlines() if "Join" in line]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_weeks_of_a_small_roster_are_not_broadcast_to_project_hours(spark):
    joins = joins_of(spark, lambda: runs.project_weekly_hours(spark, data_dir("sf0.001")))
    assert len(joins) == 1 and "SortMergeJoin [acc, year, month, week_number]" in joins[0]


def test_keys_of_a_small_roster_are_not_broadcast_to_unknown_usernames(spark):
    joins = joins_of(spark, lambda: runs.account_suggestions(spark, data_dir("sf0.001")))
    assert [x for x in joins if "SortMergeJoin [key]" in x] and not [x for x in joins if "BroadcastHashJoin [key]" in x]


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(runs.total_headcount(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<acc:string,member_from:timestamp_ntz,member_to:timestamp_ntz>" in plan
    assert "ReadSchema: struct<acc:string,off_type:string,off_from:timestamp_ntz,off_to:timestamp_ntz>" in plan
    assert "PushedFilters: [IsNotNull(off_from), IsNotNull(off_to)]" in plan
    assert "name:string" not in plan


def test_top_people_limit_runs_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(runs.top_booked_people(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["weekly_summary_for_week", "allocated_list", "idle_headcount_for_week"])
def test_one_week_reads_only_bookings_that_touch_it(spark, name):
    plan = getattr(runs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "from_date" in line]
    assert pushed and all("LessThan(from_date,2023-06-17T00:00)" in x and "GreaterThanOrEqual(to_date,2023-06-12T00:00)" in x for x in pushed)


def test_late_bookings_shuffle_weekly_sums_only(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(runs.late_bookings(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["allocated_list", "not_full_list"])
def test_notes_are_fetched_for_first_bookings_only(spark, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(getattr(runs, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    aggregates = [line for line in plan.splitlines() if "Aggregate(" in line]
    assert aggregates and "note" in plan and not any("note" in line for line in aggregates)


def test_daily_hours_shuffle_weeks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(runs.daily_hours(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1 and "hashpartitioning(username" in plan and "monday" in plan.split("Exchange")[1]


def test_idle_streaks_run_as_compiled_code(spark, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        runs.idle_streaks(spark, data_dir("sf0.001")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Java interprets longer methods instead of compiling them.
    assert sizes and max(sizes) <= 8000
