"""One function per report query, each taking (spark, data_dir).

``data_dir`` is a folder holding ``roster.parquet``, ``allocations.parquet``
and ``sheet_rows.parquet``.  Week-scoped queries use the report's chosen
week, month 6 and week 3 of 2023 (12 to 16 June), unless told otherwise.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffload.functions.calendar import Period, ReportWeek
from staffload.operators import adjusted as J
from staffload.operators import analytics as A
from staffload.operators import approx as P
from staffload.operators import days as D
from staffload.operators import forecast as F_
from staffload.operators import daylevel as X
from staffload.operators import headcounts as H
from staffload.operators import lists as L
from staffload.operators import matching as M
from staffload.operators import planning as N
from staffload.operators import quality as Q
from staffload.operators import trends as G
from staffload.operators import utilization as U
from staffload.plans import people as E
from staffload.plans import report as R
from staffload.plans import shareable as C
from staffload.session import reliable, run_dir
from staffload.sources import sheets as S
from staffload.sources.schemas import ALLOCATION_COLUMNS, check_columns
from staffload.sources.sinks import read_dataset, write_dataset
from staffload.sources.tables import read_allocations, read_holidays, read_roster

REPORT_YEAR = Period.year(2023)


def chosen_week(month: int = 6, week_number: int = 3, year: int = 2023) -> ReportWeek:
    return ReportWeek(year, month, week_number)


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_roster(spark, f"{data_dir}/roster.parquet")


def allocations(spark: SparkSession, data_dir: str, week: ReportWeek | None = None) -> DataFrame:
    """All bookings, or those that touch one reporting week."""
    return read_allocations(spark, f"{data_dir}/allocations.parquet", during=week and week.days())


def utilization(spark: SparkSession, data_dir: str, week: ReportWeek | None = None) -> DataFrame:
    return U.weekly_utilization(roster(spark, data_dir), allocations(spark, data_dir, week), REPORT_YEAR, week)


def read_roster_table(spark, data_dir):
    return roster(spark, data_dir)


def read_allocations_table(spark, data_dir):
    return allocations(spark, data_dir)


def membership_days(spark, data_dir):
    return D.membership_days(roster(spark, data_dir), REPORT_YEAR)


def leave_days(spark, data_dir):
    return D.leave_days(roster(spark, data_dir), REPORT_YEAR)


def working_days(spark, data_dir):
    return D.working_days(roster(spark, data_dir), REPORT_YEAR)


def allocation_days(spark, data_dir):
    return D.allocation_days(allocations(spark, data_dir), REPORT_YEAR)


def employee_directory(spark, data_dir):
    return L.employee_directory(roster(spark, data_dir))


def daily_hours(spark, data_dir):
    return D.daily_hours(allocations(spark, data_dir), REPORT_YEAR)


def weekly_utilization(spark, data_dir):
    return utilization(spark, data_dir)


def allocation_calendar(spark, data_dir):
    return D.allocation_calendar(allocations(spark, data_dir), REPORT_YEAR)


def allocated_headcount(spark, data_dir):
    return H.allocated_headcount(utilization(spark, data_dir))


def allocated_headcount_for_week(spark, data_dir, month=6, week_number=3):
    week = chosen_week(month, week_number)
    return H.allocated_headcount(utilization(spark, data_dir, week), week)


def not_full_headcount(spark, data_dir):
    return H.not_full_headcount(utilization(spark, data_dir))


def not_full_headcount_for_week(spark, data_dir, month=6, week_number=3):
    week = chosen_week(month, week_number)
    return H.not_full_headcount(utilization(spark, data_dir, week), week)


def idle_headcount(spark, data_dir):
    return H.idle_headcount(utilization(spark, data_dir))


def idle_headcount_for_week(spark, data_dir, month=6, week_number=3):
    week = chosen_week(month, week_number)
    return H.idle_headcount(utilization(spark, data_dir, week), week)


def total_headcount(spark, data_dir):
    return H.total_headcount(U.weekly_capacity(roster(spark, data_dir), REPORT_YEAR))


def total_headcount_for_week(spark, data_dir, month=6, week_number=3):
    week = chosen_week(month, week_number)
    return H.total_headcount(U.weekly_capacity(roster(spark, data_dir), REPORT_YEAR, week), week)


def weekly_summary(spark, data_dir):
    return H.weekly_summary(utilization(spark, data_dir))


def weekly_summary_for_week(spark, data_dir, month=6, week_number=3):
    week = chosen_week(month, week_number)
    return H.weekly_summary(utilization(spark, data_dir, week), week)


def allocated_list(spark, data_dir, month=6, week_number=3):
    week = chosen_week(month, week_number)
    return L.allocated_list(
        allocations(spark, data_dir, week), roster(spark, data_dir), utilization(spark, data_dir, week), week, REPORT_YEAR
    )


def not_full_list(spark, data_dir, month=6, week_number=3):
    week = chosen_week(month, week_number)
    return L.not_full_list(allocations(spark, data_dir, week), utilization(spark, data_dir, week), week, REPORT_YEAR)


def idle_list(spark, data_dir, month=6, week_number=3):
    week = chosen_week(month, week_number)
    return L.idle_list(roster(spark, data_dir), utilization(spark, data_dir, week), week)


AS_OF_CUTOFF = dt.datetime(2023, 6, 19)
CROSS_YEAR_PERIOD = Period.of("2023-07-01", "2024-03-31")


def leave_days_by_week(spark, data_dir):
    return X.leave_days_by_week(roster(spark, data_dir), REPORT_YEAR)


def overbooked_weeks(spark, data_dir):
    return A.overbooked_weeks(utilization(spark, data_dir))


def top_booked_people(spark, data_dir):
    return A.top_booked_people(utilization(spark, data_dir), 10)


def monthly_utilization(spark, data_dir):
    return A.monthly_utilization(utilization(spark, data_dir))


def person_year_summary(spark, data_dir):
    return A.person_year_summary(utilization(spark, data_dir))


def idle_streaks(spark, data_dir):
    return A.idle_streaks(utilization(spark, data_dir), A.report_weeks(spark, REPORT_YEAR))


def status_transitions(spark, data_dir):
    return A.status_transitions(utilization(spark, data_dir), A.report_weeks(spark, REPORT_YEAR))


def utilization_as_of(spark, data_dir, cutoff=AS_OF_CUTOFF):
    return A.utilization_as_of(roster(spark, data_dir), allocations(spark, data_dir), cutoff, REPORT_YEAR)


def utilization_by_branch(spark, data_dir):
    return A.utilization_by_attribute(utilization(spark, data_dir), roster(spark, data_dir), "branch")


def utilization_by_job_title(spark, data_dir):
    return A.utilization_by_attribute(utilization(spark, data_dir), roster(spark, data_dir), "job_title")


def org_capacity_by_week(spark, data_dir):
    return A.org_capacity_by_week(utilization(spark, data_dir))


def project_weekly_hours(spark, data_dir):
    return X.project_weekly_hours(roster(spark, data_dir), allocations(spark, data_dir), REPORT_YEAR)


def ignored_hours(spark, data_dir):
    return X.ignored_hours(roster(spark, data_dir), allocations(spark, data_dir), REPORT_YEAR)


def late_bookings(spark, data_dir):
    return X.late_bookings(allocations(spark, data_dir), REPORT_YEAR)


def weekly_utilization_for_period(spark, data_dir, period=CROSS_YEAR_PERIOD):
    return U.weekly_utilization(roster(spark, data_dir), allocations(spark, data_dir), period)


def overbooked_days(spark, data_dir):
    return X.overbooked_days(roster(spark, data_dir), allocations(spark, data_dir), REPORT_YEAR)


def unbooked_working_days(spark, data_dir):
    return X.unbooked_working_days(roster(spark, data_dir), allocations(spark, data_dir), REPORT_YEAR)


def quarantined(spark, found, out):
    """Store validation findings and, as the quarantine, the invalid ones; returns all as stored."""
    write_dataset(found, f"{out}/findings", partition_by=[], replace="all")
    findings = read_dataset(spark, f"{out}/findings", found.schema)
    write_dataset(findings.where("severity = 'invalid'"), f"{out}/quarantine", partition_by=[], replace="all")
    return findings


def validate_roster(spark, data_dir, out=None):
    return quarantined(spark, Q.validate_roster(roster(spark, data_dir)), out or run_dir(spark, "validate_roster"))


def validate_allocations(spark, data_dir, out=None):
    found = Q.validate_allocations(allocations(spark, data_dir), roster(spark, data_dir))
    return quarantined(spark, found, out or run_dir(spark, "validate_allocations"))


def unmatched_bookings(spark, data_dir):
    return Q.unmatched_bookings(allocations(spark, data_dir), roster(spark, data_dir), REPORT_YEAR)


def account_case_variants(spark, data_dir):
    return Q.account_case_variants(roster(spark, data_dir), allocations(spark, data_dir))


def overlapping_spells(spark, data_dir):
    return Q.overlapping_spells(roster(spark, data_dir), REPORT_YEAR)


def repeated_bookings(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/allocations.parquet")
    check_columns(raw, ALLOCATION_COLUMNS, "allocations")
    return Q.repeated_bookings(raw)


def merged_membership_spells(spark, data_dir):
    return Q.merged_membership_spells(roster(spark, data_dir), REPORT_YEAR)


def directory_conflicts(spark, data_dir):
    return Q.directory_conflicts(roster(spark, data_dir))


def approx_total_headcount(spark, data_dir):
    return P.approx_total_headcount(U.weekly_capacity(roster(spark, data_dir), REPORT_YEAR))


def effort_percentiles(spark, data_dir):
    return P.effort_percentiles(utilization(spark, data_dir))


def approx_project_headcount(spark, data_dir):
    return P.approx_project_headcount(allocations(spark, data_dir), REPORT_YEAR)


def sheet_rows(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sheet_rows.parquet")


def written_rows(spark, ingested, out):
    """Store an ingest's typed rows, quarantine and rejected files; returns the rows as stored."""
    S.write_ingested(ingested, out)
    return read_dataset(spark, f"{out}/rows", ingested.rows.schema)


def ingest_roster_sheets(spark, data_dir, out=None):
    return written_rows(spark, S.ingest_roster_sheets(sheet_rows(spark, data_dir)), out or run_dir(spark, "roster_sheets"))


def ingest_allocation_sheets(spark, data_dir, out=None):
    ingested = S.ingest_allocation_sheets(sheet_rows(spark, data_dir))
    return written_rows(spark, ingested, out or run_dir(spark, "allocation_sheets"))


def calendar_for_period(spark, data_dir):
    """The weekday calendar from the first to the last booked day."""
    first, last = allocations(spark, data_dir).agg(F.min("from_date"), F.max("to_date")).first()
    period = Period(first, last) if first and last else Period(dt.date(2023, 1, 2), dt.date(2023, 1, 1))
    return D.work_calendar(spark, period)


# Reference SQL (DuckDB, over the raw tables).
CALENDAR_FOR_PERIOD_SQL = """
SELECT d AS day, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(datediff('day', date_trunc('week', date_trunc('month', d) + INTERVAL 2 DAY), date_trunc('week', d)) / 7 + 1 AS INTEGER) AS week_number
FROM (SELECT CAST(unnest(generate_series(CAST(min(from_date) AS DATE), CAST(max(to_date) AS DATE), INTERVAL 1 DAY)) AS DATE) AS d FROM allocations)
WHERE isodow(d) < 6"""


def weekly_report(spark, data_dir, month=6, week_number=3):
    return R.weekly_report(
        spark, f"{data_dir}/roster.parquet", f"{data_dir}/allocations.parquet",
        run_dir(spark, "weekly_report"), chosen_week(month, week_number),
    )


def refresh_utilization_table(spark, data_dir):
    return R.refresh_utilization_table(
        spark, f"{data_dir}/roster.parquet", f"{data_dir}/allocations.parquet",
        run_dir(spark, "refresh_utilization_table"), REPORT_YEAR,
    )


def report_backfill(spark, data_dir):
    return R.report_backfill(
        spark, f"{data_dir}/roster.parquet", f"{data_dir}/allocations.parquet",
        run_dir(spark, "report_backfill"), REPORT_YEAR,
    )


def write_report(spark, data_dir, month=6, week_number=3, fmt="parquet"):
    week = chosen_week(month, week_number)
    out = run_dir(spark, f"write_report_{fmt}")
    report = R.build_report(roster(spark, data_dir), allocations(spark, data_dir, week), week, REPORT_YEAR)
    schemas = R.write_report(report, out, fmt, week)
    return R.written_counts(spark, out, schemas, fmt, week)


def idle_forecast(spark, data_dir):
    """Who is idle in each week of the report year and in the first week after it."""
    period = Period(REPORT_YEAR.start, chosen_week(1, 1, REPORT_YEAR.end.year + 1).days().end)
    people, booked = roster(spark, data_dir), allocations(spark, data_dir)
    util = U.weekly_utilization(people, booked, period, known=F_.known_bookings(booked))
    return F_.idle_forecast(util, A.report_weeks(spark, period))


def bench_weeks(spark, data_dir):
    return X.bench_weeks(roster(spark, data_dir), allocations(spark, data_dir), REPORT_YEAR)


def project_assignments(spark, data_dir):
    return N.project_assignments(allocations(spark, data_dir), REPORT_YEAR)


def availability_windows(spark, data_dir):
    return N.availability_windows(roster(spark, data_dir), allocations(spark, data_dir), REPORT_YEAR)


def restated_weeks(spark, data_dir):
    return N.restated_weeks(roster(spark, data_dir), allocations(spark, data_dir), REPORT_YEAR)


def project_conflicts(spark, data_dir):
    return N.project_conflicts(roster(spark, data_dir), allocations(spark, data_dir), REPORT_YEAR)


def account_suggestions(spark, data_dir):
    return N.account_suggestions(allocations(spark, data_dir), roster(spark, data_dir), REPORT_YEAR)


def staffing_proposals(spark, data_dir):
    return M.staffing_proposals(roster(spark, data_dir), allocations(spark, data_dir), REPORT_YEAR)


def workload_levelling(spark, data_dir):
    return M.workload_levelling(roster(spark, data_dir), allocations(spark, data_dir), REPORT_YEAR)


def people_over_any_period(spark, data_dir):
    """Write the table of people seen per week, then answer every period of the report year from it."""
    path = run_dir(spark, "people_seen")
    E.write_people_seen(utilization(spark, data_dir), path)
    return E.people_over_any_period(E.read_people_seen(spark, path), REPORT_YEAR).drop("from_year", "to_year")


def utilization_cube(spark, data_dir):
    return A.utilization_cube(utilization(spark, data_dir), roster(spark, data_dir))


def holiday_report(spark, data_dir, out=None):
    """Utilization without public holidays; its headcounts are stored as a summary."""
    holidays = read_holidays(spark, f"{data_dir}/holidays.parquet")
    util = reliable(J.holiday_utilization(roster(spark, data_dir), allocations(spark, data_dir), holidays, REPORT_YEAR))
    out = out or run_dir(spark, "holiday_report")
    write_dataset(H.weekly_summary(util), f"{out}/summary", sort_by=[H.summary_order()], replace="all")
    return util


def repaired_report(spark, data_dir, out=None):
    """Utilization per person with misspelled accounts repaired; the changed texts are stored as a list."""
    people, booked = roster(spark, data_dir), allocations(spark, data_dir)
    repairs = reliable(J.account_repairs(people, booked))
    changed = J.changed_accounts(people, booked, repairs)
    write_dataset(changed, f"{out or run_dir(spark, 'repaired_report')}/changed_accounts", partition_by=[], replace="all")
    return J.repaired_utilization(people, booked, repairs, REPORT_YEAR)


def utilization_shifts(spark, data_dir):
    return G.utilization_shifts(utilization(spark, data_dir), roster(spark, data_dir))


def project_outlook(spark, data_dir, cutoff=dt.datetime(2023, 6, 19)):
    return G.project_outlook(allocations(spark, data_dir), cutoff)


def shareable_copy(spark, data_dir, secret=None, out=None):
    """Store copies of roster and bookings without personal data; returns the bookings as stored.

    Without a ``secret`` each run draws its own, so codes of two copies can't be matched.
    """
    secret, out = secret or secrets.token_bytes(32), out or run_dir(spark, "shareable_copy")
    write_dataset(C.shareable_roster(roster(spark, data_dir), secret), f"{out}/roster", partition_by=[], replace="all")
    booked = C.shareable_bookings(allocations(spark, data_dir), secret)
    write_dataset(booked, f"{out}/allocations", partition_by=[], replace="all")
    return read_dataset(spark, f"{out}/allocations", booked.schema)
