"""Weekly headcounts and the long-form summary of the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffload.functions.calendar import WEEK_KEYS, ReportWeek
from staffload.functions.status import ALLOCATED, IDLE, NOT_FULL, SUMMARY_TYPES, TOTAL
from staffload.operators.sql_common import TYPED_INPUTS as _T


def in_week(df: DataFrame, week: ReportWeek | None) -> DataFrame:
    """Rows of one reporting week, or all rows when ``week`` is None."""
    if week is None:
        return df
    return df.filter(
        (F.col("year") == week.year) & (F.col("month") == week.month) & (F.col("week_number") == week.week_number)
    )


def status_headcount(utilization: DataFrame, status: str, week: ReportWeek | None = None) -> DataFrame:
    """People of one status per week; a week with nobody of it has no row.

    Utilization has one row per account and week, so counting rows counts
    distinct people.
    """
    return (
        in_week(utilization, week)
        .filter(F.col("status") == status)
        .groupBy(*WEEK_KEYS)
        .agg(F.count(F.lit(1)).alias("headcount"))
    )


def allocated_headcount(utilization: DataFrame, week: ReportWeek | None = None) -> DataFrame:
    return status_headcount(utilization, ALLOCATED, week)


def not_full_headcount(utilization: DataFrame, week: ReportWeek | None = None) -> DataFrame:
    return status_headcount(utilization, NOT_FULL, week)


def idle_headcount(utilization: DataFrame, week: ReportWeek | None = None) -> DataFrame:
    return status_headcount(utilization, IDLE, week)


def total_headcount(capacity: DataFrame, week: ReportWeek | None = None) -> DataFrame:
    """People with at least one working day per week.

    ``capacity`` is one row per account and week with working days (from
    ``weekly_capacity`` or ``weekly_utilization``); bookings play no part.
    """
    return in_week(capacity, week).groupBy(*WEEK_KEYS).agg(F.count(F.lit(1)).alias("headcount"))


def weekly_summary(utilization: DataFrame, week: ReportWeek | None = None) -> DataFrame:
    """Total people and people per status in long form, sparse.

    One aggregation per week counts all people and each status at once; the
    counts are then unpivoted and zero counts dropped, so utilization is
    read once and shuffled only as partial counts per week.
    """
    def count_of(status: str):
        return F.count(F.when(F.col("status") == status, F.lit(1)))

    counts = in_week(utilization, week).groupBy(*WEEK_KEYS).agg(
        F.count(F.lit(1)).alias(TOTAL), *[count_of(s).alias(s) for s in (ALLOCATED, NOT_FULL, IDLE)]
    )
    long = F.explode(F.array(*[
        F.struct(F.lit(t).alias("type"), F.col(f"`{t}`").alias("headcount")) for t in SUMMARY_TYPES
    ])).alias("c")
    return (
        counts.select(*WEEK_KEYS, long)
        .select(*WEEK_KEYS, "c.type", F.col("c.headcount").cast("bigint").alias("headcount"))
        .filter(F.col("headcount") > 0)
    )


def summary_order(type_col="type"):
    """Sort key giving the written order Total Employees, Allocated, Not full Allocated, IDLE."""
    expr = F.lit(len(SUMMARY_TYPES))
    for i, t in reversed(list(enumerate(SUMMARY_TYPES))):
        expr = F.when(F.col(type_col) == t, F.lit(i)).otherwise(expr)
    return expr


# Reference SQL (DuckDB, over the raw tables).
def _status_sql(status: str, where: str = "") -> str:
    return _T + f"""
SELECT year, month, week_number, CAST(COUNT(DISTINCT acc) AS BIGINT) AS headcount
FROM wu WHERE status = '{status}' {where} GROUP BY year, month, week_number"""


_FLAGSHIP = "AND year = 2023 AND month = 6 AND week_number = 3"
ALLOCATED_HEADCOUNT_SQL = _status_sql(ALLOCATED)
NOT_FULL_HEADCOUNT_SQL = _status_sql(NOT_FULL)
IDLE_HEADCOUNT_SQL = _status_sql(IDLE)
ALLOCATED_HEADCOUNT_FLAGSHIP_WEEK_SQL = _status_sql(ALLOCATED, _FLAGSHIP)
NOT_FULL_HEADCOUNT_FLAGSHIP_WEEK_SQL = _status_sql(NOT_FULL, _FLAGSHIP)
IDLE_HEADCOUNT_FLAGSHIP_WEEK_SQL = _status_sql(IDLE, _FLAGSHIP)
TOTAL_HEADCOUNT_SQL = _T + """
SELECT year, month, week_number, CAST(COUNT(DISTINCT acc) AS BIGINT) AS headcount
FROM wdays GROUP BY year, month, week_number"""
TOTAL_HEADCOUNT_FLAGSHIP_WEEK_SQL = _T + """
SELECT year, month, week_number, CAST(COUNT(DISTINCT acc) AS BIGINT) AS headcount
FROM wdays WHERE year = 2023 AND month = 6 AND week_number = 3 GROUP BY year, month, week_number"""
_SUMMARY_BODY = """
SELECT year, month, week_number, 'Total Employees' AS type, CAST(COUNT(DISTINCT acc) AS BIGINT) AS headcount
FROM wdays {w} GROUP BY year, month, week_number
UNION ALL
SELECT year, month, week_number, status AS type, CAST(COUNT(DISTINCT acc) AS BIGINT) AS headcount
FROM wu {w} GROUP BY year, month, week_number, status"""
WEEKLY_SUMMARY_SQL = _T + _SUMMARY_BODY.format(w="")
WEEKLY_SUMMARY_FLAGSHIP_WEEK_SQL = _T + _SUMMARY_BODY.format(w="WHERE year = 2023 AND month = 6 AND week_number = 3")
