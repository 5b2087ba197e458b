"""Views over weekly utilization: over-booking, rankings, months, years, groups.

All of them start from the one-row-per-account-and-week utilization table,
so any per-account state is bounded by the number of weeks in the period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffload.functions.calendar import HOURS_PER_DAY, WEEK_KEYS, Period
from staffload.functions.status import ALLOCATED, HOURS_TYPE, IDLE, NOT_FULL, capacity, effort, status
from staffload.operators.lists import first_directory_rows
from staffload.operators.sql_common import TYPED_INPUTS as _T
from staffload.operators.sql_common import typed_inputs
from staffload.operators.utilization import weekly_utilization

CUBE_COLUMNS = ["branch", "job_title", "status"]


def overbooked_weeks(utilization: DataFrame) -> DataFrame:
    """Person-weeks with more hours than capacity, with the excess."""
    cap = capacity(F.col("working_days"))
    return utilization.filter(F.col("hours") > cap).select(
        "acc", *WEEK_KEYS, "hours", "working_days", "effort",
        (F.col("hours") - cap).cast("decimal(23,4)").alias("excess_hours"),
    )


def top_booked_people(utilization: DataFrame, k: int = 10) -> DataFrame:
    """The k people with the most hours per week; ties by account in code-point order.

    ``row_number() <= k`` lets Spark keep only k rows per week on each map
    task before the shuffle, so a week never gathers all its people.
    """
    w = Window.partitionBy(*WEEK_KEYS).orderBy(F.col("hours").desc(), F.col("acc").asc())
    return (
        utilization.select(*WEEK_KEYS, "acc", "hours", "effort", F.row_number().over(w).alias("rank"))
        .filter(F.col("rank") <= k)
        .select(*WEEK_KEYS, F.col("rank").cast("int").alias("rank"), "acc", "hours", "effort")
    )


def _totals(df: DataFrame, keys: list[str], hours_per_day: int = HOURS_PER_DAY) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.sum("hours").cast(HOURS_TYPE).alias("hours"), F.sum("working_days").cast("bigint").alias("working_days")
    )
    return agg


def monthly_utilization(utilization: DataFrame, hours_per_day: int = HOURS_PER_DAY) -> DataFrame:
    """Per account and month: summed hours and working days, effort and status of the totals."""
    m = _totals(utilization, ["acc", "year", "month"])
    return m.select(
        "acc", "year", "month", "hours", "working_days",
        effort(F.col("hours"), F.col("working_days"), hours_per_day).alias("effort"),
        status(F.col("hours"), F.col("working_days"), hours_per_day).alias("status"),
    )


def person_year_summary(utilization: DataFrame, hours_per_day: int = HOURS_PER_DAY) -> DataFrame:
    """Per account: weeks in each status, yearly hours, working days and effort."""
    def weeks(s):
        return F.count(F.when(F.col("status") == s, F.lit(1))).cast("bigint")

    y = utilization.groupBy("acc").agg(
        weeks(ALLOCATED).alias("weeks_allocated"),
        weeks(NOT_FULL).alias("weeks_not_full"),
        weeks(IDLE).alias("weeks_idle"),
        F.sum("hours").cast(HOURS_TYPE).alias("hours"),
        F.sum("working_days").cast("bigint").alias("working_days"),
    )
    return y.select("*", effort(F.col("hours"), F.col("working_days"), hours_per_day).alias("effort"))


def org_capacity_by_week(utilization: DataFrame) -> DataFrame:
    """Organisation-wide capacity, booked and over-booked hours per week."""
    excess = F.col("hours") - capacity(F.col("working_days"))
    w = utilization.groupBy(*WEEK_KEYS).agg(
        F.count(F.lit(1)).alias("people"),
        (F.sum("working_days") * F.lit(HOURS_PER_DAY)).cast(HOURS_TYPE).alias("capacity_hours"),
        F.sum("hours").cast(HOURS_TYPE).alias("booked_hours"),
        F.coalesce(F.sum(F.when(excess > 0, excess)), F.lit(0)).cast("decimal(23,4)").alias("overbooked_hours"),
    )
    return w.select(
        "*", (F.col("booked_hours").cast("double") / F.col("capacity_hours").cast("double")).alias("rate")
    )


def utilization_by_attribute(utilization: DataFrame, roster: DataFrame, attribute: str) -> DataFrame:
    """Weekly people, hours and working days per value of a directory column and status.

    The value comes from the account's first roster row, exactly as read;
    null is a group of its own.
    """
    first = first_directory_rows(roster).select("acc", attribute)
    return (
        utilization.join(first, "acc", "left")
        .groupBy(attribute, *WEEK_KEYS, "status")
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.sum("hours").cast(HOURS_TYPE).alias("hours"),
            F.sum("working_days").cast("bigint").alias("working_days"),
        )
    )


def utilization_cube(utilization: DataFrame, roster: DataFrame) -> DataFrame:
    """Weekly people, hours and working days by branch, job title and status, with every subtotal.

    ``subtotal_over`` lists the columns that a row adds up over; they are null in it. A null
    elsewhere is a value of its own. Branch and job title are those of the account's first
    roster row. All groupings come from one pass over the utilization table.
    """
    first = first_directory_rows(roster).select("acc", *CUBE_COLUMNS[:2])
    rows = utilization.join(first, "acc", "left")
    sets = [[*WEEK_KEYS, *(c for k, c in enumerate(CUBE_COLUMNS) if mask >> k & 1)] for mask in range(1 << len(CUBE_COLUMNS))]
    over = F.concat_ws(",", *[F.when(F.grouping(c) == 1, c) for c in CUBE_COLUMNS])
    return rows.groupingSets([[F.col(c) for c in cols] for cols in sets], *WEEK_KEYS, *CUBE_COLUMNS).agg(
        over.alias("subtotal_over"),
        F.count(F.lit(1)).alias("people"),
        F.sum("hours").cast(HOURS_TYPE).alias("hours"),
        F.sum("working_days").cast("bigint").alias("working_days"),
    )


def last_complete_day(cutoff: dt.datetime | dt.date) -> dt.date:
    """The last day of the last reporting week that ends before the cutoff's date."""
    cut = cutoff.date() if isinstance(cutoff, dt.datetime) else cutoff
    d = cut - dt.timedelta(days=1)
    while True:
        friday = d - dt.timedelta(days=d.weekday()) + dt.timedelta(days=4)
        nxt = dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)
        if min(friday, nxt - dt.timedelta(days=1)) < cut:
            return d
        d -= dt.timedelta(days=1)


def utilization_as_of(
    roster: DataFrame, allocations: DataFrame, cutoff: dt.datetime, period: Period | None = None
) -> DataFrame:
    """Weekly utilization as known at the cutoff: bookings entered before it, weeks ended before it."""
    period = period or Period.year()
    known = allocations.filter(F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz"))
    upto = Period(period.start, min(period.end, last_complete_day(cutoff)))
    return weekly_utilization(roster, known, upto)


def report_weeks(spark, period: Period | None = None) -> DataFrame:
    """The reporting weeks of the period in order, with their position ``week_index`` (1-based).

    Derived from the period's dates alone (a few dozen rows per year), so it
    is safe to broadcast whatever the size of the data.
    """
    period = period or Period.year()
    weeks: dict[tuple[int, int, int], dt.date] = {}
    day = period.start
    while day <= period.end:
        if day.weekday() < 5:
            third = dt.date(day.year, day.month, 3)
            first_monday = third - dt.timedelta(days=third.weekday())
            monday = day - dt.timedelta(days=day.weekday())
            key = (day.year, day.month, (monday - first_monday).days // 7 + 1)
            weeks[key] = max(weeks.get(key, day), day)
        day += dt.timedelta(days=1)
    rows = [(*k, weeks[k], i + 1) for i, k in enumerate(sorted(weeks))]
    return spark.createDataFrame(rows, "year int, month int, week_number int, last_day date, week_index int")


def status_transitions(utilization: DataFrame, weeks: DataFrame) -> DataFrame:
    """People per (week, previous status, status) between consecutive reporting weeks.

    The previous week's row comes from ``lag`` over the account's weeks in
    order; a window partition holds one row per reporting week at most.
    """
    u = utilization.join(F.broadcast(weeks.select(*WEEK_KEYS, "week_index")), WEEK_KEYS)
    w = Window.partitionBy("acc").orderBy("week_index")
    paired = u.select(
        *WEEK_KEYS, "week_index", F.col("status").alias("to_status"),
        F.lag("status").over(w).alias("from_status"), F.lag("week_index").over(w).alias("prev_index"),
    )
    return (
        paired.filter(F.col("prev_index") == F.col("week_index") - 1)
        .groupBy(*WEEK_KEYS, "from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("people"))
    )


def idle_streaks(utilization: DataFrame, weeks: DataFrame) -> DataFrame:
    """Per account with an idle week: its longest run of consecutive idle weeks and the run count.

    Gaps and islands over the account's idle weeks; a window holds at most
    one row per reporting week of the period.
    """
    # Hours of 0 are what IDLE means; comparing the label works the hours out twice, in code too long to be compiled.
    idle = utilization.filter(F.col("hours") == 0).join(
        F.broadcast(weeks.select(*WEEK_KEYS, "week_index")), WEEK_KEYS
    )
    w = Window.partitionBy("acc").orderBy("week_index")
    runs = (
        idle.select("acc", "week_index", "month", "week_number",
                    (F.col("week_index") - F.row_number().over(w)).alias("island"))
        .groupBy("acc", "island")
        .agg(F.count(F.lit(1)).alias("length"), F.min(F.struct("week_index", "month", "week_number")).alias("start"))
    )
    best = F.min(F.struct((-F.col("length")).alias("neg"), F.col("start.week_index").alias("wi"),
                          F.col("start.month").alias("m"), F.col("start.week_number").alias("w")))
    return runs.groupBy("acc").agg(best.alias("b"), F.count(F.lit(1)).alias("runs")).select(
        "acc",
        (-F.col("b.neg")).cast("int").alias("longest_weeks"),
        F.col("b.m").cast("int").alias("start_month"),
        F.col("b.w").cast("int").alias("start_week"),
        F.col("runs").cast("int").alias("runs"),
    )


# Reference SQL (DuckDB, over the raw tables).
OVERBOOKED_WEEKS_SQL = _T + """
SELECT acc, year, month, week_number, hours, working_days, effort,
       CAST(hours - 8 * working_days AS DECIMAL(23,4)) AS excess_hours
FROM wu WHERE hours > 8 * working_days"""
TOP_BOOKED_PEOPLE_SQL = _T + """
SELECT year, month, week_number, CAST(rank AS INTEGER) AS rank, acc, hours, effort FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year, month, week_number ORDER BY hours DESC, acc ASC) AS rank
  FROM wu) WHERE rank <= 10"""
MONTHLY_UTILIZATION_SQL = _T + """
SELECT acc, year, month, hours, working_days,
       CAST(hours AS DOUBLE) / CAST(8 * working_days AS DOUBLE) AS effort,
       CASE WHEN hours = 0 THEN 'IDLE' WHEN hours = 8 * working_days THEN 'Allocated'
            ELSE 'Not full Allocated' END AS status
FROM (SELECT acc, year, month, CAST(SUM(hours) AS DECIMAL(22,4)) AS hours,
             CAST(SUM(working_days) AS BIGINT) AS working_days
      FROM wu GROUP BY acc, year, month)"""
PERSON_YEAR_SUMMARY_SQL = _T + """
SELECT acc,
       CAST(COUNT(*) FILTER (WHERE status = 'Allocated') AS BIGINT) AS weeks_allocated,
       CAST(COUNT(*) FILTER (WHERE status = 'Not full Allocated') AS BIGINT) AS weeks_not_full,
       CAST(COUNT(*) FILTER (WHERE status = 'IDLE') AS BIGINT) AS weeks_idle,
       CAST(SUM(hours) AS DECIMAL(22,4)) AS hours, CAST(SUM(working_days) AS BIGINT) AS working_days,
       CAST(SUM(hours) AS DOUBLE) / CAST(8 * SUM(working_days) AS DOUBLE) AS effort
FROM wu GROUP BY acc"""
ORG_CAPACITY_BY_WEEK_SQL = _T + """
SELECT year, month, week_number, CAST(COUNT(*) AS BIGINT) AS people,
       CAST(8 * SUM(working_days) AS DECIMAL(22,4)) AS capacity_hours,
       CAST(SUM(hours) AS DECIMAL(22,4)) AS booked_hours,
       CAST(COALESCE(SUM(hours - 8 * working_days) FILTER (WHERE hours > 8 * working_days), 0) AS DECIMAL(23,4))
         AS overbooked_hours,
       CAST(SUM(hours) AS DOUBLE) / CAST(8 * SUM(working_days) AS DOUBLE) AS rate
FROM wu GROUP BY year, month, week_number"""
_BY_ATTR = """,
firstr AS (SELECT * FROM r x WHERE x.acc IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM r y WHERE y.acc = x.acc AND y.row_id < x.row_id))
SELECT f.{a}, u.year, u.month, u.week_number, u.status, CAST(COUNT(*) AS BIGINT) AS people,
       CAST(SUM(u.hours) AS DECIMAL(22,4)) AS hours, CAST(SUM(u.working_days) AS BIGINT) AS working_days
FROM wu u LEFT JOIN firstr f ON f.acc = u.acc
GROUP BY f.{a}, u.year, u.month, u.week_number, u.status"""
UTILIZATION_BY_BRANCH_SQL = _T + _BY_ATTR.format(a="branch")
UTILIZATION_BY_JOB_TITLE_SQL = _T + _BY_ATTR.format(a="job_title")
UTILIZATION_CUBE_SQL = _T + """,
f AS (SELECT acc, branch, job_title FROM r x WHERE acc IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM r y WHERE y.acc = x.acc AND y.row_id < x.row_id))
SELECT year, month, week_number, branch, job_title, status,
       concat_ws(',', CASE WHEN GROUPING(branch) = 1 THEN 'branch' END, CASE WHEN GROUPING(job_title) = 1 THEN 'job_title' END,
                 CASE WHEN GROUPING(status) = 1 THEN 'status' END) AS subtotal_over,
       COUNT(*) AS people, CAST(SUM(hours) AS DECIMAL(22,4)) AS hours, CAST(SUM(working_days) AS BIGINT) AS working_days
FROM wu LEFT JOIN f USING (acc) GROUP BY year, month, week_number, CUBE (branch, job_title, status)"""
_WEEK_ORDER = """,
wks AS (SELECT year, month, week_number,
               ROW_NUMBER() OVER (ORDER BY year, month, week_number) AS wi
        FROM (SELECT DISTINCT year, month, week_number FROM cal)),
uw AS (SELECT u.*, k.wi FROM wu u JOIN wks k USING (year, month, week_number))"""
STATUS_TRANSITIONS_SQL = _T + _WEEK_ORDER + """
SELECT c.year, c.month, c.week_number, p.status AS from_status, c.status AS to_status,
       CAST(COUNT(*) AS BIGINT) AS people
FROM uw c JOIN uw p ON p.acc = c.acc AND p.wi = c.wi - 1
GROUP BY c.year, c.month, c.week_number, p.status, c.status"""
IDLE_STREAKS_SQL = _T + _WEEK_ORDER + """,
idle AS (SELECT acc, wi, month, week_number FROM uw WHERE status = 'IDLE'),
starts AS (SELECT i.* FROM idle i WHERE NOT EXISTS (SELECT 1 FROM idle j WHERE j.acc = i.acc AND j.wi = i.wi - 1)),
runs AS (
  SELECT s.acc, s.wi, s.month, s.week_number,
         (SELECT MIN(e.wi) FROM idle e WHERE e.acc = s.acc AND e.wi >= s.wi
            AND NOT EXISTS (SELECT 1 FROM idle n WHERE n.acc = e.acc AND n.wi = e.wi + 1)) - s.wi + 1 AS len
  FROM starts s)
SELECT acc, CAST(arg_max(len, len * 1000 - wi) AS INTEGER) AS longest_weeks,
       CAST(arg_max(month, len * 1000 - wi) AS INTEGER) AS start_month,
       CAST(arg_max(week_number, len * 1000 - wi) AS INTEGER) AS start_week,
       CAST(COUNT(*) AS INTEGER) AS runs
FROM runs GROUP BY acc"""
UTILIZATION_AS_OF_SQL = typed_inputs(
    booking_filter="a.row_id IN (SELECT row_id FROM a WHERE created_at < TIMESTAMP '2023-06-19 00:00:00')"
) + """,
wend AS (SELECT year, month, week_number, MAX(day) AS last_day FROM cal GROUP BY year, month, week_number)
SELECT acc, year, month, week_number, hours, working_days, effort, status
FROM wu JOIN wend USING (year, month, week_number) WHERE last_day < DATE '2023-06-19'"""
WEEKLY_UTILIZATION_FOR_PERIOD_SQL = typed_inputs("2023-07-01", "2024-03-31") + """
SELECT acc, year, month, week_number, hours, working_days, effort, status FROM wu"""
