"""Data-quality reports: quarantines, unmatched and variant accounts, overlaps, copies.

Every report aggregates before it joins: bookings are reduced per username
and spells per account-date before any lookup, so a hot account costs one
row per task rather than one per booking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffload.functions.calendar import Period, is_weekday
from staffload.functions.intervals import clipped_bounds, expand_days
from staffload.functions.status import HOURS_TYPE
from staffload.operators.days import leave_days, spell_bounds, spell_rows, zero_hours
from staffload.operators.sql_common import TYPED_INPUTS as _T

INVALID = "invalid"
WARNING = "warning"


def _reasons(df: DataFrame, keep: list[str], checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per input row and failed check, with the check's reason and severity."""
    found = F.array(*[
        F.when(cond, F.struct(F.lit(reason).alias("reason"), F.lit(sev).alias("severity")))
        for reason, sev, cond in checks
    ])
    return (
        df.select(*keep, F.explode(F.filter(found, lambda x: x.isNotNull())).alias("r"))
        .select(*keep, "r.reason", "r.severity")
    )


def validate_roster(roster: DataFrame) -> DataFrame:
    """Roster rows with unusable or suspicious intervals, one row per reason."""
    typed = F.col("off_type").isNotNull()
    checks = [
        ("leave_bound_null", INVALID, typed & (F.col("off_from").isNull() | F.col("off_to").isNull())),
        ("leave_reversed", WARNING, typed & (F.col("off_to") < F.col("off_from"))),
        ("spell_reversed", WARNING, F.col("member_to") < F.col("member_from")),
        ("acc_null", WARNING, F.col("acc").isNull()),
    ]
    return _reasons(roster, ["row_id", "acc"], checks)


def roster_accounts(roster: DataFrame) -> DataFrame:
    """The distinct non-null roster accounts."""
    return roster.filter(F.col("acc").isNotNull()).select("acc").distinct()


def unknown_usernames(allocations: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct non-null usernames that match no roster account exactly."""
    names = allocations.filter(F.col("username").isNotNull()).select("username").distinct()
    return names.join(roster_accounts(roster).withColumnRenamed("acc", "username"), "username", "left_anti")


def validate_allocations(allocations: DataFrame, roster: DataFrame) -> DataFrame:
    """Allocation rows with unusable or suspicious values, one row per reason.

    Row-local checks need no join.  For unknown accounts, usernames are
    first reduced to the distinct unknown ones, and rows are then matched
    against that set only, so rows of known accounts, however many one
    account has, never meet in a join partition; adaptive execution
    broadcasts the unknown set when its measured size is small.
    """
    named = F.col("username").isNotNull()
    checks = [
        ("date_null", INVALID, named & (F.col("from_date").isNull() | F.col("to_date").isNull())),
        ("username_null", WARNING, ~named),
        ("reversed", WARNING, F.col("to_date") < F.col("from_date")),
        ("hours_null", WARNING, named & F.col("hours_per_day").isNull()),
    ]
    local = _reasons(allocations, ["row_id", "username"], checks)
    unknown = allocations.select("row_id", "username").join(
        unknown_usernames(allocations, roster), "username", "left_semi"
    ).select("row_id", "username", F.lit("unknown_account").alias("reason"), F.lit(WARNING).alias("severity"))
    return local.unionByName(unknown)


def booked_days_in(period: Period) -> Column:
    """Number of days of a booking inside the period (0 when reversed or outside)."""
    lo, hi = clipped_bounds(F.col("from_date"), F.col("to_date"), period)
    return F.greatest(F.datediff(hi, lo) + 1, F.lit(0))


def unmatched_bookings(allocations: DataFrame, roster: DataFrame, period: Period | None = None) -> DataFrame:
    """Usernames that match no roster account, with their bookings, days and hours.

    Day counts are computed from the clipped bounds, so nothing is expanded.
    """
    period = period or Period.year()
    days = F.when(F.col("from_date").isNotNull() & F.col("to_date").isNotNull(), booked_days_in(period)).otherwise(0)
    per_user = (
        allocations.filter(F.col("username").isNotNull())
        .select("username", "row_id", days.alias("d"), F.coalesce(F.col("hours_per_day"), zero_hours()).alias("h"))
        .groupBy("username")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.min("row_id").alias("first_row_id"),
            F.sum("d").cast("bigint").alias("booked_days"),
            F.sum(F.col("h") * F.col("d")).cast(HOURS_TYPE).alias("hours"),
        )
    )
    known = roster_accounts(roster).select(F.col("acc").alias("username"))
    return per_user.join(known, "username", "left_anti")


def fold_account(c: Column) -> Column:
    """Account text without surrounding white space, lower-cased by Unicode case mapping."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def account_case_variants(roster: DataFrame, allocations: DataFrame) -> DataFrame:
    """Folded account forms shared by two or more distinct account texts."""
    texts = (
        roster.filter(F.col("acc").isNotNull())
        .select(F.col("acc").alias("text"), F.lit(1).alias("r"), F.lit(0).alias("b"))
        .unionByName(
            allocations.filter(F.col("username").isNotNull())
            .select(F.col("username").alias("text"), F.lit(0).alias("r"), F.lit(1).alias("b"))
        )
        .groupBy("text")
        .agg(F.sum("r").alias("r"), F.sum("b").alias("b"))
    )
    return (
        texts.groupBy(fold_account(F.col("text")).alias("folded"))
        .agg(
            F.array_sort(F.collect_list("text")).alias("variants"),
            F.sum("r").cast("bigint").alias("roster_rows"),
            F.sum("b").cast("bigint").alias("bookings"),
        )
        .filter(F.size("variants") >= 2)
    )


def _spells(roster: DataFrame, period: Period) -> DataFrame:
    lo, hi = spell_bounds(period)
    clo, chi = clipped_bounds(lo, hi, period)
    return spell_rows(roster).select("row_id", "acc", clo.alias("lo"), chi.alias("hi")).filter(F.col("lo") <= F.col("hi"))


def overlapping_spells(roster: DataFrame, period: Period | None = None) -> DataFrame:
    """Pairs of roster rows of one account whose spells share days.

    Spells are matched within calendar-month buckets of the period and each
    pair is kept only in the bucket of its first shared day, so pairs are
    formed only between spells that meet in a month, never across a whole
    account.
    """
    period = period or Period.year()
    s = _spells(roster, period)
    months = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))
    b = s.select("*", F.explode(months).alias("bucket"))
    x = b.alias("x")
    y = b.alias("y")
    pairs = x.join(
        y,
        (F.col("x.acc") == F.col("y.acc"))
        & (F.col("x.bucket") == F.col("y.bucket"))
        & (F.col("x.row_id") < F.col("y.row_id"))
        & (F.col("x.lo") <= F.col("y.hi"))
        & (F.col("y.lo") <= F.col("x.hi")),
    ).select(
        F.col("x.acc").alias("acc"),
        F.col("x.row_id").alias("row_id_a"),
        F.col("y.row_id").alias("row_id_b"),
        F.col("x.bucket").alias("bucket"),
        F.greatest("x.lo", "y.lo").alias("lo"),
        F.least("x.hi", "y.hi").alias("hi"),
    ).filter(F.trunc("lo", "month") == F.col("bucket")).drop("bucket")
    shared_days = (F.datediff("hi", "lo") + 1).cast("bigint")
    pairs = pairs.select("*", shared_days.alias("shared_days"))
    leave = leave_days(roster, period).filter(is_weekday(F.col("day")))
    work = (
        pairs.select("acc", "row_id_a", "row_id_b", expand_days(F.col("lo"), F.col("hi"), period).alias("day"))
        .filter(is_weekday(F.col("day")))
        .join(leave, ["acc", "day"], "left_anti")
        .groupBy("row_id_a", "row_id_b")
        .agg(F.count(F.lit(1)).alias("shared_working_days"))
    )
    return pairs.join(work, ["row_id_a", "row_id_b"], "left").select(
        "acc", "row_id_a", "row_id_b", "shared_days",
        F.coalesce(F.col("shared_working_days"), F.lit(0)).cast("bigint").alias("shared_working_days"),
    )


def repeated_bookings(raw_allocations: DataFrame) -> DataFrame:
    """Groups of raw allocation rows equal in every column but row_id."""
    cols = [c for c in raw_allocations.columns if c != "row_id"]
    return (
        raw_allocations.groupBy(*cols)
        .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select(
            "first_row_id", "copies", "username",
            F.to_date("from_date").alias("from_date"), F.to_date("to_date").alias("to_date"),
            F.col("hours_per_day").cast("double").alias("hours_per_day"),
        )
    )


def merged_membership_spells(roster: DataFrame, period: Period | None = None) -> DataFrame:
    """Per account, maximal ranges of consecutive member days, merging overlaps and adjacency.

    A sweep over boundary events: +1 on a spell's first day and -1 on the day
    after its last, summed per (account, date) before the window, so a window
    partition holds at most two rows per day of the period however many
    spells the account has.
    """
    period = period or Period.year()
    s = _spells(roster, period)
    events = (
        s.select("acc", F.col("lo").alias("d"), F.lit(1).alias("delta"), F.lit(1).alias("starts"))
        .unionByName(s.select("acc", F.date_add("hi", 1).alias("d"), F.lit(-1).alias("delta"), F.lit(0).alias("starts")))
        .groupBy("acc", "d")
        .agg(F.sum("delta").alias("delta"), F.sum("starts").alias("starts"))
    )
    w = Window.partitionBy("acc").orderBy("d")
    running = F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    e = events.select("*", running.alias("open"))
    opens = ((F.col("open") - F.col("delta")) == 0) & (F.col("open") > 0)
    e = e.select("*", F.sum(F.when(opens, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("island"))
    return e.groupBy("acc", "island").agg(
        F.min("d").alias("spell_from"),
        F.date_sub(F.max("d"), 1).alias("spell_to"),
        F.sum("starts").cast("bigint").alias("rows"),
    ).drop("island")


def directory_conflicts(roster: DataFrame) -> DataFrame:
    """Accounts with several roster rows that disagree on name, branch or job title."""
    def distinct_with_null(c):
        return (F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))).cast("bigint")

    g = roster.filter(F.col("acc").isNotNull()).groupBy("acc").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("row_id").alias("first_row_id"),
        distinct_with_null("name").alias("names"),
        distinct_with_null("branch").alias("branches"),
        distinct_with_null("job_title").alias("job_titles"),
    )
    return g.filter((F.col("rows") >= 2) & ((F.col("names") > 1) | (F.col("branches") > 1) | (F.col("job_titles") > 1)))


# Reference SQL (DuckDB, over the raw tables).
VALIDATE_ROSTER_SQL = _T + """
SELECT row_id, acc, 'leave_bound_null' AS reason, 'invalid' AS severity FROM r
  WHERE off_type IS NOT NULL AND (off_from IS NULL OR off_to IS NULL)
UNION ALL SELECT row_id, acc, 'leave_reversed', 'warning' FROM r WHERE off_type IS NOT NULL AND off_to < off_from
UNION ALL SELECT row_id, acc, 'spell_reversed', 'warning' FROM r WHERE member_to < member_from
UNION ALL SELECT row_id, acc, 'acc_null', 'warning' FROM r WHERE acc IS NULL"""
VALIDATE_ALLOCATIONS_SQL = _T + """
SELECT row_id, username, 'date_null' AS reason, 'invalid' AS severity FROM a
  WHERE username IS NOT NULL AND (from_date IS NULL OR to_date IS NULL)
UNION ALL SELECT row_id, username, 'username_null', 'warning' FROM a WHERE username IS NULL
UNION ALL SELECT row_id, username, 'reversed', 'warning' FROM a WHERE to_date < from_date
UNION ALL SELECT row_id, username, 'hours_null', 'warning' FROM a WHERE username IS NOT NULL AND hours_per_day IS NULL
UNION ALL SELECT row_id, username, 'unknown_account', 'warning' FROM a
  WHERE username IS NOT NULL AND NOT EXISTS (SELECT 1 FROM r WHERE r.acc = a.username)"""
UNMATCHED_BOOKINGS_SQL = _T + """,
u AS (SELECT username, CAST(COUNT(*) AS BIGINT) AS bookings, MIN(row_id) AS first_row_id
      FROM a WHERE username IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM r WHERE r.acc = a.username) GROUP BY username),
d AS (SELECT username, CAST(COUNT(*) AS BIGINT) AS booked_days,
             CAST(SUM(COALESCE(hours_per_day, 0)) AS DECIMAL(22,4)) AS hours FROM adays GROUP BY username)
SELECT u.username, u.bookings, u.first_row_id, CAST(COALESCE(d.booked_days, 0) AS BIGINT) AS booked_days,
       CAST(COALESCE(d.hours, 0) AS DECIMAL(22,4)) AS hours
FROM u LEFT JOIN d USING (username)"""
ACCOUNT_CASE_VARIANTS_SQL = _T + """,
t AS (SELECT acc AS text FROM r WHERE acc IS NOT NULL UNION SELECT username FROM a WHERE username IS NOT NULL),
f AS (SELECT text, lower(regexp_replace(text, '^\\s+|\\s+$', '', 'g')) AS folded FROM t)
SELECT folded, list_sort(list(text)) AS variants,
       CAST((SELECT COUNT(*) FROM r WHERE r.acc IN (SELECT text FROM f g WHERE g.folded = f.folded)) AS BIGINT) AS roster_rows,
       CAST((SELECT COUNT(*) FROM a WHERE a.username IN (SELECT text FROM f g WHERE g.folded = f.folded)) AS BIGINT) AS bookings
FROM f GROUP BY folded HAVING COUNT(*) >= 2"""
OVERLAPPING_SPELLS_SQL = _T + """,
sp AS (SELECT row_id, acc, GREATEST(COALESCE(member_from, DATE '2023-01-01'), DATE '2023-01-01') AS lo,
              LEAST(COALESCE(member_to, DATE '2023-12-31'), DATE '2023-12-31') AS hi
       FROM r WHERE acc IS NOT NULL),
p AS (SELECT x.acc, x.row_id AS row_id_a, y.row_id AS row_id_b, GREATEST(x.lo, y.lo) AS lo, LEAST(x.hi, y.hi) AS hi
      FROM sp x JOIN sp y ON x.acc = y.acc AND x.row_id < y.row_id
      WHERE GREATEST(x.lo, y.lo) <= LEAST(x.hi, y.hi))
SELECT acc, row_id_a, row_id_b, CAST(datediff('day', lo, hi) + 1 AS BIGINT) AS shared_days,
       CAST((SELECT COUNT(DISTINCT w.day) FROM wdays w WHERE w.acc = p.acc AND w.day BETWEEN p.lo AND p.hi) AS BIGINT)
         AS shared_working_days
FROM p"""
REPEATED_BOOKINGS_SQL = """
SELECT MIN(row_id) AS first_row_id, CAST(COUNT(*) AS BIGINT) AS copies, username,
       CAST(from_date AS DATE) AS from_date, CAST(to_date AS DATE) AS to_date, hours_per_day
FROM allocations
GROUP BY username, project, role, from_date, to_date, hours_per_day, created_at, note
HAVING COUNT(*) >= 2"""
MERGED_MEMBERSHIP_SPELLS_SQL = _T + """,
md AS (SELECT DISTINCT acc, day FROM mdays),
isl AS (SELECT acc, day, day - CAST(ROW_NUMBER() OVER (PARTITION BY acc ORDER BY day) AS INTEGER) AS g FROM md),
rng AS (SELECT acc, MIN(day) AS spell_from, MAX(day) AS spell_to FROM isl GROUP BY acc, g)
SELECT g.acc, g.spell_from, g.spell_to,
       CAST((SELECT COUNT(DISTINCT m.roster_row_id) FROM mdays m
             WHERE m.acc = g.acc AND m.day BETWEEN g.spell_from AND g.spell_to) AS BIGINT) AS rows
FROM rng g"""
DIRECTORY_CONFLICTS_SQL = _T + """
SELECT acc, CAST(COUNT(*) AS BIGINT) AS rows, MIN(row_id) AS first_row_id,
       CAST(COUNT(DISTINCT name) + MAX(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS names,
       CAST(COUNT(DISTINCT branch) + MAX(CASE WHEN branch IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS branches,
       CAST(COUNT(DISTINCT job_title) + MAX(CASE WHEN job_title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS job_titles
FROM r WHERE acc IS NOT NULL GROUP BY acc
HAVING COUNT(*) >= 2 AND (names > 1 OR branches > 1 OR job_titles > 1)"""
