"""Shared SQL prefix of the reference queries that the tests run on DuckDB.

The reference queries state each result declaratively over the raw tables
``roster`` and ``allocations`` with range joins and NOT EXISTS, independently
of the Spark plans, so that both can be compared.  Week numbers here follow
the ISO-week definition (ISO week minus the month's first ISO week plus one),
which is exact for the years the tables cover.
"""

NA_LIST = "('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#NA', '<NA>')"


def _na(col: str) -> str:
    return f"CASE WHEN {col} IN {NA_LIST} THEN NULL ELSE {col} END AS {col}"


def typed_inputs(start: str = "2023-01-01", end: str = "2023-12-31", booking_filter: str = "TRUE") -> str:
    """The shared CTEs for a period and an optional filter on the typed bookings."""
    return f"""
WITH r AS (
  SELECT row_id, {_na('acc')}, {_na('name')}, {_na('branch')}, {_na('job_title')},
         CAST(member_from AS DATE) AS member_from, CAST(member_to AS DATE) AS member_to,
         {_na('off_type')}, CAST(off_from AS DATE) AS off_from, CAST(off_to AS DATE) AS off_to
  FROM roster
),
a AS (
  SELECT row_id, {_na('username')}, {_na('project')}, {_na('role')},
         CAST(from_date AS DATE) AS from_date, CAST(to_date AS DATE) AS to_date,
         CAST(hours_per_day AS DECIMAL(12,4)) AS hours_per_day, created_at, {_na('note')}
  FROM allocations
),
alldays AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 DAY) g(d)
),
cal0 AS (
  SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         CAST(weekofyear(day) AS INTEGER) AS isoweek
  FROM alldays WHERE isodow(day) <= 5
),
cal AS (
  SELECT day, year, month,
         CAST(isoweek - MIN(isoweek) OVER (PARTITION BY year, month) + 1 AS INTEGER) AS week_number
  FROM cal0
),
mdays AS (
  SELECT r.row_id AS roster_row_id, r.acc, d.day
  FROM r JOIN alldays d
    ON d.day BETWEEN COALESCE(r.member_from, DATE '{start}') AND COALESCE(r.member_to, DATE '{end}')
  WHERE r.acc IS NOT NULL
),
ldays AS (
  SELECT DISTINCT r.acc, d.day
  FROM r JOIN alldays d ON d.day BETWEEN r.off_from AND r.off_to
  WHERE r.acc IS NOT NULL AND r.off_type IS NOT NULL
),
wdays AS (
  SELECT m.roster_row_id, m.acc, c.day, c.year, c.month, c.week_number
  FROM mdays m JOIN cal c ON c.day = m.day
  WHERE NOT EXISTS (SELECT 1 FROM ldays l WHERE l.acc = m.acc AND l.day = m.day)
),
adays AS (
  SELECT a.row_id AS booking_row_id, a.username, a.project, d.day, a.hours_per_day
  FROM a JOIN alldays d ON d.day BETWEEN a.from_date AND a.to_date
  WHERE a.username IS NOT NULL AND ({booking_filter})
),
dhours AS (
  SELECT username, day, CAST(SUM(COALESCE(hours_per_day, 0)) AS DECIMAL(22,4)) AS hours
  FROM adays GROUP BY username, day
),
util AS (
  SELECT w.acc, w.year, w.month, w.week_number,
         CAST(SUM(COALESCE(h.hours, 0)) AS DECIMAL(22,4)) AS hours,
         CAST(COUNT(*) AS BIGINT) AS working_days
  FROM wdays w LEFT JOIN dhours h ON h.username = w.acc AND h.day = w.day
  GROUP BY w.acc, w.year, w.month, w.week_number
),
wu AS (
  SELECT acc, year, month, week_number, hours, working_days,
         CAST(hours AS DOUBLE) / CAST(8 * working_days AS DOUBLE) AS effort,
         CASE WHEN hours = 0 THEN 'IDLE'
              WHEN hours = 8 * working_days THEN 'Allocated'
              ELSE 'Not full Allocated' END AS status
  FROM util
)"""


TYPED_INPUTS = typed_inputs()
