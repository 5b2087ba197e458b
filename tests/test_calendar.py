import datetime as dt

from pyspark.sql import functions as F

from staffload.functions.calendar import Period, ReportWeek, week_number
from staffload.operators.days import work_calendar


def test_2023_has_260_weekdays_in_59_weeks(spark):
    cal = work_calendar(spark, Period.year(2023))
    assert cal.count() == 260
    assert cal.select("month", "week_number").distinct().count() == 59


def test_weekdays_per_week(spark):
    cal = work_calendar(spark, Period.year(2023))
    rows = cal.groupBy("month", "week_number").count().collect()
    per = {}
    for r in sorted(rows, key=lambda r: (r.month, r.week_number)):
        per.setdefault(r.month, []).append(r["count"])
    assert per[1] == [5, 5, 5, 5, 2]
    assert per[4] == [5, 5, 5, 5]
    assert per[7] == [5, 5, 5, 5, 1]
    assert per[9] == [1, 5, 5, 5, 5]


def test_week_numbers_of_other_years(spark):
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 4), dt.date(2024, 12, 2), dt.date(2024, 12, 30)]
    df = spark.createDataFrame([(d,) for d in days], "day date")
    assert [r.w for r in df.select(week_number(F.col("day")).alias("w")).collect()] == [1, 2, 1, 5]


def test_report_week_days():
    assert ReportWeek(2023, 6, 3).days() == Period(dt.date(2023, 6, 12), dt.date(2023, 6, 16))
    assert ReportWeek(2023, 7, 1).days() == Period(dt.date(2023, 7, 3), dt.date(2023, 7, 7))
    assert ReportWeek(2023, 3, 1).days() == Period(dt.date(2023, 3, 1), dt.date(2023, 3, 3))
    assert ReportWeek(2023, 3, 6).days().empty


def test_week_days_agree_with_calendar(spark):
    cal = work_calendar(spark, Period.year(2023)).groupBy("month", "week_number").agg(
        F.min("day").alias("lo"), F.max("day").alias("hi")).collect()
    for r in cal:
        assert ReportWeek(2023, r.month, r.week_number).days() == Period(r.lo, r.hi)
