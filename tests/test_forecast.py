"""The idle forecast has no fixed output, so it is measured by held-out accuracy."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from staffload.functions.calendar import Period
from staffload.operators.analytics import report_weeks
from staffload.operators.forecast import idle_features, known_bookings
from staffload.operators.utilization import weekly_utilization
from staffload.plans import runs


def test_forecast_beats_never_idle_on_held_out_weeks(spark):
    f = runs.idle_forecast(spark, data_dir("sf0.001"))
    test = f.filter(F.col("split") == "test")
    r = test.agg(
        F.avg((F.col("predicted_idle") == F.col("actual_idle")).cast("double")).alias("accuracy"),
        F.avg((~F.col("actual_idle")).cast("double")).alias("never_idle"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r.n > 0
    assert r.accuracy > r.never_idle
    assert r.accuracy >= 0.9
    assert f.filter((F.col("p_idle") < 0) | (F.col("p_idle") > 1)).count() == 0
    # The week after the report year has predictions, but no outcome.
    coming = f.filter("year = 2024")
    assert coming.count() > 0
    assert coming.filter("split != 'next' or actual_idle is not null or predicted_idle is null").count() == 0
    assert f.filter("year = 2023 and (split = 'next' or actual_idle is null)").count() == 0


def test_bookings_count_from_the_first_week_they_were_known_for(spark):
    rows = [("2023-01-26 10:00", "2023-01-30"), ("2023-01-27 23:59", "2023-01-30"), ("2023-01-28 00:00", "2023-02-01"), ("2023-01-31 12:00", "2023-02-01"), ("2023-02-01 00:00", "2023-02-06"), ("2023-06-30 12:00", "2023-07-03")]
    booked = spark.createDataFrame(
        [(k, "ann", dt.date(2023, 1, 2), dt.date(2023, 12, 29), dt.datetime.fromisoformat(entered)) for k, (entered, _) in enumerate(rows)],
        "row_id long, username string, from_date date, to_date date, created_at timestamp_ntz",
    )
    assert [str(row["from_date"]) for row in known_bookings(booked).orderBy("row_id").collect()] == [since for _, since in rows]


def test_features_are_found_without_joining_weeks(spark):
    d, period = data_dir("sf0.001"), Period.year()
    booked = runs.allocations(spark, d)
    util = weekly_utilization(runs.roster(spark, d), booked, period, known=known_bookings(booked))
    plan = idle_features(util, report_weeks(spark, period))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 1 and "BroadcastHashJoin" in plan  # the calendar only
