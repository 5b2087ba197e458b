import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from staffload.plans import runs
from staffload.session import run_dir


def _paths(d):
    return f"{d}/roster.parquet", f"{d}/allocations.parquet"


def test_ingest_stores_rows_quarantine_and_rejected_files(spark):
    d, out = data_dir("sf0.01"), run_dir(spark, "test_ingest")
    rows = runs.ingest_allocation_sheets(spark, d, out)
    assert spark.read.parquet(f"{out}/rows").count() == rows.count() > 0
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.count() > 0 and bad.join(rows, ["file_name", "row_number"]).count() == 0
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.count() > 0 and {h for r in rejected.collect() for h in r["missing_headers"]} == {"Hours / Day"}


def test_sketches_stay_within_five_percent(spark):
    d = data_dir("sf0.1")
    named = runs.allocation_days(spark, d).select(F.col("booking_row_id").alias("row_id")).distinct().join(runs.allocations(spark, d), "row_id")
    exact = named.groupBy("project").agg(F.countDistinct("username").alias("n"))
    off = runs.approx_project_headcount(spark, d).join(exact, "project").where(F.abs(F.col("estimate") - F.col("n")) > 0.05 * F.col("n"))
    assert off.count() == 0


def test_write_report_counts_match(spark):
    d = data_dir("sf0.001")
    counts = {r.dataset: r.rows for r in runs.write_report(spark, d, fmt="csv").collect()}
    assert counts["allocated"] == runs.allocated_list(spark, d).count()
    assert counts["idle"] == runs.idle_list(spark, d).count()
    assert counts["summary"] == runs.weekly_summary_for_week(spark, d).count()
