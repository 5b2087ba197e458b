"""The report of every week, straight from a folder of roster and booking workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffload.functions.calendar import WEEK_KEYS, Period
from staffload.functions.status import ALLOCATED, IDLE, NOT_FULL
from staffload.plans.report import build_report, read_report, write_quarantine, write_report
from staffload.session import reliable
from staffload.sources import sheets as S
from staffload.sources.sinks import read_dataset
from staffload.sources.workbooks import read_workbook_rows


def _placed(ingested: S.Ingested, out_dir: str) -> DataFrame:
    """Store an ingest and read its typed rows back; a row's id is its file and its place there."""
    S.write_ingested(ingested, out_dir)
    rows = read_dataset(ingested.rows.sparkSession, f"{out_dir}/rows", ingested.rows.schema)
    return rows.select(F.struct("file_name", "row_number").alias("row_id"), *[c for c in rows.columns if c not in ("file_name", "row_number")])


def report_from_workbooks(spark: SparkSession, folder: str, out_dir: str, period: Period | None = None) -> DataFrame:
    """Write the report of all weeks and return whom its lists show, with the workbook row shown for each.

    Each workbook is opened once. ``out_dir`` receives the typed rows, bad cells and rejected files
    of both kinds of workbook, the quarantine of invalid intervals, the summary and the three lists.
    "First" rows are those of the lowest file name, then of the lowest row number.
    """
    sheets = reliable(read_workbook_rows(spark, folder))
    roster = _placed(S.ingest_roster_sheets(sheets), f"{out_dir}/typed/roster")
    bookings = _placed(S.ingest_allocation_sheets(sheets), f"{out_dir}/typed/allocations")
    bookings = bookings.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    write_quarantine(roster, bookings, out_dir)
    schemas = write_report(build_report(roster, bookings, None, period), out_dir)
    report = read_report(spark, out_dir, schemas)
    lists = [
        (ALLOCATED, report.allocated, "username", "booking_row_id"),
        (NOT_FULL, report.not_full_allocated, "username", "booking_row_id"),
        (IDLE, report.idle, "acc", "roster_row_id"),
    ]
    shown = [df.select(*WEEK_KEYS, F.lit(name).alias("list"), F.col(acc).alias("acc"), f"{row}.*") for name, df, acc, row in lists]
    return shown[0].unionByName(shown[1]).unionByName(shown[2])
