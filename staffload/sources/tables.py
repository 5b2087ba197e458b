"""Typed scans of the roster and the allocation report.

Text columns lose their NA texts, timestamps become calendar dates (a time of
day is dropped, so a spell starting at 09:00 still starts that day) and hours
become exact decimals with four places.  The declared schema is checked
before any work is planned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffload.functions.calendar import Period
from staffload.functions.text import na_to_null
from staffload.operators.sql_common import TYPED_INPUTS as _T
from staffload.sources.schemas import ALLOCATION_COLUMNS, HOLIDAY_COLUMNS, ROSTER_COLUMNS, SchemaError, check_columns
from staffload.sources.sheets import ALLOCATION_LAYOUT, ROSTER_LAYOUT

HOURS_PER_DAY_TYPE = "decimal(12,4)"
#: Bytes of stored tables that one task reads.
SCAN_BYTES = 16 << 20


def scan_in_small_parts(spark: SparkSession) -> None:
    """Have the session read at most ``SCAN_BYTES`` of a file per task, unless it has a limit of its own.

    A task adds up rows by account and week before they are shuffled, and holds a sum for nearly
    every row it reads. Rows are small when stored, so Spark's usual parts need gigabytes there.
    """
    name = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, SCAN_BYTES)


def _read(spark: SparkSession, path: str, fmt: str, declared: dict, headers: dict[str, str]) -> DataFrame:
    """Read a dataset; CSV cells, which are texts, are turned into the declared types.

    CSV files may carry the exports' own column headers.  A cell that is no
    value of its column's type becomes null.
    """
    scan_in_small_parts(spark)
    if fmt != "csv":
        return spark.read.format(fmt).load(path)
    raw = spark.read.options(header=True, multiLine=True, escape='"').csv(path)
    for header, name in headers.items():
        if name in declared and header not in raw.columns and name not in raw.columns:
            raise SchemaError(f"{path}: missing header {header!r}")
    raw = raw.withColumnsRenamed({k: v for k, v in headers.items() if k in raw.columns})
    types = {c: accepted[0]().simpleString() for c, accepted in declared.items() if c in raw.columns}
    types = {c: "timestamp_ntz" if t == "date" else t for c, t in types.items()}
    return raw.withColumns({c: na_to_null(F.col(c)).try_cast(t) for c, t in types.items() if t != "string"})


def _text(df: DataFrame, name: str):
    return na_to_null(F.col(name)).alias(name)


def typed_roster(raw: DataFrame) -> DataFrame:
    """Roster rows with declared types; every row kept, duplicates included."""
    check_columns(raw, ROSTER_COLUMNS, "roster")
    return raw.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        *[_text(raw, c) for c in ("acc", "name", "branch", "job_title")],
        F.to_date("member_from").alias("member_from"),
        F.to_date("member_to").alias("member_to"),
        _text(raw, "off_type"),
        F.to_date("off_from").alias("off_from"),
        F.to_date("off_to").alias("off_to"),
    )


def typed_allocations(raw: DataFrame) -> DataFrame:
    """Allocation rows with declared types; extra columns pass through unchanged."""
    check_columns(raw, ALLOCATION_COLUMNS, "allocations")
    declared = [
        F.col("row_id").cast("bigint").alias("row_id"),
        _text(raw, "username"),
        _text(raw, "project"),
        _text(raw, "role"),
        F.to_date("from_date").alias("from_date"),
        F.to_date("to_date").alias("to_date"),
        F.col("hours_per_day").cast(HOURS_PER_DAY_TYPE).alias("hours_per_day"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        _text(raw, "note"),
    ]
    extra = [F.col(c) for c in raw.columns if c not in ALLOCATION_COLUMNS]
    return raw.select(*declared, *extra)


def read_roster(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of a roster dataset (Parquet by default, or CSV with a header)."""
    return typed_roster(_read(spark, path, fmt, ROSTER_COLUMNS, ROSTER_LAYOUT.headers))


def read_allocations(spark: SparkSession, path: str, fmt: str = "parquet", during: Period | None = None) -> DataFrame:
    """Typed scan of an allocation report dataset.

    With ``during`` only bookings that touch the period are read. The stored bounds are compared
    before they become dates, so files and row groups outside the period can be skipped.
    """
    raw = _read(spark, path, fmt, ALLOCATION_COLUMNS, ALLOCATION_LAYOUT.headers)
    if during is not None:
        check_columns(raw, ALLOCATION_COLUMNS, "allocations")
        first, after = (F.lit(str(day)).cast("timestamp_ntz") for day in (during.start, during.end + dt.timedelta(days=1)))
        raw = raw.where((F.col("from_date") < after) & (F.col("to_date") >= first))
    return typed_allocations(raw)


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    """The ``(branch, day)`` of each public holiday in a Parquet dataset; repeats are kept."""
    raw = spark.read.parquet(path)
    check_columns(raw, HOLIDAY_COLUMNS, "holidays")
    return raw.select(_text(raw, "branch"), F.to_date("day").alias("day"))


# Reference SQL (DuckDB, over the raw tables).

READ_ROSTER_SQL = _T + "\nSELECT * FROM r"
READ_ALLOCATIONS_SQL = _T + "\nSELECT * FROM a"
