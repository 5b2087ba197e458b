"""The history of people's directory entries, kept while roster exports replace each other.

The table has one folder per export. It holds the entries valid since then or before, and those
that ended with the export. So each export is one write from the state before it, and taking the
latest export again writes the same rows to the same place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffload.operators.lists import DIRECTORY_COLUMNS, first_directory_rows
from staffload.sources.sinks import write_dataset

COLUMNS = ["acc", *DIRECTORY_COLUMNS, "valid_from", "valid_to"]
SCHEMA = "acc string, name string, branch string, job_title string, valid_from date, valid_to date"

#: Stands before any export.
START = dt.date(1900, 1, 1)


def _folder(path: str, day: dt.date) -> str:
    return f"{path}/as_of={day.isoformat()}"


def start_history(spark: SparkSession, path: str) -> None:
    """Create an empty history table; one that is there keeps its history."""
    write_dataset(spark.createDataFrame([], SCHEMA), _folder(path, START), partition_by=[], replace="all")


def _states(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMA}, as_of date").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per account and time in which its entry stayed the same; ``valid_to`` is null if it still holds."""
    states = _states(spark, path)
    latest = states.agg(F.max("as_of")).first()[0]
    return states.where(F.col("valid_to").isNotNull() | (F.col("as_of") == F.lit(latest))).select(COLUMNS)


def take_export(spark: SparkSession, path: str, export: DataFrame, day: dt.date) -> None:
    """Bring the table up to date with the roster export of ``day``.

    An account's entry is its export row with the lowest ``row_id``. Where name, branch or job
    title differ from before, or the account is missing, the old entry ends on ``day``. Exports
    must be taken in order; the latest may be taken again.
    """
    states = _states(spark, path)
    latest = states.agg(F.max("as_of")).first()[0]
    if latest is not None and latest > day:
        raise ValueError(f"the export of {latest} was taken already; {day} is earlier")
    before = states.where(F.col("as_of") < F.lit(day))
    last = before.agg(F.max("as_of")).first()[0]
    old = before.where((F.col("as_of") == F.lit(last)) & F.col("valid_to").isNull()).select("acc", F.struct(*DIRECTORY_COLUMNS).alias("old"), "valid_from")
    new = first_directory_rows(export).select("acc", F.struct(*DIRECTORY_COLUMNS).alias("new"))
    same = F.col("old").eqNullSafe(F.col("new"))
    today = F.lit(day)
    ended = F.when(F.col("old").isNotNull() & ~same, F.struct("old.*", "valid_from", today.alias("valid_to")))
    begun = F.when(F.col("new").isNotNull(), F.struct("new.*", F.when(same, F.col("valid_from")).otherwise(today).alias("valid_from"), F.lit(None).cast("date").alias("valid_to")))
    rows = old.join(new, "acc", "full").select("acc", F.explode(F.array_compact(F.array(ended, begun))).alias("entry")).select("acc", "entry.*")
    write_dataset(rows, _folder(path, day), partition_by=[], replace="all")
