"""Report datasets: partitioned writes that read back exactly.

Outputs are partitioned by year, month and week_number, and written with
dynamic partition overwrite, so writing one week again replaces that week's
partitions only.  CSV is written with a header, quoted fields, no trimming
and an explicit null marker, so nulls, empty texts, line breaks, leading and
trailing blanks and microsecond timestamps survive the round trip.  A week
named in the call is replaced even by an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from staffload.functions.calendar import WEEK_KEYS, ReportWeek

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
# On read an unquoted empty field (a written null) becomes the NUL marker and
# then null, while a quoted empty field stays empty text; only a text made of
# a single NUL character would not survive the round trip.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true",
                    "mode": "FAILFAST"}


def write_dataset(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    sort_by: list[Column | str] | None = None,
    replace: str = "partitions",
    week: ReportWeek | None = None,
    laid_out: bool = False,
) -> None:
    """Write ``df`` partitioned by ``partition_by``.

    ``replace='partitions'`` overwrites only the partitions present in
    ``df``; ``replace='all'`` replaces the whole dataset.  With ``week``, ``df``
    holds that week only and replaces it, also when ``df`` is empty.
    ``sort_by`` orders rows within each written file; a large partition is
    written by several tasks, each with its own files.  ``laid_out`` says that
    rows of one partition are together in few tasks already, so they stay there.
    """
    parts = partition_by if partition_by is not None else WEEK_KEYS
    if week is not None:
        place = zip(WEEK_KEYS, (week.year, week.month, week.week_number))
        path, parts, replace = "/".join([path, *(f"{k}={v}" for k, v in place)]), [], "all"
        df = df.drop(*WEEK_KEYS)
    if parts and not laid_out:
        df = df.hint("rebalance", *parts)
    if sort_by:
        df = df.sortWithinPartitions(*parts, *sort_by)
    writer = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if replace == "partitions" else "static"
    )
    if parts:
        writer = writer.partitionBy(*parts)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    writer.format(fmt).save(path)


def read_dataset(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a dataset written by ``write_dataset`` with its schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.format(fmt).load(path).select(*[f.name for f in schema.fields])
