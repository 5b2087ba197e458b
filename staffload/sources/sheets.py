"""Typed rows from exported workbook sheets given as rows of text cells.

Input rows are ``sheet_rows``: file_name, sheet_index, sheet_name,
row_number (1-based, row 1 is the header) and cells (texts from column A,
null for an empty cell, trailing empty cells cut off).  Only the first sheet
of a workbook counts.  Headers are matched by exact text in any position; a
file missing a required header is rejected whole.  A date cell must read
``YYYY-MM-DD`` with an optional `` HH:MM:SS`` and name a real date; an hours
cell must be a plain decimal number.  Rows with another value there are left
out and quarantined, one quarantine row per bad cell.

The header of each file is found with one aggregation and joined back to
the file's rows; the header table has one row per file, and adaptive
execution broadcasts it when it is small or splits a file that is very
large.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffload.functions.text import NA_TEXTS, na_to_null
from staffload.sources.schemas import SHEET_ROW_COLUMNS, check_columns

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
HOURS_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# Ends a pattern at the very end of the text; ``$`` would accept a line break there.
WHOLE = r"\z"


@dataclass(frozen=True)
class SheetLayout:
    """Where a kind of workbook lives and which headers map to which typed columns."""

    prefix: str
    required: dict[str, str]
    optional: dict[str, str] = field(default_factory=dict)
    dates: tuple[str, ...] = ()
    hours: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()

    @property
    def headers(self) -> dict[str, str]:
        return {**self.required, **self.optional}


ROSTER_LAYOUT = SheetLayout(
    prefix="exports/roster/",
    required={
        "Acc": "acc", "Name": "name", "Branch": "branch", "Job Title": "job_title",
        "In SDU From": "member_from", "In SDU To": "member_to", "Off Type": "off_type",
        "Off From": "off_from", "Off To": "off_to",
    },
    dates=("member_from", "member_to", "off_from", "off_to"),
    columns=("acc", "name", "branch", "job_title", "member_from", "member_to", "off_type", "off_from", "off_to"),
)

ALLOCATION_LAYOUT = SheetLayout(
    prefix="exports/allocations/",
    required={"Username": "username", "From Date": "from_date", "To Date": "to_date", "Hours / Day": "hours_per_day"},
    optional={"Project": "project", "Role": "role", "Note": "note"},
    dates=("from_date", "to_date"),
    hours=("hours_per_day",),
    columns=("username", "project", "role", "from_date", "to_date", "hours_per_day", "note"),
)


@dataclass
class Ingested:
    """Typed rows, bad cells (file_name, row_number, column, value) and rejected files."""

    rows: DataFrame
    quarantine: DataFrame
    rejected: DataFrame


def _parse_date(text: Column) -> Column:
    return F.when(text.rlike(DATE_PATTERN[:-1] + WHOLE), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def _parse_hours(text: Column) -> Column:
    return F.when(text.rlike(HOURS_PATTERN[:-1] + WHOLE), text.try_cast("decimal(12,4)"))


def first_sheet_rows(sheet_rows: DataFrame, prefix: str) -> DataFrame:
    check_columns(sheet_rows, SHEET_ROW_COLUMNS, "sheet_rows")
    return sheet_rows.filter(F.col("file_name").startswith(prefix) & (F.col("sheet_index") == 0))


def header_positions(rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Per file, the 1-based position of each known header in row 1 (0 when absent)."""
    return rows.filter(F.col("row_number") == 1).select(
        "file_name",
        *[F.array_position(F.col("cells"), h).cast("int").alias(f"p_{c}") for h, c in layout.headers.items()],
    )


def header_complete(layout: SheetLayout) -> Column:
    complete = F.lit(True)
    for c in layout.required.values():
        complete = complete & (F.coalesce(F.col(f"p_{c}"), F.lit(0)) > 0)
    return complete


def missing_headers(layout: SheetLayout) -> Column:
    missing = [F.when(F.coalesce(F.col(f"p_{c}"), F.lit(0)) == 0, F.lit(h)) for h, c in layout.required.items()]
    return F.filter(F.array(*missing), lambda x: x.isNotNull())


def data_rows(rows: DataFrame) -> DataFrame:
    """Rows after the header that hold at least one non-empty cell."""
    blank = F.forall(F.col("cells"), lambda x: x.isNull() | x.isin(NA_TEXTS))
    return rows.filter((F.col("row_number") > 1) & ~blank)


def parse_rows(joined: DataFrame, layout: SheetLayout) -> tuple[DataFrame, DataFrame]:
    """Typed rows and bad cells from data rows that carry their file's header positions."""
    def cell(c: str) -> Column:
        pos = F.col(f"p_{c}")
        return F.when(pos > 0, na_to_null(F.try_element_at(F.col("cells"), pos)))

    texts = joined.select("file_name", "row_number", *[cell(c).alias(c) for c in layout.headers.values()])
    parsed = {c: F.col(c) for c in layout.headers.values()}
    for c in layout.dates:
        parsed[c] = _parse_date(F.col(c))
    for c in layout.hours:
        parsed[c] = _parse_hours(F.col(c))
    checked = list(layout.dates) + list(layout.hours)
    bad = [F.when(F.col(c).isNotNull() & parsed[c].isNull(), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
           for c in checked]
    typed = texts.select(
        "file_name", F.col("row_number").cast("int").alias("row_number"),
        *[parsed[c].alias(c) for c in layout.headers.values()],
        F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("bad"),
    )
    good = typed.filter(F.size("bad") == 0).select("file_name", "row_number", *layout.columns)
    quarantine = typed.filter(F.size("bad") > 0).select(
        "file_name", "row_number", F.explode("bad").alias("b")
    ).select("file_name", "row_number", "b.column", "b.value")
    return good, quarantine


def ingest_sheets(sheet_rows: DataFrame, layout: SheetLayout) -> Ingested:
    """Parse the first sheets of one kind of workbook into typed rows."""
    rows = first_sheet_rows(sheet_rows, layout.prefix)
    heads = header_positions(rows, layout)
    with_head = rows.select("file_name").distinct().join(heads, "file_name", "left")
    rejected = with_head.filter(~header_complete(layout)).select(
        "file_name", missing_headers(layout).alias("missing_headers")
    )
    joined = data_rows(rows).join(heads.filter(header_complete(layout)), "file_name")
    good, quarantine = parse_rows(joined, layout)
    return Ingested(good, quarantine, rejected)


def ingest_roster_sheets(sheet_rows: DataFrame) -> Ingested:
    return ingest_sheets(sheet_rows, ROSTER_LAYOUT)


def ingest_allocation_sheets(sheet_rows: DataFrame) -> Ingested:
    return ingest_sheets(sheet_rows, ALLOCATION_LAYOUT)


def write_ingested(result: Ingested, out_dir: str, fmt: str = "parquet") -> None:
    """Write typed rows, the quarantine and the rejected files as three datasets."""
    result.rows.write.mode("overwrite").format(fmt).save(f"{out_dir}/rows")
    result.quarantine.write.mode("overwrite").format(fmt).save(f"{out_dir}/quarantine")
    result.rejected.write.mode("overwrite").format(fmt).save(f"{out_dir}/rejected")


# Reference SQL (DuckDB, over the raw sheet_rows table).
def _sheet_sql(layout: SheetLayout) -> str:
    na = "(" + ", ".join("'" + t + "'" for t in NA_TEXTS) + ")"
    heads = ", ".join(f"list_position(cells, '{h}') AS p_{c}" for h, c in layout.headers.items())
    complete = " AND ".join(f"p_{c} IS NOT NULL" for c in layout.required.values())
    texts = ", ".join(
        f"CASE WHEN s.cells[g.p_{c}] IN {na} THEN NULL ELSE s.cells[g.p_{c}] END AS {c}"
        for c in layout.headers.values()
    )

    def typed(c):
        if c in layout.dates:
            return (f"CASE WHEN regexp_full_match({c}, '{DATE_PATTERN[1:-1]}') "
                    f"THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END")
        if c in layout.hours:
            return f"CASE WHEN regexp_full_match({c}, '{HOURS_PATTERN[1:-1]}') THEN TRY_CAST({c} AS DECIMAL(12,4)) END"
        return c

    parsed = ", ".join(f"{typed(c)} AS t_{c}" for c in layout.headers.values())
    bad = " OR ".join(f"({c} IS NOT NULL AND t_{c} IS NULL)" for c in (*layout.dates, *layout.hours)) or "FALSE"
    out = ", ".join(f"t_{c} AS {c}" for c in layout.columns)
    return f"""
WITH s AS (SELECT * FROM sheet_rows WHERE starts_with(file_name, '{layout.prefix}') AND sheet_index = 0),
g AS (SELECT * FROM (SELECT file_name, {heads} FROM s WHERE row_number = 1) WHERE {complete}),
d AS (SELECT s.file_name, s.row_number, {texts}
      FROM s JOIN g USING (file_name)
      WHERE s.row_number > 1
        AND NOT list_bool_and(list_transform(s.cells, lambda x: x IS NULL OR x IN {na}))),
t AS (SELECT *, {parsed} FROM d)
SELECT file_name, CAST(row_number AS INTEGER) AS row_number, {out} FROM t WHERE NOT ({bad})"""


INGEST_ROSTER_SHEETS_SQL = _sheet_sql(ROSTER_LAYOUT)
INGEST_ALLOCATION_SHEETS_SQL = _sheet_sql(ALLOCATION_LAYOUT)
