"""Read a folder of .xlsx workbooks in parallel across files.

Spark lists the folder with the ``binaryFile`` source; each task opens its
workbooks with ``zipfile`` and streams the first sheet's XML, yielding one
row of cell texts per sheet row, in the ``sheet_rows`` layout.  The rows
then go through the same header matching and typing as exported sheet rows.
A workbook is one unsplittable file, so files, not rows, are the unit of
parallelism.

Only cell values are read: shared strings, inline strings, numbers and dates.
A date is stored as a number of days with a date format; it becomes text such
as ``2023-06-12 00:00:00``.  Other formats, formulas and other sheets are ignored.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
import zipfile
from decimal import Decimal
from io import BytesIO
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffload.session import reliable
from staffload.sources import sheets as S

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
SHEET_ROWS_SCHEMA = "file_name string, sheet_index int, sheet_name string, row_number int, cells array<string>"


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'C12'."""
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN_NS}t"))


# Built-in number formats that show a date: 14 to 17 and 22.
DATE_FORMATS = {14, 15, 16, 17, 22}
# Rows handed to Spark at once, however long a sheet is.
CHUNK_ROWS = 10_000


def date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles whose format shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    dates = set(DATE_FORMATS)
    for fmt in styles.iter(f"{MAIN_NS}numFmt"):
        code = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        if "y" in code or "d" in code:
            dates.add(int(fmt.get("numFmtId")))
    cells = styles.find(f"{MAIN_NS}cellXfs")
    return {k for k, xf in enumerate(cells if cells is not None else []) if int(xf.get("numFmtId", 0)) in dates}


def first_day(zf: zipfile.ZipFile) -> dt.datetime:
    """The day that the workbook counts from; days of the 1900 system are right from 1900-03-01 on."""
    about = ET.fromstring(zf.read("xl/workbook.xml")).find(f"{MAIN_NS}workbookPr")
    since_1904 = about is not None and about.get("date1904") in ("1", "true")
    return dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)


def number_text(value: str, start: dt.datetime | None) -> str:
    """A stored number as plain decimal text, or as a date when it counts days from ``start``."""
    try:
        if start is not None:
            return str(start + dt.timedelta(seconds=round(float(value) * 86400)))
        return format(Decimal(value), "f") if "e" in value.lower() else value
    except (ArithmeticError, ValueError):
        return value


def first_sheet(zf: zipfile.ZipFile) -> tuple[str, str]:
    """Name and archive path of the workbook's first sheet."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find(f"{MAIN_NS}sheets/{MAIN_NS}sheet")
    rid = sheet.get(f"{REL_NS}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship") if r.get("Id") == rid)
    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return sheet.get("name"), path


def sheet_rows_of(content: bytes):
    """(sheet_name, row_number, cells) for each row of the first sheet."""
    with zipfile.ZipFile(BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{MAIN_NS}si")]
        name, path = first_sheet(zf)
        dates, start = date_styles(zf), first_day(zf)
        with zf.open(path) as fh:
            for _, row in ET.iterparse(fh):
                if row.tag != f"{MAIN_NS}row":
                    continue
                cells: list[str | None] = []
                for c in row.iter(f"{MAIN_NS}c"):
                    kind = c.get("t")
                    if kind == "inlineStr":
                        value = _text(c.find(f"{MAIN_NS}is"))
                    else:
                        v = c.find(f"{MAIN_NS}v")
                        value = None if v is None else v.text
                        if value is not None and kind == "s":
                            value = shared[int(value)]
                        elif value is not None and kind == "d":
                            value = value.replace("T", " ")[:19]
                        elif value is not None and kind in (None, "n"):
                            value = number_text(value, start if int(c.get("s", 0)) in dates else None)
                    pos = _column_index(c.get("r")) if c.get("r") else len(cells)
                    cells.extend([None] * (pos + 1 - len(cells)))
                    cells[pos] = value
                while cells and cells[-1] is None:
                    cells.pop()
                yield name, int(row.get("r")), cells
                row.clear()


def _decode(root: str):
    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rel = path.split(root, 1)[1].lstrip("/") if root in path else path
                rows = ((rel, 0, name, number, cells) for name, number, cells in sheet_rows_of(content))
                while chunk := list(islice(rows, CHUNK_ROWS)):
                    yield pd.DataFrame(chunk, columns=["file_name", "sheet_index", "sheet_name", "row_number", "cells"])
    return run


def _root_of(folder: str) -> str:
    return re.sub(r"^file:", "", folder).rstrip("/") + "/"


def read_workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First-sheet rows of every .xlsx file under ``folder``; file_name is the path below it."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select("path", "content").mapInPandas(_decode(_root_of(folder)), SHEET_ROWS_SCHEMA)


def list_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """file_name of every .xlsx file under ``folder`` (the content is not read)."""
    root = _root_of(folder)
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
        .load(folder).select("path")
    )
    return files.select(F.regexp_replace(F.col("path"), r"^.*?" + re.escape(root), "").alias("file_name"))


def ingest_workbooks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed roster and allocation rows from a folder of workbooks; one summary row per workbook.

    Workbooks whose path holds ``roster/`` follow the roster layout, those
    with ``allocations/`` the allocation layout.  With ``out_dir`` the typed
    tables, quarantines and rejected files are written there.
    """
    rows = reliable(read_workbook_rows(spark, folder))
    files = list_workbooks(spark, folder)
    summaries = []
    for kind, layout in (("roster", S.ROSTER_LAYOUT), ("allocations", S.ALLOCATION_LAYOUT)):
        result = S.ingest_sheets(rows, layout)
        if out_dir:
            S.write_ingested(result, f"{out_dir}/{kind}")
        good = result.rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("good_rows"))
        bad = result.quarantine.select("file_name", "row_number").distinct().groupBy("file_name").agg(
            F.count(F.lit(1)).alias("bad_rows"))
        mine = files.filter(F.col("file_name").startswith(layout.prefix))
        headed = S.header_positions(S.first_sheet_rows(rows, layout.prefix), layout).filter(
            S.header_complete(layout)).select("file_name", F.lit(False).alias("rejected"))
        summaries.append(
            mine.join(good, "file_name", "left").join(bad, "file_name", "left")
            .join(headed, "file_name", "left")
            .select(
                "file_name", F.lit(kind).alias("kind"),
                F.coalesce("good_rows", F.lit(0)).cast("bigint").alias("good_rows"),
                F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
                F.coalesce("rejected", F.lit(True)).alias("rejected"),
            )
        )
    return summaries[0].unionByName(summaries[1])
