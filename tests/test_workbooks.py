"""Workbooks made by hand: native dates and numbers, and the report built from them."""

import os
import tempfile
import zipfile

from staffload.plans.workbook_report import report_from_workbooks
from staffload.sources.workbooks import sheet_rows_of

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
ROSTER = ["Acc", "Name", "Branch", "Job Title", "In SDU From", "In SDU To", "Off Type", "Off From", "Off To"]
BOOKINGS = ["Username", "From Date", "To Date", "Hours / Day"]


def day(serial):
    """A date cell: days since 1899-12-30 in a date format."""
    return f' s="1"><v>{serial}</v></c>'


def cell(value):
    if value is None or str(value).startswith(" s="):
        return value
    return f"><v>{value}</v></c>" if isinstance(value, (int, float)) else f' t="inlineStr"><is><t>{value}</t></is></c>'


def workbook(path, rows, since_1904=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    sheet = "".join(
        f'<row r="{n}">' + "".join(f'<c r="{chr(65 + k)}{n}"{cell(v)}' for k, v in enumerate(row) if v is not None) + "</row>"
        for n, row in enumerate(rows, 1)
    )
    about = '<workbookPr date1904="1"/>' if since_1904 else ""
    with zipfile.ZipFile(path, "w") as file:
        file.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{DOC}">{about}<sheets><sheet name="All" sheetId="1" r:id="r1"/></sheets></workbook>')
        file.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        file.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm\\-dd"/><numFmt numFmtId="171" formatCode="0.0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>')
        file.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>')


def test_numbers_and_dates_become_text():
    path = os.path.join(tempfile.mkdtemp(), "x.xlsx")
    values = [day(45089), day(45089.375), 7.5, "1E-2", ' s="2"><v>3</v></c>']
    workbook(path, [values])
    with open(path, "rb") as file:
        assert [r[2] for r in sheet_rows_of(file.read())] == [["2023-06-12 00:00:00", "2023-06-12 09:00:00", "7.5", "1E-2", "3"]]
    workbook(path, [[day(43627)]], since_1904=True)
    with open(path, "rb") as file:
        assert [r[2] for r in sheet_rows_of(file.read())] == [["2023-06-12 00:00:00"]]


def test_report_from_a_folder_of_workbooks(spark):
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    person = ["Branch 1", "Tester", day(45089), day(45093)]
    workbook(f"{folder}/exports/roster/b.xlsx", [ROSTER, ["ann", "Ann", *person], ["bob", "Bob", *person], ["cleo", "Cleo", *person]])
    workbook(f"{folder}/exports/roster/a.xlsx", [ROSTER, [None], ["cleo", "Cleo", "Branch 1", "Tester", day(44927), day(44920)]])
    workbook(f"{folder}/exports/allocations/a.xlsx", [
        BOOKINGS, ["ann", day(45091), day(45093), 8], ["ann", day(45089), day(45090), 8], ["bob", day(45089), day(45089), 4], ["bob", "soon", day(45089), 4],
    ])
    workbook(f"{folder}/exports/allocations/bad.xlsx", [["Username", "Hours"], ["ann", 8]])
    rows = {tuple(r) for r in report_from_workbooks(spark, folder, out).collect()}
    week = (2023, 6, 3)
    assert rows == {
        (*week, "Allocated", "ann", "exports/allocations/a.xlsx", 2),
        (*week, "Not full Allocated", "bob", "exports/allocations/a.xlsx", 4),
        (*week, "IDLE", "cleo", "exports/roster/a.xlsx", 3),
    }
    summary = {(r.type, r.headcount) for r in spark.read.parquet(f"{out}/summary").collect()}
    assert summary == {("Total Employees", 3), ("Allocated", 1), ("Not full Allocated", 1), ("IDLE", 1)}
    bad = spark.read.parquet(f"{out}/typed/allocations/quarantine").collect()
    assert [(r.row_number, r.column, r.value) for r in bad] == [(5, "from_date", "soon")]
    assert [r.file_name for r in spark.read.parquet(f"{out}/typed/allocations/rejected").collect()] == ["exports/allocations/bad.xlsx"]
