"""Small hand-made report inputs; every name and row here is made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from staffload.sources.tables import typed_allocations, typed_roster

RAW_ROSTER = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("acc", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("branch", T.StringType()),
    T.StructField("job_title", T.StringType()), T.StructField("member_from", T.TimestampNTZType()),
    T.StructField("member_to", T.TimestampNTZType()), T.StructField("off_type", T.StringType()),
    T.StructField("off_from", T.TimestampNTZType()), T.StructField("off_to", T.TimestampNTZType()),
])
RAW_ALLOCATIONS = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("username", T.StringType()),
    T.StructField("project", T.StringType()), T.StructField("role", T.StringType()),
    T.StructField("from_date", T.TimestampNTZType()), T.StructField("to_date", T.TimestampNTZType()),
    T.StructField("hours_per_day", T.DoubleType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])

# row_id, acc, member_from, member_to, off_type, off_from, off_to
GOLDEN_ROSTER = """\
0,ana,,,,,
1,bo,,,,,
2,cy,,,,,
3,di,,,,,
4,ed,,,,,
5,flo,,,Leave,2023-03-06,2023-03-07
6,gus,,,Leave,2023-03-01,2023-03-31
7,hal,2023-03-09,,,,
8,ivy,,,,2023-03-06,2023-03-10
9,jo,,,,,
10,jo,2023-03-06,2023-03-07,,,
11,kit,2023-03-10,2023-03-06,,,
12,lee,,,,,
13,,,,,,
14,max,,,,,
15,max,,,Leave,2023-03-10,2023-03-10"""

# row_id, username, project, from_date, to_date, hours_per_day
GOLDEN_ALLOCATIONS = """\
0,ana,P1,2023-03-01,2023-03-31,8
1,bo,P2,2023-03-08,2023-03-10,4
2,bo,P3,2023-03-06,2023-03-10,4
3,bo,P4,2023-03-06,2023-03-07,4
4,cy,P1,2023-03-06,2023-03-10,4
5,di,P1,2023-03-06,2023-03-10,8
6,di,P2,2023-03-06,2023-03-10,4
7,flo,P5,2023-03-06,2023-03-07,8
8,flo,P1,2023-03-08,2023-03-10,8
9,gus,P1,2023-03-06,2023-03-10,8
10,hal,P1,2023-03-01,2023-03-31,8
11,ivy,P1,2023-03-06,2023-03-07,16
12,ivy,P2,2023-03-08,2023-03-08,8
13,jo,P1,2023-03-06,2023-03-07,8
14,lee,P1,2023-03-06,2023-03-10,
15,lee,P2,2023-03-11,2023-03-12,8
16,,P1,2023-03-06,2023-03-10,8
17,zed,P1,2023-03-06,2023-03-10,8
18,ed,P1,2023-03-10,2023-03-06,8
19,max,P1,2023-03-06,2023-03-09,8"""


def _ts(v):
    return dt.datetime.fromisoformat(v) if v else None


def roster_rows(text):
    rows = []
    for line in text.splitlines():
        rid, acc, mf, mt, ot, of, oto = line.split(",")
        rid = int(rid)
        acc = acc or None
        rows.append((rid, acc, acc.upper() if acc else None, f"B{rid}", "Dev", _ts(mf), _ts(mt), ot or None,
                     _ts(of), _ts(oto)))
    return rows


def allocation_rows(text):
    rows = []
    for line in text.splitlines():
        rid, user, project, fd, td, h = line.split(",")
        rows.append((int(rid), user or None, project, None, _ts(fd), _ts(td), float(h) if h else None,
                     dt.datetime(2023, 1, 1), None))
    return rows


def golden_roster(spark):
    return typed_roster(spark.createDataFrame(roster_rows(GOLDEN_ROSTER), RAW_ROSTER))


def golden_allocations(spark):
    return typed_allocations(spark.createDataFrame(allocation_rows(GOLDEN_ALLOCATIONS), RAW_ALLOCATIONS))


def dec(v):
    return Decimal(v).quantize(Decimal("0.0001"))
