import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import RAW_ALLOCATIONS, RAW_ROSTER
from staffload.sources.schemas import SchemaError
from staffload.sources.sinks import read_dataset, write_dataset
from staffload.sources.tables import read_allocations, read_roster, typed_allocations, typed_roster


def scratch():
    return tempfile.mkdtemp(prefix="staffload-test-")


def test_missing_column_is_named(spark):
    raw = spark.createDataFrame([], RAW_ROSTER).drop("off_type")
    with pytest.raises(SchemaError, match="off_type"):
        typed_roster(raw)


def test_wrong_type_is_named(spark):
    raw = spark.createDataFrame([], RAW_ALLOCATIONS).withColumn("from_date", F.lit("x"))
    with pytest.raises(SchemaError, match="from_date"):
        typed_allocations(raw)


def test_na_texts_and_exact_text(spark):
    rows = [(i, v, None, None, None, None, None, v, None, None)
            for i, v in enumerate(["N/A", "", "NULL", "#N/A", "<NA>", " abc", "Leave ", "leave", "NA "])]
    typed = typed_roster(spark.createDataFrame(rows, RAW_ROSTER)).orderBy("row_id").collect()
    assert [r.acc for r in typed] == [None, None, None, None, None, " abc", "Leave ", "leave", "NA "]
    assert [r.off_type for r in typed] == [r.acc for r in typed]


def test_hours_become_shortest_decimal(spark):
    rows = [(i, "a", None, None, None, None, h, None, None) for i, h in enumerate([1.1, -8.0, 0.1 + 0.2, None])]
    typed = typed_allocations(spark.createDataFrame(rows, RAW_ALLOCATIONS)).orderBy("row_id").collect()
    assert [r.hours_per_day for r in typed] == [Decimal("1.1000"), Decimal("-8.0000"), Decimal("0.3000"), None]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip_keeps_values(spark, fmt):
    # Made-up note texts with the shapes that break naive CSV handling.
    rows = [
        ("ana", None, "", Decimal("1.1000"), dt.datetime(2023, 6, 1, 8, 30, 15, 123456), 2023, 6, 3),
        ("Nguyễn Văn Ánh", "line one\nline two", "  padded  ", Decimal("-8.0000"), None, 2023, 6, 3),
        ("bo", 'say "hi", ok', "x", None, dt.datetime(2023, 6, 2), 2023, 6, 4),
    ]
    schema = ("name string, note string, tag string, hours decimal(12,4), created_at timestamp_ntz, "
              "year int, month int, week_number int")
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch()}/ds"
    write_dataset(df, path, fmt)
    back = read_dataset(spark, path, df.schema, fmt)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_rewrite_replaces_only_that_week(spark):
    schema = "acc string, year int, month int, week_number int"
    path = f"{scratch()}/ds"
    write_dataset(spark.createDataFrame([("a", 2023, 6, 3), ("b", 2023, 6, 4)], schema), path)
    write_dataset(spark.createDataFrame([("c", 2023, 6, 3)], schema), path)
    back = read_dataset(spark, path, spark.createDataFrame([], schema).schema)
    assert sorted(r.acc for r in back.collect()) == ["b", "c"]


def test_csv_inputs_equal_parquet_inputs(spark):
    d = data_dir("sf0.001")
    headers = {"username": "Username", "from_date": "From Date", "hours_per_day": "Hours / Day"}
    for name, read, renamed in (("roster", read_roster, {"acc": "Acc"}), ("allocations", read_allocations, headers)):
        raw = spark.read.parquet(f"{d}/{name}.parquet")
        path = f"{scratch()}/{name}"
        raw.withColumnsRenamed(renamed).write.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        back = read(spark, path, fmt="csv").drop("note")
        assert back.exceptAll(read(spark, f"{d}/{name}.parquet").drop("note")).count() == 0
        assert back.count() == raw.count()


def test_csv_without_a_header_names_it(spark):
    path = f"{tempfile.mkdtemp()}/bookings"
    spark.createDataFrame([("ann", "2023-06-12")], "Username string, `From Date` string").write.csv(path, header=True)
    with pytest.raises(SchemaError, match="To Date"):
        read_allocations(spark, path, "csv")


def test_tables_are_scanned_in_small_parts_unless_set(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name, None)
    try:
        spark.conf.unset(name)
        read_roster(spark, f"{data_dir('sf0.001')}/roster.parquet")
        assert int(spark.conf.get(name)) == 16 << 20
        spark.conf.set(name, "1000000")
        read_roster(spark, f"{data_dir('sf0.001')}/roster.parquet")
        assert spark.conf.get(name) == "1000000"
    finally:
        spark.conf.set(name, before) if before is not None else spark.conf.unset(name)
