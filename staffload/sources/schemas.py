"""Declared input columns and the check that runs before any plan is built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

DATE_LIKE = (T.DateType, T.TimestampType, T.TimestampNTZType)
NUMBER_LIKE = (T.DoubleType, T.FloatType, T.DecimalType, T.IntegerType, T.LongType, T.ShortType)

# Column name -> accepted Spark type classes, in the order of the typed output.
ROSTER_COLUMNS = {
    "row_id": (T.LongType, T.IntegerType),
    "acc": (T.StringType,),
    "name": (T.StringType,),
    "branch": (T.StringType,),
    "job_title": (T.StringType,),
    "member_from": DATE_LIKE,
    "member_to": DATE_LIKE,
    "off_type": (T.StringType,),
    "off_from": DATE_LIKE,
    "off_to": DATE_LIKE,
}

ALLOCATION_COLUMNS = {
    "row_id": (T.LongType, T.IntegerType),
    "username": (T.StringType,),
    "project": (T.StringType,),
    "role": (T.StringType,),
    "from_date": DATE_LIKE,
    "to_date": DATE_LIKE,
    "hours_per_day": NUMBER_LIKE,
    "created_at": (T.TimestampNTZType, T.TimestampType),
    "note": (T.StringType,),
}

HOLIDAY_COLUMNS = {
    "branch": (T.StringType,),
    "day": DATE_LIKE,
}

SHEET_ROW_COLUMNS = {
    "file_name": (T.StringType,),
    "sheet_index": (T.IntegerType, T.LongType),
    "sheet_name": (T.StringType,),
    "row_number": (T.IntegerType, T.LongType),
    "cells": (T.ArrayType,),
}


class SchemaError(ValueError):
    """An input lacks a declared column or holds it with the wrong type."""


def check_columns(df: DataFrame, declared: dict, table: str) -> None:
    """Raise SchemaError naming the first missing or mistyped declared column.

    Only the analysed schema is inspected, so no data is read.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, accepted in declared.items():
        if name not in fields:
            raise SchemaError(f"{table}: missing declared column {name!r}")
        if not isinstance(fields[name], accepted):
            raise SchemaError(
                f"{table}: column {name!r} has type {fields[name].simpleString()}, "
                f"expected one of {[a.__name__ for a in accepted]}"
            )
