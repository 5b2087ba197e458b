"""Missing-value texts of exported spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a spreadsheet reader treats as empty (pandas read_excel defaults
# restricted to the set the exports use), compared exactly.
NA_TEXTS = ["", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "#NA", "<NA>"]


def na_to_null(c: Column) -> Column:
    """Null where the text is exactly one of the NA texts, else the text unchanged."""
    return F.when(c.isin(NA_TEXTS), F.lit(None).cast("string")).otherwise(c)
