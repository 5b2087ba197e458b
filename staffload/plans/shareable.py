"""Copies of roster and bookings for outsiders: the same utilization, no personal data.

Accounts become keyed hashes (HMAC-SHA256). The key is handed to the tasks with their code, so it
stands in no query plan, log or output.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffload.operators.planning import PLACEHOLDER

#: What remains of the reason of any leave.
LEAVE = "Leave"


def person_codes(secret: bytes, placeholder: str = PLACEHOLDER) -> Callable[[Column], Column]:
    """A function from account texts to codes that nobody can work out without ``secret``."""
    if len(secret) < 16:
        raise ValueError("the secret needs at least 16 bytes")

    def code(text: str) -> str:
        return text if text == placeholder else hmac.new(secret, text.encode(), hashlib.sha256).hexdigest()

    @F.pandas_udf("string")
    def codes(texts: pd.Series) -> pd.Series:
        return texts.map({text: code(text) for text in texts.dropna().unique()}).astype(object)

    return codes


def shareable_roster(roster: DataFrame, secret: bytes) -> DataFrame:
    """Roster rows with codes for accounts, without names and without the reason of a leave."""
    off = F.when(F.col("off_type").isNotNull(), LEAVE).alias("off_type")
    return roster.select("row_id", person_codes(secret)("acc").alias("person"), "branch", "job_title", "member_from", "member_to", off, "off_from", "off_to")


def shareable_bookings(allocations: DataFrame, secret: bytes) -> DataFrame:
    """Bookings with codes for accounts, without notes and without columns that are not known to be harmless."""
    return allocations.select("row_id", person_codes(secret)("username").alias("person"), "project", "role", "from_date", "to_date", "hours_per_day", "created_at")
