"""Next-week idle forecast from past statuses and the bookings already entered.

For every person-week W with working days, the features are what a report
published right after the previous reporting week could know:

* ``known_effort``: hours on W's working days from bookings entered before
  the end of the previous week, over W's capacity;
* ``prev_idle`` / ``prev_effort``: the person's status and effort in the
  previous reporting week (0 when they had no row);
* ``idle_share_4``: the share of the four previous weeks spent idle.

A logistic regression (Spark ML, trained in a distributed way) is fitted on
the weeks of the first ``train_months`` months and scores every row, so the
later weeks measure held-out accuracy.  The last week of the period is the coming
one: it is only scored, as its outcome isn't known yet.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffload.functions.calendar import WEEK_KEYS
from staffload.functions.status import IDLE
from staffload.operators.days import usable_bookings
from staffload.session import reliable

FEATURES = ["known_effort", "prev_idle", "prev_effort", "idle_share_4"]


def known_bookings(allocations: DataFrame) -> DataFrame:
    """Bookings without the weeks for which they were entered too late: those whose previous reporting week had ended.

    A reporting week begins on a Monday, with the previous one ending on Friday, or on the first
    of a month from Tuesday to Friday, with the previous one ending the day before.
    """
    entered = F.to_date("created_at")
    monday = F.trunc(F.date_add(entered, 9), "week")
    first = F.trunc(F.add_months(entered, 1), "month")
    since = F.least(monday, F.when(F.weekday(first).between(1, 4), first))
    booked = usable_bookings(allocations).filter(F.col("created_at").isNotNull())
    return booked.withColumn("from_date", F.greatest("from_date", since))


def idle_features(utilization: DataFrame, weeks: DataFrame) -> DataFrame:
    """One row per person-week after the first week, with the features and the actual label.

    ``utilization`` has the ``known_effort`` of the ``known_bookings``.
    """
    u = utilization.join(F.broadcast(weeks.select(*WEEK_KEYS, "week_index")), WEEK_KEYS)
    idle = (F.col("status") == IDLE).cast("double")
    by_week = Window.partitionBy("acc").orderBy("week_index")
    before, recent = by_week.rangeBetween(-1, -1), by_week.rangeBetween(-4, -1)
    features = {
        "known_effort": F.col("known_effort"),
        "prev_idle": F.max(idle).over(before),
        "prev_effort": F.max("effort").over(before),
        "idle_share_4": F.sum(idle).over(recent) / 4.0,
    }
    rows = u.select("acc", *WEEK_KEYS, "week_index", *[F.coalesce(v, F.lit(0.0)).alias(c) for c, v in features.items()], idle.alias("label"))
    return rows.filter(F.col("week_index") > 1)


def idle_forecast(utilization: DataFrame, weeks: DataFrame, train_months: int = 6) -> DataFrame:
    """Probability and prediction that each person is idle in each week, with the actual outcome.

    ``utilization`` has the ``known_effort`` of the ``known_bookings``; ``weeks`` are the reporting
    weeks of the period. Rows of its last week have the split ``next``
    and no outcome.
    """
    coming = F.col("week_index") == weeks.agg(F.max("week_index")).first()[0]
    split = F.when(coming, "next").when(F.col("month") <= train_months, "train").otherwise("test")
    feats = reliable(idle_features(utilization, weeks))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats)
    train = assembled.filter(split == "train")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(train)
    scored = model.transform(assembled)
    return scored.select(
        "acc", *WEEK_KEYS, *FEATURES,
        vector_to_array("probability")[1].alias("p_idle"),
        (F.col("prediction") == 1.0).alias("predicted_idle"),
        F.when(~coming, F.col("label") == 1.0).alias("actual_idle"),
        split.alias("split"),
    )
