"""Bringing open work and free people together, without listing who could take what.

Open bookings are dealt to idle people by classes: a booking is an interval of weekdays, and
so is each stretch in which a person is free. A year has fewer than 34,000 different intervals,
so whole classes are matched by their counts, and the people and bookings of matched classes
are then paired by their numbers within the class.

Hours of over-booked people are laid end to end, as is the free time of their colleagues. Where
the two lines overlap, the hours move.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffload.functions.calendar import HOURS_PER_DAY, WEEK_KEYS, Period
from staffload.functions.intervals import clipped_bounds
from staffload.functions.running import same, with_running_start
from staffload.functions.status import FIXED_POINT_SCALE, from_fixed_point
from staffload.operators.days import usable_bookings
from staffload.operators.lists import first_directory_rows
from staffload.operators.planning import FIRST_MONDAY, PLACEHOLDER, free_stretches, weekday_number
from staffload.operators.quality import fold_account
from staffload.operators.utilization import SLOTS, week_slots, working
from staffload.session import reliable

BENCH = "BENCH-0000"
#: Hours of a group's line that are compared in one piece.
PIECE = 1000 * FIXED_POINT_SCALE


class OpenClasses:
    """How many open bookings each interval of weekdays still has, longest intervals first."""

    def __init__(self, counts: list[tuple[int, int, int]]):
        rows = np.array(sorted(counts, key=lambda r: (r[0] - r[1], r[0])), np.int64).reshape(-1, 3)
        self.first, self.last, self.left = rows.T.copy()
        self.used = np.zeros(len(rows), np.int64)

    def soonest_ends(self, size: int) -> list[int]:
        """For each weekday, the earliest end of an open booking that starts then or later."""
        ends = np.full(size + 1, size)
        some = self.left > 0
        np.minimum.at(ends, self.first[some], self.last[some])
        return np.minimum.accumulate(ends[::-1])[::-1].tolist()

    def deal(self, first: int, last: int, people: int) -> list[tuple[int, int, int, int, int]]:
        """Give bookings within [first, last] to so many people: (from_turn, to_turn, booking_first, booking_last, turns_off)."""
        fits = np.flatnonzero((self.first >= first) & (self.last <= last) & (self.left > 0))
        upto = np.minimum(np.cumsum(self.left[fits]), people)
        begin = np.concatenate(([0], upto[:-1]))
        fits, begin, upto = (x[upto > begin] for x in (fits, begin, upto))
        dealt = np.stack((begin, upto, self.first[fits], self.last[fits], self.used[fits] - begin), 1).tolist()
        self.left[fits] -= upto - begin
        self.used[fits] += upto - begin
        return dealt


def staffing_proposals(roster: DataFrame, allocations: DataFrame, period: Period | None = None, placeholder: str = PLACEHOLDER, bench: str = BENCH) -> DataFrame:
    """Free people for the bookings under the placeholder account: ``(booking_row_id, acc, project, from_date, to_date, hours_per_day)``.

    A booking fits an account that works and has no booked hours on each of its weekdays in the
    period. No booking and no account is proposed twice, and no booking is left that an account
    without a proposal could take. Long bookings and people with short free stretches come first.

    In each round every unmatched person stands for one stretch that some open booking fits.
    Those without such a stretch drop out for good, since open bookings only become fewer.
    """
    period = period or Period.year()
    start = int((period.start - dt.date.fromisoformat(FIRST_MONDAY)).days // 7 * 5)
    lo, hi = clipped_bounds(F.col("from_date"), F.col("to_date"), period)
    wanted = usable_bookings(allocations).where((F.col("username") == placeholder) & (F.col("project") != bench) & (F.col("hours_per_day") > 0) & (lo <= hi))
    wanted = wanted.select("row_id", "project", "from_date", "to_date", "hours_per_day", (weekday_number(lo, later=True) - start).alias("first"), (weekday_number(hi, later=False) - start).alias("last"))
    wanted = reliable(wanted.where("first <= last"))
    open_ = OpenClasses([tuple(r) for r in wanted.groupBy("first", "last").count().collect()])

    size = ((period.end - period.start).days // 7 + 2) * 5
    free = free_stretches(roster, allocations, period).where(F.col("acc") != placeholder)
    stretch = F.struct((F.col("last") - F.col("first")).alias("length"), (F.col("first") - start).alias("first"), (F.col("last") - start).alias("last"))
    people = reliable(free.groupBy("acc").agg(F.collect_list(stretch).alias("stretches")))
    schema = "first int, last int, from_turn long, to_turn long, booking_first int, booking_last int, turns_off long"
    matched = None
    while True:
        ends = F.lit(open_.soonest_ends(size))
        usable = F.array_min(F.filter("stretches", lambda s: s["last"] >= F.element_at(ends, s["first"] + 1)))
        people = people.withColumn("stretch", usable).where(F.col("stretch").isNotNull())
        people = reliable(people.select("acc", "stretches", "stretch.first", "stretch.last"))
        classes = sorted(people.groupBy("first", "last").count().collect(), key=lambda r: (r[1] - r[0], r[0]))
        if not classes:
            break
        deals = [(first, last, *deal) for first, last, n in classes for deal in open_.deal(first, last, n)]
        # Deals are at most as many as there are different intervals on both sides.
        deals = F.broadcast(people.sparkSession.createDataFrame(deals, schema))
        turns = with_running_start(people, ["first", "last"], "acc", F.lit(1), "turn")
        dealt = turns.join(deals, ["first", "last"], "left").where("turn >= from_turn and turn < to_turn")
        dealt = reliable(dealt.select("acc", F.col("booking_first").alias("first"), F.col("booking_last").alias("last"), (F.col("turn") + F.col("turns_off")).alias("turn")))
        matched = dealt if matched is None else matched.union(dealt)
        people = people.join(dealt.select("acc"), "acc", "left_anti").select("acc", "stretches")
    turns = with_running_start(wanted, ["first", "last"], "row_id", F.lit(1), "turn")
    if matched is None:
        matched = people.select("acc", "first", "last", F.lit(0).cast("long").alias("turn")).limit(0)
    return turns.join(matched, ["first", "last", "turn"]).select(F.col("row_id").alias("booking_row_id"), "acc", "project", "from_date", "to_date", "hours_per_day")


def workload_levelling(roster: DataFrame, allocations: DataFrame, period: Period | None = None, placeholder: str = PLACEHOLDER, hours_per_day: int = HOURS_PER_DAY) -> DataFrame:
    """Hours that over-booked people could hand to colleagues of the same branch and week who have time.

    A person's capacity and load count each working date once. The branch is that of the first
    roster row, compared without case and outer blanks; null is a branch too. Per week and branch,
    the smaller of all excess and all free time moves.
    """
    slots = week_slots(roster, allocations, period or Period.year()).where(F.col("acc") != placeholder)
    days = sum((F.when(working(k) > 0, 1).otherwise(0) for k in SLOTS), F.lit(0))
    load = sum((F.when(working(k) > 0, F.coalesce(F.col(f"h{k}"), F.lit(0))).otherwise(0) for k in SLOTS), F.lit(0))
    rows = slots.select("acc", *WEEK_KEYS, (days * hours_per_day * FIXED_POINT_SCALE).cast("long").alias("capacity"), load.alias("load")).where("capacity > 0")
    gap = F.col("load") - F.col("capacity")
    branch = first_directory_rows(roster).select("acc", fold_account(F.col("branch")).alias("branch"))
    rows = rows.where(gap != 0).select("acc", *WEEK_KEYS, (gap > 0).alias("gives"), F.when(gap > 0, gap).otherwise(F.least("capacity", -gap)).alias("units"))
    group = [*WEEK_KEYS, "branch"]
    placed = with_running_start(reliable(rows.join(branch, "acc", "left")), [*group, "gives"], "acc", F.col("units"), "start")
    placed = placed.withColumn("end", F.col("start") + F.col("units"))
    # Both lines are cut into pieces, so a large branch is compared piece by piece.
    pieces = F.explode(F.sequence(F.floor(F.col("start") / PIECE), F.floor((F.col("end") - 1) / PIECE)))
    placed = placed.withColumn("piece", pieces)
    givers = placed.where("gives").select(*group, "piece", F.col("acc").alias("from_acc"), F.col("start").alias("given_from"), F.col("end").alias("given_to"))
    takers = placed.where("not gives").select(*group, "piece", F.col("acc").alias("to_acc"), F.col("start").alias("taken_from"), F.col("end").alias("taken_to"))
    begin, end = F.greatest("given_from", "taken_from"), F.least("given_to", "taken_to")
    # Two stretches that meet in several pieces are paired in the first of them.
    met = same(givers, takers, [*group, "piece"]) & (begin < end) & (F.floor(begin / PIECE) == givers["piece"])
    return givers.join(takers, met).select(*[givers[c] for c in group], "from_acc", "to_acc", from_fixed_point(end - begin).alias("hours"))
