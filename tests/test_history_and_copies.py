"""The roster history follows its exports, and shareable copies give the same report. All people are made up."""

import datetime as dt

import pytest

from conftest import data_dir
from fixtures import RAW_ROSTER
from staffload.operators.headcounts import weekly_summary
from staffload.operators.utilization import weekly_utilization
from staffload.plans import runs
from staffload.plans.history import read_history, start_history, take_export
from staffload.plans.shareable import shareable_bookings, shareable_roster
from staffload.session import run_dir
from staffload.sources.tables import typed_roster

JAN, FEB, MAR, APR = (dt.date(2023, m, 1) for m in range(1, 5))


def export(spark, *entries):
    rows = [dict(row_id=k, acc=acc, branch=branch) for k, (acc, branch) in enumerate(entries)]
    return typed_roster(spark.createDataFrame([tuple(r.get(c) for c in RAW_ROSTER.names) for r in rows], RAW_ROSTER))


def history(spark, path):
    return sorted(((r["acc"], r["branch"], r["valid_from"], r["valid_to"]) for r in read_history(spark, path).collect()), key=str)


def test_history_follows_moves_leavers_and_returns(spark):
    path = run_dir(spark, "history")
    start_history(spark, path)
    assert history(spark, path) == []
    take_export(spark, path, export(spark, ("ana", "A"), ("ana", "Z"), ("bo", None), ("cy", "A"), (None, "A")), JAN)
    take_export(spark, path, export(spark, ("ana", "B"), ("bo", None)), FEB)
    march = export(spark, ("ana", "B"), ("bo", None), ("cy", "A"))
    take_export(spark, path, march, MAR)
    want = [("ana", "A", JAN, FEB), ("ana", "B", FEB, None), ("bo", None, JAN, None), ("cy", "A", JAN, FEB), ("cy", "A", MAR, None)]
    assert history(spark, path) == sorted(want, key=str)
    take_export(spark, path, march, MAR)
    assert history(spark, path) == sorted(want, key=str)
    with pytest.raises(ValueError):
        take_export(spark, path, march, FEB)
    take_export(spark, path, march.limit(0), APR)
    assert all(r[3] is not None for r in history(spark, path))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_shareable_copies_give_the_same_summary_and_hide_accounts(spark, name):
    roster, bookings = runs.roster(spark, data_dir(name)), runs.allocations(spark, data_dir(name))
    secret = b"made up for this test"
    people, booked = shareable_roster(roster, secret), shareable_bookings(bookings, secret)
    copy = weekly_utilization(people.withColumnRenamed("person", "acc"), booked.withColumnRenamed("person", "username"))
    got, want = ({tuple(r) for r in weekly_summary(u).collect()} for u in (copy, weekly_utilization(roster, bookings)))
    assert got == want and got
    texts = {r[0] for r in roster.select("acc").union(bookings.select("username")).distinct().collect()}
    codes = {r[0] for r in people.select("person").union(booked.select("person")).distinct().collect()}
    assert len(codes) == len(texts) and codes & texts <= {"tbd.resource", None}
    other = {r[0] for r in shareable_bookings(bookings, b"another made up secret").select("person").distinct().collect()}
    assert other & codes <= {"tbd.resource", None}
    assert "made up" not in people._jdf.queryExecution().toString()
