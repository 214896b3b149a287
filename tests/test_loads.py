"""Slice replacement: idempotent reruns, untouched neighbours, skips, failures, audit."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tests.fixtures import  build, rows

DAILY_COLS = ("business_date", "agency_id", "loan_count", "loan_amount")


def test_keep_latest_overall_and_per_key(spark):
    from lendspark.operators.canonical import keep_latest
    # made-up events: three users, a few timestamps each
    df = spark.createDataFrame([(u, t, f"{u}{t}") for u in "abc" for t in range(5) if t <= ord(u) - 96],
                               "user string, ts int, id string")
    top = keep_latest(df, 2, [F.col("ts").desc(), F.col("id").desc()])
    assert [r.id for r in top.collect()] == ["c3", "c2"]
    per = keep_latest(df, 2, [F.col("ts").desc(), F.col("id")], per=("user",))
    assert sorted(r.id for r in per.collect()) == ["a0", "a1", "b1", "b2", "c2", "c3"]
