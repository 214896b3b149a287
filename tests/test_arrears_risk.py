"""The risk ranking learns from the past only, orders loans well and copes with little history."""

import pytest
from pyspark.sql import functions as F

from lendspark.operators.arrears import latest_days
from lendspark.operators.disbursements import LOAN_KEY
from lendspark.operators.risk import rank_arrears_risk
from lendspark.plans import reports
from lendspark.schemas import LOAN_ARREARS
from tests import fixtures, oracle

PERIOD, FOLLOWING = "202606", "202607"


@pytest.fixture(scope="module")
def tables(spark):
    source_dir = oracle.data_dir("sf0.01")
    return reports.load(spark, source_dir), reports.read_extra(spark, source_dir, "loan_arrears")


def test_loans_that_fell_behind_rank_higher(tables):
    src, arrears = tables
    then = latest_days(arrears.where(F.col("period") == FOLLOWING)).select(*LOAN_KEY, F.col("days_past_due").alias("then"))
    rows = [(r.probability, (r.then or 0) > 31)
            for r in rank_arrears_risk(src, arrears, PERIOD).join(then, LOAN_KEY, "left").collect()]
    late, others = [p for p, bad in rows if bad], [p for p, bad in rows if not bad]
    ordered = sum((a > b) + (a == b) / 2 for a in late for b in others) / (len(late) * len(others))
    assert ordered >= 0.7
    assert abs(sum(p for p, _ in rows) / len(rows) - len(late) / len(rows)) <= 0.1


def test_later_months_change_nothing(tables):
    src, arrears = tables
    known = src.replace(loan_balances=src.loan_balances.where(F.col("period") <= PERIOD))
    columns = (*LOAN_KEY, "days_past_due", "probability")
    assert (fixtures.rows(rank_arrears_risk(src, arrears, PERIOD), *columns)
            == fixtures.rows(rank_arrears_risk(known, arrears.where(F.col("period") <= PERIOD), PERIOD), *columns))


def test_without_history_every_loan_gets_one_half(spark):
    src = fixtures.build(spark)
    src = src.replace(loan_balances=src.loan_balances.withColumn("loaded_at", F.col("granted_at")))
    late = [("C1", fixtures.ts("2026-07-08 00:00:00"), "1", "202607", 12, fixtures.ts("2026-08-01 00:00:00"))]
    arrears = spark.createDataFrame(late, LOAN_ARREARS)
    assert fixtures.rows(rank_arrears_risk(src, arrears, "202607"), "note_id", "probability") == [("1", 0.5)]
    assert rank_arrears_risk(src, arrears.limit(0), "202607").collect() == []
