"""Hot keys: results stay exact and no pair of a repeated key is ever produced.

All rows are made up for the test: one loan key delivered 2,000 times and
snapshotted 2,000 times, one analyst owning a third of the snapshots, and the
newest loan row copied many times.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lendspark.operators import canonical
from lendspark.operators import disbursements as disb
from lendspark.operators import portfolio as pf
from lendspark.schemas import LOANS_FULL
from tests.fixtures import POLICY, build

HOT = 2000
DAY = dt.date(2026, 7, 8)


def _hot_sources(spark):
    base = build(spark)
    t = dt.datetime(2026, 7, 8, 10, 0)
    hot_loans = spark.range(HOT).select(
        F.lit("HOT").alias("account_id"), F.lit(t).cast("timestamp_ntz").alias("granted_at"),
        F.lit("H1").alias("note_id"), F.lit(Decimal("1.00")).cast("decimal(18,2)").alias("amount"),
        F.lit("10").alias("product_code"))
    hot_snaps = spark.range(HOT).select(
        F.concat(F.lit("HOT"), F.when(F.col("id") % 2 == 0, F.lit("  ")).otherwise(F.lit("")))
        .alias("account_id"),
        F.lit(t).cast("timestamp_ntz").alias("granted_at"), F.lit("H1").alias("note_id"),
        F.lit("202607").alias("period"), F.lit(1).cast("bigint").alias("analyst_id"),
        F.lit(Decimal("2.00")).cast("decimal(18,2)").alias("balance"))
    return base.replace(loans=base.loans.unionByName(hot_loans),
                        loan_balances=base.loan_balances.unionByName(hot_snaps))


def test_hot_key_pairs_are_counted_not_built(spark):
    src = _hot_sources(spark)
    out = {r.agency_id: (r.loan_count, r.loan_amount)
           for r in disb.daily_disbursements(src, DAY, POLICY).collect()}
    # analyst 1 (AA10, agency 10) already had two fixture loans on the day
    assert out[10] == (HOT * HOT + 2, Decimal(HOT * HOT) + Decimal("3000.30"))
    by_product = {(r.period, r.product_code): (r.row_count, r.balance_total)
                  for r in pf.portfolio_by_product(src).collect()}
    # plus eight fixture snapshots of product-10 loans with a positive balance
    assert by_product[("202607", "10")] == (HOT * HOT + 8, Decimal(2 * HOT * HOT) + Decimal("5430.10"))


def test_hot_analyst_portfolio(spark):
    src = _hot_sources(spark)
    ag = {r.agency_id: r.opening_balance for r in pf.agency_portfolio(src, "202607", POLICY).collect()}
    assert ag["10"] == Decimal("2500.10") + Decimal(2 * HOT)


def test_copied_newest_row(spark):
    t = dt.datetime(2026, 8, 1, 9, 0)
    rows = [("A", t, "N", Decimal("5.00"), "10", t, None)] * 5000
    rows += [("B", t - dt.timedelta(days=d), f"N{d}", Decimal("1.00"), "10", t, None)
             for d in range(1, 40)]
    df = spark.createDataFrame(rows, LOANS_FULL)
    top = canonical.latest_loans(df, 5).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    assert [r.note_id for r in top] == ["N", "N1", "N2", "N3", "N4"]
    assert canonical.dedup_loans(df).count() == 40


def test_movement_adds_up_snapshots_before_doubling_them(spark):
    """A snapshot stands for two months; copies must be one row per loan by then."""
    plan = pf.portfolio_movement_by_agency(_hot_sources(spark), POLICY)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Generate explode"):]
    assert any("Aggregate" in line and "AS share#" in line for line in below.splitlines())
