"""Properties that tie the reports together."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendspark.operators import canonical
from lendspark.operators import disbursements as disb
from lendspark.operators import portfolio as pf
from lendspark.plans import merge
from lendspark.schemas import LOANS_FULL
from lendspark.session import run_folder
from lendspark.sources import Sources
from tests import oracle


def _src(spark):
    return Sources.from_parquet(spark, oracle.data_dir("sf0.001"))


def test_advisors_roll_up_to_agencies(spark):
    src = _src(spark)
    rec = pf.reconcile_advisor_agency_portfolio(pf.agency_portfolio_history(src),
                                                pf.advisor_portfolio_history(src))
    assert rec.count() > 0 and rec.where(~F.col("matches")).count() == 0


def test_pre_aggregated_totals_equal_row_level_totals(spark):
    src = _src(spark)
    rows = disb.eligible_disbursements(src)
    direct = oracle.rows_of_spark(rows.groupBy("period", "agency_id").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)")))
    assert direct == oracle.rows_of_spark(disb.monthly_disbursements_by_agency(src))


def test_backfill_equals_union_of_days(spark):
    src = _src(spark)
    first, last = dt.date(2026, 6, 28), dt.date(2026, 7, 3)
    one_pass = oracle.rows_of_spark(disb.backfill_daily_disbursements(src, first, last))
    days = None
    d = first
    while d <= last:
        part = disb.daily_disbursements(src, d)
        days = part if days is None else days.unionByName(part)
        d += dt.timedelta(days=1)
    assert one_pass == oracle.rows_of_spark(days)


def test_monthly_is_sum_of_advisor_monthly(spark):
    src = _src(spark)
    by_adv = disb.advisor_monthly_production(src).groupBy("period", "agency_id").agg(
        F.sum("loan_count").cast("bigint"), F.sum("loan_amount").cast("decimal(28,2)"))
    assert oracle.rows_of_spark(by_adv) == oracle.rows_of_spark(
        disb.monthly_disbursements_by_agency(src))


# Deliveries are made up for the test: a few keys, each sent several times.
_delivery = st.tuples(st.integers(0, 3), st.integers(0, 5), st.sampled_from([None, "1.00", "2.00"]),
                      st.sampled_from([None, "10", "20 "]))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_delivery, min_size=1, max_size=12), st.integers(1, 4))
def test_upserting_in_any_batches_equals_dedup(spark, deliveries, n_batches):
    from decimal import Decimal
    base = dt.datetime(2026, 7, 1, 9, 0)
    rows = [(f"A{k} " if k % 2 else f"A{k}", base + dt.timedelta(hours=k), "N1",
             None if amt is None else Decimal(amt), prod, base + dt.timedelta(days=day), None)
            for k, day, amt, prod in deliveries]
    df = spark.createDataFrame(rows, LOANS_FULL)
    target = f"{run_folder(spark, 'prop_merge')}/loans"
    for b in range(n_batches):
        part = df.where(F.abs(F.hash("loaded_at", "amount")) % n_batches == b)
        merge.merge_batch(spark, part, target, merge.LOANS_SPEC)
    merge.merge_batch(spark, df, target, merge.LOANS_SPEC)
    got = merge.canonical_loans_view(merge.read_canonical(spark, target, merge.LOANS_SPEC))
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(canonical.dedup_loans(df))


def test_undated_deliveries_are_upserted_first(spark):
    at = dt.datetime(2026, 7, 1, 9, 0)
    df = spark.createDataFrame([("A1", at, "N1", None, "old", None, None), ("A1", at, "N1", None, "new", at, None),
                                ("A2", at, "N1", None, "only", None, None)], LOANS_FULL)
    target = f"{run_folder(spark, 'undated')}/loans"
    merge.merge_by_delivery_day(spark, df, target, merge.LOANS_SPEC)
    got = merge.canonical_loans_view(merge.read_canonical(spark, target, merge.LOANS_SPEC))
    assert got.count() == 2 and oracle.rows_of_spark(got) == oracle.rows_of_spark(canonical.dedup_loans(df))


def test_month_to_date_ends_at_the_monthly_total(spark):
    src = _src(spark)
    mtd = disb.month_to_date_disbursements(src)
    w = Window.partitionBy("period", "agency_id").orderBy(F.col("business_date").desc())
    last = (mtd.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("period", "agency_id", F.col("mtd_loan_count").alias("loan_count"),
                    F.col("mtd_loan_amount").alias("loan_amount")))
    assert oracle.rows_of_spark(last) == oracle.rows_of_spark(disb.monthly_disbursements_by_agency(src))


def test_cohorts_add_up_to_the_agency_portfolio(spark):
    src = _src(spark)
    runoff = pf.portfolio_runoff_by_cohort(src)
    assert runoff.where(F.col("months_since_grant") < 0).count() == 0
    by_period = runoff.groupBy("period", "agency_id").agg(
        F.sum("opening_balance").cast("decimal(28,2)").alias("opening_balance"))
    hist = pf.agency_portfolio_history(src).select("period", "agency_id", "opening_balance")
    assert oracle.rows_of_spark(by_period) == oracle.rows_of_spark(hist)
