"""Sketches against exact answers, sampling rules, and a forecast backtest."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from lendspark.functions import trim_key
from lendspark.operators import disbursements as disb
from lendspark.operators import estimates
from lendspark.operators.arrears import agency_arrears_rates
from lendspark.plans import reports
from lendspark.sources import Sources
from tests import oracle


def _src(spark, scale="sf0.01"):
    return Sources.from_parquet(spark, oracle.data_dir(scale))


def _arrears(spark, scale="sf0.01"):
    return reports.read_extra(spark, oracle.data_dir(scale), "loan_arrears")


def test_approx_distinct_within_five_percent(spark):
    src = _src(spark)
    exact = (disb.eligible_disbursements(src).groupBy("period", "agency_id")
             .agg(F.count_distinct(trim_key("account_id")).alias("exact")))
    approx = estimates.approx_distinct_borrowers_by_agency(src)
    j = approx.join(exact, ["period", "agency_id"], "full").collect()
    assert j and all(r.exact is not None and abs(r.approx_borrowers - r.exact) <= 0.05 * r.exact
                     for r in j)


def test_quantile_ranks_within_one_percent(spark):
    src = _src(spark)
    rows = disb.eligible_disbursements(src).where(F.col("amount").isNotNull())
    q = estimates.approx_loan_amount_quantiles(src)
    w = Window.partitionBy("period", "agency_id")
    ranked = rows.select("period", "agency_id", F.col("amount").cast("double").alias("a"),
                         F.count(F.lit(1)).over(w).alias("n"))
    j = ranked.join(q, ["period", "agency_id"])
    for p in (25, 50, 75, 90):
        # rank of the estimate = share of amounts at or below it
        err = (j.groupBy("period", "agency_id", "n", f"p{p}")
               .agg(F.sum((F.col("a") <= F.col(f"p{p}")).cast("int")).alias("le"),
                    F.sum((F.col("a") < F.col(f"p{p}")).cast("int")).alias("lt"))
               .select(((F.col("lt") - p / 100 * F.col("n") > 0.01 * F.col("n") + 1)
                        | (p / 100 * F.col("n") - F.col("le") > 0.01 * F.col("n") + 1)).alias("bad")))
        assert err.where("bad").count() == 0


def test_sample_takes_min_n_distinct_candidates(spark):
    src = _src(spark)
    as_of = dt.date(2026, 7, 8)
    s = estimates.sample_loans_for_review(src, as_of, n=2, seed=7)
    cand = (disb.disbursement_detail(src, as_of)
            .select("agency_id", "account_id", "granted_at", "note_id").distinct())
    per = {r.agency_id: r.c for r in cand.groupBy("agency_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = s.groupBy("agency_id").agg(F.count(F.lit(1)).alias("c"),
                                     F.count_distinct("account_id", "granted_at", "note_id").alias("d"))
    for r in got.collect():
        assert r.c == r.d == min(2, per[r.agency_id])
    assert s.join(cand, ["agency_id", "account_id", "granted_at", "note_id"], "left_anti").count() == 0
    assert set(per) == {r.agency_id for r in got.collect()}


def test_forecast_backtest_on_held_out_month(spark):
    src = _src(spark)
    f = estimates.forecast_daily_disbursements(src, history_end="2026-06-30")
    assert {r.business_date.month for r in f.select("business_date").distinct().collect()} == {7}
    predicted = {r.agency_id: float(r.s) for r in
                 f.groupBy("agency_id").agg(F.sum("expected_loan_amount").alias("s")).collect()}
    actual = {r.agency_id: float(r.loan_amount) for r in
              disb.monthly_disbursements_by_agency(src).where(F.col("period") == "202607").collect()}
    shared = [a for a in actual if a in predicted]
    assert len(shared) >= 0.8 * len(actual)
    total_error = abs(sum(predicted[a] for a in shared) - sum(actual[a] for a in shared))
    assert total_error <= 0.2 * sum(actual[a] for a in shared)
    mape = sum(abs(predicted[a] - actual[a]) / actual[a] for a in shared) / len(shared)
    assert mape <= 0.4


def test_suggested_targets_cover_active_agencies(spark):
    src = _src(spark, "sf0.001")
    t = estimates.suggest_monthly_targets(src, _arrears(spark, "sf0.001")).collect()
    assert t and {r.period for r in t} == {"202608"}
    assert all(r.loan_count_target >= 0 and r.loan_amount_target >= 0 for r in t)


def test_suggested_targets_follow_their_formula(spark):
    src = _src(spark)
    arrears = _arrears(spark)
    got = {r.agency_id: r for r in estimates.suggest_monthly_targets(src, arrears).collect()}
    rates = agency_arrears_rates(src, arrears).collect()
    prod = disb.monthly_disbursements_by_agency(src).collect()
    recent, prior = ("202605", "202606", "202607"), ("202602", "202603", "202604")
    for agency, r in got.items():
        rows = [p for p in prod if p.agency_id == agency]
        rc = sum(p.loan_count for p in rows if p.period in recent)
        pc = sum(p.loan_count for p in rows if p.period in prior)
        growth = rc / pc if pc else 1.0
        expected = rc / 3 * growth
        assert expected <= r.loan_count_target < expected + 1
        past = [x for x in rates if x.agency_id == agency and x.period in recent]
        best9 = min((x.arrears9_rate for x in past), default=0.1)
        best31 = min((x.arrears31_rate for x in past), default=0.02)
        assert abs(float(r.arrears9_target) - best9) <= 0.00005 + 1e-9
        assert abs(float(r.arrears31_target) - best31) <= 0.00005 + 1e-9


def _brute_quantile(pairs, p):
    """Smallest value whose cumulative weight reaches p * total."""
    total = sum(w for _, w in pairs)
    cum = 0
    for v, w in sorted(pairs):
        cum += w
        if cum >= p * total:
            return v


def test_weighted_quantiles_equal_brute_force(spark):
    import random
    rnd = random.Random(11)
    # made-up groups: spread values, ties, one heavy value, a single-value group
    rows = []
    for g in range(4):
        for _ in range(300):
            rows.append((f"G{g}", round(rnd.uniform(-50, 5000), 2), rnd.randint(1, 3)))
    rows += [("G1", 42.0, 5000), ("G2", 7.5, 1), ("G2", 7.5, 2), ("HEAVY", 1.0, 10 ** 9),
             ("HEAVY", 2.0, 1), ("ONE", 3.0, 4)]
    df = spark.createDataFrame(rows, "g string, v double, w long").groupBy("g", "v").agg(
        F.sum("w").alias("w"))
    got = {r.g: r for r in estimates.weighted_quantiles(df, ["g"], "v", "w").collect()}
    merged = {}
    for g, v, w in rows:
        merged.setdefault(g, {}).setdefault(v, 0)
        merged[g][v] += w
    for g, values in merged.items():
        pairs = list(values.items())
        for i, p in enumerate(estimates.QUARTILES):
            assert got[g][f"_q{i}"] == _brute_quantile(pairs, p), (g, p)


def test_quantiles_with_a_hot_repeated_key(spark):
    from tests.test_skew import _hot_sources
    from tests.fixtures import POLICY
    src = _hot_sources(spark)
    q = {r.agency_id: r for r in estimates.approx_loan_amount_quantiles(src, POLICY).collect()}
    # agency 10 holds 2000 x 2000 pairs of amount 1.00 and two fixture loans
    assert q["10"].p25 == q["10"].p90 == 1.0


def test_sample_is_uniform_over_candidates(spark):
    src = _src(spark)
    as_of = dt.date(2026, 7, 8)
    cand = (disb.disbursement_detail(src, as_of)
            .select("agency_id", "account_id", "granted_at", "note_id").distinct().collect())
    by_agency = {}
    for r in cand:
        by_agency.setdefault(r.agency_id, []).append((r.account_id, r.note_id))
    agency, keys = max(by_agency.items(), key=lambda kv: len(kv[1]))
    assert len(keys) >= 3
    picks = {k: 0 for k in keys}
    runs = 24
    draws = None
    for seed in range(runs):
        one = (estimates.sample_loans_for_review(src, as_of, n=1, seed=seed)
               .where(F.col("agency_id") == agency))
        draws = one if draws is None else draws.unionByName(one)
    for r in draws.collect():
        picks[(r.account_id, r.note_id)] += 1
    expected = runs / len(keys)
    assert sum(picks.values()) == runs
    assert all(0.2 * expected <= c <= 3 * expected for c in picks.values()), picks
