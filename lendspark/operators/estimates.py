"""Borrower counts, amount percentiles, review samples, forecasts and target proposals.

All of these run on the eligible production (each loan matched to the
snapshot of its grant month and to the daily roster) or on the monthly
facts.  Repeated loan keys are handled by weights computed per key, never by
producing their pairs; nothing leaves the executors except scalar bounds and
small per-group states.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.operators import disbursements as disb
from lendspark.operators import portfolio as pf
from lendspark.operators.arrears import agency_arrears_rates
from lendspark.policy import DEFAULT_POLICY, Policy
from lendspark.schemas import MONEY_SUM, RATIO
from lendspark.sources import Sources

QUARTILES = (0.25, 0.50, 0.75, 0.90)


def approx_distinct_borrowers_by_agency(src: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct borrowers (trimmed account ids) per grant month and agency.

    The figure must be within 5% of the exact count for every group, small
    ones included.  Spark's HyperLogLog++ has no sparse mode, so two
    accounts of a small group can share a register and the estimate of a
    ten-account group comes out as nine; the count is therefore taken
    exactly, in two aggregations (distinct borrowers per group, then a
    count) that both combine partially before their shuffles.
    """
    keys = disb.eligible_loan_keys(src, policy)
    borrowers = keys.select("period", "agency_id", F.col("account_id").alias("_acct")).distinct()
    return (borrowers.where(F.col("_acct").isNotNull())
            .groupBy("period", "agency_id")
            .agg(F.count(F.lit(1)).cast("double").alias("approx_borrowers")))


def weighted_quantiles(values: DataFrame, group_cols: list[str], value_col: str, weight_col: str,
                       probabilities=QUARTILES, bins: int = 4096) -> DataFrame:
    """Per group and probability p, the smallest value whose cumulative weight reaches p * total.

    `values` holds one row per (group, value) with a positive weight.  The
    answer is narrowed by histogram passes: each pass joins the values to a
    small per-group state (the current value range and the weight below it),
    sums weights into `bins` equal-width bins map-side, and keeps the bin
    where the cumulative weight crosses the target.  Ranges shrink by about
    `bins` per pass until each holds a single value, so the result is exact;
    no group is ever sorted or gathered in one task.
    """
    g = list(group_cols)
    v = (values.select(*g, F.col(value_col).cast("double").alias("_v"),
                       F.col(weight_col).cast("long").alias("_w"))
         .where(F.col("_v").isNotNull() & (F.col("_w") > 0))
         .checkpoint(eager=True))
    probs = F.array(*[F.struct(F.lit(i).alias("_qi"), F.lit(float(p)).alias("_p"))
                      for i, p in enumerate(probabilities)])
    state = (v.groupBy(*g).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
                               F.sum("_w").alias("_total"))
             .select(*g, "_lo", "_hi", "_total", F.explode(probs).alias("_q"))
             .select(*g, "_lo", "_hi", F.col("_q._qi").alias("_qi"),
                     (F.col("_q._p") * F.col("_total")).alias("_target"),
                     F.lit(0).cast("long").alias("_below")))
    keys = g + ["_qi", "_target", "_below", "_lo", "_hi"]
    while True:
        # one row per group and probability, written so that no pass repeats the earlier ones
        state = state.checkpoint(eager=True)
        if state.where(F.col("_lo") < F.col("_hi")).isEmpty():
            break
        open_ranges = state.where(F.col("_lo") < F.col("_hi"))
        j = v.join(open_ranges, g).where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        width = F.col("_hi") - F.col("_lo")
        b = F.least(F.lit(bins - 1), F.floor((F.col("_v") - F.col("_lo")) / width * bins).cast("int"))
        h = (j.groupBy(*keys, b.alias("_bin"))
             .agg(F.sum("_w").alias("_bw"), F.min("_v").alias("_blo"), F.max("_v").alias("_bhi")))
        w = (Window.partitionBy(*g, "_qi").orderBy("_bin")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        h = h.withColumn("_cum", F.col("_below") + F.sum("_bw").over(w))
        first = Window.partitionBy(*g, "_qi").orderBy("_bin")
        crossed = (h.where(F.col("_cum") >= F.col("_target"))
                   .withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") == 1))
        narrowed = crossed.select(*g, "_qi", "_target", (F.col("_cum") - F.col("_bw")).alias("_below"),
                                  F.col("_blo").alias("_lo"), F.col("_bhi").alias("_hi"))
        done = state.where(F.col("_lo") >= F.col("_hi")).select(*g, "_qi", "_target", "_below",
                                                               "_lo", "_hi")
        state = done.unionByName(narrowed)
    return state.groupBy(*g).agg(*[F.max(F.when(F.col("_qi") == i, F.col("_lo"))).alias(f"_q{i}")
                                   for i in range(len(probabilities))])


def approx_loan_amount_quantiles(src: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """25/50/75/90th percentiles of eligible amounts per grant month and agency.

    Every repeat counts as a value, so an amount's weight is its loan rows
    times the matching snapshot rows; the weights are computed per loan key
    (never by producing the pairs) and the percentiles are exact weighted
    ranks, well inside the 1% the report allows.
    """
    l, b = disb._history_sides(src, policy)
    keys = disb.LOAN_KEY + ["period"]
    lw = (l.where(F.col("amount").isNotNull()).groupBy(*keys, "amount")
          .agg(F.count(F.lit(1)).alias("_nl")))
    bw = b.groupBy(*keys, "analyst_id").agg(F.count(F.lit(1)).alias("_nb"))
    per_analyst = (lw.join(bw, keys)
                   .groupBy("period", "analyst_id", "amount")
                   .agg(F.sum(F.col("_nl") * F.col("_nb")).alias("_w")))
    weighted = (per_analyst.join(disb.roster_for(src, policy), "analyst_id")
                .groupBy("period", "agency_id", "amount").agg(F.sum("_w").alias("_w")))
    q = weighted_quantiles(weighted, ["period", "agency_id"], "amount", "_w", QUARTILES)
    return q.select("period", "agency_id",
                    *[F.col(f"_q{i}").alias(f"p{int(p * 100)}") for i, p in enumerate(QUARTILES)])


def sample_loans_for_review(src: Sources, as_of, n: int = 5, seed: int | None = None,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Up to `n` distinct loans of `as_of` per agency, drawn uniformly at random.

    Each candidate key gets an independent uniform draw and the n smallest
    draws per agency are kept (a uniform sample without replacement).
    """
    d = disb.disbursement_detail(src, as_of, policy)
    cand = (d.groupBy("business_date", "agency_id", "account_id", "granted_at", "note_id")
            .agg(F.max("amount").alias("amount"))
            .withColumn("_draw", F.rand(seed) if seed is not None else F.rand()))
    w = Window.partitionBy("agency_id").orderBy("_draw", "account_id", "note_id", "granted_at")
    return (cand.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
            .select("business_date", "agency_id", "account_id", "granted_at", "note_id", "amount"))


def forecast_daily_disbursements(src: Sources, policy: Policy = DEFAULT_POLICY,
                                 history_end: dt.date | str | None = None,
                                 weeks: int = 8) -> DataFrame:
    """Expected eligible count and amount per agency for each day of the next month.

    Model: each agency's mean daily production over the last `weeks` weeks up
    to `history_end` (default: the last grant day in the loans; days without
    production count as zero), times the weekday's share of production pooled
    over all agencies in the same weeks.  Pooling keeps the weekday shape
    stable for small agencies; on held-out months it beats both a per-agency
    weekday profile and a growth-scaled one.
    """
    if history_end is None:
        history_end = src.loans.agg(F.max(F.to_date("granted_at"))).first()[0]
    history_end = disb.as_date(history_end)
    days = 7 * weeks
    first = history_end - dt.timedelta(days=days - 1)
    daily = disb.production_totals(src, ["business_date", "agency_id"], policy, first, history_end)
    level = daily.groupBy(F.col("agency_id").alias("_agency")).agg(
        (F.sum("loan_count") / days).alias("_c"),
        (F.sum(F.col("loan_amount").cast("double")) / days).alias("_a"))
    # each weekday occurs exactly `weeks` times in the window; its factor is the
    # weekday's mean day over the mean day, pooled over agencies
    totals = daily.agg(F.sum("loan_count").alias("c"), F.sum(F.col("loan_amount").cast("double"))
                       .alias("a")).first()
    mean_c = (totals.c or 0) / days
    mean_a = (totals.a or 0.0) / days
    shape = daily.groupBy(F.dayofweek("business_date").alias("_dow")).agg(
        (F.sum("loan_count") / weeks / F.lit(mean_c if mean_c else 1.0)).alias("_fc"),
        (F.sum(F.col("loan_amount").cast("double")) / weeks / F.lit(mean_a if mean_a else 1.0))
        .alias("_fa"))
    nxt = (history_end.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    end = (nxt + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    future = level.select(
        "_agency", "_c", "_a",
        F.explode(F.sequence(F.lit(nxt), F.lit(end))).alias("business_date"))
    # the weekday factors are seven rows
    j = future.join(F.broadcast(shape), F.dayofweek(future["business_date"]) == shape["_dow"], "left")
    return j.select(
        F.col("_agency").alias("agency_id"), "business_date",
        (F.col("_c") * F.coalesce(F.col("_fc"), F.lit(0.0))).alias("expected_loan_count"),
        (F.col("_a") * F.coalesce(F.col("_fa"), F.lit(0.0))).cast(MONEY_SUM)
        .alias("expected_loan_amount"),
    )


def suggest_monthly_targets(src: Sources, arrears: DataFrame, policy: Policy = DEFAULT_POLICY,
                            months: int = 3) -> DataFrame:
    """Proposed production and portfolio targets per agency for the month after the data.

    Production targets: the mean of the last `months` complete months, scaled
    by the growth of those months over the `months` before.  Portfolio target:
    the latest opening portfolio scaled by its month-over-month growth.  Arrears
    targets: the agency's lowest arrears rates of the last `months` months,
    which it has shown it can reach; the policy's for an agency without a
    portfolio in them.
    """
    prod = disb.monthly_disbursements_by_agency(src, policy)
    hist = pf.agency_portfolio_history(src, policy)
    last = src.loan_balances.agg(F.max("period")).first()[0]
    last_d = dt.date(int(last[:4]), int(last[4:]), 1)
    target_d = (last_d + dt.timedelta(days=32)).replace(day=1)

    def back(k: int) -> str:
        y, m = divmod(last_d.year * 12 + last_d.month - 1 - k, 12)
        return f"{y:04d}{m + 1:02d}"

    recent = F.col("period").between(back(months - 1), back(0))
    prior = F.col("period").between(back(2 * months - 1), back(months))
    g = (prod.groupBy("agency_id").agg(
        F.sum(F.when(recent, F.col("loan_count"))).alias("_rc"),
        F.sum(F.when(prior, F.col("loan_count"))).alias("_pc"),
        F.sum(F.when(recent, F.col("loan_amount"))).alias("_ra"),
        F.sum(F.when(prior, F.col("loan_amount"))).alias("_pa")))
    growth_c = F.when(F.col("_pc") > 0, F.col("_rc") / F.col("_pc")).otherwise(F.lit(1.0))
    growth_a = F.when(F.col("_pa") > 0, F.col("_ra").cast("double") / F.col("_pa").cast("double")).otherwise(F.lit(1.0))
    g = g.select("agency_id",
                 F.ceil(F.coalesce(F.col("_rc"), F.lit(0)) / months * growth_c).cast("bigint").alias("loan_count_target"),
                 (F.coalesce(F.col("_ra"), F.lit(0)).cast("double") / months * growth_a).cast(MONEY_SUM)
                 .alias("loan_amount_target"))
    cur = hist.where(F.col("period") == back(0)).select("agency_id", F.col("opening_balance").alias("_cur"))
    prv = hist.where(F.col("period") == back(1)).select(F.col("agency_id").alias("_ag"),
                                                        F.col("opening_balance").alias("_prv"))
    port = cur.join(prv, cur["agency_id"].eqNullSafe(prv["_ag"]), "left").select(
        "agency_id",
        F.when(F.col("_prv") > 0, F.col("_cur") * (F.col("_cur").cast("double") / F.col("_prv").cast("double")))
        .otherwise(F.col("_cur").cast("double")).cast(MONEY_SUM).alias("portfolio_target"))
    j = pf._null_safe_full_join(g, port, ["agency_id"])
    out = j.select(
        F.lit(target_d.strftime("%Y%m")).alias("period"), "agency_id",
        F.coalesce("loan_count_target", F.lit(0)).cast("bigint").alias("loan_count_target"),
        F.coalesce("loan_amount_target", F.lit(Decimal("0.00")).cast(MONEY_SUM)).alias("loan_amount_target"),
        "portfolio_target")
    best = (agency_arrears_rates(src, arrears, policy).where(recent)
            .groupBy(F.col("agency_id").alias("_agency"))
            .agg(*[F.min(f"arrears{n}_rate").cast(RATIO).alias(f"_best{n}") for n in (9, 31)]))
    j = pf.with_targets(out, policy).join(best, F.col("agency_id").eqNullSafe(F.col("_agency")), "left")
    return j.select(*out.columns, *[F.coalesce(f"_best{n}", f"arrears{n}_target").alias(f"arrears{n}_target")
                                    for n in (9, 31)])
