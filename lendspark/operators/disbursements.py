"""Loan production: loans matched to their balance snapshot and advisor.

A loan counts as production of the advisor assignment that owns its balance
snapshot: the loan is matched to snapshot rows on the three-part loan key
(account and note ids right-trimmed, grant time exact), and the snapshot's
analyst id to the daily roster.  The one-day report matches the snapshot of
the as-of month; the history reports match each loan to the snapshot of its
own grant month, which is the same thing day by day.

Aggregates are computed in three steps: each side of the loan/snapshot join
is reduced per loan key (loans: rows and amount; snapshots: rows per
analyst), so repeated keys are counted by multiplication rather than by
producing their pairs; the matches are summed per (time key, analyst id),
which shrinks the fact side to the size of the roster; only then are the
per-analyst totals joined to the roster and summed per agency or advisor.
Because the roster join multiplies rows, summing the per-analyst totals over
roster matches gives exactly the totals of the row-level join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions import (
    business_date,
    day_bounds,
    money_sum,
    norm,
    norm_value,
    period_key,
    strict_agency_number,
    trim_key,
)
from lendspark.operators.roster import roster_daily
from lendspark.policy import DEFAULT_POLICY, Policy
from lendspark.sources import Sources, scan_period

LOAN_KEY = ["account_id", "note_id", "granted_at"]


def as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def month_of(d: dt.date) -> str:
    return f"{d.year:04d}{d.month:02d}"


def keyed_loans(loans: DataFrame, *extra: str) -> DataFrame:
    """Loans with right-trimmed key columns."""
    return loans.select(trim_key("account_id").alias("account_id"),
                        trim_key("note_id").alias("note_id"), "granted_at", *extra)


def keyed_balances(balances: DataFrame, *extra: str) -> DataFrame:
    """Balance snapshots with right-trimmed key columns."""
    return balances.select(trim_key("account_id").alias("account_id"),
                           trim_key("note_id").alias("note_id"), "granted_at", *extra)


def eligible_products(loans: DataFrame, policy: Policy) -> DataFrame:
    """Loans whose normalised product is present and not excluded."""
    p = norm("product_code")
    cond = p.isNotNull()
    excluded = [norm_value(v) for v in policy.excluded_products]
    if excluded:
        cond = cond & ~p.isin(excluded)
    return loans.where(cond)


def loan_balance_match(src: Sources, period: str) -> DataFrame:
    """Every loan paired with every snapshot row of `period` on the loan key."""
    b = keyed_balances(scan_period(src.loan_balances, period), "period", "analyst_id", "balance")
    l = keyed_loans(src.loans, "amount", "product_code")
    return (l.join(b, LOAN_KEY)
            .select("account_id", "granted_at", "note_id", "amount", "product_code",
                    "period", "analyst_id", "balance"))


def _day_sides(src: Sources, as_of: dt.date, policy: Policy,
               *extra: str) -> tuple[DataFrame, DataFrame]:
    """Eligible loans granted on `as_of` and the snapshots of as_of's month, keyed."""
    loans = eligible_products(src.loans.where(day_bounds("granted_at", as_of)), policy)
    l = keyed_loans(loans, "amount", *extra)
    b = keyed_balances(scan_period(src.loan_balances, month_of(as_of)), "analyst_id")
    return l, b


def _day_pairs(src: Sources, as_of: dt.date, policy: Policy, *extra: str) -> DataFrame:
    """Row-level pairs of an eligible loan of `as_of` and its snapshot of as_of's month."""
    l, b = _day_sides(src, as_of, policy, *extra)
    return l.join(b, LOAN_KEY)


def _history_sides(src: Sources, policy: Policy, first: dt.date | None = None,
                   last: dt.date | None = None, *extra: str) -> tuple[DataFrame, DataFrame]:
    """Eligible loans and the snapshots of their grant month, keyed for the join.

    With `first`/`last` only loans granted in that inclusive day range count;
    the range reaches the loans scan, and through the join key the snapshot scan.
    """
    loans = src.loans
    balances = src.loan_balances
    if first is not None:
        last = last or first
        loans = loans.where(day_bounds("granted_at", first, last))
        balances = balances.where(F.col("period").between(month_of(first), month_of(last)))
    loans = eligible_products(loans, policy)
    l = keyed_loans(loans, "amount", *extra).withColumn("period", period_key("granted_at"))
    # only a loan's grant-month snapshot can match: drop the other months
    # (about five in six rows) before the shuffle
    balances = balances.where(F.col("period") == period_key("granted_at"))
    b = keyed_balances(balances, "period", "analyst_id")
    return l, b


def _history_pairs(src: Sources, policy: Policy, first: dt.date | None = None,
                   last: dt.date | None = None, *extra: str) -> DataFrame:
    """Row-level pairs of an eligible loan and its grant-month snapshot."""
    l, b = _history_sides(src, policy, first, last, *extra)
    return l.join(b, LOAN_KEY + ["period"])


def keyed_totals(loans: DataFrame, balances: DataFrame, join_keys: list[str],
                 loan_groups: list[str] = ()) -> DataFrame:
    """Per (loan groups, analyst id): the count and amount of loan/snapshot pairs.

    Each side is first reduced to one row per join key (loans: rows and
    amount; snapshots: rows per analyst), so a key repeated on both sides
    contributes rows_l * rows_s pairs and amount_l * rows_s without the pairs
    ever being produced, and a hot key collapses map-side before the shuffle.
    """
    l = (loans.groupBy(*join_keys, *loan_groups)
         .agg(F.count(F.lit(1)).alias("_nl"), F.sum("amount").alias("_sl")))
    b = balances.groupBy(*join_keys, "analyst_id").agg(F.count(F.lit(1)).alias("_nb"))
    return l.join(b, join_keys).select(
        *join_keys, *loan_groups, "analyst_id",
        (F.col("_nl") * F.col("_nb")).alias("_n"), (F.col("_sl") * F.col("_nb")).alias("_s"))


def roster_for(src: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The daily roster of `src`."""
    return _roster(src, policy)


def _roster(src: Sources, policy: Policy) -> DataFrame:
    return roster_daily(src, policy)


def disbursement_detail(src: Sources, as_of: dt.date | str,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per eligible (loan, snapshot, roster) match for loans granted on `as_of`."""
    as_of = as_date(as_of)
    pairs = _day_pairs(src, as_of, policy)
    d = pairs.join(_roster(src, policy), "analyst_id")
    return d.select(
        F.lit(as_of).alias("business_date"), F.lit(month_of(as_of)).alias("period"),
        "agency_id", "advisor_id", "analyst_id", "account_id", "note_id", "granted_at", "amount")


def eligible_disbursements(src: Sources, policy: Policy = DEFAULT_POLICY,
                           first: dt.date | str | None = None,
                           last: dt.date | str | None = None, *extra: str) -> DataFrame:
    """Row-level eligible production over the history (grant-month snapshot)."""
    first = as_date(first) if first is not None else None
    last = as_date(last) if last is not None else None
    pairs = _history_pairs(src, policy, first, last, *extra)
    d = pairs.join(_roster(src, policy), "analyst_id")
    return d.select(business_date("granted_at").alias("business_date"), "period",
                    "agency_id", "advisor_id", "analyst_id", "account_id", "note_id",
                    "granted_at", "amount", *extra)


def eligible_loan_keys(src: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct (loan key, grant month, analyst, agency, advisor) of eligible production.

    Both sides are reduced to distinct keys before the join, so repeated rows
    never multiply; for reports that need presence, not multiplicity.
    """
    l, b = _history_sides(src, policy)
    keys = LOAN_KEY + ["period"]
    j = l.select(*keys).distinct().join(b.select(*keys, "analyst_id").distinct(), keys)
    return j.join(_roster(src, policy), "analyst_id").select(
        *keys, "analyst_id", "agency_id", "advisor_id")


def _totals(per_analyst: DataFrame, src: Sources, policy: Policy, keys: list[str]) -> DataFrame:
    joined = per_analyst.join(_roster(src, policy), "analyst_id")
    return (joined.groupBy(*keys)
            .agg(F.sum("_n").cast("bigint").alias("loan_count"), money_sum("_s").alias("loan_amount")))


def production_totals(src: Sources, keys: list[str], policy: Policy = DEFAULT_POLICY,
                      first: dt.date | str | None = None,
                      last: dt.date | str | None = None) -> DataFrame:
    """Eligible loan count and amount over the history, grouped by `keys`.

    `keys` is drawn from business_date, period, agency_id and advisor_id;
    each loan is matched to the snapshot of its grant month.
    """
    first = as_date(first) if first is not None else None
    last = as_date(last) if last is not None else None
    l, b = _history_sides(src, policy, first, last)
    pairs = keyed_totals(l, b, LOAN_KEY + ["period"])
    time_keys = [k for k in keys if k in ("business_date", "period")]
    if "business_date" in time_keys:
        pairs = pairs.withColumn("business_date", business_date("granted_at"))
    per_analyst = (pairs.groupBy(*time_keys, "analyst_id")
                   .agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s")))
    return _totals(per_analyst, src, policy, keys)


def daily_disbursements(src: Sources, as_of: dt.date | str,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count and amount of eligible loans granted on `as_of` per reporting agency.

    The agency is reported as an integer; a non-numeric code fails the query.
    """
    as_of = as_date(as_of)
    l, b = _day_sides(src, as_of, policy)
    per_analyst = (keyed_totals(l, b, LOAN_KEY).groupBy("analyst_id")
                   .agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s")))
    joined = per_analyst.join(_roster(src, policy), "analyst_id")
    out = (joined.groupBy(strict_agency_number("agency_id").alias("agency_id"))
           .agg(F.sum("_n").cast("bigint").alias("loan_count"), money_sum("_s").alias("loan_amount")))
    return out.select(F.lit(as_of).alias("business_date"), F.lit(month_of(as_of)).alias("period"),
                      "agency_id", "loan_count", "loan_amount")


def daily_by_agency_code(src: Sources, first: dt.date | str, last: dt.date | str,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per day and agency code (string) totals over an inclusive day range."""
    return production_totals(src, ["business_date", "period", "agency_id"], policy, first, last)


def backfill_daily_disbursements(src: Sources, first: dt.date | str, last: dt.date | str,
                                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Daily disbursements for every day of a range in one pass (integer agency)."""
    t = daily_by_agency_code(src, first, last, policy)
    return t.select("business_date", "period", strict_agency_number("agency_id").alias("agency_id"),
                    "loan_count", "loan_amount")


def monthly_disbursements_by_agency(src: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Eligible production per grant month and reporting agency (string code)."""
    return production_totals(src, ["period", "agency_id"], policy)


def advisor_daily_disbursements(src: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Eligible production per grant day, advisor login and reporting agency."""
    return production_totals(src, ["business_date", "advisor_id", "agency_id"], policy)


def advisor_monthly_production(src: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Eligible production per grant month, advisor login and reporting agency."""
    return production_totals(src, ["period", "advisor_id", "agency_id"], policy)


HOURS_PER_DAY = 24
_HOUR_US = 3_600_000_000


def intraday_disbursements_asof(src: Sources, as_of: dt.date | str,
                                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What the daily count showed at each hourly cutoff of `as_of`.

    Cutoff k (1..24) is as_of + k hours; a detail row counts from the first
    cutoff at or after its loaded_at.  Rows are summed per (first cutoff,
    analyst), each bucket is spread over the cutoffs it belongs to, and the
    spread totals are summed: the running totals never decrease.
    """
    as_of = as_date(as_of)
    l, b = _day_sides(src, as_of, policy, "loaded_at")
    start = F.lit(f"{as_of.isoformat()} 00:00:00").cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", start, F.col("loaded_at"))
    first_cutoff = F.greatest(F.lit(1), F.ceil(delay / F.lit(_HOUR_US)).cast("int"))
    l = (l.where(F.col("loaded_at") <= start + F.expr("INTERVAL 24 HOURS"))
         .withColumn("_k", first_cutoff))
    per_analyst = (keyed_totals(l, b, LOAN_KEY, ["_k"]).groupBy("_k", "analyst_id")
                   .agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s")))
    joined = per_analyst.join(_roster(src, policy), "analyst_id")
    spread = joined.select(
        F.explode(F.sequence(F.col("_k"), F.lit(HOURS_PER_DAY))).alias("_cutoff"),
        "agency_id", "_n", "_s")
    out = (spread.groupBy("_cutoff", "agency_id")
           .agg(F.sum("_n").cast("bigint").alias("loan_count"), money_sum("_s").alias("loan_amount")))
    cutoff = start + F.make_dt_interval(hours=F.col("_cutoff"))
    return out.select(cutoff.cast("timestamp_ntz").alias("cutoff"), "agency_id", "loan_count",
                      "loan_amount")


# Reasons of the daily eligibility tests, in the order they are applied.
DAILY_REASONS = ("product", "no_balance", "no_assignment", "inactive", "no_login",
                 "not_credit_group", "excluded_login", "eligible")


def analyst_stages(src: Sources, policy: Policy, with_staff: bool = False) -> DataFrame:
    """Per analyst id, how many roster tests its best assignment chain passes.

    Stages: 1 assignment exists, 2 active, 3 login record exists, 4 credit
    group, 5 login not excluded, 6 (with_staff) owner in the staff register.
    """
    a = src.analysts.select("analyst_id", norm("user_id").alias("_login"),
                            (norm("status") == F.lit(norm_value(policy.active_status))).alias("_active"))
    u = src.users.select(norm("user_id").alias("_login"), "group_id", "national_id",
                         F.lit(True).alias("_has_login"))
    credit = (src.user_groups.where(norm("group_name") == F.lit(norm_value(policy.credit_group)))
              .select("group_id").distinct().withColumn("_credit", F.lit(True)))
    chain = a.join(u, "_login", "left").join(credit, "group_id", "left")
    excluded = [norm_value(v) for v in policy.excluded_logins]
    not_excluded = ~F.col("_login").isin(excluded) if excluded else F.lit(True)
    passed = [F.coalesce(F.col("_active"), F.lit(False)),
              F.coalesce(F.col("_has_login"), F.lit(False)),
              F.coalesce(F.col("_credit"), F.lit(False)),
              F.coalesce(not_excluded, F.lit(False))]
    if with_staff:
        staff = (src.staff.select(norm("national_id").alias("_nid")).distinct()
                 .withColumn("_staff", F.lit(True)))
        chain = chain.join(staff, norm(chain["national_id"]) == staff["_nid"], "left")
        passed.append(F.coalesce(F.col("_staff"), F.lit(False)))
    stage = F.lit(1)
    ok = F.lit(True)
    for p in passed:
        ok = ok & p
        stage = stage + F.when(ok, 1).otherwise(0)
    return chain.groupBy("analyst_id").agg(F.max(stage).alias("stage"))


def _reason(stage_col, reasons: tuple[str, ...]) -> F.Column:
    expr = None
    for i, r in enumerate(reasons):
        expr = F.when(stage_col == i, F.lit(r)) if expr is None else expr.when(stage_col == i, F.lit(r))
    return expr


def eligibility_exclusion_summary(src: Sources, as_of: dt.date | str,
                                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Why each loan granted on `as_of` was or was not counted, summed per reason.

    Each loan row gets the first test (in DAILY_REASONS order, applied
    cumulatively) that leaves none of its snapshot/roster matches standing.
    Loans are summed per key first, so repeats count once per row and no
    join fans them out.
    """
    as_of = as_date(as_of)
    day = keyed_loans(src.loans.where(day_bounds("granted_at", as_of)), "amount", "product_code")
    excluded = [norm_value(v) for v in policy.excluded_products]
    p = norm("product_code")
    product_ok = p.isNotNull() & (~p.isin(excluded) if excluded else F.lit(True))
    per_key = (day.groupBy(*LOAN_KEY, product_ok.alias("_product_ok"))
               .agg(F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("_amount")))
    snaps = keyed_balances(scan_period(src.loan_balances, month_of(as_of)), "analyst_id")
    stages = analyst_stages(src, policy)

    # stage per snapshot: 1 snapshot exists, +1..+5 for the roster tests
    snap_stage = (snaps.join(stages, "analyst_id", "left")
                  .groupBy(*LOAN_KEY).agg(F.max(F.coalesce(F.col("stage"), F.lit(0)) + 1).alias("_s")))
    keyed = per_key.join(snap_stage, LOAN_KEY, "left")
    stage = F.when(~F.col("_product_ok"), 0).otherwise(F.coalesce(F.col("_s"), F.lit(0)) + 1)
    return (keyed.groupBy(_reason(stage, DAILY_REASONS).alias("reason"))
            .agg(F.sum("_rows").cast("bigint").alias("loan_rows"), money_sum("_amount").alias("amount_total")))


def disbursements_by_product(src: Sources) -> DataFrame:
    """Raw loan volume per grant day and normalised product code, no eligibility rule."""
    return (src.loans.groupBy(business_date("granted_at").alias("business_date"),
                              norm("product_code").alias("product_code"))
            .agg(F.count(F.lit(1)).alias("loan_count"), money_sum("amount").alias("loan_amount")))


def late_loan_arrivals(src: Sources) -> DataFrame:
    """Grant days that received loan rows on a later calendar day."""
    g = business_date("granted_at")
    late = src.loans.where(business_date("loaded_at") > g)
    return (late.groupBy(g.alias("business_date"))
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max("loaded_at").alias("latest_loaded_at"),
                 F.max(F.datediff(business_date("loaded_at"), g)).cast("int").alias("max_delay_days")))


def month_to_date_disbursements(src: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per grant day and agency: the day's eligible production and the month-to-date totals.

    The running sums are taken over the daily totals (at most one row per
    day and agency), so each window partition holds one month of one agency.
    """
    daily = production_totals(src, ["business_date", "period", "agency_id"], policy)
    w = (Window.partitionBy("period", "agency_id").orderBy("business_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "business_date", "period", "agency_id", "loan_count", "loan_amount",
        F.sum("loan_count").over(w).cast("bigint").alias("mtd_loan_count"),
        F.sum("loan_amount").over(w).cast("decimal(28,2)").alias("mtd_loan_amount"))


def agency_advisor_productivity(src: Sources, period: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Advisors per agency, how many of them granted loans in `period`, and the production of each."""
    first = dt.date(int(period[:4]), int(period[4:]), 1)
    last = (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    staffed = (_roster(src, policy).select("agency_id", "advisor_id").distinct()
               .groupBy("agency_id").agg(F.count(F.lit(1)).alias("advisor_count")))
    produced = (production_totals(src, ["advisor_id", "agency_id"], policy, first, last)
                .groupBy(F.col("agency_id").alias("_agency"))
                .agg(F.count(F.lit(1)).alias("_producing"), F.sum("loan_count").alias("_count"),
                     F.sum("loan_amount").alias("_amount")))
    j = staffed.join(produced, F.col("agency_id").eqNullSafe(F.col("_agency")), "left")
    return j.select(
        F.lit(period).alias("period"), "agency_id", "advisor_count",
        F.coalesce("_producing", F.lit(0)).cast("bigint").alias("producing_advisors"),
        F.coalesce("_count", F.lit(0)).cast("bigint").alias("loan_count"),
        F.coalesce("_amount", F.lit(0)).cast("decimal(28,2)").alias("loan_amount"),
    ).withColumns({
        "loans_per_advisor": F.col("loan_count") / F.col("advisor_count"),
        "amount_per_advisor": F.col("loan_amount").cast("double") / F.col("advisor_count")})


def new_and_returning_borrowers(src: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Eligible production per grant month and agency, first loans of an account apart from later ones.

    An account's first loans are those of its earliest grant time among all
    loans, eligible or not.  Production meets them on account and grant time, so
    the loans of one large account are never gathered in one task.
    """
    first = (src.loans.groupBy(trim_key("account_id").alias("account_id"))
             .agg(F.min("granted_at").alias("granted_at")).withColumn("_new", F.lit(True)))
    l, b = _history_sides(src, policy)
    per_analyst = (keyed_totals(l, b, LOAN_KEY + ["period"]).join(first, ["account_id", "granted_at"], "left")
                   .groupBy("period", "analyst_id", F.coalesce("_new", F.lit(False)).alias("_new"))
                   .agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s")))
    totals = _totals(per_analyst, src, policy, ["period", "agency_id", "_new"])
    kinds = {"new": F.col("_new"), "returning": ~F.col("_new")}
    return totals.groupBy("period", "agency_id").agg(*[c for name, kind in kinds.items() for c in (
        F.coalesce(F.sum(F.when(kind, F.col("loan_count"))), F.lit(0)).cast("bigint").alias(f"{name}_count"),
        money_sum(F.when(kind, F.col("loan_amount"))).alias(f"{name}_amount"))])
