"""Opening portfolio: positive month-end balances owned by eligible staff advisors.

The portfolio of a month is every snapshot row of that month with a positive
balance, matched on analyst id to the portfolio roster (daily roster plus a
staff record).  Repeated snapshot or roster rows multiply, as in the source
definition.  Totals are computed by first summing balances per (period,
analyst id) - the fact table shrinks to roster size map-side, whatever the
skew of the owning analysts - and only then joining the roster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions import money_sum, norm, period_key
from lendspark.operators.disbursements import (
    LOAN_KEY,
    analyst_stages,
    keyed_balances,
    keyed_loans,
    _reason,
)
from lendspark.operators.roster import agencies_per_analyst, roster_portfolio
from lendspark.policy import DEFAULT_POLICY, Policy
from lendspark.schemas import MONEY_SUM, RATIO
from lendspark.sources import Sources, scan_period

DEFAULT_TARGET_NAMES = ("arrears9_target", "arrears31_target")


def with_targets(df: DataFrame, policy: Policy,
                 names: tuple[str, str] = DEFAULT_TARGET_NAMES) -> DataFrame:
    """Stamp the two fixed arrears targets as decimal(5,4) columns."""
    return df.withColumns({
        names[0]: F.lit(policy.arrears9_target).cast(RATIO),
        names[1]: F.lit(policy.arrears31_target).cast(RATIO),
    })


def _positive(balances: DataFrame, period: str | None, first: str | None = None,
              last: str | None = None) -> DataFrame:
    b = balances
    if period is not None:
        b = scan_period(b, period)
    if first is not None:
        b = b.where(F.col("period").between(first, last or first))
    return b.where(F.col("balance") > 0)


def _roster(src: Sources, policy: Policy) -> DataFrame:
    return roster_portfolio(src, policy)


def portfolio_detail(src: Sources, period: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per positive snapshot of `period` and portfolio-roster match."""
    b = keyed_balances(_positive(src.loan_balances, period), "period", "analyst_id", "balance")
    d = b.join(_roster(src, policy), "analyst_id")
    return d.select("period", "analyst_id", "advisor_id", "agency_id", "account_id", "note_id",
                    "granted_at", "balance")


def portfolio_totals(src: Sources, keys: list[str], policy: Policy = DEFAULT_POLICY,
                     period: str | None = None, first: str | None = None,
                     last: str | None = None) -> DataFrame:
    """Opening balance grouped by `keys` (period, agency_id, advisor_id).

    Without a period filter every period of the snapshots is covered in one pass.
    """
    b = _positive(src.loan_balances, period, first, last)
    per_analyst = b.groupBy("period", "analyst_id").agg(F.sum("balance").alias("_b"))
    joined = per_analyst.join(_roster(src, policy), "analyst_id")
    return joined.groupBy(*keys).agg(F.sum("_b").cast(MONEY_SUM).alias("opening_balance"))


def agency_portfolio(src: Sources, period: str, policy: Policy = DEFAULT_POLICY,
                     target_names: tuple[str, str] = DEFAULT_TARGET_NAMES) -> DataFrame:
    """Opening portfolio of one month per reporting agency, with the arrears targets."""
    t = portfolio_totals(src, ["period", "agency_id"], policy, period=period)
    return with_targets(t, policy, target_names)


def advisor_portfolio(src: Sources, period: str, policy: Policy = DEFAULT_POLICY,
                      target_names: tuple[str, str] = DEFAULT_TARGET_NAMES) -> DataFrame:
    """Opening portfolio of one month per advisor login and reporting agency."""
    t = portfolio_totals(src, ["period", "advisor_id", "agency_id"], policy, period=period)
    return with_targets(t, policy, target_names)


def advisor_portfolio_load(advisor: DataFrame) -> DataFrame:
    """Rows the advisor load writes: the agency column dropped, nothing summed again."""
    return advisor.select("period", "advisor_id", "opening_balance", "arrears9_target",
                          "arrears31_target")


def agency_portfolio_history(src: Sources, policy: Policy = DEFAULT_POLICY,
                             first: str | None = None, last: str | None = None) -> DataFrame:
    """Agency portfolio of every period (or of an inclusive period range) in one pass."""
    t = portfolio_totals(src, ["period", "agency_id"], policy, first=first, last=last)
    return with_targets(t, policy)


def advisor_portfolio_history(src: Sources, policy: Policy = DEFAULT_POLICY,
                              first: str | None = None, last: str | None = None) -> DataFrame:
    """Advisor portfolio of every period (or of an inclusive period range) in one pass."""
    t = portfolio_totals(src, ["period", "advisor_id", "agency_id"], policy, first=first, last=last)
    return with_targets(t, policy)


def _null_safe_full_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on `keys` where NULL matches NULL; keys are coalesced."""
    l = left.select(*[F.col(k).alias(f"_l_{k}") for k in keys],
                    *[c for c in left.columns if c not in keys])
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    j = l.join(r, cond, "full")
    return j.select(*[F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys],
                    *[c for c in j.columns if not c.startswith(("_l_", "_r_"))])


def portfolio_change_by_agency(history: DataFrame) -> DataFrame:
    """Month-over-month change of each agency's opening portfolio.

    The previous value is the same agency's row of the calendar month before
    (NULL agency compares with NULL agency), not merely the previous row.
    """
    h = history.select("period", "agency_id", "opening_balance")
    prev = h.select(
        period_key(F.add_months(F.to_date(F.col("period"), "yyyyMM"), 1)).alias("_next"),
        F.col("agency_id").alias("_agency"),
        F.col("opening_balance").alias("previous_balance"))
    j = h.join(prev, (h["period"] == prev["_next"]) & h["agency_id"].eqNullSafe(prev["_agency"]), "left")
    return j.select("period", "agency_id", "opening_balance", "previous_balance",
                    (F.col("opening_balance") - F.col("previous_balance")).cast("decimal(29,2)").alias("change"))


def reconcile_advisor_agency_portfolio(agency_history: DataFrame,
                                       advisor_history: DataFrame) -> DataFrame:
    """Compare each agency total with the sum of its advisors, per period and agency."""
    a = agency_history.select("period", "agency_id", F.col("opening_balance").alias("agency_total"))
    v = (advisor_history.groupBy("period", "agency_id")
         .agg(F.sum("opening_balance").cast("decimal(38,2)").alias("advisor_total")))
    j = _null_safe_full_join(a, v, ["period", "agency_id"])
    matches = F.coalesce(F.col("agency_total") == F.col("advisor_total"), F.lit(False))
    return j.select("period", "agency_id", "agency_total", "advisor_total", matches.alias("matches"))


def agency_monthly_scorecard(agency_history: DataFrame, production: DataFrame,
                             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Opening portfolio beside the month's eligible production, per month and agency."""
    a = agency_history.select("period", "agency_id", "opening_balance")
    j = _null_safe_full_join(a, production, ["period", "agency_id"])
    out = j.select("period", "agency_id", "opening_balance",
                   F.coalesce("loan_count", F.lit(0)).cast("bigint").alias("loan_count"),
                   F.coalesce("loan_amount", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("loan_amount"))
    return with_targets(out, policy)


def advisor_monthly_scorecard(advisor_history: DataFrame, production: DataFrame) -> DataFrame:
    """Opening portfolio beside eligible production per month, advisor and agency."""
    a = advisor_history.select("period", "advisor_id", "agency_id", "opening_balance")
    j = _null_safe_full_join(a, production, ["period", "advisor_id", "agency_id"])
    return j.select("period", "advisor_id", "agency_id", "opening_balance",
                    F.coalesce("loan_count", F.lit(0)).cast("bigint").alias("loan_count"),
                    F.coalesce("loan_amount", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("loan_amount"))


def top_advisors_by_portfolio(advisor: DataFrame, n: int = 5) -> DataFrame:
    """The `n` advisors with the largest opening portfolio in each agency.

    row_number() <= n lets Spark keep only n rows per agency in each task
    before the shuffle, so a large agency never reaches one task whole.
    """
    w = Window.partitionBy("agency_id").orderBy(F.col("opening_balance").desc(),
                                                F.col("advisor_id").asc())
    return (advisor.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("period", "agency_id", F.col("rank").cast("int"), "advisor_id", "opening_balance"))


# Reasons of the portfolio tests, in the order they are applied.
PORTFOLIO_REASONS = ("non_positive", "no_assignment", "inactive", "no_login", "not_credit_group",
                     "excluded_login", "no_staff", "kept")


def portfolio_exclusion_summary(src: Sources, period: str,
                                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Snapshot rows and balance of one month per first portfolio rule that removed them.

    Snapshots are summed per (analyst id, sign) before meeting the per-analyst
    test results, so each row counts once and the fact side never fans out.
    """
    b = scan_period(src.loan_balances, period)
    positive = F.coalesce(F.col("balance") > 0, F.lit(False))
    per_analyst = (b.groupBy("analyst_id", positive.alias("_pos"))
                   .agg(F.count(F.lit(1)).alias("_rows"), F.sum("balance").alias("_bal")))
    stages = analyst_stages(src, policy, with_staff=True)
    j = per_analyst.join(stages, "analyst_id", "left")
    stage = F.when(~F.col("_pos"), 0).otherwise(F.coalesce(F.col("stage"), F.lit(0)) + 1)
    return (j.groupBy(_reason(stage, PORTFOLIO_REASONS).alias("reason"))
            .agg(F.sum("_rows").cast("bigint").alias("snapshot_rows"),
                 money_sum("_bal").alias("balance_total")))


def portfolio_by_product(src: Sources) -> DataFrame:
    """Positive portfolio per period and normalised product, every snapshot joined to its loan."""
    b = (keyed_balances(src.loan_balances.where(F.col("balance") > 0), "period", "balance")
         .groupBy(*LOAN_KEY, "period")
         .agg(F.count(F.lit(1)).alias("_nb"), F.sum("balance").alias("_sb")))
    l = (keyed_loans(src.loans, norm("product_code").alias("product_code"))
         .groupBy(*LOAN_KEY, "product_code").agg(F.count(F.lit(1)).alias("_nl")))
    # each side reduced per key first: pairs are counted, never produced
    j = b.join(l, LOAN_KEY)
    return (j.groupBy("period", "product_code")
            .agg(F.sum(F.col("_nb") * F.col("_nl")).cast("bigint").alias("row_count"),
                 money_sum(F.col("_sb") * F.col("_nl")).alias("balance_total")))


def portfolio_runoff_by_cohort(src: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Opening portfolio of each grant-month cohort, per agency and later period.

    Positive snapshots are summed per (cohort, period, analyst) before the
    roster join, as for the agency portfolio; the cohorts of a period add up
    to that period's agency portfolio.
    """
    b = src.loan_balances.where(F.col("balance") > 0)
    per_analyst = (b.groupBy(period_key("granted_at").alias("cohort"), "period", "analyst_id")
                   .agg(F.sum("balance").alias("_b")))
    joined = per_analyst.join(_roster(src, policy), "analyst_id")
    out = joined.groupBy("cohort", "period", "agency_id").agg(
        F.sum("_b").cast(MONEY_SUM).alias("opening_balance"))
    months = F.months_between(F.to_date("period", "yyyyMM"), F.to_date("cohort", "yyyyMM")).cast("int")
    return out.select("cohort", "period", "agency_id", months.alias("months_since_grant"),
                      "opening_balance")


def advisor_portfolio_share(advisor_history: DataFrame, agency_history: DataFrame) -> DataFrame:
    """Each advisor's share of the agency's opening portfolio, per period."""
    a = agency_history.select(F.col("period").alias("_p"), F.col("agency_id").alias("_a"),
                              F.col("opening_balance").alias("agency_balance"))
    j = advisor_history.join(a, (advisor_history["period"] == a["_p"])
                             & advisor_history["agency_id"].eqNullSafe(a["_a"]))
    share = (F.col("opening_balance").cast("double") / F.col("agency_balance").cast("double"))
    return j.select("period", "agency_id", "advisor_id", "opening_balance", "agency_balance",
                    share.alias("share"))


def portfolio_movement_by_agency(src: Sources, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Why each agency's portfolio changed from one month to the next, loan by loan.

    Every month whose previous calendar month is in the snapshots too.  A loan's
    change at an agency has one cause: both months have a balance
    (balance_change), only the later one (granted that month, or moved_in), or
    only the earlier one (moved_out if anybody still has a balance for the loan,
    else paid_off).  The causes add up to the change of the agency's total.

    A snapshot counts for its own month and, as the balance before, for the next
    one, so both months of a loan meet in one grouping instead of a join.  Balances
    are added up per loan, month and agency first: copies of a snapshot collapse
    where they are read, and all that follows is local to the rows of a loan.
    """
    following = period_key(F.add_months(F.to_date("period", "yyyyMM"), 1))
    months = src.loan_balances.select("period").distinct()
    months = months.join(months.select(following.alias("period")), "period", "left_semi")

    owners = agencies_per_analyst(_roster(src, policy))
    rows = (keyed_balances(_positive(src.loan_balances, None), "period", "analyst_id", "balance")
            .join(owners, "analyst_id", "left")
            .groupBy(*LOAN_KEY, "period", "agency_id", F.col("times").isNotNull().alias("owned"))
            .agg(F.sum(F.col("balance") * F.col("times")).alias("share"))
            .repartition(*LOAN_KEY))
    nothing = F.lit(None).cast(rows.schema["share"].dataType)
    sides = rows.select(*LOAN_KEY, "agency_id", "owned", F.explode(F.array(
        F.struct("period", F.lit(True).alias("current"), F.col("share").alias("now"), nothing.alias("before")),
        F.struct(following.alias("period"), F.lit(False).alias("current"), nothing.alias("now"),
                 F.col("share").alias("before")))).alias("side")).select("*", "side.*").drop("side")
    # the months are a handful of rows
    per_loan = (sides.join(F.broadcast(months), "period", "left_semi")
                .groupBy(*LOAN_KEY, "period", "agency_id", "owned")
                .agg(F.sum("now").alias("now"), F.sum("before").alias("before"), F.max("current").alias("current"))
                .withColumn("held", F.max("current").over(Window.partitionBy(*LOAN_KEY, "period")))
                .where("owned"))
    now, before = F.col("now"), F.col("before")
    arrived, left = before.isNull(), now.isNull()
    granted = F.col("period") == period_key("granted_at")
    columns = {
        "previous_balance": before,
        "granted": F.when(arrived & granted, now),
        "moved_in": F.when(arrived & ~granted, now),
        "balance_change": now - before,
        "moved_out": F.when(left & F.col("held"), -before),
        "paid_off": F.when(left & ~F.col("held"), -before),
        "opening_balance": now,
    }
    return per_loan.groupBy("period", "agency_id").agg(*(money_sum(c).alias(n) for n, c in columns.items()))
