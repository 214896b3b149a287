"""Which agency granted a loan, against the agency that reports or last held it.

Production and portfolios belong to the advisor who owns a loan's balance
snapshot.  The booking at the counter names the advisor who granted it; the two
differ when a loan moves to another advisor or to the recovery pool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions import money_sum, norm_value, period_key
from lendspark.operators.canonical import latest_per_key
from lendspark.operators.disbursements import LOAN_KEY, eligible_products, keyed_balances, keyed_loans
from lendspark.operators.portfolio import agency_portfolio_history
from lendspark.operators.roster import agencies_per_analyst, analyst_agency_resolution, roster_daily, sent_if_small
from lendspark.policy import DEFAULT_POLICY, Policy
from lendspark.schemas import MONEY_SUM
from lendspark.sources import Sources

RECOVERY_POOL = "RECOVERYPOOL"


def latest_grants(grants: DataFrame) -> DataFrame:
    """Per loan, the assignment that granted it by its latest booking."""
    return latest_per_key(keyed_loans(grants, "analyst_id", "loaded_at"), LOAN_KEY,
                          [F.col("loaded_at"), F.col("analyst_id")], ["analyst_id"])


def reconcile_granted_production(src: Sources, grants: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per grant month and agency, the loans it granted against those it reports as production.

    Of the loans granted here, some are uncounted (no agency reports them) and
    some are reported elsewhere; others are received from another agency:
    granted - uncounted - elsewhere + received = reported.  Each loan counts
    once, with its latest amount.
    """
    loans = latest_per_key(keyed_loans(eligible_products(src.loans, policy), "amount", "loaded_at"), LOAN_KEY,
                           [F.col("loaded_at"), F.col("amount")], ["amount"])
    agencies = agencies_per_analyst(roster_daily(src, policy))
    owned = keyed_balances(src.loan_balances.where(F.col("period") == period_key("granted_at")), "analyst_id")

    def side(rows: DataFrame, granted: bool) -> DataFrame:
        return rows.join(agencies, "analyst_id").select(
            *LOAN_KEY, "agency_id", F.lit(granted).alias("granted"), F.lit(not granted).alias("reported"))

    sides = (side(latest_grants(grants), True).unionByName(side(owned, False))
             .groupBy(*LOAN_KEY, "agency_id")
             .agg(F.max("granted").alias("granted"), F.max("reported").alias("reported"))
             .withColumn("counted", F.max("reported").over(Window.partitionBy(*LOAN_KEY))))
    granted, reported, counted = F.col("granted"), F.col("reported"), F.col("counted")
    kinds = {
        "granted": granted,
        "uncounted": granted & ~counted,
        "elsewhere": granted & ~reported & counted,
        "received": reported & ~granted,
        "reported": reported,
    }
    return (sides.join(loans, LOAN_KEY).groupBy(period_key("granted_at").alias("period"), "agency_id")
            .agg(*[c for name, kind in kinds.items() for c in (
                F.count_if(kind).alias(f"{name}_count"),
                money_sum(F.when(kind, F.col("amount"))).alias(f"{name}_amount"))]))


def recovery_pool_by_origin(src: Sources, grants: DataFrame, policy: Policy = DEFAULT_POLICY,
                            pool: str = RECOVERY_POOL) -> DataFrame:
    """The recovery pool's balance per month and agency that last held the loans, beside that agency's portfolio.

    The last holder is the advisor of the loan's latest earlier snapshot, or
    else of its booking; pools and desks are no holders.  Snapshots are first
    reduced to one row per loan and month, so a loan's months are few.
    """
    login, pool = F.col("advisor_id"), norm_value(pool)
    roles = sent_if_small(
        analyst_agency_resolution(src, policy).where(login.isNotNull())
        .select("analyst_id", "agency_id", (login == pool).alias("pooled"),
                (~login.isin(pool, *map(norm_value, policy.excluded_logins))).alias("holds"))
        .where("pooled OR holds").distinct())
    held = F.when(F.col("holds"), F.struct("loaded_at", "analyst_id", "agency_id"))
    in_pool = F.when(F.col("pooled") & (F.col("balance") > 0), F.col("balance"))
    months = (keyed_balances(src.loan_balances, "period", "analyst_id", "balance", "loaded_at")
              .join(roles, "analyst_id").groupBy(*LOAN_KEY, "period")
              .agg(F.max(held).alias("holder"), F.sum(in_pool).alias("pool_balance")))
    earlier = Window.partitionBy(*LOAN_KEY).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    pooled = (months.withColumn("holder", F.last("holder", ignorenulls=True).over(earlier))
              .where(F.col("pool_balance").isNotNull()))
    granted = latest_per_key(
        keyed_loans(grants, "analyst_id", "loaded_at").join(roles.where("holds"), "analyst_id"), LOAN_KEY,
        [F.col("loaded_at"), F.col("analyst_id")], ["agency_id"]).withColumnRenamed("agency_id", "granted_by")
    agency = F.when(F.col("holder").isNotNull(), F.col("holder.agency_id")).otherwise(F.col("granted_by"))
    totals = (pooled.join(granted, LOAN_KEY, "left").groupBy("period", agency.alias("agency_id"))
              .agg(F.count(F.lit(1)).alias("loan_count"), money_sum("pool_balance").alias("pool_balance")))
    portfolio = agency_portfolio_history(src, policy).select(
        F.col("period").alias("_period"), F.col("agency_id").alias("_agency"), "opening_balance")
    same = (F.col("period") == F.col("_period")) & F.col("agency_id").eqNullSafe(F.col("_agency"))
    pool_balance = F.col("pool_balance").cast("double")
    return (totals.join(portfolio, same, "left").drop("_period", "_agency")
            .withColumn("opening_balance", F.coalesce("opening_balance", F.lit(0)).cast(MONEY_SUM))
            .withColumn("pool_share", pool_balance / (pool_balance + F.col("opening_balance").cast("double"))))
