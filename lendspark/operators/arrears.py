"""How much of the portfolio is past due, and how it moves between arrears bands.

A snapshot's days past due come from the latest arrears row of its loan and
month; without one the loan is on time.  That is one row per loan and month,
so meeting it never repeats a balance.  Balances are then summed per analyst
before the roster join, as for the agency portfolio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions import money_sum, period_key
from lendspark.operators.canonical import dedup_loans, latest_per_key
from lendspark.operators.disbursements import LOAN_KEY, keyed_balances
from lendspark.operators.grants import latest_grants
from lendspark.operators.portfolio import with_targets
from lendspark.operators.roster import analyst_agency_resolution, roster_portfolio
from lendspark.policy import DEFAULT_POLICY, Policy
from lendspark.schemas import MONEY_SUM
from lendspark.sources import Sources


def latest_days(arrears: DataFrame) -> DataFrame:
    """Days past due per loan and month, from its latest arrears row."""
    return latest_per_key(keyed_balances(arrears, "period", "days_past_due", "loaded_at"), LOAN_KEY + ["period"],
                          [F.col("loaded_at"), F.col("days_past_due")], ["days_past_due"])


def with_days(snapshots: DataFrame, arrears: DataFrame) -> DataFrame:
    """Keyed snapshots with their days past due, 0 if none are known."""
    return (snapshots.join(latest_days(arrears), LOAN_KEY + ["period"], "left")
            .withColumn("days_past_due", F.coalesce("days_past_due", F.lit(0))))


def balances_with_days(src: Sources, arrears: DataFrame) -> DataFrame:
    """Every positive snapshot with its days past due, 0 if none are known."""
    b = keyed_balances(src.loan_balances.where(F.col("balance") > 0), "period", "analyst_id", "balance")
    return with_days(b, arrears)


def agency_arrears_rates(src: Sources, arrears: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Share of each agency's portfolio over 9 and over 31 days past due, beside the targets."""
    late = {f"arrears{n}_balance": F.when(F.col("days_past_due") > n, F.col("balance")).otherwise(0)
            for n in (9, 31)}
    per_analyst = balances_with_days(src, arrears).groupBy("period", "analyst_id").agg(
        F.sum("balance").alias("opening_balance"), *(F.sum(c).alias(name) for name, c in late.items()))
    totals = per_analyst.join(roster_portfolio(src, policy), "analyst_id").groupBy("period", "agency_id").agg(
        *(F.sum(c).cast(MONEY_SUM).alias(c) for c in ("opening_balance", *late)))
    rates = [(F.col(f"arrears{n}_balance").cast("double") / F.col("opening_balance").cast("double"))
             .alias(f"arrears{n}_rate") for n in (9, 31)]
    return with_targets(totals.select("*", *rates), policy)


def arrears_roll_rates(src: Sources, arrears: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How each agency's balances of one month stand in the next: per band then and now.

    `period` is the later month.  A loan counts as held then whoever owns it;
    one without a positive balance has the band no_balance.
    """
    band = (F.when(F.col("days_past_due") > 31, "over31").when(F.col("days_past_due") > 9, "over9")
            .otherwise("current"))
    banded = balances_with_days(src, arrears).withColumn("from_band", band)
    held = banded.groupBy(*LOAN_KEY, "period").agg(F.max("from_band").alias("to_band"))
    before = banded.withColumn("period", period_key(F.add_months(F.to_date("period", "yyyyMM"), 1)))
    months = src.loan_balances.select("period").distinct()
    per_analyst = (before.join(months, "period", "left_semi").join(held, LOAN_KEY + ["period"], "left")
                   .groupBy("period", "analyst_id", "from_band",
                            F.coalesce("to_band", F.lit("no_balance")).alias("to_band"))
                   .agg(F.sum("balance").alias("balance")))
    moved = (per_analyst.join(roster_portfolio(src, policy), "analyst_id")
             .groupBy("period", "agency_id", "from_band", "to_band")
             .agg(F.sum("balance").cast(MONEY_SUM).alias("balance")))
    total = F.sum("balance").over(Window.partitionBy("period", "agency_id", "from_band"))
    return moved.withColumn("share", F.col("balance").cast("double") / total.cast("double"))


def _months_since(period: str, start: str) -> Column:
    return F.months_between(F.to_date(period, "yyyyMM"), F.to_date(start, "yyyyMM")).cast("int")


def arrears_by_grant_month(src: Sources, grants: DataFrame, arrears: DataFrame, last_period: str,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How many loans of each grant month and granting agency have ever been past due, by age in months.

    Shows whether newer loans go bad sooner than older ones did.  A loan is
    reduced to the first months in which it was over 9 and over 31 days late;
    loans alike in these are counted together before ages are spread out.
    """
    granted = period_key("granted_at")
    loans = dedup_loans(src.loans.where(granted <= last_period)).select(*LOAN_KEY, "amount")
    over = F.col("days_past_due")
    first_late = (latest_days(arrears.where(F.col("period").between(granted, F.lit(last_period))))
                  .where(over > 9).groupBy(*LOAN_KEY)
                  .agg(F.min("period").alias("late9"), F.min(F.when(over > 31, F.col("period"))).alias("late31")))
    alike = (loans.join(latest_grants(grants), LOAN_KEY, "left").join(first_late, LOAN_KEY, "left")
             .groupBy(granted.alias("grant_month"), "analyst_id", "late9", "late31")
             .agg(F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("amount")))
    agencies = analyst_agency_resolution(src, policy).select("analyst_id", "agency_id").distinct()
    groups = (alike.join(agencies, "analyst_id", "left")
              .groupBy("grant_month", "agency_id", "late9", "late31")
              .agg(F.sum("loans").alias("loans"), F.sum("amount").alias("amount"))
              .withColumns({"age9": _months_since("late9", "grant_month"),
                            "age31": _months_since("late31", "grant_month"),
                            "last": F.lit(last_period)}))
    by_age = groups.withColumn("age", F.explode(F.sequence(F.lit(0), _months_since("last", "grant_month"))))
    late9, late31 = F.col("age9") <= F.col("age"), F.col("age31") <= F.col("age")

    def count(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")

    return by_age.groupBy("grant_month", "agency_id", "age").agg(
        count(F.col("loans")).alias("loan_count"), money_sum("amount").alias("loan_amount"),
        count(F.when(late9, F.col("loans"))).alias("arrears9_count"),
        count(F.when(late31, F.col("loans"))).alias("arrears31_count"),
        money_sum(F.when(late31, F.col("amount"))).alias("arrears31_amount"),
    ).withColumn("arrears31_rate", F.col("arrears31_count") / F.col("loan_count"))
