"""Which loans slightly behind will probably be more than 31 days past due next month."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions import period_key
from lendspark.operators.arrears import with_days
from lendspark.operators.canonical import canonical_snapshots
from lendspark.operators.disbursements import LOAN_KEY
from lendspark.sources import Sources

FEATURES = ("days_past_due", "previous_days", "late_months", "balance_kept", "age", "owner_late_share")


def _loans_behind(src: Sources, arrears: DataFrame, period: str) -> DataFrame:
    """Every loan 1 to 31 days late in a month up to `period`, with FEATURES and what became of it.

    `late` says whether it was more than 31 days late a month later; it is
    meaningless in `period` itself.
    """
    snapshots = canonical_snapshots(src.loan_balances.where(F.col("period") <= period)).drop("loaded_at")
    rows = with_days(snapshots, arrears.where(F.col("period") <= period))
    # one row per month and loan, so a loan's window is short
    months = Window.partitionBy(*LOAN_KEY).orderBy("period")
    before = months.rowsBetween(Window.unboundedPreceding, -1)
    days, balance = F.col("days_past_due"), F.col("balance")
    this_month = F.to_date("period", "yyyyMM")
    following = F.lead(F.struct("period", "days_past_due")).over(months)
    rows = rows.withColumns({
        "previous_days": F.coalesce(F.lag(days).over(months), F.lit(0)),
        "late_months": F.coalesce(F.count_if(days > 0).over(before), F.lit(0)),
        # half of the balance gone means that one instalment is left
        "balance_kept": F.coalesce(F.try_divide(balance.cast("double"), F.lag(balance).over(months).cast("double")),
                                   F.lit(-1.0)),
        "age": F.months_between(this_month, F.trunc("granted_at", "month")),
        "late": F.coalesce((following["period"] == period_key(F.add_months(this_month, 1)))
                           & (following["days_past_due"] > 31), F.lit(False)).cast("double"),
    }).where(balance > 0)
    owners = rows.groupBy("period", "analyst_id").agg(F.avg((days > 31).cast("int")).alias("owner_late_share"))
    return (rows.where(days.between(1, 31)).join(owners, ["period", "analyst_id"], "left")
            .fillna(0.0, ["owner_late_share"]))


def rank_arrears_risk(src: Sources, arrears: DataFrame, period: str, depth: int = 6,
                      least_loans: int = 20) -> DataFrame:
    """Loans 1 to 31 days late in `period`, each with the probability of being over 31 days late a month later.

    A decision tree learns it from what became of such loans in earlier months.
    Its leaves hold at least `least_loans` of them.  Without earlier loans of
    both outcomes, every loan gets the share seen so far, or one half.
    """
    behind = _loans_behind(src, arrears, period).checkpoint(eager=True)
    past, now = behind.where(F.col("period") < period), behind.where(F.col("period") == period)
    seen = past.agg(F.count(F.lit(1)).alias("loans"), F.sum("late").alias("late")).first()
    if seen.late and seen.late < seen.loans:
        vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        tree = DecisionTreeClassifier(labelCol="late", maxDepth=depth, minInstancesPerNode=least_loans, seed=1)
        scored = tree.fit(vector.transform(past)).transform(vector.transform(now))
        probability = vector_to_array("probability")[1]
    else:
        scored, probability = now, F.lit(seen.late / seen.loans if seen.loans else 0.5)
    return scored.select("account_id", "granted_at", "note_id", "period", "analyst_id", "balance",
                         "days_past_due", probability.alias("probability"))
