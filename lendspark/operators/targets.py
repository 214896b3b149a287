"""Progress of each agency towards the production targets that it sends in every month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions import norm
from lendspark.operators.disbursements import as_date, month_of, production_totals
from lendspark.operators.roster import roster_daily
from lendspark.policy import DEFAULT_POLICY, Policy
from lendspark.schemas import MONEY_SUM, TARGET_PROGRESS_FACT
from lendspark.sources import Sources, scan_period

FIGURES = ("loan_count_target", "loan_amount_target", "advisor_count")


def latest_targets(targets: DataFrame, period: str) -> DataFrame:
    """Per agency, its latest positive answer to each question, NULL where none came.

    Agencies answer in parts and correct themselves, so every figure is taken
    from the latest message that gives it.
    """
    def latest(figure: str) -> Column:
        given = F.when(F.col(figure) > 0, F.struct("received_at", figure))
        return F.max(given)[figure].alias(figure)

    return (scan_period(targets, period).groupBy(norm("agency_code").alias("agency_id"))
            .agg(*map(latest, FIGURES)))


def monthly_target_progress(src: Sources, targets: DataFrame, as_of: dt.date | str,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Production of the month up to `as_of` against each agency's targets.

    Every agency with an eligible advisor or an answer has a row;
    `reminder_due` marks those that still owe a figure.
    """
    as_of = as_date(as_of)
    period = month_of(as_of)
    produced = production_totals(src, ["agency_id"], policy, as_of.replace(day=1), as_of)
    # an agency has at most one row from each side, so one grouping brings them together, NULL included
    sides = (roster_daily(src, policy).select("agency_id").distinct()
             .unionByName(latest_targets(targets, period), allowMissingColumns=True)
             .unionByName(produced, allowMissingColumns=True))
    rows = sides.groupBy("agency_id").agg(
        *(F.max(c).alias(c) for c in FIGURES),
        F.coalesce(F.max("loan_count"), F.lit(0)).cast("bigint").alias("loan_count"),
        F.coalesce(F.max("loan_amount"), F.lit(0)).cast(MONEY_SUM).alias("loan_amount"))
    missing = F.lit(False)
    for figure in FIGURES:
        missing = missing | F.col(figure).isNull()
    return rows.withColumns({
        "period": F.lit(period),
        "reminder_due": missing,
        "count_rate": F.col("loan_count") / F.col("loan_count_target"),
        "amount_rate": F.col("loan_amount").cast("double") / F.col("loan_amount_target").cast("double"),
    }).select(*TARGET_PROGRESS_FACT.fieldNames())
