"""The unattended nightly run: load today, and every earlier day that needs loading again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions import business_date
from lendspark.operators import disbursements as disb
from lendspark.plans.loads import BAD_AGENCY, bad_agency, valid_days
from lendspark.plans.sinks import append_audit_rows, read_table, replace_slices
from lendspark.plans.swap import finish_replacements
from lendspark.policy import DEFAULT_POLICY, Policy
from lendspark.schemas import DAILY_FACT, LOAD_AUDIT, MONEY_SUM
from lendspark.sources import Sources


def days_to_load(loans: DataFrame, audit: DataFrame, today: dt.date) -> DataFrame:
    """`business_date`: today, and every earlier grant day whose last load is out of date.

    That is a day that was never loaded, whose last load failed, or for which a
    loan arrived after its last load.  A load of a range of days, audited as
    first/last, is a load of each of them.  Times in the audit and in the loans
    are compared as they read in the session's time zone.
    """
    bounds = F.split("slice_value", "/")
    loads = (audit.where(F.col("target") == "daily")
             .select(F.explode(F.sequence(F.to_date(bounds[0]), F.to_date(F.element_at(bounds, -1)))).alias("day"),
                     (F.col("status") == "failed").alias("failed"), F.col("finished_at").cast("timestamp_ntz").alias("at"))
             # one run may audit a range as loaded and a day of it as failed, at the same time
             .groupBy("day").agg(F.max(F.struct("at", "failed")).alias("last")))
    arrivals = (loans.where(F.col("granted_at") < F.lit(f"{today.isoformat()} 00:00:00").cast("timestamp_ntz"))
                .groupBy(business_date("granted_at").alias("day")).agg(F.max("loaded_at").alias("arrived")))
    due = F.col("last").isNull() | F.col("last.failed") | F.coalesce(F.col("arrived") > F.col("last.at"), F.lit(False))
    earlier = arrivals.join(loads, "day", "left").where(due).select(F.col("day").alias("business_date"))
    return earlier.unionByName(loans.sparkSession.createDataFrame([(today,)], "business_date date"))


def _day_totals(rows: DataFrame, prefix: str, *more) -> DataFrame:
    return rows.groupBy("business_date").agg(
        F.sum("loan_count").cast("bigint").alias(f"{prefix}_count"),
        F.sum("loan_amount").cast(MONEY_SUM).alias(f"{prefix}_amount"), *more)


def catch_up_daily_disbursements(spark: SparkSession, src: Sources, target: str, audit_path: str,
                                 today: dt.date | str | None = None,
                                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Load today and all days that need it (see `days_to_load`) into the daily table, in one pass.

    Returns one row per day: `status` is loaded, skipped (no eligible loan) or
    failed (an agency is missing or not a number); the last two keep the day's
    old rows.  `old_*` and `new_*` are the day's totals in the table before and
    after, `error` is the reason of a failure.  Every day gets its row in the
    audit table, from which the next run sees what is left to do.  A failed day
    does not stop the others.
    """
    today = disb.as_date(today) if today else dt.date.today()
    finish_replacements(spark, target, "business_date")
    days = days_to_load(src.loans, read_table(spark, audit_path, LOAD_AUDIT), today).checkpoint(eager=True)
    first, last = days.agg(F.min("business_date"), F.max("business_date")).first()

    # at most one row per calendar day, so safe to send to every task
    due = F.broadcast(days.select(F.col("business_date").alias("_day")))
    loans = src.loans.join(due, business_date("granted_at") == F.col("_day"), "left_semi")
    by_code = disb.daily_by_agency_code(src.replace(loans=loans), first, last, policy).checkpoint(eager=True)
    old = _day_totals(read_table(spark, target, DAILY_FACT), "old").join(days, "business_date", "left_semi")
    found = _day_totals(by_code, "found", F.min(~bad_agency()).alias("valid"))
    report = days.join(old.checkpoint(eager=True), "business_date", "left").join(found, "business_date", "left")

    result = replace_slices(valid_days(by_code), target, "business_date", target_name="daily",
                            slice_value=f"{first}/{last}", amount_col="loan_amount")
    status = (F.when(F.col("found_count").isNull(), "skipped")
              .when(~F.coalesce("valid", F.lit(False)) | F.lit(result.failed), "failed").otherwise("loaded"))
    error = F.when(F.col("status") == "failed",
                   F.when(F.coalesce("valid", F.lit(False)), F.lit(result.error)).otherwise(BAD_AGENCY))

    def total(name: str, kind: str):
        old_total = F.coalesce(f"old_{name}", F.lit(0).cast(kind))
        return old_total, F.when(F.col("status") == "loaded", F.col(f"found_{name}")).otherwise(old_total)

    (old_count, new_count), (old_amount, new_amount) = total("count", "bigint"), total("amount", "decimal(28,2)")
    report = report.withColumn("status", status).select(
        "business_date", "status", old_count.alias("old_count"), old_amount.alias("old_amount"),
        new_count.alias("new_count"), new_amount.alias("new_amount"), error.alias("error")).checkpoint(eager=True)
    written = F.col("status") == "loaded"
    append_audit_rows(report.select(
        F.lit("daily").alias("target"), F.col("business_date").cast("string").alias("slice_value"), "status",
        F.when(written, F.col("new_count")).otherwise(0).alias("row_count"),
        F.when(written, F.col("new_amount")).otherwise(0).alias("amount_total"),
        F.current_timestamp().alias("finished_at"), "error"), audit_path)
    return report
