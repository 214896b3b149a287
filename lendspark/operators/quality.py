"""Data-quality reports and row validation over the raw extracts.

Every report is one aggregation (or an anti/left join of two aggregations);
none of them fans rows out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions import business_date, money_sum
from lendspark.functions.codes import period_key
from lendspark.operators.disbursements import LOAN_KEY, keyed_balances, keyed_loans
from lendspark.schemas import SOURCE_SCHEMAS
from lendspark.sources.tables import schema_report

LOAN_COLUMNS = ["account_id", "granted_at", "note_id", "amount", "product_code", "loaded_at", "remarks"]
BALANCE_COLUMNS = ["account_id", "granted_at", "note_id", "period", "analyst_id", "balance", "loaded_at"]


def duplicate_loan_rows(loans: DataFrame) -> DataFrame:
    """Loans rows identical in every column that occur two or more times."""
    return (loans.groupBy(*LOAN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def conflicting_balance_keys(balances: DataFrame) -> DataFrame:
    """Loan-month snapshot keys held by two or more rows, and whether balances disagree."""
    b = keyed_balances(balances, "period", "balance")
    distinct_balances = (F.count_distinct("balance")
                         + F.max(F.col("balance").isNull().cast("int")))
    return (b.groupBy(*LOAN_KEY, "period")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 distinct_balances.cast("bigint").alias("distinct_balances"),
                 F.min("balance").alias("min_balance"), F.max("balance").alias("max_balance"))
            .where(F.col("row_count") >= 2)
            .withColumn("conflicting", F.col("distinct_balances") > 1)
            .select("account_id", "granted_at", "note_id", "period", "row_count",
                    "distinct_balances", "min_balance", "max_balance", "conflicting"))


def orphan_balance_analysts(balances: DataFrame, analysts: DataFrame) -> DataFrame:
    """Snapshot analyst ids (NULL included) that match no advisor assignment.

    Snapshots are summed per analyst id first; only that small result meets
    the assignments.
    """
    per_id = (balances.groupBy("analyst_id")
              .agg(F.count(F.lit(1)).alias("row_count"), money_sum("balance").alias("balance_total"),
                   F.min("period").alias("first_period"), F.max("period").alias("last_period")))
    known = analysts.select("analyst_id").where(F.col("analyst_id").isNotNull()).distinct()
    return per_id.join(known, "analyst_id", "left_anti")


def loans_without_balance(loans: DataFrame, balances: DataFrame) -> DataFrame:
    """Loan keys with no snapshot of their grant month."""
    l = (keyed_loans(loans).withColumn("period", period_key("granted_at"))
         .groupBy(*LOAN_KEY, "period").agg(F.count(F.lit(1)).alias("loan_rows")))
    b = (keyed_balances(balances.where(F.col("period") == period_key("granted_at")), "period")
         .distinct())
    return (l.join(b, LOAN_KEY + ["period"], "left_anti")
            .select("account_id", "granted_at", "note_id", "period", "loan_rows"))


def balances_without_loan(loans: DataFrame, balances: DataFrame) -> DataFrame:
    """Snapshot loan keys that match no loan, flagging keys off only by time of day."""
    b = (keyed_balances(balances, "period").groupBy(*LOAN_KEY)
         .agg(F.count(F.lit(1)).alias("row_count"), F.min("period").alias("first_period"),
              F.max("period").alias("last_period")))
    lk = keyed_loans(loans).distinct()
    orphans = b.join(lk, LOAN_KEY, "left_anti")
    same_day = (lk.select("account_id", "note_id", business_date("granted_at").alias("_day"))
                .distinct().withColumn("same_day_loan", F.lit(True)))
    j = orphans.join(same_day, (orphans["account_id"] == same_day["account_id"])
                     & (orphans["note_id"] == same_day["note_id"])
                     & (business_date(orphans["granted_at"]) == same_day["_day"]), "left")
    return j.select(orphans["account_id"], orphans["granted_at"], orphans["note_id"], "row_count",
                    "first_period", "last_period",
                    F.coalesce(F.col("same_day_loan"), F.lit(False)).alias("same_day_loan"))


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def loan_rejection_reason() -> Column:
    """First failed loan check, NULL for a valid row."""
    return _first_failure([
        ("null_key", F.col("account_id").isNull() | F.col("granted_at").isNull()
         | F.col("note_id").isNull()),
        ("null_amount", F.col("amount").isNull()),
        ("non_positive_amount", F.col("amount") <= 0),
        ("null_product", F.col("product_code").isNull() | (F.rtrim("product_code") == "")),
    ])


def balance_rejection_reason() -> Column:
    """First failed snapshot check, NULL for a valid row."""
    p = F.col("period")
    good_period = p.rlike(r"^[0-9]{6}\z") & F.substring(p, 5, 2).between("01", "12")
    return _first_failure([
        ("null_key", F.col("account_id").isNull() | F.col("granted_at").isNull()
         | F.col("note_id").isNull() | p.isNull()),
        ("bad_period", ~good_period),
        ("null_analyst", F.col("analyst_id").isNull()),
        ("null_balance", F.col("balance").isNull()),
        ("negative_balance", F.col("balance") < 0),
    ])


def validate_source_schemas(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Declared-versus-found column report for each source table.

    Only table metadata is inspected; no rows are read.
    """
    rows = []
    for name, declared in SOURCE_SCHEMAS.items():
        for column, expected, found, status in schema_report(frames[name].schema, declared):
            rows.append((name, column, expected, found, status))
    schema = ("table_name string, column_name string, expected_type string, "
              "found_type string, status string")
    return spark.createDataFrame(rows, schema)
