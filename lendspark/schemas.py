"""Declared schemas of the source tables and of the reporting tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
RATIO = T.DecimalType(5, 4)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "loans": T.StructType([
        T.StructField("account_id", T.StringType()),
        T.StructField("granted_at", T.TimestampNTZType()),
        T.StructField("note_id", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("product_code", T.StringType()),
    ]),
    "loan_balances": T.StructType([
        T.StructField("account_id", T.StringType()),
        T.StructField("granted_at", T.TimestampNTZType()),
        T.StructField("note_id", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("analyst_id", T.LongType()),
        T.StructField("balance", MONEY),
    ]),
    "analysts": T.StructType([
        T.StructField("analyst_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("agency_code", T.StringType()),
        T.StructField("status", T.StringType()),
    ]),
    "users": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("national_id", T.StringType()),
    ]),
    "user_groups": T.StructType([
        T.StructField("group_id", T.IntegerType()),
        T.StructField("group_name", T.StringType()),
    ]),
    "staff": T.StructType([
        T.StructField("national_id", T.StringType()),
    ]),
}

LOAN_ARREARS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("granted_at", T.TimestampNTZType()),
    T.StructField("note_id", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("days_past_due", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

LOAN_GRANTS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("granted_at", T.TimestampNTZType()),
    T.StructField("note_id", T.StringType()),
    T.StructField("analyst_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

AGENCY_TARGETS = T.StructType([
    T.StructField("agency_code", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("loan_count_target", T.IntegerType()),
    T.StructField("loan_amount_target", MONEY),
    T.StructField("advisor_count", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Tables that only some reports need.
EXTRA_SCHEMAS = {"loan_arrears": LOAN_ARREARS, "loan_grants": LOAN_GRANTS, "agency_targets": AGENCY_TARGETS}

# Columns read when present but not required by the reports.
OPTIONAL_COLUMNS: dict[str, T.StructType] = {
    "loans": T.StructType([
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("remarks", T.StringType()),
    ]),
    "loan_balances": T.StructType([
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

DAILY_FACT = T.StructType([
    T.StructField("business_date", T.DateType()),
    T.StructField("period", T.StringType()),
    T.StructField("agency_id", T.IntegerType()),
    T.StructField("loan_count", T.LongType()),
    T.StructField("loan_amount", MONEY_SUM),
])

AGENCY_PORTFOLIO_FACT = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("agency_id", T.StringType()),
    T.StructField("opening_balance", MONEY_SUM),
    T.StructField("arrears9_target", RATIO),
    T.StructField("arrears31_target", RATIO),
])

ADVISOR_PORTFOLIO_FACT = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("advisor_id", T.StringType()),
    T.StructField("opening_balance", MONEY_SUM),
    T.StructField("arrears9_target", RATIO),
    T.StructField("arrears31_target", RATIO),
])

TARGET_PROGRESS_FACT = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("agency_id", T.StringType()),
    T.StructField("loan_count_target", T.IntegerType()),
    T.StructField("loan_amount_target", MONEY),
    T.StructField("advisor_count", T.IntegerType()),
    T.StructField("reminder_due", T.BooleanType()),
    T.StructField("loan_count", T.LongType()),
    T.StructField("loan_amount", MONEY_SUM),
    T.StructField("count_rate", T.DoubleType()),
    T.StructField("amount_rate", T.DoubleType()),
])

LOAD_AUDIT = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("slice_value", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("amount_total", MONEY_SUM),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
])

LOANS_FULL = T.StructType(SOURCE_SCHEMAS["loans"].fields + OPTIONAL_COLUMNS["loans"].fields)
BALANCES_FULL = T.StructType(
    SOURCE_SCHEMAS["loan_balances"].fields + OPTIONAL_COLUMNS["loan_balances"].fields)
