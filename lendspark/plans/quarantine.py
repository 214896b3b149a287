"""Splitting raw rows into a clean table and a quarantine table, in one pass.

Each row gets the first failed check as its reason (NULL when valid) and the
rows are written once, partitioned by outcome: `outcome=clean` holds
the valid rows and `outcome=quarantine` the others with their reason,
so every input row lands in exactly one of the two tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.operators.quality import (
    BALANCE_COLUMNS,
    LOAN_COLUMNS,
    balance_rejection_reason,
    loan_rejection_reason,
)


def split_rows(df: DataFrame, columns: list[str], reason: Column, out: str) -> tuple[str, str]:
    """Write valid and rejected rows of `df` under `out`; return (clean, quarantine) paths.

    Each run has a folder of its own, so no row of an earlier run stands in
    either part.
    """
    out = f"{out}/{uuid.uuid4().hex}"
    tagged = df.select(*columns, reason.alias("reason"))
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    (tagged.withColumn("outcome", outcome)
     .write.partitionBy("outcome").parquet(out))
    return f"{out}/outcome=clean", f"{out}/outcome=quarantine"


def split_loans(loans: DataFrame, out: str) -> tuple[str, str]:
    return split_rows(loans, LOAN_COLUMNS, loan_rejection_reason(), out)


def split_balances(balances: DataFrame, out: str) -> tuple[str, str]:
    return split_rows(balances, BALANCE_COLUMNS, balance_rejection_reason(), out)


def read_quarantine(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a quarantine folder with their reason (empty when nothing failed)."""
    from lendspark.plans.sinks import path_exists

    full = T.StructType(list(schema.fields) + [T.StructField("reason", T.StringType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path).select(*full.fieldNames())
