"""Storage layout of the source tables for large volumes.

Snapshots are written partitioned by `period`: every portfolio report and
load filters one period (or a range), so the scan then reads only those
folders.  Rows are copied unchanged (repeats and dirty values included), so
every report gives the same result on the laid-out copy.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from lendspark.schemas import BALANCES_FULL
from lendspark.sources import Sources


def write_snapshots_by_period(spark: SparkSession, raw_path: str, out: str) -> str:
    """Copy the raw snapshots into `out`, partitioned by period; returns `out`.

    No shuffle: snapshots arrive in load order and a month is loaded at once,
    so each input split holds one or two periods and writes a file for each.
    Clustering by a column first would send a hot analyst or a mass of
    copied rows to a single task.
    """
    raw = spark.read.schema(BALANCES_FULL).parquet(raw_path)
    (raw.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period").parquet(out))
    return out


def sources_with_partitioned_snapshots(spark: SparkSession, source_dir: str,
                                       snapshots: str) -> Sources:
    """Sources reading the period-partitioned snapshot folder instead of the raw file."""
    return Sources.from_parquet(spark, source_dir, {"loan_balances": snapshots})
