"""Replacing partitions of a table so that a killed job loses nothing.

Spark replaces a partition by deleting the old folder and moving the new one
into place; a job killed between the two leaves neither.  New rows are therefore
written to a folder beside the table first, and marked as complete.  Only then
does the table change, from that copy.  Every replacement first repeats those
that an earlier job marked but did not finish, so a partition ends up with all
its old rows or all its new ones.

Where the table holds none of the partitions yet, there is nothing to lose and
the rows are written directly.  One writer per table is assumed.  The copy is
removed by the job that made it; one that a killed job left behind stays, with a
note that it is done with, until the owner of the table removes it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMPLETE = "_COMPLETE"
APPLIED = "_APPLIED"


def _path(spark: SparkSession, path: str):
    """A path and its file system (local, HDFS, object store)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its file system."""
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _path(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p)) if fs.exists(p) else []


def _mark(spark: SparkSession, folder: str, name: str) -> None:
    p, fs = _path(spark, f"{folder}/{name}")
    fs.create(p, True).close()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job made itself."""
    p, fs = _path(spark, folder)
    fs.delete(p, True)


def _remove(spark: SparkSession, folder: str) -> None:
    """Remove a copy made by this job; without its mark, what is left of it after a crash is never applied."""
    for name in (f"{folder}/{COMPLETE}", folder):
        remove_folder(spark, name)


def copies_folder(target: str) -> str:
    """Where the rows to be swapped in are kept: beside the table, so that readers never see them."""
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/_{name}.replacing"


def overwrite_partitions(rows: DataFrame, target: str, column: str) -> None:
    """Let Spark replace the partitions that `rows` hold."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(target))


def _apply(spark: SparkSession, copy: str, target: str, column: str, found: T.StructType | None = None) -> None:
    """Replace the partitions of `target` that `copy` holds; repeating it changes nothing."""
    if not any("=" in name for name in _children(spark, copy)):
        return
    found = found or spark.read.parquet(copy).schema
    # partition values go from folder name to folder name, as text
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == column else f for f in found.fields])
    overwrite_partitions(spark.read.schema(schema).parquet(copy), target, column)


def finish_replacements(spark: SparkSession, target: str, column: str) -> int:
    """Complete the replacements that killed jobs left unfinished, oldest first; returns their number."""
    folder, finished = copies_folder(target), 0
    for name in _children(spark, folder):
        marks = _children(spark, f"{folder}/{name}")
        if COMPLETE in marks and APPLIED not in marks:
            _apply(spark, f"{folder}/{name}", target, column)
            _mark(spark, f"{folder}/{name}", APPLIED)
            finished += 1
    return finished


def replace_partitions(rows: DataFrame, target: str, column: str, values: list[str] | None = None) -> None:
    """Replace the partitions that `rows` hold, each as a whole or not at all.

    `values` are the partitions that `rows` may hold, if known.
    """
    spark = rows.sparkSession
    finish_replacements(spark, target, column)
    held = path_exists(spark, target) and (
        values is None or any(path_exists(spark, f"{target}/{column}={v}") for v in values))
    if not held:
        overwrite_partitions(rows, target, column)
        return
    copy = f"{copies_folder(target)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows.write.partitionBy(column).parquet(copy)
    _mark(spark, copy, COMPLETE)
    _apply(spark, copy, target, column, rows.schema)
    _remove(spark, copy)
