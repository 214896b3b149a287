"""Helpers that several corpus jobs share: written intermediate tables and size-checked joins."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lendspark.session import run_folder

BROADCAST_ROWS = 1_000_000
#: Spark's setting to delete a query's shuffle files when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it again.

    Later steps start from the written files, so a lost executor costs only the
    step at hand.  The folder belongs to the run and stays until the shared
    folder is emptied.  What was shuffled to make it is deleted at once: nothing
    reads it again, and it would fill the disks until the driver collects garbage.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    kept = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, kept)
    return spark.read.schema(df.schema).parquet(path)


def few(keys: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """`keys` marked for broadcast if it has at most `limit` rows, else as it is.

    Meant for narrow tables of ids, where the limit bounds the bytes too; the
    join is the same either way.
    """
    return F.broadcast(keys) if keys.limit(limit + 1).count() <= limit else keys


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose key is not in `dropped`; the texts move only if many are dropped."""
    return docs.join(few(dropped.select(key)), key, "left_anti").select(docs.columns)


def return_free_memory() -> None:
    """Give what this process has freed back to the system.

    Python workers outlive a job, and both Arrow and the C library keep freed
    memory for later; an executor's memory would hold it for every worker.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """`run`, a function over the batches of a task, after which the worker returns its free memory."""
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        return_free_memory()

    return tidied
