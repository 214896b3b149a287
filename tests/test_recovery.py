"""Loads that are killed or fail: nothing is lost, every attempt is recorded, and the next run catches up."""

import datetime as dt
from decimal import Decimal

import pytest

from lendspark.plans import merge, swap
from lendspark.schemas import  LOANS_FULL
from lendspark.session import run_folder
from tests.fixtures import  build, rows


class Killed(BaseException):
    """Ends a job as a kill would: no handler catches it."""


def _remove(spark, path):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _kill(monkeypatch, moment, spark, target):
    """Let the next replacement stop at `moment`."""
    real = {name: getattr(swap, name) for name in ("overwrite_partitions", "_mark", "_remove")}

    def stop(name, before=None, after=False):
        def run(*args):
            monkeypatch.setattr(swap, name, real[name])
            if before:
                before()
            if after:
                real[name](*args)
            raise Killed
        monkeypatch.setattr(swap, name, run)

    if moment == "copy not marked":
        stop("_mark")
    elif moment == "marked":
        stop("overwrite_partitions")
    elif moment == "old rows gone":
        stop("overwrite_partitions", before=lambda: _remove(spark, f"{target}/k=b"))
    elif moment == "replaced":
        stop("overwrite_partitions", after=True)
    else:
        stop("_remove")


@pytest.mark.parametrize("moment", ["copy not marked", "marked", "old rows gone", "replaced", "copy not removed"])
def test_killed_replacement_is_completed_by_the_next(spark, monkeypatch, moment):
    target = f"{run_folder(spark, 't_swap')}/table"

    def replace(*new):
        swap.replace_partitions(spark.createDataFrame(list(new), "n int, k string"), target, "k")

    replace((1, "a"), (2, "b"), (3, "b"), (4, None))
    _kill(monkeypatch, moment, spark, target)
    with pytest.raises(Killed):
        replace((20, "b"), (30, "b"))
    replace((5, "c"))
    old, new = [("b", 2), ("b", 3)], [("b", 20), ("b", 30)]
    got = [(r.k, r.n) for r in spark.read.schema("n int, k string").parquet(target).orderBy("n").collect()]
    assert [x for x in got if x[0] == "b"] == (old if moment == "copy not marked" else new)
    assert [x for x in got if x[0] != "b"] == [("a", 1), (None, 4), ("c", 5)]
    assert swap.finish_replacements(spark, target, "k") == 0


def test_merges_keep_loans_without_a_grant_time(spark, monkeypatch):
    """Two made-up loans without grant time, delivered on two days, and a merge killed while it replaces them."""
    run = run_folder(spark, "t_merge")
    at = dt.datetime(2026, 7, 1, 12)
    both = [[(f"{k}", None, "1", Decimal(k), "10", at + dt.timedelta(days=k), None)] for k in (1, 2, 3)]
    parts = [spark.createDataFrame(b, LOANS_FULL) for b in both]
    merge.merge_by_delivery_day(spark, parts[0].unionByName(parts[1]), f"{run}/loans", merge.LOANS_SPEC)
    folder = f"{run}/loans/grant_month=__HIVE_DEFAULT_PARTITION__"

    def stop(*args):
        monkeypatch.undo()
        _remove(spark, folder)
        raise Killed

    monkeypatch.setattr(swap, "overwrite_partitions", stop)
    with pytest.raises(Killed):
        merge.merge_batch(spark, parts[2], f"{run}/loans", merge.LOANS_SPEC)
    merge.merge_batch(spark, parts[2], f"{run}/loans", merge.LOANS_SPEC)
    got = merge.read_canonical(spark, f"{run}/loans", merge.LOANS_SPEC)
    assert rows(got, "account_id") == [("1",), ("2",), ("3",)]
