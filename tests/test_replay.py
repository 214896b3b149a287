"""Replaying daily deliveries into a canonical table: partitions side by side, the batches of each in date order."""

import datetime as dt
import threading
from decimal import Decimal

from lendspark.operators import canonical
from lendspark.plans import merge
from lendspark.schemas import BALANCES_FULL, LOANS_FULL
from lendspark.session import run_folder
from tests import oracle

FIRST = dt.datetime(2026, 7, 1, 9)


def _snapshots(spark, days, amount=0):
    """Made-up snapshots of two months: on each day both loans are sent again with another balance."""
    return spark.createDataFrame([
        (f"A{k} ", FIRST, "N1", period, 1, Decimal(amount + 10 * day + k), FIRST + dt.timedelta(days=day))
        for day in days for k in (1, 2) for period in ("202607", "202608")], "account_id string, "
        "granted_at timestamp_ntz, note_id string, period string, analyst_id bigint, balance decimal(18,2), "
        "loaded_at timestamp_ntz").select(*BALANCES_FULL.fieldNames())


def _table(spark, target):
    return oracle.rows_of_spark(merge.canonical_snapshots_view(
        merge.read_canonical(spark, target, merge.SNAPSHOTS_SPEC)))


def test_months_are_replayed_side_by_side(spark, monkeypatch):
    """The first batch of each month waits until that of the other month is being merged too."""
    both, waited, real = threading.Barrier(2, timeout=120), set(), canonical.latest_per_key

    def latest(*args):
        thread = threading.current_thread()
        if thread is not threading.main_thread() and thread not in waited:
            waited.add(thread)
            both.wait()
        return real(*args)

    monkeypatch.setattr(canonical, "latest_per_key", latest)
    target = f"{run_folder(spark, 't_side_by_side')}/snapshots"
    rows = _snapshots(spark, range(3))
    assert merge.merge_by_delivery_day(spark, rows, target, merge.SNAPSHOTS_SPEC) == 3
    assert len(waited) == 2
    monkeypatch.undo()
    assert _table(spark, target) == oracle.rows_of_spark(canonical.canonical_snapshots(rows))


def test_replay_onto_a_table_keeps_its_newer_rows(spark, monkeypatch):
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 3)
    target = f"{run_folder(spark, 't_replay_again')}/snapshots"
    newer, older = _snapshots(spark, [2, 5]), _snapshots(spark, [1, 2, 3], amount=1000)
    merge.merge_by_delivery_day(spark, newer.where("period = '202607'"), target, merge.SNAPSHOTS_SPEC)
    for _ in range(2):
        merge.merge_by_delivery_day(spark, older, target, merge.SNAPSHOTS_SPEC)
        want = canonical.canonical_snapshots(newer.where("period = '202607'").unionByName(older))
        assert _table(spark, target) == oracle.rows_of_spark(want)


def test_loans_without_a_grant_time_are_replayed_beside_the_months(spark):
    """Made-up loans: one sent on two days, one without grant time sent on two days, copies included."""
    rows = [("A1", FIRST, "N1", Decimal(day), "10", FIRST + dt.timedelta(days=day), None) for day in (1, 2, 2)]
    rows += [("A2", None, "N1", Decimal(day), "10", FIRST + dt.timedelta(days=day), None) for day in (3, 2, 3)]
    loans = spark.createDataFrame(rows, LOANS_FULL)
    target = f"{run_folder(spark, 't_loans')}/loans"
    assert merge.merge_by_delivery_day(spark, loans, target, merge.LOANS_SPEC) == 3
    got = merge.canonical_loans_view(merge.read_canonical(spark, target, merge.LOANS_SPEC))
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(canonical.dedup_loans(loans))


def test_months_share_their_merges(spark, monkeypatch):
    """Made-up loans of twelve months, each sent on three days: the merges do not grow with the months."""
    calls, real = [], canonical.latest_per_key
    monkeypatch.setattr(canonical, "latest_per_key", lambda *args: calls.append(1) or real(*args))
    granted = [dt.datetime(2025, month, 2) for month in range(1, 13)]
    loans = spark.createDataFrame([("A1", g, "N1", Decimal(day), "10", g + dt.timedelta(days=day), None)
                                   for g in granted for day in range(3)], LOANS_FULL)
    target = f"{run_folder(spark, 't_shared')}/loans"
    merge.merge_by_delivery_day(spark, loans, target, merge.LOANS_SPEC)
    assert len(calls) == 1 + 3 * merge.GROUPS_AT_ONCE
    monkeypatch.undo()
    got = merge.canonical_loans_view(merge.read_canonical(spark, target, merge.LOANS_SPEC))
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(canonical.dedup_loans(loans))
