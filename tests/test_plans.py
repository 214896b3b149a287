"""Physical plans: pushed filters, broadcast roster, pre-aggregation, no Python in the hot path."""

import contextlib
import io

from lendspark.operators import disbursements as disb
from lendspark.operators import portfolio as pf
from lendspark.sources import Sources
from tests import oracle
from tests.fixtures import AS_OF, PERIOD


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _src(spark):
    return Sources.from_parquet(spark, oracle.data_dir("sf0.001"))


def test_portfolio_plan(spark):
    report = pf.agency_portfolio(_src(spark), PERIOD)
    report.collect()
    p = plan(report)
    # the measured size of the roster lets adaptive execution broadcast it
    assert "BroadcastHashJoin" in p
    assert "EqualTo(period,202607)" in p and "GreaterThan(balance,0" in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    # balances are summed per analyst before the roster join
    assert p.index("HashAggregate") < p.index("BroadcastHashJoin") or "partial_sum" in p


def test_daily_plan_pushes_the_day_and_the_month(spark):
    p = plan(disb.daily_disbursements(_src(spark), AS_OF))
    assert "GreaterThanOrEqual(granted_at,2026-07-08T00:00)" in p
    assert "LessThan(granted_at,2026-07-09T00:00)" in p
    assert "EqualTo(period,202607)" in p
    assert "PythonUDF" not in p


def test_top_advisors_limits_before_the_shuffle(spark):
    p = plan(pf.top_advisors_by_portfolio(pf.advisor_portfolio(_src(spark), PERIOD)))
    assert "WindowGroupLimit" in p


def test_scans_read_only_needed_columns(spark):
    p = plan(pf.agency_portfolio(_src(spark), PERIOD))
    scan = [line for line in p.splitlines() if "ReadSchema" in line and "balance" in line][0]
    assert "remarks" not in scan and "loaded_at" not in scan and "account_id" not in scan


def test_sizing_for_a_large_cluster():
    from lendspark.session import sizing_conf
    conf = sizing_conf(20 * 1024 ** 4, executors=1000, cores_per_executor=8)
    assert int(conf["spark.sql.shuffle.partitions"]) == 81920
    small = sizing_conf(10 * 1024 ** 2, executors=2, cores_per_executor=4)
    assert int(small["spark.sql.shuffle.partitions"]) == 24


def test_partitioned_snapshots_prune_and_agree(spark):
    from lendspark.plans.layout import sources_with_partitioned_snapshots, write_snapshots_by_period
    from lendspark.session import run_folder
    d = oracle.data_dir("sf0.001")
    out = write_snapshots_by_period(spark, f"{d}/loan_balances.parquet",
                                    f"{run_folder(spark, 't_layout')}/loan_balances")
    src = sources_with_partitioned_snapshots(spark, d, out)
    df = pf.agency_portfolio(src, PERIOD)
    p = plan(df)
    assert "PartitionFilters: [isnotnull(period" in p and "(period" in p and "202607" in p
    assert oracle.rows_of_spark(df) == oracle.rows_of_spark(pf.agency_portfolio(_src(spark), PERIOD))
    hist = pf.agency_portfolio_history(src)
    assert oracle.rows_of_spark(hist) == oracle.rows_of_spark(pf.agency_portfolio_history(_src(spark)))


def test_history_join_drops_other_snapshot_months_before_the_shuffle(spark):
    p = plan(disb.monthly_disbursements_by_agency(_src(spark)))
    filters = [line for line in p.splitlines() if line.startswith("Condition") and "date_format" in line
               and "period#" in line and "= date_format" in line]
    assert filters, "snapshot rows of other months must be filtered before the join"
    assert "PythonUDF" not in p and "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
