"""Runners of the load jobs: each takes (spark, source_dir), runs the job and returns
the resulting table as a DataFrame.

When no target is given, the job writes into a fresh folder under the
shared checkpoint root (`spark.checkpoint.dir`), i.e. it starts from an
empty target; pass explicit targets to load real reporting tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators import portfolio as pf
from lendspark.plans import loads, merge, quarantine
from lendspark.plans.reports import (
    DEFAULT_AS_OF,
    DEFAULT_BACKFILL_DAYS,
    DEFAULT_BACKFILL_PERIODS,
    DEFAULT_PERIOD,
    load,
    read_extra,
)
from lendspark.plans.sinks import read_table
from lendspark.policy import DEFAULT_POLICY, Policy
from lendspark.schemas import (
    ADVISOR_PORTFOLIO_FACT,
    AGENCY_PORTFOLIO_FACT,
    BALANCES_FULL,
    DAILY_FACT,
    LOAD_AUDIT,
    LOANS_FULL,
    SOURCE_SCHEMAS,
    TARGET_PROGRESS_FACT,
)
from lendspark.session import run_folder
from lendspark.sources import scan_period
from lendspark.sources.jdbc import JdbcTarget, ensure_table, replace_slice
from lendspark.sources.jdbc import read_table as read_jdbc
from lendspark.sources.tables import read_declared


def sync_daily_disbursements(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                             target: str | None = None, audit_path: str | None = None,
                             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    run = run_folder(spark, "sync_daily")
    target = target or f"{run}/daily"
    loads.require_loaded(loads.sync_daily_disbursements(
        spark, load(spark, source_dir), target, as_of, policy, audit_path or f"{run}/audit"))
    return read_table(spark, target, DAILY_FACT)


def sync_agency_portfolio(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD,
                          target: str | None = None, audit_path: str | None = None,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    run = run_folder(spark, "sync_agency")
    target = target or f"{run}/agency"
    loads.require_loaded(loads.sync_agency_portfolio(
        spark, load(spark, source_dir), target, period, policy, audit_path or f"{run}/audit"))
    return read_table(spark, target, AGENCY_PORTFOLIO_FACT)


def sync_advisor_portfolio(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD,
                           target: str | None = None, audit_path: str | None = None,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    run = run_folder(spark, "sync_advisor")
    target = target or f"{run}/advisor"
    loads.require_loaded(loads.sync_advisor_portfolio(
        spark, load(spark, source_dir), target, period, policy, audit_path or f"{run}/audit"))
    return read_table(spark, target, ADVISOR_PORTFOLIO_FACT)


def track_monthly_targets(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None,
                          audit_path: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    run = run_folder(spark, "track_targets")
    target = target or f"{run}/targets"
    loads.require_loaded(loads.sync_target_progress(
        spark, load(spark, source_dir), lambda: read_extra(spark, source_dir, "agency_targets"), target, as_of,
        policy, audit_path or f"{run}/audit"))
    return read_table(spark, target, TARGET_PROGRESS_FACT)


def refresh_all_facts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                      period: str | None = None, targets: dict[str, str] | None = None,
                      audit_path: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    run = run_folder(spark, "refresh")
    targets = targets or {s: f"{run}/{s}" for s in loads.STEPS}
    steps = loads.refresh_all_facts(spark, load(spark, source_dir), targets, as_of, period, policy,
                                    audit_path or f"{run}/audit")
    return spark.createDataFrame(steps, "step string, status string, rows_written bigint")


def append_load_audit(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                      period: str = DEFAULT_PERIOD, audit_path: str | None = None,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One run of each load appended to an (initially empty) audit table."""
    run = run_folder(spark, "audit")
    audit_path = audit_path or f"{run}/audit"
    src = load(spark, source_dir)
    loads.require_loaded(loads.sync_daily_disbursements(spark, src, f"{run}/daily", as_of, policy, audit_path))
    loads.require_loaded(loads.sync_agency_portfolio(spark, src, f"{run}/agency", period, policy, audit_path))
    loads.require_loaded(loads.sync_advisor_portfolio(spark, src, f"{run}/advisor", period, policy, audit_path))
    return read_table(spark, audit_path, LOAD_AUDIT).drop("error")


def backfill_daily_disbursements(spark: SparkSession, source_dir: str,
                                 first=DEFAULT_BACKFILL_DAYS[0], last=DEFAULT_BACKFILL_DAYS[1],
                                 target: str | None = None, audit_path: str | None = None,
                                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    run = run_folder(spark, "backfill_daily")
    rows, _ = loads.backfill_daily_disbursements(spark, load(spark, source_dir),
                                                 target or f"{run}/daily", first, last, policy,
                                                 audit_path or f"{run}/audit")
    return rows


def backfill_portfolio_periods(spark: SparkSession, source_dir: str,
                               first: str = DEFAULT_BACKFILL_PERIODS[0],
                               last: str = DEFAULT_BACKFILL_PERIODS[1],
                               agency_target: str | None = None,
                               advisor_target: str | None = None, audit_path: str | None = None,
                               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    run = run_folder(spark, "backfill_portfolio")
    rows, _ = loads.backfill_portfolio_periods(
        spark, load(spark, source_dir), agency_target or f"{run}/agency",
        advisor_target or f"{run}/advisor", first, last, policy, audit_path or f"{run}/audit")
    return rows


def resume_backfill_after_stop(spark: SparkSession, source_dir: str,
                               first=DEFAULT_BACKFILL_DAYS[0], last=DEFAULT_BACKFILL_DAYS[1],
                               stops: tuple[int, ...] = (7, 20), target: str | None = None,
                               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Backfill day by day, stopping after the given numbers of days and restarting.

    Each run after a stop resumes from the progress table; the final table
    is the same however the runs are cut.
    """
    run = run_folder(spark, "resume_backfill")
    target = target or f"{run}/daily"
    progress = f"{run}/progress"
    src = load(spark, source_dir)
    for n in stops:
        loads.resume_daily_backfill(spark, src, target, progress, first, last, policy, max_days=n)
    loads.resume_daily_backfill(spark, src, target, progress, first, last, policy)
    return read_table(spark, target, DAILY_FACT)


def export_portfolio_jdbc(spark: SparkSession, source_dir: str, period: str = DEFAULT_PERIOD,
                          url: str | None = None, table: str = "agency_portfolio",
                          driver: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Replace one period of the agency portfolio in a database table.

    Without `url` an embedded Derby database is created in a fresh run
    folder (local mode only, the database lives inside this process).
    """
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("give the JDBC url of the reporting database")
        url = f"jdbc:derby:{run_folder(spark, 'jdbc')}/db;create=true"
        driver = driver or "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    target = JdbcTarget(url, table, driver, columns=[
        ("period", "VARCHAR(6)"), ("agency_id", "VARCHAR(32)"),
        ("opening_balance", "DECIMAL(28,2)"), ("arrears9_target", "DECIMAL(5,4)"),
        ("arrears31_target", "DECIMAL(5,4)")])
    ensure_table(spark, target)
    rows = pf.agency_portfolio(load(spark, source_dir), period, policy).select(
        *AGENCY_PORTFOLIO_FACT.fieldNames())
    replace_slice(spark, rows, target, "period", period)
    out = read_jdbc(spark, target)
    return out.select(*[F.col(c).cast(t.dataType).alias(c) for c, t in
                        zip(AGENCY_PORTFOLIO_FACT.fieldNames(), AGENCY_PORTFOLIO_FACT.fields)])


def extract_balance_period(spark: SparkSession, source_dir: str,
                           period: str = DEFAULT_PERIOD) -> DataFrame:
    """One month of snapshots read with the declared schema, in declared column order."""
    b = read_declared(spark, f"{source_dir.rstrip('/')}/loan_balances.parquet", "loan_balances")
    return scan_period(b, period).select(*SOURCE_SCHEMAS["loan_balances"].fieldNames())


def quarantine_invalid_loans(spark: SparkSession, source_dir: str,
                             out: str | None = None) -> DataFrame:
    out = out or f"{run_folder(spark, 'quarantine_loans')}/loans"
    loans = spark.read.schema(LOANS_FULL).parquet(f"{source_dir.rstrip('/')}/loans.parquet")
    _, bad = quarantine.split_loans(loans, out)
    return quarantine.read_quarantine(spark, bad, LOANS_FULL)


def quarantine_invalid_balances(spark: SparkSession, source_dir: str,
                                out: str | None = None) -> DataFrame:
    out = out or f"{run_folder(spark, 'quarantine_balances')}/balances"
    balances = spark.read.schema(BALANCES_FULL).parquet(
        f"{source_dir.rstrip('/')}/loan_balances.parquet")
    _, bad = quarantine.split_balances(balances, out)
    return quarantine.read_quarantine(spark, bad, BALANCES_FULL)


def dedup_loans(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the canonical loans table from the whole extract and return it."""
    target = target or f"{run_folder(spark, 'canonical_loans')}/loans"
    merge.write_canonical(spark, load(spark, source_dir).loans, target, merge.LOANS_SPEC)
    return merge.canonical_loans_view(merge.read_canonical(spark, target, merge.LOANS_SPEC))


def upsert_loans_by_key(spark: SparkSession, source_dir: str,
                        target: str | None = None) -> DataFrame:
    """Merge the loans, delivered day by day (date of loaded_at), into a canonical table."""
    target = target or f"{run_folder(spark, 'upsert_loans')}/loans"
    merge.merge_by_delivery_day(spark, load(spark, source_dir).loans, target, merge.LOANS_SPEC)
    return merge.canonical_loans_view(merge.read_canonical(spark, target, merge.LOANS_SPEC))


def upsert_balance_snapshots(spark: SparkSession, source_dir: str,
                             target: str | None = None) -> DataFrame:
    """Merge the snapshots, delivered day by day (date of loaded_at), into a canonical table."""
    target = target or f"{run_folder(spark, 'upsert_snapshots')}/snapshots"
    merge.merge_by_delivery_day(spark, load(spark, source_dir).loan_balances, target,
                                merge.SNAPSHOTS_SPEC)
    return merge.canonical_snapshots_view(merge.read_canonical(spark, target, merge.SNAPSHOTS_SPEC))


