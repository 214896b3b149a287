"""Jobs without reference SQL, checked against figures the tests compute themselves."""

from decimal import Decimal

from pyspark.sql import functions as F

from lendspark import cli
from lendspark.operators import quality
from lendspark.plans import jobs
from lendspark.schemas import SOURCE_SCHEMAS
from lendspark.session import run_folder
from tests import oracle
from tests.fixtures import ADVISORS, build


def test_validate_source_schemas_reports_each_column(spark):
    src = build(spark)
    frames = {n: getattr(src, n) for n in SOURCE_SCHEMAS}
    # made-up drift: a renamed column, a changed type and an extra column
    frames["loans"] = frames["loans"].withColumnRenamed("amount", "amt")
    frames["analysts"] = frames["analysts"].withColumn("analyst_id", F.col("analyst_id").cast("string"))
    frames["staff"] = frames["staff"].withColumn("Extra", F.lit(1)).withColumnRenamed(
        "national_id", "NATIONAL_ID")
    rows = {(r.table_name, r.column_name): (r.expected_type, r.found_type, r.status)
            for r in quality.validate_source_schemas(spark, frames).collect()}
    assert rows[("loans", "amount")] == ("decimal(18,2)", None, "missing")
    assert rows[("loans", "amt")] == (None, "decimal(18,2)", "extra")
    assert rows[("analysts", "analyst_id")] == ("bigint", "string", "type_mismatch")
    assert rows[("staff", "national_id")] == ("string", "string", "ok")
    assert rows[("staff", "Extra")] == (None, "int", "extra")
    assert rows[("users", "group_id")] == ("int", "int", "ok")


def test_validate_on_the_tables_is_all_ok(spark):
    from lendspark.plans import reports
    out = reports.validate_source_schemas(spark, oracle.data_dir("sf0.001")).collect()
    declared = {(t, f.name) for t, s in SOURCE_SCHEMAS.items() for f in s.fields}
    assert {(r.table_name, r.column_name) for r in out if r.status == "ok"} == declared
    assert {r.column_name for r in out if r.status == "extra"} == {"loaded_at", "remarks"}


def test_audit_rows_equal_the_written_tables(spark):
    d = oracle.data_dir("sf0.001")
    audit = {r.target: r for r in jobs.append_load_audit(spark, d).collect()}
    con = oracle.duck(d)
    from lendspark.operators import disbursements_sql as dsql
    from lendspark.operators import portfolio_sql as psql
    for target, sql, col in (("daily", dsql.DAILY_DISBURSEMENTS_SQL, "loan_amount"),
                             ("agency", psql.AGENCY_PORTFOLIO_SQL, "opening_balance"),
                             ("advisor", psql.ADVISOR_PORTFOLIO_LOAD_SQL, "opening_balance")):
        n, total = con.execute(f"SELECT count(*), coalesce(sum({col}), 0) FROM ({sql})").fetchone()
        a = audit[target]
        assert a.status == ("loaded" if n else "skipped")
        assert a.row_count == n and a.amount_total == Decimal(total).quantize(Decimal("0.01"))


def test_refresh_job_reports_each_step(spark):
    steps = jobs.refresh_all_facts(spark, oracle.data_dir("sf0.001")).collect()
    assert [s.step for s in steps] == ["daily", "agency", "advisor"]
    assert all(s.status in ("loaded", "skipped") for s in steps)


def _write_sources(spark, src, folder):
    for name in SOURCE_SCHEMAS:
        getattr(src, name).write.parquet(f"{folder}/{name}.parquet")


def test_cli_exit_status(spark):
    run = run_folder(spark, "t_cli")
    good, bad = f"{run}/good", f"{run}/bad"
    _write_sources(spark, build(spark), good)
    advisors = [(a[0], a[1], None if a[0] == 5 else a[2], *a[3:]) for a in ADVISORS]
    _write_sources(spark, build(spark, advisors=advisors), bad)
    args = ["refresh", "--as-of", "2026-07-08", "--daily", f"{run}/d", "--agency", f"{run}/a",
            "--advisor", f"{run}/v"]
    assert cli.main(args + ["--source", good]) == 0
    assert cli.main(args + ["--source", bad]) == 1


def test_cli_backfills(spark):
    run = run_folder(spark, "t_cli_backfill")
    _write_sources(spark, build(spark), f"{run}/src")
    base = ["--source", f"{run}/src"]
    assert cli.main(["backfill-daily", *base, "--first", "2026-07-01", "--last", "2026-07-10",
                     "--daily", f"{run}/d"]) == 0
    assert cli.main(["backfill-portfolio", *base, "--first", "202607", "--last", "202608",
                     "--agency", f"{run}/a", "--advisor", f"{run}/v"]) == 0
    assert cli.main(["resume-daily", *base, "--first", "2026-07-07", "--last", "2026-07-08",
                     "--daily", f"{run}/r", "--progress", f"{run}/p"]) == 0
    assert spark.read.parquet(f"{run}/a").count() == 6
    assert spark.read.parquet(f"{run}/r").count() == spark.read.parquet(f"{run}/d").count()


def test_sources_from_catalog_views(spark):
    from decimal import Decimal as D
    from lendspark.operators import portfolio as pf
    from lendspark.sources import Sources, register_views
    from tests.fixtures import PERIOD, POLICY
    fixture = build(spark)
    register_views(fixture)
    src = Sources.from_tables(spark)
    got = sorted((r.agency_id, r.opening_balance) for r in pf.agency_portfolio(src, PERIOD, POLICY).collect())
    assert got[0] == ("01", D("400.00")) and len(got) == 5


def test_conform_casts_to_declared_types_and_order(spark):
    from lendspark.sources.tables import conform
    # made-up assignments stored with an int id, upper-case names and an extra column
    raw = spark.createDataFrame([(7, "X1", "98", "A", "x")],
                                "ANALYST_ID int, USER_ID string, AGENCY_CODE string, STATUS string, note string")
    out = conform(raw, SOURCE_SCHEMAS["analysts"])
    assert out.schema == SOURCE_SCHEMAS["analysts"] and tuple(out.first()) == (7, "X1", "98", "A")
