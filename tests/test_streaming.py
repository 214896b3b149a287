"""Streaming jobs over arrival files the tests write: restart safety and batch parity."""

import datetime as dt

from pyspark.sql import functions as F

from lendspark.operators import canonical
from lendspark.plans import merge
from lendspark.schemas import  LOANS_FULL
from lendspark.session import run_folder
from lendspark.streaming import jobs as streams
from tests import oracle
from tests.fixtures import  build


def _arrivals(src, spark):
    """The fixture's loans, each arriving an hour after its grant, plus one late resend."""
    loans = src.loans.select("*", (F.col("granted_at") + F.expr("INTERVAL 1 HOUR")).alias("loaded_at"),
                             F.lit(None).cast("string").alias("remarks"))
    resend = loans.where(F.col("note_id") == "7").withColumn(
        "loaded_at", F.col("loaded_at") + F.expr("INTERVAL 3 DAYS"))
    return spark.createDataFrame(loans.unionByName(resend).collect(), LOANS_FULL)


def _deliver(df, folder, first: bool):
    cut = F.col("note_id").cast("int") <= 7
    (df.where(cut if first else ~cut).coalesce(1).write.mode("append").parquet(folder))


def test_landing_and_dedup_streams(spark):
    run = run_folder(spark, "t_stream_land")
    arrivals = _arrivals(build(spark), spark)
    _deliver(arrivals, f"{run}/arrivals", True)
    streams.loan_landing_stream(spark, f"{run}/arrivals", f"{run}/landing", f"{run}/cp1",
                                max_files=1).awaitTermination()
    streams.dedup_loans_stream(spark, f"{run}/arrivals", f"{run}/canon", f"{run}/cp2",
                               max_files=1).awaitTermination()
    _deliver(arrivals, f"{run}/arrivals", False)
    streams.loan_landing_stream(spark, f"{run}/arrivals", f"{run}/landing", f"{run}/cp1",
                                max_files=1).awaitTermination()
    streams.dedup_loans_stream(spark, f"{run}/arrivals", f"{run}/canon", f"{run}/cp2",
                               max_files=1).awaitTermination()
    landed = streams.read_landed_loans(spark, f"{run}/landing")
    assert oracle.rows_of_spark(landed.drop("business_date")) == oracle.rows_of_spark(arrivals)
    canon = merge.canonical_loans_view(merge.read_canonical(spark, f"{run}/canon", merge.LOANS_SPEC))
    assert oracle.rows_of_spark(canon) == oracle.rows_of_spark(canonical.dedup_loans(arrivals))


def test_rebuilt_canonical_table_drops_months_that_left_the_extract(spark):
    target = f"{run_folder(spark, 't_rebuild')}/loans"
    loans = _arrivals(build(spark), spark)
    # a made-up loan of an earlier month, absent from the second extract
    earlier = loans.where("note_id = '1'").withColumn("granted_at", F.col("granted_at") - F.expr("INTERVAL 90 DAYS"))
    merge.write_canonical(spark, loans.unionByName(earlier), target, merge.LOANS_SPEC)
    merge.write_canonical(spark, loans.where("note_id = '2'"), target, merge.LOANS_SPEC)
    assert [r.note_id for r in merge.read_canonical(spark, target, merge.LOANS_SPEC).collect()] == ["2"]
