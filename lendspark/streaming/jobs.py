"""Streaming loads over arriving loan and snapshot files.

Every job reads a folder of arriving Parquet files with the declared schema
and keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off.  Each micro-batch is first landed under
`<landing>/<slice>=.../batch_id=N` with dynamic partition overwrite: a
replayed batch rewrites exactly the partitions it wrote before, so nothing
is landed twice.  The reports are then recomputed for the slices (days or
months) the batch touched, over everything landed so far, and those slices
are replaced in the target.  Recomputing instead of keeping running sums
picks up late and repeated rows and any change of the roster, exactly as a
batch rerun would; a slice whose result has a NULL or non-numeric agency is
not written, and what an earlier batch wrote of it is taken out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lendspark.functions import business_date, is_digits
from lendspark.functions.codes import strict_agency_number
from lendspark.operators import disbursements as disb
from lendspark.operators import portfolio as pf
from lendspark.plans import merge
from lendspark.plans.sinks import path_exists
from lendspark.policy import DEFAULT_POLICY, Policy
from lendspark.schemas import AGENCY_PORTFOLIO_FACT, BALANCES_FULL, LOANS_FULL
from lendspark.sources import Sources

LANDED_LOANS = T.StructType(LOANS_FULL.fields + [
    T.StructField("business_date", T.DateType()), T.StructField("batch_id", T.LongType())])
LANDED_SNAPSHOTS = T.StructType(BALANCES_FULL.fields + [T.StructField("batch_id", T.LongType())])


def read_arrivals(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool,
           interval: str = "1 minute") -> StreamingQuery:
    """Run `fn` per micro-batch: once over everything available, or every `interval`."""
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def land(batch: DataFrame, batch_id: int, landing: str, slice_col: str) -> None:
    """Write one micro-batch under (slice, batch_id); a replay overwrites the same partitions."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(slice_col, "batch_id").parquet(landing))


def _touched(batch: DataFrame, col: str) -> list:
    """Distinct slice values of a micro-batch (a handful of days or months)."""
    return [r[0] for r in batch.select(col).distinct().collect() if r[0] is not None]


def _replace(df: DataFrame, target: str, slice_col: str, touched: list) -> None:
    """Replace the touched slices of `target`; one without a row in `df` ends up empty."""
    df = df.persist()
    try:
        filled = _touched(df, slice_col)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(slice_col).parquet(target))
        for value in touched:
            folder = f"{target}/{slice_col}={value}"
            if value not in filled and path_exists(df.sparkSession, folder):
                df.drop(slice_col).limit(0).write.mode("overwrite").parquet(folder)
    finally:
        df.unpersist()


def loan_landing_stream(spark: SparkSession, arrivals: str, landing: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True,
                        interval: str = "1 minute") -> StreamingQuery:
    """Land arriving loans partitioned by grant day, each row exactly once.

    Uses Spark's file sink, whose commit log makes every micro-batch land
    once even when a batch is replayed after a restart.
    """
    stream = read_arrivals(spark, arrivals, LOANS_FULL, max_files)
    out = stream.withColumn("business_date", business_date("granted_at"))
    w = (out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .partitionBy("business_date"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start(landing)


def read_landed_loans(spark: SparkSession, landing: str) -> DataFrame:
    schema = T.StructType(LOANS_FULL.fields + [T.StructField("business_date", T.DateType())])
    return spark.read.schema(schema).parquet(landing).select(*schema.fieldNames())


def daily_disbursements_stream(spark: SparkSession, src: Sources, arrivals: str, landing: str,
                               target: str, checkpoint: str, policy: Policy = DEFAULT_POLICY,
                               max_files: int | None = None, available_now: bool = True,
                               interval: str = "1 minute") -> StreamingQuery:
    """Keep the daily table current from arriving loans (snapshots and roster from `src`)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("business_date", business_date("granted_at")).persist()
        try:
            days = _touched(batch, "business_date")
            land(batch, batch_id, landing, "business_date")
        finally:
            batch.unpersist()
        if not days:
            return
        landed = (spark.read.schema(LANDED_LOANS).parquet(landing)
                  .where(F.col("business_date").isin(days)))
        current = src.refreshed()
        # one late loan must not bring in every month between it and the newest
        months = sorted({f"{day:%Y%m}" for day in days})
        snapshots = current.loan_balances.where(F.col("period").isin(months))
        rows = disb.daily_by_agency_code(current.replace(loans=landed, loan_balances=snapshots),
                                         min(days), max(days), policy)
        rows = rows.where(F.col("business_date").isin(days))
        bad = F.max((F.col("agency_id").isNull() | ~is_digits("agency_id")).cast("int")).over(
            Window.partitionBy("business_date"))
        good = (rows.withColumn("_bad", bad).where(F.col("_bad") == 0)
                .select("business_date", "period", strict_agency_number("agency_id").alias("agency_id"),
                        "loan_count", "loan_amount"))
        _replace(good, target, "business_date", days)

    return _start(read_arrivals(spark, arrivals, LOANS_FULL, max_files), process, checkpoint,
                  available_now, interval)


def dedup_loans_stream(spark: SparkSession, arrivals: str, target: str, checkpoint: str,
                       max_files: int | None = None, available_now: bool = True,
                       interval: str = "1 minute") -> StreamingQuery:
    """Keep the canonical loans table (latest delivery per key) current from arriving loans.

    Each micro-batch is upserted into the canonical table; the upsert is
    idempotent, so a replayed batch changes nothing.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        merge.merge_batch(spark, batch, target, merge.LOANS_SPEC)

    return _start(read_arrivals(spark, arrivals, LOANS_FULL, max_files), process, checkpoint,
                  available_now, interval)


def portfolio_refresh_stream(spark: SparkSession, src: Sources, arrivals: str, landing: str,
                             target: str, checkpoint: str, policy: Policy = DEFAULT_POLICY,
                             max_files: int | None = None, available_now: bool = True,
                             interval: str = "1 minute") -> StreamingQuery:
    """Keep the agency portfolio current from arriving snapshots (roster from `src`)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            periods = _touched(batch, "period")
            land(batch, batch_id, landing, "period")
        finally:
            batch.unpersist()
        if not periods:
            return
        landed = (spark.read.schema(LANDED_SNAPSHOTS).parquet(landing)
                  .where(F.col("period").isin(periods)))
        rows = pf.agency_portfolio_history(src.refreshed().replace(loan_balances=landed), policy)
        _replace(rows.select(*AGENCY_PORTFOLIO_FACT.fieldNames()), target, "period", periods)

    return _start(read_arrivals(spark, arrivals, BALANCES_FULL, max_files), process, checkpoint,
                  available_now, interval)
