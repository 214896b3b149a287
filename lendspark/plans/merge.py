"""Upserting deliveries into a canonical table, the latest delivery winning.

The canonical table is partitioned by a column derived from the key (the
grant month of a loan, the period of a snapshot), so every key lives in
exactly one partition.  Merging a batch reads only the partitions the batch
touches (a semi join on the batch's partition values, pruned at run time),
takes the winner per key over old rows plus the batch, and replaces just
those partitions.  The winner is a maximum under a total order, so merging
a batch twice, or in any grouping, gives the same table.  A merge that was
killed while replacing partitions is completed before the next one reads them
(see `swap`).
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.functions import business_date, period_key
from lendspark.operators import canonical
from lendspark.operators.disbursements import LOAN_KEY, keyed_balances, keyed_loans
from lendspark.plans.swap import finish_replacements, path_exists, remove_folder, replace_partitions
from lendspark.session import run_folder

#: A replay of deliveries deals the partitions into so many groups and merges the groups side by side.
GROUPS_AT_ONCE = 4
#: After so many merges the rows of a group are written, so that a plan stays short.
MERGES_PER_JOB = 8
#: Up to so many rows are merged by one task.
ROWS_PER_TASK = 100_000

CANONICAL_LOANS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("granted_at", T.TimestampNTZType()),
    T.StructField("note_id", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("product_code", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("remarks", T.StringType()),
    T.StructField("grant_month", T.StringType()),
])

CANONICAL_SNAPSHOTS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("granted_at", T.TimestampNTZType()),
    T.StructField("note_id", T.StringType()),
    T.StructField("analyst_id", T.LongType()),
    T.StructField("balance", T.DecimalType(18, 2)),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("period", T.StringType()),
])


class MergeSpec:
    """How a delivery is keyed, partitioned and ranked."""

    def __init__(self, schema: T.StructType, key: list[str], partition: str,
                 preference, values: list[str], prepare):
        self.schema = schema
        self.key = key
        self.partition = partition
        self.preference = preference
        self.values = values
        self.prepare = prepare


def _prepare_loans(df: DataFrame) -> DataFrame:
    return (keyed_loans(df, *canonical.LOAN_VALUES)
            .withColumn("grant_month", period_key("granted_at")))


def _prepare_snapshots(df: DataFrame) -> DataFrame:
    return keyed_balances(df, "analyst_id", "balance", "loaded_at", "period")


LOANS_SPEC = MergeSpec(CANONICAL_LOANS, LOAN_KEY + ["grant_month"], "grant_month",
                       canonical.loan_preference, canonical.LOAN_VALUES, _prepare_loans)
SNAPSHOTS_SPEC = MergeSpec(CANONICAL_SNAPSHOTS, LOAN_KEY + ["period"], "period",
                           canonical.snapshot_preference, ["analyst_id", "balance", "loaded_at"],
                           _prepare_snapshots)


def read_canonical(spark: SparkSession, target: str, spec: MergeSpec) -> DataFrame:
    if not path_exists(spark, target):
        return spark.createDataFrame([], spec.schema)
    return spark.read.schema(spec.schema).parquet(target).select(*spec.schema.fieldNames())


def _latest(rows: DataFrame, spec: MergeSpec, *also: str) -> DataFrame:
    """The winner of each key (and of each value of `also`), with the columns of the canonical table."""
    winners = canonical.latest_per_key(rows, [*spec.key, *also], spec.preference(), spec.values)
    return winners.select(*spec.schema.fieldNames(), *also)


def merge_batch(spark: SparkSession, batch: DataFrame, target: str, spec: MergeSpec) -> None:
    """Upsert one delivery batch into the canonical table at `target`."""
    finish_replacements(spark, target, spec.partition)
    new = spec.prepare(batch).select(*spec.schema.fieldNames())
    rows = new
    if path_exists(spark, target):
        # the months a delivery touches: a handful of values, used as a static
        # partition filter so only those partitions of the table are read
        touched = [r[0] for r in new.select(spec.partition).distinct().collect()]
        held = F.col(spec.partition).isin([v for v in touched if v is not None])
        if None in touched:
            held = held | F.col(spec.partition).isNull()
        rows = read_canonical(spark, target, spec).where(held).unionByName(new)
    replace_partitions(_latest(rows, spec), target, spec.partition)


def write_canonical(spark: SparkSession, rows: DataFrame, target: str, spec: MergeSpec) -> None:
    """Build the canonical table from all deliveries in one pass, in place of the whole old table."""
    (_latest(spec.prepare(rows), spec)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(spec.partition).parquet(target))


def merge_by_delivery_day(spark: SparkSession, deliveries: DataFrame, target: str,
                          spec: MergeSpec, ts: str = "loaded_at") -> int:
    """Replay `deliveries` as daily batches (by calendar date of `ts`) in date order.

    A key lives in one partition, so only the batches of the same partition have to wait for
    each other.  One merge therefore takes the next batch of every partition in its group, and
    a replay needs as many merges as the partition with most batches has, however many
    partitions there are.  Partitions with fewer batches join later, so all end together and
    none is merged without a new batch.  The deliveries are first written once, by merge and
    with one row per key, so that an upsert reads only its own batches and the partitions as
    the batches before left them, two rows per key at most.  The table changes when all
    batches are merged.  Rows without a date come before the first day.
    """
    finish_replacements(spark, target, spec.partition)
    columns, run = spec.schema.fieldNames(), run_folder(spark, "deliveries")
    rows = spec.prepare(deliveries).withColumn("_day", business_date(ts).cast("string"))
    days: dict[str | None, list[str | None]] = {}
    for part, day in rows.select(spec.partition, "_day").distinct().collect():
        days.setdefault(part, []).append(day)
    if not days:
        return 0
    # group of a partition; merges of the group that follow a batch
    places = [(part, day, number % GROUPS_AT_ONCE, later)
              for number, part in enumerate(sorted(days, key=lambda p: p or ""))
              for later, day in enumerate(sorted(days[part], key=lambda d: d or "", reverse=True))]
    place = spark.createDataFrame(places, "_part string, _on string, _group int, _later int")
    rows = rows.join(F.broadcast(place), F.col(spec.partition).eqNullSafe(F.col("_part")) &
                     F.col("_day").eqNullSafe(F.col("_on")))
    (_latest(rows, spec, "_group", "_later").hint("rebalance", "_group", "_later")
     .write.partitionBy("_group", "_later").parquet(f"{run}/batches"))
    batches = spark.read.schema(T.StructType([
        *spec.schema.fields, T.StructField("_group", T.IntegerType()), T.StructField("_later", T.IntegerType())])
        ).parquet(f"{run}/batches")
    sizes = {(group, later): size for group, later, size in batches.groupBy("_group", "_later").count().collect()}
    table, held = None, {}
    if path_exists(spark, target):
        table = read_canonical(spark, target, spec)
        held = dict(table.groupBy(spec.partition).count().collect())

    def replay(group: int) -> str:
        parts = {part: len(days[part]) for part, _, g, later in places if g == group and later == 0}
        size = sum(n for (g, _), n in sizes.items() if g == group) + sum(held.get(part, 0) for part in parts)
        tasks, merged, before = -(-size // ROWS_PER_TASK), None, None

        def dealt(df: DataFrame) -> DataFrame:
            # most tables are small: one task then merges them without a shuffle
            return df.coalesce(1) if tasks == 1 else df.repartition(tasks, *spec.key)

        for later in range(max(parts.values()) - 1, -1, -1):
            batch = batches.where((F.col("_group") == group) & (F.col("_later") == later)).select(*columns)
            for part in [p for p, n in parts.items() if n == later + 1 and p in held]:
                batch = batch.unionByName(table.where(F.col(spec.partition).eqNullSafe(F.lit(part).cast("string"))))
            both = dealt(batch) if merged is None else merged.unionByName(dealt(batch))
            merged = _latest(both.coalesce(1) if tasks == 1 else both, spec)
            if later % MERGES_PER_JOB == 0:
                merged.write.parquet(f"{run}/merged/{group}-{later}")
                if before:
                    remove_folder(spark, before)
                before = f"{run}/merged/{group}-{later}"
                merged = dealt(spark.read.schema(spec.schema).parquet(before))
        return before

    with ThreadPool(GROUPS_AT_ONCE) as pool:
        merged = pool.map(replay, range(min(GROUPS_AT_ONCE, len(days))), chunksize=1)
    replace_partitions(spark.read.schema(spec.schema).parquet(*merged), target, spec.partition)
    return len({day for found in days.values() for day in found})


def canonical_loans_view(df: DataFrame) -> DataFrame:
    """Canonical loans in the loans column order (partition column dropped)."""
    return df.select("account_id", "granted_at", "note_id", "amount", "product_code", "loaded_at",
                     "remarks")


def canonical_snapshots_view(df: DataFrame) -> DataFrame:
    return df.select("account_id", "granted_at", "note_id", "period", "analyst_id", "balance",
                     "loaded_at")
