"""Token ids of a corpus in Parquet files that allow selective reads.

Each row holds a document's key, its number of ids and the ids as a list
column.  Rows are in ascending order of the key over all files.  Ids are
dictionary encoded, falling back to delta encoding where a dictionary grows
too large; small pages with a page index let a reader skip to the documents it
wants, and the counts can be read without the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lendspark.llm.byte_bpe import encode_batches

SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>, file_no int"


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0,
                      row_group_bytes: int = 64 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode every whole text, close it with `end_id`, and write the ids to a new folder.

    A null text counts as empty and has the end id alone.  `file_no` ascends
    with the keys.  An empty table gives a folder without rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode_batches(batches, shared.value, end_id=end_id, cached=8 << 20):
            counts = batch.column("ids").value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts, batch.column("ids")],
                                             ["doc_id", "n_tokens", "ids"])

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "doc_id bigint, n_tokens bigint, ids array<int>")
     .withColumn("file_no", F.spark_partition_id())
     .write.option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.size", page_bytes)
     .option("parquet.page.row.count.limit", 1000)
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a folder of token files; select only the columns and keys needed."""
    return spark.read.schema(SCHEMA).parquet(path)


def document_starts(tokens: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """The given rows with `start`: the number of ids of all documents before each.

    Totals per file, one small row each, are summed first; the running sum
    within a file then needs that file's counts only.  `counts` may name the
    stored rows that `tokens` is made from, so that their sizes are read without the ids.
    """
    totals = (tokens if counts is None else counts).groupBy("file_no").agg(F.sum("n_tokens").alias("in_file"))
    before = totals.select("file_no", (F.sum("in_file").over(Window.orderBy("file_no")) - F.col("in_file"))
                           .alias("before"))
    within = Window.partitionBy("file_no").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (tokens.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(F.broadcast(before), "file_no")
            .withColumn("start", F.col("before") + F.col("within")).drop("before", "within"))


def id_checksums(tokens: DataFrame) -> DataFrame:
    """`ids_crc32` of each row: the CRC-32 of its ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data = memoryview(ids.values.to_numpy()).cast("B")
            ends = (ids.offsets.to_numpy().astype("int64") * 4).tolist()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            kept = [c for c in batch.schema.names if c != "ids"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sums, pa.int64())],
                                             [*kept, "ids_crc32"])

    return tokens.select("doc_id", "n_tokens", "file_no", "ids").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, file_no int, ids_crc32 bigint")
