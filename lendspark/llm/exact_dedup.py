"""Exact duplicates among texts, with frequent texts split off.

A text is known by its SHA-256.  A Misra-Gries summary of each partition names
the digests that may be frequent; after an exact count these few are broadcast
and their copies are decided where they lie.  Only the other digests, each
with a bounded number of rows, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from lendspark.llm.shared import stage

COUNTERS = 1024


def summarise(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """Misra-Gries summary of the `digest` values: at most `counters` of them, with lower counts.

    A digest's count is too low by at most rows / (counters + 1).
    """
    kept = None
    for batch in batches:
        new = pa.table({"digest": batch.column("digest"), "hits": pa.repeat(1, len(batch))})
        both = new if kept is None else pa.concat_tables([kept, new])
        kept = both.group_by("digest").aggregate([("hits", "sum")]).rename_columns(["digest", "hits"])
        if len(kept) > counters:
            ranked = pc.sort_indices(kept.column("hits"), sort_keys=[("", "descending")])
            over = kept.column("hits")[ranked[counters].as_py()]
            kept = kept.set_column(1, "hits", pc.subtract(kept.column("hits"), over))
            kept = kept.filter(pc.greater(kept.column("hits"), 0))
    if kept is not None:
        yield from kept.combine_chunks().to_batches()


def frequent(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Exact `group_size` and `keep_id` of every digest that fills 2 / counters of the rows or more.

    The merged summaries count at most all rows and are too low by at most
    rows / counters, so no more than `counters` digests pass, and none that
    frequent is missed.
    """
    rows = digests.count()
    found = (digests.select("digest")
             .mapInArrow(lambda batches: summarise(batches, counters), "digest binary, hits long")
             .groupBy("digest").agg(F.sum("hits").alias("hits"))
             .where(F.col("hits") > rows / (counters + 1)).select("digest"))
    return (digests.join(F.broadcast(found), "digest")
            .groupBy("digest").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id")))


def duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id",
                     counters: int = COUNTERS) -> DataFrame:
    """One row per document: the row of its text that stays, and how many rows share the text.

    Texts are equal when identical; a null text counts as empty.  The largest
    key of a group stays.  Columns: doc_id, keep_id, group_size, kept,
    text_sha256.  An empty table gives no rows; rows that repeat a key repeat
    here and are decided alike.
    """
    digests = stage(docs.select(F.col(key).alias("doc_id"),
                                F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest")),
                    "digests")
    winners = stage(frequent(digests, counters), "frequent-digests")
    often = digests.join(F.broadcast(winners), "digest").select("doc_id", "digest", "keep_id", "group_size")
    same = Window.partitionBy("digest")
    seldom = (digests.join(F.broadcast(winners), "digest", "left_anti")
              .select("doc_id", "digest", F.max("doc_id").over(same).alias("keep_id"),
                      F.count("*").over(same).alias("group_size")))
    return often.unionByName(seldom).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
