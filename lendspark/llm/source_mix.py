"""A mix of sources to target sizes, by thresholds on a hash of each document.

A document's place in its source is a hash of its id.  To take a given number of
words of a source, take the documents below a threshold; sums of words per
source and hash bucket show in which bucket the threshold lies, and only that
bucket is looked at again, in finer ones, until it is a single document.  So no
source is sorted or gathered, and a larger budget always takes what a smaller
one takes.

A target above a source's size takes all documents once and those below the
threshold once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from lendspark.llm.shared import few, stage

BUCKET_BITS = 12
HASH_BITS = 60


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than space and the control characters 0x09-0x0D; 0 for null.

    One letter stands for each word, so that the words of a very long text never form a list.
    """
    words = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w"), " \t\n\v\f\r", "")
    return F.coalesce(F.octet_length(words), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """`sizes` (`source`, `source_size`: one row per source) with the column `target`.

    The sources in order, null last, have the given weights, repeated as often
    as needed.  Together they get `share` times the size of all, by weight, but
    none more than `most` times its own; what is left over goes to the others by
    weight.  With f words for each unit of weight, every source gets
    min(most * size, f * weight); sources reach their limit in the order of
    limit / weight, so f follows from running sums in that order.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
                           - 1) % len(weights) + 1)
    full = F.col("limit") / F.col("weight")
    before = Window.orderBy(full, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(full, F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    per_weight = (F.col("budget") - F.col("limits_before")) / F.col("weights_after")
    return (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("budget", budget)
            .withColumn("limits_before", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("weights_after", F.sum("weight").over(after))
            # the first source in this order that stays below its limit shows how much a unit of weight gets
            .withColumn("f", F.max(F.when(per_weight < full, per_weight)).over(Window.partitionBy()))
            .select("source", "source_size",
                    F.coalesce(F.least("limit", F.col("f") * F.col("weight")), "limit").alias("target")))


def _thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """`source` and `below`: documents whose place is smaller come nearest to the source's budget.

    `docs` has `source`, `place` and `size`; `budgets` has `source` and `budget`,
    less than the source's size.  Every round splits the bucket that holds the
    threshold into 2^12 and goes on with the documents of one of them.
    """
    left = budgets.select("source", "budget", F.lit(0).cast("bigint").alias("start"))
    for width in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        sums = (_with_state(docs, left).groupBy("source", "budget", "start", F.shiftright("offset", width).alias("bucket"))
                .agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        # the first bucket that goes beyond the budget
        left = stage(sums.withColumn("upto", upto).where("upto > budget").groupBy("source").agg(
            F.min_by(F.struct(
                (F.col("budget") - F.col("upto") + F.col("words")).alias("budget"), "words",
                (F.col("start") + F.shiftleft("bucket", width)).alias("start")), "bucket").alias("found"))
            .select("source", "found.*"), "thresholds")
        if width:
            docs = stage(_with_state(docs, left).where((F.col("offset") >= 0) & (F.shiftright("offset", width) == 0))
                         .select("source", "place", "size"), "threshold-documents")
    # one place is left: its document is taken if that comes nearer than leaving it
    return left.select("source", (F.col("start") + (F.col("budget") * 2 >= F.col("words")).cast("int")).alias("below"))


def _with_state(docs: DataFrame, states: DataFrame) -> DataFrame:
    """`docs` with their source's `budget` and `start`, and `offset`, their place counted from there."""
    states = states.select(F.col("source").alias("of_source"), "budget", "start")
    return (docs.select("source", "place", "size").join(few(states), F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("offset", F.col("place") - F.col("start")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words the mix takes of every document.

    Returns `doc_id`, `size` (words of the text, 0 for null), `source_size`,
    `target` (see `source_targets`) and `taken`: the size times how often the
    document is taken.  Whole documents are taken, each at most `most` times
    (rounded up); a source's words differ from its target by at most half the
    document at its threshold.  The same rows give the same mix in every run.

    A null source is a source of its own.  Rows with the same id and size in a
    source have the same place and are taken together.  Empty texts take no words.
    """
    sized = stage(docs.select(
        "doc_id", "source", word_count("text").alias("size")).withColumn(
        "place", F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 64 - HASH_BITS)), "sized-documents")
    targets = stage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                   weights, share, most), "targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole)
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    below = _thresholds(sized, budgets.where("budget > 0"))
    plan = (targets.alias("t").join(below.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")), "left")
            .select("t.*", F.coalesce("b.below", F.lit(0)).alias("below")).withColumnRenamed("source", "of_source"))
    times = F.col("whole") + (F.col("place") < F.col("below")).cast("int")
    return sized.join(few(plan), F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))
