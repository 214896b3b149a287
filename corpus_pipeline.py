"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the columns of `documents`; the last one returns token ids.
Documents without a text or without letters go in the first stage, and an empty
table gives no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendspark.llm import byte_bpe, decontaminate, exact_dedup, language_filters, similar_texts
from lendspark.llm.shared import few, stage, without


#: Whole labelled texts kept from training share 0.28 of their n-grams with their language at least; sentences in
#: Polish, Finnish, Turkish, Hungarian and Italian share up to 0.13 with English, French, German or Spanish.
LEAST_KNOWN = 0.15


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that share too few n-grams with every labelled language."""
    found = language_filters.predict(docs, language_filters.train(docs))
    return without(docs, found.where((F.col("lang_pred") == language_filters.UNKNOWN) |
                                     (F.col("known") < LEAST_KNOWN)))


def keep_one_of_identical(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, also where a whole row is repeated, id included."""
    kept = without(docs, exact_dedup.duplicate_groups(docs).where(~F.col("kept")))
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    repeated = few(repeated)
    once = kept.join(repeated, "doc_id", "left_anti")
    again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(again).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles that agree to four fifths."""
    return without(docs, similar_texts.similar_groups(docs, width=5, percent=80)
                   .where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without(docs, decontaminate.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
                   .select("doc_id").distinct())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """`doc_id`, `ids` and `n_tokens` of every remaining document."""
    tokenizer = byte_bpe.tokenizer_from_ranks(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, tokenizer).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", keep_one_of_identical),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; what each keeps is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), "corpus")
    return docs
