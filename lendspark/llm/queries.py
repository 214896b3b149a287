"""The corpus jobs with production parameters, each as (spark, source_dir) -> DataFrame."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lendspark.llm import (
    byte_bpe, centroids, decontaminate, exact_dedup, language_filters, ngram_model, personal_data, similar_texts,
    source_mix, token_files)
from lendspark.session import run_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _held_out(folds: int):
    """Rows kept from training: a fixed fold by the CRC-32 of the document id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which row stays of each group of identical texts."""
    return exact_dedup.duplicate_groups(_table(spark, source_dir, "documents"))


def token_file_index(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of all documents, written and read back: start, length and checksum of each document."""
    tokenizer = byte_bpe.tokenizer_from_json(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, source_dir, "documents"), path, tokenizer)
    tokens = token_files.read_token_files(spark, path)
    return token_files.document_starts(token_files.id_checksums(tokens), tokens).select("doc_id", "start", "n_tokens", "ids_crc32")


def byte_bpe_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded by a rank file and decoded again, with digests of both."""
    tokenizer = byte_bpe.tokenizer_from_ranks(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    shared = spark.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bpe.decode_batches(byte_bpe.encode_batches(batches, shared.value), shared.value):
            ids = [hashlib.sha256(x.tobytes()).hexdigest() for x in byte_bpe.id_rows(batch.column("ids"))]
            texts = [hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column("decoded")]
            counts = batch.column("ids").value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), counts, pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _table(spark, source_dir, "documents").select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold."""
    docs = _table(spark, source_dir, "documents")
    model = language_filters.train(docs.where(~_held_out(4)))
    return language_filters.predict(docs, model).select(
        "doc_id", _held_out(4).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every passage of the benchmark found in a document, small edits included."""
    return decontaminate.find_passages(_table(spark, source_dir, "documents"),
                                       _table(spark, source_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the spans of fixed form, and all spans."""
    found = personal_data.find_personal_data(_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"),
                        "spans", "base")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose word triples agree to nine tenths."""
    return similar_texts.similar_groups(_table(spark, source_dir, "documents"), width=3, percent=90)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10 probability of every document under a model of those outside the held-out fold."""
    return ngram_model.score_documents(_table(spark, source_dir, "documents"), _held_out(7))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of every document."""
    return source_mix.mix_sources(_table(spark, source_dir, "documents"))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, of 40 clusters."""
    return centroids.cluster_vectors(_table(spark, source_dir, "embeddings"))
