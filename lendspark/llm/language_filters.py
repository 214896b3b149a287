"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its usual n-grams.  The filters are stored
side by side, one bit per language in each slot, so a few look-ups return all
languages that contain an n-gram; more than 64 languages take several layers of
slots.  A text's n-grams are counted per language;
counts are corrected for the false positives that each filter's fill implies,
and the highest wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from lendspark.llm.shared import tidy
from lendspark.llm.words import mix

UNKNOWN = "und"


LAYER_LANGUAGES = 64


@dataclass(frozen=True)
class LanguageFilters:
    """`masks` has one row of slots per layer of up to 64 languages."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_rates: np.ndarray
    usual: int
    size: int
    hashes: int


def _grams(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character n-grams of all texts, each text between spaces, and where each text starts."""
    joined = " ".join(["", *texts, ""]).lower()
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    starts = np.cumsum([0, *(len(t.lower()) + 1 for t in texts)])
    hashed = codes[:len(codes) - size + 1].copy()
    for k in range(1, size):
        hashed = hashed * np.uint64(0x100000001B3) + codes[k:len(codes) - size + 1 + k]
    return mix(hashed), np.minimum(starts, len(hashed))


def _slots(grams: np.ndarray, hashes: int, bits: int) -> Iterator[np.ndarray]:
    """The slots of each n-gram, one array per hash function."""
    for k in range(hashes):
        yield (grams >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)).astype(np.int64)


def _runs(batch: pa.RecordBatch, characters: int = 300_000) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Runs of rows of about so many characters."""
    start = total = 0
    for k, length in enumerate(pc.utf8_length(batch.column("text")).to_pylist()):
        total += length or 0
        if total > characters or k + 1 == len(batch):
            rows = batch.slice(start, k + 1 - start)
            yield rows, rows.column("text").to_pylist()
            start, total = k + 1, 0


def _per_language(masks: np.ndarray, languages: int) -> Iterator[np.ndarray]:
    """For one language after the other, its bit in each mask."""
    for k in range(languages):
        layer, bit = divmod(k, LAYER_LANGUAGES)
        yield masks[layer] >> masks.dtype.type(bit) & masks.dtype.type(1)


def train(labelled: DataFrame, size: int = 4, rows_per_language: int = 20_000, least_rate: float = 5e-5,
          bits: int = 20, hashes: int = 3) -> LanguageFilters:
    """Filters from a table of `doc_id`, `text` and `lang`; rows without either are left out.

    At most about `rows_per_language` rows of a language, chosen by a hash of
    doc_id, are read.  A language's filter holds the n-grams that make up at
    least `least_rate` of its own, so no more than 1 / least_rate of them.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageFilters((), np.zeros((0, 1 << bits), np.uint64), np.zeros(0), 0, size, hashes)
    share = F.create_map(*(F.lit(x) for lang in languages
                           for x in (lang, min(1.0, rows_per_language / counts[lang]))))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in _runs(batch):
                grams, starts = _grams(texts, size)
                langs = np.array([languages.index(x) for x in rows.column("lang").to_pylist()])
                owner = np.repeat(langs, np.diff(starts))
                for k in np.unique(langs):
                    found, hits = np.unique(grams[:len(owner)][owner == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), k, np.int32)), pa.array(found.view(np.int64)), pa.array(hits)],
                        ["lang_no", "gram", "hits"])

    grams = sample.mapInArrow(tidy(count), "lang_no int, gram bigint, hits bigint").groupBy("lang_no", "gram").agg(
        F.sum("hits").alias("hits"))
    totals = grams.groupBy("lang_no").agg(F.sum("hits").alias("total"))
    usual = (grams.join(F.broadcast(totals), "lang_no").where(F.col("hits") >= least_rate * F.col("total"))
             .select("lang_no", "gram").toPandas())

    layers = -(-len(languages) // LAYER_LANGUAGES)
    masks = np.zeros((layers, 1 << bits), np.min_scalar_type((1 << min(len(languages), LAYER_LANGUAGES)) - 1))
    one = masks.dtype.type(1)
    for k in range(len(languages)):
        own = usual["gram"].to_numpy()[usual["lang_no"].to_numpy() == k].view(np.uint64)
        layer, bit = divmod(k, LAYER_LANGUAGES)
        for slots in _slots(own, hashes, bits):
            masks[layer, np.unique(slots)] |= one << masks.dtype.type(bit)
    fill = np.array([np.count_nonzero(x) for x in _per_language(masks, len(languages))])
    return LanguageFilters(languages, masks, (fill / (1 << bits)) ** hashes,
                           languages.index(max(languages, key=counts.get)), size, hashes)


def _decide(texts: list[str | None], model: LanguageFilters) -> tuple[list[str], list[float], list[float]]:
    grams, starts = _grams([t or "" for t in texts], model.size)
    bits = model.masks.shape[1].bit_length() - 1
    found = np.full((len(model.masks), len(grams)), np.iinfo(model.masks.dtype).max, model.masks.dtype)
    for slots in _slots(grams, model.hashes, bits):
        for layer, masks in zip(found, model.masks):
            layer &= masks[slots]
    hits = np.empty((len(model.languages), len(texts)), np.int64)
    sums = np.zeros(len(grams) + 1, np.int32)
    for own, holds in zip(hits, _per_language(found, len(model.languages))):
        np.cumsum(holds, out=sums[1:])
        own[:] = np.diff(sums[starts])
    lengths = np.diff(starts)
    rates = model.false_rates[:, None]
    hits = np.maximum(0, (hits - rates * lengths) / np.maximum(1 - rates, 1e-9))
    best, total = hits.argmax(0), hits.sum(0)
    best[total == 0] = model.usual
    scores = np.where(total > 0, hits.max(0) / np.maximum(total, 1e-9), 0.0)
    named = [t is not None and any(map(str.isalpha, t)) for t in texts]
    return ([model.languages[k] if ok else UNKNOWN for k, ok in zip(best, named)],
            [float(s) if ok else 0.0 for s, ok in zip(scores, named)],
            [float(s) if ok else 0.0 for s, ok in zip(hits.max(0) / np.maximum(lengths, 1), named)])


def predict(docs: DataFrame, model: LanguageFilters) -> DataFrame:
    """`doc_id`, `lang_pred`, `score` and `known` for every row; only the text decides.

    A null text, a text without a letter, and any text if no language was
    learned get `und` with score 0.  A text without a known n-gram gets the
    language with the most training rows, with score 0.  The score is the
    language's share of all corrected counts; `known` is the share of the
    text's n-grams that the language holds, which is low for a text of a
    language that was not learned.  Ties go to the first language
    in order of name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in _runs(batch):
                known = shared.value.languages
                langs, scores, shares = (_decide(texts, shared.value) if known
                                         else ([UNKNOWN] * len(texts), *[[0.0] * len(texts)] * 2))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                     pa.array(shares, pa.float64())],
                    ["doc_id", "lang_pred", "score", "known"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(tidy(run), f"doc_id {kind}, lang_pred string, score double, known double")
