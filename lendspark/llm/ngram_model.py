"""An n-gram language model of a corpus, and the scores of its texts.

The model counts every word, pair and triple of the training texts and lies in a
trie, cut into shards by context.  A level of the trie is an Elias-Fano sequence
of `place of the context * width + word`, so the words after one context stand
together and a word is found among them by a successor search in the sequence as
it is stored.  Beside it stand the quantised counts that the smoothed
probabilities are made of: exact up to 2,047, then cut to eleven binary digits,
which changes a logarithm by less than 0.0005.

Texts are gathered in blocks.  Each block sends every shard a trie of its own
n-grams.  The shard's task builds its part of the model from them and looks up
the n-grams of each block in it, so no machine ever holds the whole model.

P(w | u v) is by interpolated absolute discounting over all n-grams, so the
probabilities of all words after a context add up to one.  Single words have
P(w) = (c + 1) / (N + V + 1).
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from lendspark.llm.elias_fano import EliasFano
from lendspark.llm.shared import stage
from lendspark.llm.words import mix, text_slices, word_hashes

END = np.uint64(0x0123456789ABCDEF)
DISCOUNT = 0.75
#: Words with at least this share of a block's tokens can have their pairs spread over all shards.
FREQUENT = 1 / 4096
#: Tokens of a block whose probabilities are computed at a time.
SCORED_TOGETHER = 1 << 18


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with an end after each text, and where each text starts."""
    words, first = word_hashes(data, offsets)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def _packed(*arrays: np.ndarray) -> bytes:
    """Arrays of numbers from zero up, each in its narrowest type, compressed with like bytes side by side."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as out:
        for a in arrays:
            narrow = a.astype(np.min_scalar_type(int(a.max())) if len(a) else np.uint8)
            planes = np.ascontiguousarray(narrow.view(np.uint8).reshape(len(a), narrow.itemsize).T)
            np.lib.format.write_array(out, planes, allow_pickle=False)
    return sink.getvalue().to_pybytes()


def _unpacked(data: pa.Scalar) -> Iterator[np.ndarray]:
    with pa.input_stream(data.as_buffer(), compression="zstd") as stream:
        held = io.BytesIO(stream.read())
    while held.tell() < len(held.getbuffer()):
        planes = np.lib.format.read_array(held, allow_pickle=False)
        yield np.ascontiguousarray(planes.T).view(f"u{len(planes)}").reshape(planes.shape[1])


def _blocks(texts: DataFrame, block_tokens: int) -> DataFrame:
    """Runs of about `block_tokens` tokens: ids of the texts, their words with counts, and each token's word by rank."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, held, size = 0, [], 0

        def block() -> pa.RecordBatch:
            words, word = np.unique(np.concatenate([t for _, t, _ in held]), return_inverse=True)
            hits = np.bincount(word)
            top = np.flatnonzero(hits >= FREQUENT * len(word))
            rows = pa.Table.from_batches([r for r, _, _ in held]).combine_chunks()
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (
                rows["doc_id"].combine_chunks(), rows["held_out"].combine_chunks(),
                pa.array(words[top].view(np.int64)), pa.array(hits[top]))]
            rank = np.empty(len(words), np.int64)
            rank[np.argsort(-hits, kind="stable")] = np.arange(len(words))
            data = _packed(words, hits, rank[word], np.concatenate([n for _, _, n in held]))
            return pa.RecordBatch.from_arrays(
                [pa.array([(TaskContext.get().partitionId() << 32) + made]), pa.array([len(word)]), *lists,
                 pa.array([data], pa.binary())],
                ["block", "tokens", "doc_id", "held_out", "frequent", "hits", "data"])

        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                tokens, starts = token_hashes(data, offsets)
                held.append((rows.select(["doc_id", "held_out"]), tokens, np.diff(starts)))
                size += len(tokens)
                if size >= block_tokens:
                    yield block()
                    made, held, size = made + 1, [], 0
        if held:
            yield block()

    return stage(texts.mapInArrow(gather, "block bigint, tokens bigint, doc_id array<bigint>, held_out array<boolean>, "
                                          "frequent array<bigint>, hits array<bigint>, data binary"), "text-blocks")


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the place of each key among them, in four bytes."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    distinct = ordered[new]
    del ordered
    places = np.empty(len(keys), np.int32)
    places[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return distinct, places


class Grams:
    """The distinct words, pairs and triples of a block, and which of them ends at each token.

    Before a text stands an end; its first word ends no triple.
    """

    def __init__(self, data: pa.Scalar, held_out: pa.Scalar):
        self.words, hits, rank, self.lengths = _unpacked(data)
        self.word, self.width = np.argsort(-hits.astype(np.int64), kind="stable").astype(np.int32)[rank], len(self.words)
        self.starts = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
        end = np.searchsorted(self.words, END).astype(np.int32)
        self.before = np.concatenate([[end], self.word[:-1]])
        self.pairs, self.pair = _distinct(self.before * np.int64(self.width) + self.word)
        self.inner = np.ones(len(rank), bool)
        self.inner[self.starts] = False
        self.context = self.pair[:-1][self.inner[1:]]
        self.triples, self.triple = _distinct(self.context * np.int64(self.width) + self.word[self.inner])
        self.training = np.repeat(~pc.fill_null(held_out.values, True).to_numpy(zero_copy_only=False), self.lengths)

    def training_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.bincount(self.word[self.training], minlength=self.width),
                np.bincount(self.pair[self.training], minlength=len(self.pairs)),
                np.bincount(self.triple[self.training[self.inner]], minlength=len(self.triples)))

    def shards(self, spread: np.ndarray, shards: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of the words, pairs and triples of each shard.

        An n-gram belongs to its first word's shard; those of the words in
        `spread` are dealt out by their first two words.
        """
        home = (self.words % np.uint64(shards)).astype(np.min_scalar_type(shards))
        first = (self.pairs // self.width).astype(np.int32)
        pair = home[first]
        dealt = np.flatnonzero(np.isin(self.words, spread)[first])
        pair[dealt] = mix(self.words[first[dealt]] ^ mix(self.words[self.pairs[dealt] % self.width])) % np.uint64(shards)
        parts = []
        for owner in (home, pair, pair[self.triples // self.width]):
            order = np.argsort(owner, kind="stable").astype(np.int32)
            parts.append(np.split(order, np.searchsorted(owner[order], np.arange(1, shards))))
        return zip(*parts)


def _tries(grams: Grams, spread: np.ndarray, shards: int) -> Iterator[bytes]:
    """For each shard the trie of the block's n-grams with their counts in the training texts."""
    word_hits, pair_hits, triple_hits = grams.training_counts()
    place, pair_place = np.zeros(grams.width, np.int64), np.zeros(len(grams.pairs), np.int32)
    for words, pairs, triples in grams.shards(spread, shards):
        first, second = np.divmod(grams.pairs[pairs], grams.width)
        context, last = np.divmod(grams.triples[triples], grams.width)
        used = np.zeros(grams.width, bool)
        for x in (words, first, second, last):
            used[x] = True
        own = np.flatnonzero(used)
        place[own] = np.arange(len(own))
        pair_place[pairs] = np.arange(len(pairs))
        level2 = EliasFano.of(place[first] * len(own) + place[second], len(own) ** 2)
        level3 = EliasFano.of(pair_place[context] * np.int64(len(own)) + place[last], len(pairs) * len(own))
        yield _packed(grams.words[own], word_hits[words], pair_hits[pairs], triple_hits[triples],
                      np.array([level2.low_bits, level3.low_bits]), level2.low, level2.high, level3.low, level3.high)


@dataclass
class _Sent:
    """A block's trie as its shard reads it."""

    words: np.ndarray
    word_hits: np.ndarray
    pair_hits: np.ndarray
    triple_hits: np.ndarray
    levels: tuple[tuple[int, np.ndarray, np.ndarray], ...]

    @classmethod
    def of(cls, data: pa.Scalar) -> _Sent:
        words, *hits, bits, low2, high2, low3, high3 = _unpacked(data)
        return cls(words.astype(np.uint64), *hits, ((int(bits[0]), low2, high2), (int(bits[1]), low3, high3)))

    def keys(self, level: int, context: np.ndarray, word: np.ndarray, width: int) -> np.ndarray:
        """The keys of a level, with other places for its contexts and words."""
        first, last = np.divmod(EliasFano.decoded(*self.levels[level]), len(self.words))
        return context[first] * np.int64(width) + word[last]


def quantised(hits: np.ndarray) -> np.ndarray:
    """Counts in 16 bits: the first eleven binary digits and how many more there are."""
    more = np.maximum(np.frexp(hits.astype(np.float64))[1] - 11, 0)
    return (more << 11 | hits.astype(np.int64) >> more).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    """Quantised counts as numbers, the digits cut off being zero."""
    codes = codes.astype(np.int64)
    return (codes & 2047) << (codes >> 11)


class Level:
    """One level of a shard's trie: n-grams in the order of their keys, with quantised counts."""

    def __init__(self, keys: np.ndarray, universe: int, hits: np.ndarray):
        self.keys, self.hits = EliasFano.of(keys, universe), quantised(hits)


def _merged(keys: list[np.ndarray], hits: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys, their summed hits, and the place of each given key among them; empties `keys`."""
    stops, joined = np.cumsum([len(k) for k in keys]), np.concatenate(keys)
    keys.clear()
    distinct, at = _distinct(joined)
    del joined
    sums = np.bincount(at, np.concatenate(hits), len(distinct)).astype(np.int64)
    return distinct, sums, np.split(at, stops[:-1])


def _answers(shard: int, tries: list[_Sent], spread: np.ndarray, shards: int) -> tuple[list[bytes], bytes]:
    """For each trie the counts of its n-grams over all tries, and the shard's sums.

    Words and pairs come with the number of different words seen after them;
    pairs and triples are looked up in the shard's levels.
    """
    own = [t.words % np.uint64(shards) == shard for t in tries]
    all_hits = [np.zeros(len(t.words), np.int32) for t in tries]
    for hits, mine, t in zip(all_hits, own, tries):
        hits[mine] = t.word_hits
    words, word_hits, word_at = _merged([t.words for t in tries], all_hits)
    width = len(words)

    def second(k: int) -> np.ndarray:
        return tries[k].keys(0, word_at[k], word_at[k], width)

    pairs, pair_hits, _ = _merged([second(k) for k in range(len(tries))], [t.pair_hits for t in tries])
    level2 = Level(pairs, width ** 2, pair_hits)
    after_word = np.bincount(pairs[pair_hits > 0] // width, minlength=width)
    del pairs, pair_hits

    def third(k: int, pair_at: np.ndarray) -> np.ndarray:
        return tries[k].keys(1, pair_at, word_at[k], width)

    pair_at = [level2.keys.find(second(k)).astype(np.int32) for k in range(len(tries))]
    triples, triple_hits, _ = _merged([third(k, at) for k, at in enumerate(pair_at)], [t.triple_hits for t in tries])
    level3 = Level(triples, len(level2.hits) * width, triple_hits)
    after_pair = np.bincount(triples[triple_hits > 0] // width, minlength=len(level2.hits))
    del triples, triple_hits

    at = np.minimum(np.searchsorted(words, spread), width - 1)
    sums = _packed(np.array([word_hits.sum(), np.count_nonzero(word_hits)]),
                   np.where(words[at] == spread, after_word[at], 0))
    return [_packed(word_hits[one[mine]], after_word[one[mine]], level2.hits[two], after_pair[two],
                    level3.hits[level3.keys.find(third(k, two))])
            for k, (one, mine, two) in enumerate(zip(word_at, own, pair_at))], sums


def _discounted(hits: np.ndarray, context: np.ndarray, after: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after a context seen `context` times with `after` different words."""
    share = (np.maximum(hits - DISCOUNT, 0) + DISCOUNT * after * shorter) / np.maximum(context, 1)
    return np.where(context > 0, np.minimum(share, 1), shorter)


def score_documents(docs: DataFrame, held_out: Column, block_tokens: int = 1 << 21,
                    shard_tokens: int = 3 << 20) -> DataFrame:
    """Train on the rows that are not held out and score all rows.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score (log10 by single words) and
    score (log10 by the model).  A null or empty text has its end alone.  A
    task holds the n-grams of a block of about `block_tokens` tokens, or those
    of a shard, of which there is one for each `shard_tokens` tokens and two for
    each core at least; neither changes the result.
    """
    spark = docs.sparkSession
    blocks = _blocks(docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out")), block_tokens)
    shards = max(2 * spark.sparkContext.defaultParallelism,
                 1 + (blocks.agg(F.sum("tokens")).first()[0] or 0) // shard_tokens)
    frequent = blocks.select(F.explode(F.arrays_zip("frequent", "hits")).alias("f")).groupBy("f.frequent").agg(
        F.sum("f.hits").alias("hits")).where(F.col("hits") >= shard_tokens / 4).toPandas()
    spread = np.sort(frequent["frequent"].to_numpy(np.int64).view(np.uint64))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, held, data in zip(*(batch.column(c) for c in ("block", "held_out", "data"))):
                for shard, trie in enumerate(_tries(Grams(data, held), spread, shards)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block.as_py()]), pa.array([shard]), pa.array([trie], pa.binary())],
                        ["block", "shard", "data"])

    def answer(key: tuple[pa.Scalar, ...], sent: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        answers, sums = _answers(shard, [_Sent.of(x) for x in sent["data"]], spread, shards)
        return pa.table({"block": pa.array([*sent["block"].to_pylist(), None], pa.int64()),
                         "shard": pa.array([shard] * (len(answers) + 1)), "data": pa.array([*answers, sums], pa.binary())})

    schema = "block bigint, shard bigint, data binary"
    answers = stage(blocks.select("block", "held_out", "data").mapInArrow(send, schema).groupBy("shard")
                    .applyInArrow(answer, schema), "ngram-counts")
    tokens = distinct = 0
    after_spread = np.zeros(len(spread), np.int64)
    for row in answers.where("block is null").select("data").toLocalIterator():
        (n, v), after = _unpacked(pa.scalar(bytes(row["data"]), pa.binary()))
        tokens, distinct, after_spread = tokens + int(n), distinct + int(v), after_spread + after

    def score(block: pa.Table, counted: pa.Table) -> pa.Table:
        grams = Grams(block["data"][0], block["held_out"][0])
        word_hits, after_word = np.zeros((2, grams.width), np.int64)
        pair_hits, after_pair = np.zeros(len(grams.pairs), np.uint16), np.zeros(len(grams.pairs), np.int32)
        triple_hits = np.zeros(len(grams.triples), np.uint16)
        found = dict(zip(counted["shard"].to_pylist(), counted["data"]))
        for shard, (words, pairs, triples) in enumerate(grams.shards(spread, shards)):
            (word_hits[words], after_word[words], pair_hits[pairs], after_pair[pairs],
             triple_hits[triples]) = _unpacked(found[shard])
        known = np.isin(grams.words, spread)
        after_word[known] = after_spread[np.searchsorted(spread, grams.words[known])]
        single = (word_hits + 1) / (tokens + distinct + 1)
        chance, inner_before = np.empty(len(grams.word)), 0
        for start in range(0, len(chance), SCORED_TOGETHER):
            part = slice(start, start + SCORED_TOGETHER)
            word, before, inner = grams.word[part], grams.before[part], grams.inner[part]
            likely = _discounted(restored(pair_hits[grams.pair[part]]), word_hits[before], after_word[before], single[word])
            triples = slice(inner_before, inner_before + np.count_nonzero(inner))
            context, inner_before = grams.context[triples], triples.stop
            likely[inner] = _discounted(restored(triple_hits[grams.triple[triples]]), restored(pair_hits[context]),
                                       after_pair[context], likely[inner])
            chance[part] = np.log10(likely)
        return pa.table({
            "doc_id": block["doc_id"][0].values, "held_out": block["held_out"][0].values,
            "n_tokens": pa.array(grams.lengths.astype(np.int64)),
            "n_known": pa.array(np.add.reduceat(word_hits[grams.word] > 0, grams.starts, dtype=np.int64)),
            "train_tokens": pa.array(np.full(len(grams.lengths), tokens)),
            "base_score": pa.array(np.add.reduceat(np.log10(single)[grams.word], grams.starts)),
            "score": pa.array(np.add.reduceat(chance, grams.starts))})

    return blocks.select("block", "doc_id", "held_out", "data").groupBy("block").cogroup(
        answers.where("block is not null").groupBy("block")).applyInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")
