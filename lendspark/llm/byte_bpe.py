"""Byte-level BPE: texts to token ids and back, over Arrow batches.

Vocabularies come as a `tokenizers` JSON file or as a file of ranks; nothing is
trained here.  The tokenizer sees every byte as one printable character; the
same table, reversed, turns ids back into bytes, so a character split over
several tokens is whole again once the bytes of its tokens stand together.

A null text counts as empty and gives no ids.  Texts are taken whole; strings
of special tokens in them are ordinary text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from lendspark.llm.shared import return_free_memory
from lendspark.llm.words import text_slices

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_BYTES = 3 << 20

_LETTER, _DIGIT, _MARK, _LINE = 1, 2, 3, 4
_KINDS = np.array([0 if not 0x20 < b < 0x7F or chr(b) == "'" else _LETTER if chr(b).isalpha() else
                   _DIGIT if chr(b).isdigit() else _MARK for b in range(256)], np.uint8)
#: The first two bytes of white space from U+1680 on; other characters share them.
_WIDE_SPACES = np.array([0xE19A, 0xE1A0, 0xE280, 0xE281, 0xE380], np.uint16)


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _file_bytes(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file, which may lie in any store that Spark reads."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def tokenizer_from_json(spark: SparkSession, path: str) -> str:
    """The JSON of a `tokenizers` file."""
    return _file_bytes(spark, path).decode()


def tokenizer_from_ranks(spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN) -> str:
    """The JSON of a tokenizer that merges by the ranks of a file of `base64 rank` lines.

    Merging by ranks joins any two neighbours whose joined bytes have a rank,
    the lowest first.  So each token gives a merge for every way to cut it into
    two tokens, in the order of the ranks.
    """
    letters = byte_characters()
    rows = [line.split() for line in _file_bytes(spark, path).splitlines() if line.strip()]
    ranks = {"".join(letters[b] for b in base64.b64decode(token)): int(rank) for token, rank in rows}
    merges = [(token[:k], token[k:]) for token in sorted(ranks, key=ranks.get)
              for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab=ranks, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


class TokenBytes:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        back = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, n in vocabulary.items():
            tokens[n] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.data[shift + np.arange(len(shift))]

    def character_offsets(self, ids: np.ndarray) -> np.ndarray:
        """For each token, the index of the character in which it begins."""
        first_byte = np.cumsum(self.lengths[ids]) - self.lengths[ids]
        leads = np.cumsum((self.decode(ids) & 0xC0) != 0x80)
        return leads[first_byte] - 1 if len(ids) else first_byte


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the texts, one after another in UTF-8, may be cut without a change of their ids.

    The split pattern never joins a letter, a digit, a punctuation mark and
    white space, so most of its matches become a piece of their own.  A space
    goes with what follows it.  There is no cut where white space meets white
    space, at an apostrophe, which may begin a match of its own, or beside
    characters other than ASCII and the letters U+00C0 to U+00FF.
    """
    kinds = _KINDS[data]
    accented = np.flatnonzero(data[:-1] == 0xC3)
    accented = accented[(data[accented + 1] != 0x97) & (data[accented + 1] != 0xB7)]
    kinds[accented] = kinds[accented + 1] = _LETTER
    lines = np.flatnonzero(data[1:-1] == 0x0A) + 1
    kinds[lines[(kinds[lines - 1] > 0) & (kinds[lines + 1] > 0)]] = _LINE
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)

    padded = np.append(data, np.zeros(2, np.uint8))
    spaces = np.flatnonzero(data == 0x20)
    after = padded[spaces + 1]
    seen = (after > 0x20) & (after < 0x7F) | (after > 0xC2)
    wide = np.flatnonzero((after >= 0xE1) & (after <= 0xE3))
    seen[wide] = ~np.isin(after[wide].astype(np.uint16) << 8 | padded[spaces[wide] + 2], _WIDE_SPACES)
    last = np.zeros(len(data) + 1, bool)
    last[offsets] = True
    cut[spaces[seen & ~last[spaces + 1]]] = True
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all runs, one after another."""
    shift = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return shift + np.arange(len(shift))


class PieceEncoder:
    """Encodes each distinct piece of the texts once and remembers those used of late.

    Pieces and their ids are kept in flat arrays, the pieces in about `cached` bytes.  New pieces that begin with a
    space are encoded together, and their ids told apart by the bytes that they
    stand for.
    """

    def __init__(self, tokenizer_json: str, cached: int = CACHED_BYTES):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.token_lengths = TokenBytes(self.tokenizer).lengths
        self.cached = cached
        self.pieces = pa.array([], pa.binary())
        self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.used = np.zeros(0, bool)

    def _forget(self) -> None:
        """Keep the pieces used since the last time."""
        starts = np.cumsum(self.counts) - self.counts
        self.ids = self.ids[_runs(starts[self.used], self.counts[self.used])]
        self.pieces, self.counts = self.pieces.filter(pa.array(self.used)), self.counts[self.used]
        self.used = np.zeros(len(self.pieces), bool)

    def _learn(self, new: pa.Array, together: int = 300) -> np.ndarray:
        """Encode new pieces; returns their places among all."""
        texts = new.cast(pa.string()).to_pylist()
        spaced = np.array([t[0] == " " and len(t) > 1 and not t[1].isspace() for t in texts], bool)
        order = np.concatenate([np.flatnonzero(spaced), np.flatnonzero(~spaced)])
        new, texts = new.take(pa.array(order)), [texts[k] for k in order.tolist()]
        many = int(spaced.sum())
        sizes = pc.binary_length(new).to_numpy()
        counts, ids = [self.counts], [self.ids]
        for start in range(0, many, together):
            stop = min(start + together, many)
            found = self.tokenizer.encode_batch_fast(["".join(texts[start:stop])], add_special_tokens=False)[0].ids
            ids.append(np.array(found, np.int32))
            ends = np.searchsorted(np.cumsum(self.token_lengths[ids[-1]]), np.cumsum(sizes[start:stop]), "right")
            counts.append(np.diff(ends, prepend=0))
        rest = [x.ids for x in self.tokenizer.encode_batch_fast(texts[many:], add_special_tokens=False)]
        self.ids = np.concatenate([*ids, np.fromiter(chain.from_iterable(rest), np.int32)])
        self.counts = np.concatenate([*counts, np.array([len(x) for x in rest], np.int64)])
        places = np.empty(len(new), np.int64)
        places[order] = np.arange(len(self.pieces), len(self.pieces) + len(new))
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.used = np.append(self.used, np.ones(len(new), bool))
        return places

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given as UTF-8 bytes and offsets, and the offsets of each text's ids."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        starts = piece_starts(data, offsets)
        bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        coded = pa.Array.from_buffers(pa.binary(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        if self.pieces.nbytes > self.cached:
            self._forget()
        place = pc.index_in(coded.dictionary, value_set=self.pieces).fill_null(-1).to_numpy().astype(np.int64)
        unknown = place < 0
        if unknown.any():
            place[unknown] = self._learn(coded.dictionary.filter(pa.array(unknown)))
        self.used[place] = True
        first = (np.cumsum(self.counts) - self.counts)[place]
        which = coded.indices.to_numpy()
        counts = self.counts[place][which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[_runs(first[which], counts)], ends[np.searchsorted(starts, offsets)]


class _Kept:
    """The encoder that the tasks of one worker process share.

    Workers outlive a job.  Some seconds after the last task that used it the
    encoder is given up with its pieces, so that other jobs find the memory free.
    """

    idle_seconds = 5.0
    key = encoder = timer = None

    @classmethod
    def take(cls, tokenizer_json: str, cached: int) -> PieceEncoder:
        if cls.timer:
            cls.timer.cancel()
        if cls.key != tokenizer_json or cls.encoder is None:
            cls.key, cls.encoder = tokenizer_json, PieceEncoder(tokenizer_json)
            return_free_memory()
        cls.encoder.cached = cached
        return cls.encoder

    @classmethod
    def leave(cls, tokenizer_json: str, encoder: PieceEncoder) -> None:
        cls.key, cls.encoder = tokenizer_json, encoder
        cls.timer = Timer(cls.idle_seconds, cls.give_up)
        cls.timer.daemon = True
        cls.timer.start()

    @classmethod
    def give_up(cls) -> None:
        cls.key = cls.encoder = None
        return_free_memory()


@lru_cache(2)
def _token_bytes(tokenizer_json: str) -> TokenBytes:
    return TokenBytes(Tokenizer.from_str(tokenizer_json))


def encode_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str, text: str = "text",
                   end_id: int | None = None, cached: int = CACHED_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches with an `ids` column in place of the text; `end_id` closes each text.

    A worker remembers about `cached` bytes of pieces: more save time where many words are rare.
    """
    encoder = _Kept.take(tokenizer_json, cached)
    try:
        for whole in batches:
            for batch, data, offsets in text_slices(whole, text, max(cached // 4, 1)):
                ids, ends = encoder.encode(data, offsets)
                if end_id is not None:
                    ids, ends = np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                kept = [c for c in batch.schema.names if c != text]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], [*kept, "ids"])
    finally:
        _Kept.leave(tokenizer_json, encoder)


def id_rows(ids: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each row of a list column as an array."""
    values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
    return (values[a:b] for a, b in zip(offsets[:-1], offsets[1:]))


def decode_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """The batches with a `decoded` column of the bytes of `ids`."""
    table = _token_bytes(tokenizer_json)
    for batch in batches:
        decoded = [table.decode(ids).tobytes() for ids in id_rows(batch.column("ids"))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                         [*batch.schema.names, "decoded"])


def offset_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """The batches with an `offsets` column: the character in which each token begins."""
    table = _token_bytes(tokenizer_json)
    for batch in batches:
        offsets = [table.character_offsets(ids).astype(np.int32) for ids in id_rows(batch.column("ids"))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(offsets, pa.list_(pa.int32()))],
                                         [*batch.schema.names, "offsets"])


def encode(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text",
           offsets: bool = False) -> DataFrame:
    """The key of every document with its `ids`, and the `offsets` of the tokens if asked for."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encode_batches(batches, shared.value, text)
        return offset_batches(encoded, shared.value) if offsets else encoded

    kind = docs.schema[key].dataType.simpleString()
    extra = ", offsets array<int>" if offsets else ""
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>{extra}")


def decode(encoded: DataFrame, tokenizer_json: str, key: str = "doc_id") -> DataFrame:
    """The key of every row of `encoded` with the text of its `ids`.

    Ids that end within a character leave a replacement character there.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decode_batches(batches, shared.value):
            texts = [b.decode("utf-8", "replace") for b in batch.column("decoded").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(texts, pa.string())], [key, "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "ids").mapInArrow(run, f"`{key}` {kind}, text string")
