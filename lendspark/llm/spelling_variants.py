"""Words of a corpus that differ by one letter, and the common spelling that each belongs to.

Two words differ by one inserted, deleted or replaced letter.  They are found
with a position index: for a block of words, one bitset per (position, letter)
says which of them have that letter there.  A word is read letter by letter
against all words of the block at once.  Four bitsets say which of them agree so
far without an error, or with one letter replaced, added or missing; after an
added or missing letter the index is read one position further on or back.

Only words that may differ by one letter meet in a block: a word is cut into
pieces, the error lies in one of them, and the rest, which is equal, is the key.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from lendspark.llm.shared import few, stage

#: Runs of the letters A-Z, a-z and U+00C0 to U+00FF, as UTF-8.
WORD = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
PIECES = 3
BLOCK_WORDS = 2048
_INDEX_LETTERS = 1 << 16
_HELD_WORDS = 1 << 18


def count_words(docs: DataFrame) -> DataFrame:
    """`word` and `n`, how often it occurs in all texts, with A-Z lower-cased; a null text has none."""
    def flush(held: Counter) -> pa.RecordBatch:
        words = pa.array(list(held), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(held.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    held.update(m.group() for m in WORD.finditer(text.as_buffer().to_pybytes().lower()))
                    if len(held) > _HELD_WORDS:
                        yield flush(held)
                        held = Counter()
        yield flush(held)

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _keys(word: str, shortest: int) -> Column:
    """Hashes of a word without one of its pieces, as the shorter and as the longer word of a pair."""
    size = F.char_length(word)

    def key(longer: int, piece: int) -> Column:
        short = size - longer
        left = F.floor(short * piece / PIECES).cast("int")
        right = F.floor(short * (piece + 1) / PIECES).cast("int") + longer
        return F.when(short >= shortest, F.xxhash64(
            short, F.lit(piece), F.substring(word, F.lit(1), left), F.substring(word, right + 1, size)))

    return F.array_compact(F.array(*[key(longer, piece) for longer in (0, 1) for piece in range(PIECES)]))


def one_letter_apart(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all pairs for which words[i] and others[j] differ by exactly one letter."""
    found = [(np.zeros(0, np.int64),) * 2]
    sizes = np.array([len(w) for w in others], np.int64)
    start = 0
    while start < len(others):
        # as many words as fit the bound on letters, in whole groups of 64
        stop = start + max(64, int(np.searchsorted(np.cumsum(sizes[start:]), _INDEX_LETTERS)) // 64 * 64)
        i, j = _search(words, others[start:stop])
        found.append((i, j + start))
        start = stop
    return tuple(np.concatenate(x) for x in zip(*found))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per letter of all words: its word, its position and its code."""
    sizes = np.array([len(w) for w in words], np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    position = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return owner, position, np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)


def _search(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """`one_letter_apart` for one index, built over `others`."""
    owner, position, code = _letters(others)
    bit = np.left_shift(np.uint64(1), np.arange(len(others), dtype=np.uint64) % np.uint64(64))
    width = -(-len(others) // 64)
    slots, slot = np.unique(position << 21 | code, return_inverse=True)
    index = np.zeros((len(slots) + 1, width), np.uint64)  # the last row, all zero, is for letters nobody has
    np.bitwise_or.at(index, (slot, owner // 64), bit[owner])

    other_sizes = np.array([len(w) for w in others])
    longest = int(other_sizes.max())

    def of_size(test: np.ndarray) -> np.ndarray:
        bits = np.zeros(width, np.uint64)
        np.bitwise_or.at(bits, np.flatnonzero(test) // 64, bit[test])
        return bits

    # longest words first, so that those still being read stand in front
    order = np.argsort([-len(w) for w in words], kind="stable")
    words = [words[k] for k in order]
    sizes = np.array([len(w) for w in words])
    _, position, code = _letters(words)
    begins = np.cumsum(sizes) - sizes

    def rows(shift: int) -> np.ndarray:
        wanted = position + shift << 21 | code
        at = np.minimum(np.searchsorted(slots, wanted), len(slots) - 1)
        return np.where((slots[at] == wanted) & (position + shift >= 0), at, len(slots))

    here, further, back = rows(0), rows(1), rows(-1)
    same = np.full((len(words), width), ~np.uint64(0))
    replaced, missing = np.zeros_like(same), np.zeros_like(same)
    added = same & of_size(other_sizes > 0)
    hits = [(np.zeros(0, np.int64),) * 2]
    for k in range(int(sizes.max()) + 1):
        done = slice(np.searchsorted(-sizes, -k), len(same))
        if done.start < done.stop:
            result = (replaced[done] & of_size(other_sizes == k) | added[done] & of_size(other_sizes == k + 1) |
                      missing[done] & of_size(other_sizes == k - 1))
            row, block = np.nonzero(result)
            place, which = np.nonzero(np.unpackbits(result[row, block][:, None].view(np.uint8), axis=1, bitorder="little"))
            hits.append((order[row[place] + done.start], block[place] * 64 + which))
            same, replaced, added, missing = (x[:done.start] for x in (same, replaced, added, missing))
        if not len(same) or k > longest + 1:
            break
        at = begins[:len(same)] + k
        letter = index[here[at]]
        replaced = replaced & letter | same & ~letter & of_size(other_sizes > k)
        missing = missing & index[back[at]] | same
        same = same & letter
        added = added & index[further[at]] | same & of_size(other_sizes > k + 1)
    return tuple(np.concatenate(x) for x in zip(*hits))


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """`word`, `near` and `near_n` for every two of the `words` (`word`, `n`) that differ by one letter.

    Keys are dealt to blocks by their hash.  A block that many words fall into,
    say because they share a key, is cut into parts, and every two parts meet in
    a task of their own.
    """
    keyed = stage(words.select("word", "n", F.explode(_keys("word", shortest)).alias("key")), "word-keys")
    blocks = keyed.count() // BLOCK_WORDS + 1
    keyed = keyed.withColumn("block", F.pmod("key", F.lit(blocks)))
    parts = keyed.groupBy("block").count().where(F.col("count") > 4 * BLOCK_WORDS).select(
        F.col("block"), F.ceil(F.col("count") / (2 * BLOCK_WORDS)).alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts"))
    dealt = (keyed.join(few(stage(parts, "large-blocks")), "block", "left").fillna(1, ["parts"]).withColumn("part", part)
             .withColumn("met", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
             .select("block", F.least("part", "met").alias("low"), F.greatest("part", "met").alias("high"), "word", "n"))

    def pairs(table: pa.Table) -> pa.Table:
        table = table.group_by(["word", "n"]).aggregate([])
        words = table.column("word").to_pylist()
        i, j = one_letter_apart(words, words)
        return pa.table({"word": table.column("word").take(i), "near": table.column("word").take(j),
                         "near_n": table.column("n").take(j)})

    return dealt.groupBy("block", "low", "high").applyInArrow(
        pairs, "word string, near string, near_n bigint").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the last word reached by following `form`; each round doubles the steps taken."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stage(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """The words of `docs` with the common spelling that each is a variant of.

    Words are the runs of letters A-Z, a-z and U+00C0 to U+00FF, A-Z
    lower-cased, with `shortest` letters and `least` occurrences or more.
    Returns per word: `word`, `n` (occurrences in all texts), `n_near` (words
    one letter apart), `form` (the most frequent of those, if it occurs at
    least `ratio` times as often; of equally frequent ones the first in code
    point order; else null), `form_n`, and `root` (the last word when forms are
    followed from word to word, or the word itself).

    Null and empty texts have no words; repeated rows count each time.  As
    `ratio` is above 1, forms never lead back to a word.
    """
    if ratio <= 1:
        raise ValueError("a form must occur more often than its variants")
    words = stage(count_words(docs).where((F.char_length("word") >= shortest) & (F.col("n") >= least)), "words")
    near = near_words(words, shortest).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    found = words.join(near, "word", "left").withColumn("is_form", -F.col("best.order") >= ratio * F.col("n"))
    found = stage(found.select(
        "word", F.when(F.col("is_form"), F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(F.col("is_form"), -F.col("best.order")).alias("form_n")), "variants")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
