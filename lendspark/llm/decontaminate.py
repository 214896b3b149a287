"""Benchmark passages in a corpus, found with the q-gram lemma.

Two strings of which one has n characters and that differ by at most e edits
share at least n + 1 - q * (e + 1) of its q-grams, all near one diagonal.  So
the q-grams that a text shares with a passage are counted in overlapping bands
of diagonals; bands that reach the bound are aligned, and passages within the
edit budget are reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lendspark.llm.shared import tidy
from lendspark.llm.words import mix, text_slices

Q = 8
WINDOW = 64
BITMAP_BITS = 22

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[0x09:0x0E] = 0x20


def fold(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes in lower case and with each run of white space as one space, and their old places.

    Lower-cased are A-Z and the Latin letters U+00C0 to U+00DE, whose second
    byte alone changes.
    """
    folded = _FOLDED[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    accented = accented[(data[accented] < 0x9F) & (data[accented] != 0x97)]
    folded[accented] += 0x20
    space = folded == 0x20
    again = np.zeros(len(data), bool)
    again[1:] = space[1:] & space[:-1]
    again[offsets[offsets < len(data)]] = False
    places = np.flatnonzero(~again)
    return folded[places], places


def q_grams(folded: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    grams = folded.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] << np.uint64(8 * width) | grams[width:]
    return grams


@dataclass
class PassageIndex:
    """The q-grams of some passages with their bounds."""

    ids: list
    texts: list[np.ndarray]
    budgets: np.ndarray
    bounds: np.ndarray
    bitmap: np.ndarray
    grams: np.ndarray
    items: np.ndarray
    places: np.ndarray
    dense: int

    @classmethod
    def of(cls, items: list[tuple[object, np.ndarray]], edit_rate: float) -> PassageIndex:
        texts = [text for _, text in items]
        lengths = np.array([len(t) for t in texts])
        budgets = np.minimum((edit_rate * lengths).astype(int), lengths // Q - 1)
        bounds = lengths + 1 - Q * (budgets + 1)
        grams = [q_grams(t) for t in texts]
        all_grams = np.concatenate(grams)
        order = np.argsort(all_grams, kind="stable")
        bitmap = np.zeros(1 << BITMAP_BITS, bool)
        bitmap[mix(all_grams) >> np.uint64(64 - BITMAP_BITS)] = True
        # of the windows that cover a passage's q-grams, one holds its share of the bound at least; windows
        # start at every half, so the first may begin up to half a window, less one, before the passage
        windows = -(-(lengths + budgets - Q + 1 + WINDOW // 2 - 1) // WINDOW)
        return cls([i for i, _ in items], texts, budgets, bounds, bitmap, all_grams[order],
                   np.repeat(np.arange(len(items)), [len(g) for g in grams])[order],
                   np.concatenate([np.arange(len(g)) for g in grams])[order],
                   max(1, int((-(-bounds // windows)).min())))

    def candidates(self, folded: np.ndarray) -> list[tuple[int, int, int]]:
        """Passage, first and last diagonal of each band that reaches its passage's bound."""
        if len(folded) < Q:
            return []
        grams = q_grams(folded)
        hit = self.bitmap[mix(grams) >> np.uint64(64 - BITMAP_BITS)]
        sums = np.concatenate([[0], np.cumsum(hit)])
        blocks = np.arange(0, len(hit), WINDOW // 2)
        full = sums[np.minimum(blocks + WINDOW, len(hit))] - sums[blocks] >= self.dense
        if not full.any():
            return []
        reach = -(-2 * int(max(map(len, self.texts))) // (WINDOW // 2)) + 2
        marks = np.zeros(len(blocks) + 1, int)
        where = np.flatnonzero(full)
        np.add.at(marks, np.maximum(where - reach, 0), 1)
        np.add.at(marks, np.minimum(where + reach, len(blocks)), -1)
        near = np.repeat(np.cumsum(marks)[:-1] > 0, WINDOW // 2)[:len(hit)]
        spots = np.flatnonzero(hit & near)
        first = np.searchsorted(self.grams, grams[spots], "left")
        count = np.searchsorted(self.grams, grams[spots], "right") - first
        spot = np.repeat(spots, count)
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(spot))
        item = self.items[entry]
        width = 2 * self.budgets[item] + 1
        diagonal = spot - self.places[entry] + int(max(map(len, self.texts)))
        band = diagonal // width
        # a passage's diagonals span at most `width`, so they lie in two neighbouring bands
        keys = item.astype(np.int64) << 40 | band
        keys, hits = np.unique(np.concatenate([keys, keys - (band > 0)]), return_counts=True)
        found = keys[hits >= self.bounds[keys >> 40]]
        shift = int(max(map(len, self.texts)))
        return [(i, b * w - shift, (b + 2) * w - 1 - shift)
                for i, b in zip((found >> 40).tolist(), (found & ((1 << 40) - 1)).tolist())
                for w in [2 * int(self.budgets[i]) + 1]]


class ShortPassages:
    """Passages too short for edits, found where they stand between word boundaries."""

    #: By a character's first byte: ASCII letters and digits, and two- and three-byte alphabets up to U+1FFF.
    _LETTER = np.array([chr(b).isalnum() if b < 0x80 else 0xC3 <= b < 0xE2 for b in range(256)])

    def __init__(self, items: list[tuple[object, np.ndarray]]):
        self.ids, self.texts = [i for i, _ in items], [t for _, t in items]
        self.budgets = np.zeros(len(items), int)
        self.by_head: dict[int, dict[int, list[int]]] = {}
        for k, text in enumerate(self.texts):
            head = text[:Q].tobytes()
            self.by_head.setdefault(len(head), {}).setdefault(int.from_bytes(head, "big"), []).append(k)
        self.heads = {n: np.array(sorted(heads), np.uint64) for n, heads in self.by_head.items()}

    def candidates(self, folded: np.ndarray) -> list[tuple[int, int, int]]:
        """Passage and place, twice, of each occurrence."""
        if not len(folded):
            return []
        leads = np.flatnonzero((folded & 0xC0) != 0x80)
        letter = np.repeat(self._LETTER[folded[leads]], np.diff(leads, append=len(folded)))
        edge = np.ones(len(folded) + 1, bool)
        edge[1:-1] = ~(letter[1:] & letter[:-1])
        starts = np.flatnonzero(edge[:-1])
        grams = q_grams(np.concatenate([folded, np.zeros(Q - 1, np.uint8)]))[starts]
        found = []
        for n, heads in self.heads.items():
            own = grams >> np.uint64(8 * (Q - n))
            for k in np.flatnonzero(np.isin(own, heads)).tolist():
                start = int(starts[k])
                for item in self.by_head[n][int(own[k])]:
                    end = start + len(self.texts[item])
                    if end <= len(folded) and edge[end] and np.array_equal(folded[start:end], self.texts[item]):
                        found.append((item, start, start))
        return found


def align(passage: np.ndarray, text: np.ndarray, first: int, last: int, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn `passage` into a piece of `text` that begins on the given diagonals.

    Returns the piece's start and end and the edits, or None above the budget.
    """
    one = 1 << 32
    low, high = first - budget, last + budget
    lanes = np.arange(low, high + 1, dtype=np.int64)
    padded = np.zeros(len(passage) + len(lanes), np.int64) - 1
    a, b = max(low, 0), min(low + len(padded), len(text))
    if b <= a:
        return None
    padded[a - low:b - low] = text[a:b]
    steps = (lanes - low) * one
    # edits in the high half, the start of the piece in the low half
    row = np.where((lanes >= 0) & (lanes <= len(text)), lanes - low, one * (budget + 1))
    for k, c in enumerate(passage.tolist()):
        match = row + np.where(padded[k:k + len(lanes)] == c, 0, one)
        match[:-1] = np.minimum(match[:-1], row[1:] + one)
        row = np.minimum.accumulate(match - steps) + steps
        if row.min() >= one * (budget + 1):
            return None
    ends = lanes + len(passage)
    row = np.where((ends >= 0) & (ends <= len(text)), row, one * (budget + 1))
    best = int(row.argmin())
    edits = int(row[best]) >> 32
    return (int(row[best] & (one - 1)) + low, int(ends[best]), edits) if edits <= budget else None


def _search(index: PassageIndex | ShortPassages, folded: np.ndarray) -> Iterator[tuple[object, int, int, int]]:
    seen = set()
    whole = None
    for item, first, last in index.candidates(folded):
        passage, budget = index.texts[item], int(index.budgets[item])
        whole = folded.tobytes() if whole is None else whole
        at = whole.find(passage.tobytes(), max(0, first - budget), max(0, last + budget + len(passage) + 1))
        found = (at, at + len(passage), 0) if at >= 0 else align(passage, folded, first, last, budget)
        if found and (item, found[1]) not in seen:
            seen.add((item, found[1]))
            yield index.ids[item], *found


def _blocks(benchmark: DataFrame, least_chars: int, edit_rate: float, block_bytes: int) -> Iterator[PassageIndex | ShortPassages]:
    block, held, short, short_held = [], 0, [], 0
    for item_id, text in benchmark.where(F.col("text").isNotNull()).select("item_id", "text").toLocalIterator():
        data = np.frombuffer(text.strip().encode(), np.uint8)
        folded = fold(data, np.zeros(1, np.int64))[0]
        if len(folded) < max(least_chars, Q):
            if len(folded):
                short.append((item_id, folded))
                short_held += len(folded)
            if short_held >= block_bytes:
                yield ShortPassages(short)
                short, short_held = [], 0
            continue
        block.append((item_id, folded))
        held += len(folded)
        if held >= block_bytes:
            yield PassageIndex.of(block, edit_rate)
            block, held = [], 0
    if block:
        yield PassageIndex.of(block, edit_rate)
    if short:
        yield ShortPassages(short)


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.06, least_chars: int = 32,
                  block_bytes: int = 4 << 20) -> DataFrame:
    """`doc_id`, `item_id`, `start`, `end` and `edits` of every benchmark passage in a document.

    Compared are UTF-8 bytes in lower case with white space made even; a
    passage may differ by `edit_rate` of its length.  `start` and `end` are
    places in the text, in characters, end exclusive.  Passages under
    `least_chars` bytes must agree exactly and stand between word boundaries.  The benchmark is
    searched in blocks of `block_bytes`, each broadcast.  Null and empty texts
    match nothing; a passage that occurs twice gives two rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id {item_kind}, start bigint, end bigint, edits int"
    names = ["doc_id", "item_id", "start", "end", "edits"]
    found = []
    for index in _blocks(benchmark, least_chars, edit_rate, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            types = None
            for batch in batches:
                types = types or batch.schema.field("doc_id").type
                rows = []
                for part, data, offsets in text_slices(batch, "text"):
                    folded, places = fold(data, offsets)
                    cuts = np.searchsorted(places, offsets)
                    for k in range(len(part)):
                        own = folded[cuts[k]:cuts[k + 1]]
                        for item_id, start, end, edits in _search(shared.value, own):
                            old = places[cuts[k]:cuts[k + 1]] - offsets[k]
                            lead = np.cumsum((data[offsets[k]:offsets[k + 1]] & 0xC0) != 0x80)
                            rows.append((part.column("doc_id")[k].as_py(), item_id, int(lead[old[start]]) - 1,
                                         int(lead[old[end - 1]]), edits))
                if rows:
                    columns = list(zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], types), pa.array(columns[1]), pa.array(columns[2], pa.int64()),
                         pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int32())], names)

        found.append(docs.select("doc_id", "text").mapInArrow(tidy(run), schema))
    if found:
        return reduce(DataFrame.unionByName, found)
    return docs.where(F.lit(False)).select("doc_id", *(
        F.lit(None).cast(t).alias(c) for c, t in zip(names[1:], [item_kind, "bigint", "bigint", "int"])))
