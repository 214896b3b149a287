"""Similar texts by the Jaccard similarity of their word n-grams: an exact join by size.

A text's set holds its distinct shingles.  Shingles are ordered by how many
texts hold them, rare ones first.  Two similar sets then share a shingle, and
even two, among the first few of each (their prefixes):

* small sets are keyed by every pair of shingles of a prefix, which few
  dissimilar sets share;
* large sets, for which pairs would be too many, scan lists of the sets that
  hold a shingle of their prefix.

The boundary between small and large is where the estimated rows are fewest.

Before whole sets are compared, a bitmap of each (which of its slots hold an odd
number of shingles) shows at least how much two sets differ; most pairs that are
not similar end there.

Texts with equal sets are joined as one.  In a group of near copies not every
pair is compared: each set is compared with one central set of its lists, and
after that only with sets that it is not yet linked to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from lendspark.llm.components import smallest_reachable
from lendspark.llm.shared import few, stage, tidy, without
from lendspark.llm.words import mix, text_slices, word_hashes

SKETCH_BITS = 20
_BLOCK_BITS = 14
#: Texts are taken in runs of about this size, so that the arrays made from them stay small.
TEXT_BYTES = 1 << 18


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of `width` words, or of all its words if fewer."""
    words, first = word_hashes(data, offsets)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = mix(runs + words[k:k + len(runs)])
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for word in words[a:b]:
                whole = mix(whole + word)
            yield whole
        else:
            yield words[:0]


def least_overlap(size: int, percent: int) -> int:
    """How many elements a set of this size shares at least with any similar set."""
    return -(-percent * size // 100)


def parity_bitmap(s: np.ndarray) -> bytes:
    """One bit for each slot that holds an odd number of shingles, with one to two slots for each shingle."""
    slots = 1 << max(6, (len(s) - 1).bit_length())
    odd = np.bincount((s & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def least_difference(x: np.ndarray, y: np.ndarray) -> int:
    """In how many slots two bitmaps differ: a lower bound on the shingles that one set has and the other lacks.

    A slot of a smaller bitmap is made of those of a larger one whose number has the same last bits.
    """
    while len(x) != len(y):
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _sketch(docs: DataFrame, width: int) -> np.ndarray:
    """How many texts hold a shingle, by the first bits of its hash: counts over all texts."""
    block = 1 << _BLOCK_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, slots, size = np.zeros(1 << SKETCH_BITS, np.int64), [], 0
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text", TEXT_BYTES):
                for s in shingle_sets(data, offsets, width):
                    slots.append((s >> np.uint64(64 - SKETCH_BITS)).astype(np.int32))
                    size += len(s)
                if size > len(counts):
                    counts += np.bincount(np.concatenate(slots), minlength=len(counts))
                    slots, size = [], 0
        if slots:
            counts += np.bincount(np.concatenate(slots), minlength=len(counts))
        parts = counts.reshape(-1, block)
        held = np.flatnonzero(parts.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array([parts[k].astype(np.int64).tobytes() for k in held], pa.binary())],
            ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, key = np.zeros(block, np.int64), None
        for batch in batches:
            for part in batch.column("counts"):
                total += np.frombuffer(part.as_buffer(), np.int64)
            key = batch.column("block").slice(0, 1) if len(batch) else key
        yield pa.RecordBatch.from_arrays([key, pa.array([total.tobytes()], pa.binary())], ["block", "counts"])

    sketch = np.zeros((1 << SKETCH_BITS - _BLOCK_BITS, block), np.int64)
    parts = docs.select("text").mapInArrow(tidy(count), "block int, counts binary")
    for row in parts.groupBy("block").applyInArrow(add, "block int, counts binary").collect():
        sketch[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return sketch.reshape(-1)


def _prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per text: set size, a digest and a bitmap of the set, its prefix and how common the prefix is.

    The prefix has one shingle more than a single common one needs.  Counts in
    the sketch hold strangers of the same slot, so only what lies clearly above
    a usual slot says that a shingle is common.
    """
    sketch = _sketch(docs, width)
    usual = float(np.median(sketch))
    usual += 3 * usual ** 0.5
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", TEXT_BYTES):
                sizes, digests, bitmaps, prefixes, common = [], [], [], [], []
                for s in shingle_sets(data, offsets, width):
                    counts = shared.value[(s >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                    chosen = np.lexsort((s, counts))[:len(s) - least_overlap(len(s), percent) + 2]
                    sizes.append(len(s))
                    digests.append(np.array([np.bitwise_xor.reduce(mix(s)), np.add.reduce(mix(s + np.uint64(1)))],
                                            np.uint64).tobytes() if len(s) else None)
                    bitmaps.append(parity_bitmap(s))
                    prefixes.append(s[chosen].view(np.int64))
                    common.append(float(np.log1p(np.maximum(counts[chosen] - usual, 0)).mean()) if len(s) else 0.0)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(bitmaps, pa.binary()), pa.array(prefixes, pa.list_(pa.int64())),
                     pa.array(common, pa.float64())],
                    ["doc_id", "n_shingles", "set_digest", "bitmap", "prefix", "common"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tidy(run), "doc_id bigint, n_shingles bigint, set_digest binary, bitmap binary, "
             "prefix array<bigint>, common double")


def _boundary(sets: DataFrame) -> int:
    """The largest size of a small set, by estimated cost.

    A small set costs a row for each pair of its prefix.  A large one costs a
    row for each shingle and the length of the lists it scans, taken from how
    common its prefix is.  Sizes are summed in steps of an eighth of a doubling.
    """
    prefix = F.size("prefix").cast("double")
    steps = (sets.where("n_shingles > 1").groupBy(F.floor(F.log2("n_shingles") * 8).alias("step"))
             .agg(F.max("n_shingles").alias("size"), F.sum(prefix * (prefix - 1) / 2).alias("pairs"),
                  F.sum((prefix - 1) * (1 + F.col("common"))).alias("lists")).orderBy("step").collect())
    best, cost = 1, sum(r["lists"] for r in steps)
    now = cost
    for r in steps:
        now += r["pairs"] - r["lists"]
        if now < cost:
            best, cost = r["size"], now
    return best


def _keys(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Rows of `key`, `node`, `size`, `common`, and `seen`: the shingles before the keyed one.

    Small sets that a large one may resemble also stand in the lists.
    """
    sets = sets.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), "common", "prefix")
    single = sets.where(F.col("size") * 100 >= percent * (boundary + 1)).select(
        "node", "size", "common", F.posexplode(F.slice("prefix", F.lit(1), F.size("prefix") - 1)).alias("seen", "key"))
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("prefix")),
        lambda k: F.transform(F.slice("prefix", F.lit(1), k - 1), lambda first: F.struct(
            (k - 2).alias("seen"), F.xxhash64(first, F.get("prefix", k - 1)).alias("key")))))
    double = (sets.where((F.col("size") <= boundary) & (F.size("prefix") > 1))
              .select("node", "size", "common", F.explode(pairs).alias("p"))
              .select("node", "size", "common", "p.seen", "p.key"))
    return single.unionByName(double)


def _may_match(percent: int, a: str = "", b: str = "other_") -> Column:
    """Whether two sets can be similar, given their sizes and what stands before a first common shingle."""
    left = F.least(F.col(f"{a}size") - F.col(f"{a}seen"), F.col(f"{b}size") - F.col(f"{b}seen"))
    return (100 + percent) * left >= percent * (F.col(f"{a}size") + F.col(f"{b}size"))


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs `a`, `b` that the bitmaps of their sets do not rule out.

    Sets of sizes m and n are similar only if they differ in at most
    (m + n) * (100 - percent) / (100 + percent) shingles.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = zip(batch.column("x"), batch.column("y"))
            least = np.array([least_difference(*(np.frombuffer(m.as_buffer(), np.uint8) for m in both)) for both in maps],
                             np.int64)
            sizes = batch.column("sizes").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * least <= (100 - percent) * sizes))

    def side(name: str, bitmap: str) -> DataFrame:
        return nodes.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"size_{name}"),
                            F.col("bitmap").alias(bitmap))

    return (pairs.join(side("a", "x"), "a").join(side("b", "y"), "b")
            .select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "x", "y")
            .mapInArrow(tidy(compare), "a bigint, b bigint"))


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs `a`, `b` of texts that are similar, by their whole sets.

    Most texts stand on one side of their pairs only, so each join moves the
    sets of its side alone.
    """
    pairs = stage(_possible(pairs, nodes, percent), "pairs")
    sides = (pairs.select(F.col("a").alias("doc_id"), F.lit(True).alias("is_a"), F.lit(False).alias("is_b"))
             .unionByName(pairs.select(F.col("b").alias("doc_id"), F.lit(False).alias("is_a"),
                                       F.lit(True).alias("is_b"))))
    wanted = few(sides.groupBy("doc_id").agg(F.max("is_a").alias("is_a"), F.max("is_b").alias("is_b")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", TEXT_BYTES):
                sets = [s.view(np.int64) for s in shingle_sets(data, offsets, width)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("doc_id", "is_a", "is_b")), pa.array(sets, pa.list_(pa.int64()))],
                    ["doc_id", "is_a", "is_b", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                similar = []
                for x, y in zip(part.column("x"), part.column("y")):
                    x, y = x.values.to_numpy(), y.values.to_numpy()
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    similar.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(similar))

    sets = stage(docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
                 .mapInArrow(tidy(build), "doc_id bigint, is_a boolean, is_b boolean, shingles array<bigint>"),
                 "shingle-sets")
    return stage(pairs.join(sets.where("is_a").select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
                 .join(sets.where("is_b").select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
                 .select("a", "b", "x", "y").mapInArrow(tidy(compare), "a bigint, b bigint"), "similar-pairs")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` of every document.

    Documents link when the Jaccard similarity of their shingle sets is at
    least `percent` / 100; component_id is the smallest doc_id that a document
    reaches by links, itself included.  Words are those of `words.py`.  A text
    with fewer than `width` words has its whole sequence as its one shingle; a
    null or empty text has none and links with nothing.  Repeated rows repeat.
    `percent` must be above 50: below, similar sets may share fewer shingles
    than the join looks for.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    sets = stage(_prefixes(docs, width, percent).withColumn("row", F.monotonically_increasing_id()), "prefixes")
    filled = sets.where("n_shingles > 0")
    classes = stage(filled.groupBy("set_digest").agg(F.min(F.struct("doc_id", "row")).alias("first"))
                    .select("set_digest", F.col("first.doc_id").alias("node"), "first.row"), "classes")
    # prefixes are long: they stay where they are unless many sets are copies
    nodes = without(filled, stage(filled.select("row").join(classes, "row", "left_anti"), "copies"), "row")
    keys = _keys(nodes, _boundary(sets), percent)
    bitmaps = nodes.select("doc_id", "n_shingles", "bitmap")

    # most keys belong to one set alone: a single shuffle finds those that do not, and who is central among their sets
    same = Window.partitionBy("key")
    lists = stage(keys.repartition("key").select(
        "key", "node", "size", "seen", F.count("*").over(same).alias("sets"),
        F.max(F.struct("common", (-F.col("node")).alias("order"), "size", "seen")).over(same).alias("central"))
        .where("sets > 1").select(
            "key", "node", "size", "seen", (-F.col("central.order")).alias("other_node"),
            F.col("central.common").alias("other_common"), F.col("central.size").alias("other_size"),
            F.col("central.seen").alias("other_seen")), "lists")

    # every set with the most central one of its lists
    first = (lists.where(F.col("node") != F.col("other_node")).where(_may_match(percent))
             .groupBy("node").agg(F.max(F.struct("other_common", (-F.col("other_node")).alias("order"))).alias("best"))
             .select(F.col("node").alias("a"), (-F.col("best.order")).alias("b")))
    linked = _verified(first, bitmaps, docs, width, percent)
    # links lead to ever more central sets, so following one twice ends in the same component
    upper = linked.select(F.col("a").alias("b"), F.col("b").alias("c"))
    labels = stage(linked.join(upper, "b", "left").select(F.col("a").alias("node"), F.coalesce("c", "b").alias("label")),
                   "labels")

    # sets that share a key and are not known to belong together
    named = lists.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = named.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    named = stage(named.join(mixed.select("key"), "key", "left_semi").select("key", "node", "size", "seen", "label"),
                  "mixed-lists")
    others = named.select("key", *(F.col(c).alias(f"other_{c}") for c in ("node", "size", "seen", "label")))
    rest = (named.join(others, (named["key"] == others["key"]) & (F.col("node") < F.col("other_node")) &
                       (F.col("label") != F.col("other_label")) & _may_match(percent))
            .select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct())
    links = linked.unionByName(_verified(rest, bitmaps, docs, width, percent))

    reached = smallest_reachable(links)
    groups = classes.join(reached, "node", "left").select("set_digest", F.coalesce("component", "node").alias("group"))
    return (sets.select("doc_id", "n_shingles", "set_digest").join(groups, "set_digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id")))
