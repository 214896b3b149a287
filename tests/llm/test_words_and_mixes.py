"""Spelling variants, source mixes and vector clusters against brute force, on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from lendspark.llm import centroids, source_mix, spelling_variants


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _variants(texts, shortest, least):
    # only A-Z become lower case
    runs = [re.sub("[A-Z]", lambda m: m.group().lower(), w)
            for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: c for w, c in Counter(runs).items() if len(w) >= shortest and c >= least}
    near = {w: [x for x in n if _near(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x)) if near[w] else None for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.fixture(scope="module")
def spelled():
    """Made-up words with letters deleted, doubled and replaced; chains of forms and ties among them."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(4, 8))) for _ in range(200)]
    words += ["Straße", "straße", "STRAßE", "ÀÉÎÕÜ", "àéîõü", "aaaaaa", "aaaaa", "aaaaaaa", "z" * 700, "z" * 699]
    texts = [None, "", "12 34 --", " ".join(["chainy"] * 16 + ["chainz"] * 8 + ["chaizz"] * 4)]
    for _ in range(40):
        texts.append("; ".join(rng.choice(words) for _ in range(60)))
    return texts + ["z" * 700 + " " + "z" * 699] * 3


@pytest.mark.parametrize("block", [2048, 8])
def test_spelling_variants_equal_brute_force(spark, spelled, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block)
    docs = spark.createDataFrame([(t, 1) for t in spelled], "text string, n int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
           for r in spelling_variants.spelling_variants(docs, shortest=5, least=3).collect()}
    want = _variants(spelled, 5, 3)
    assert got == want
    assert want["chaizz"][1] == "chainy" and any(v[3] > 3 for v in want.values())
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def test_one_letter_apart_in_several_indexes(monkeypatch):
    monkeypatch.setattr(spelling_variants, "_INDEX_LETTERS", 300)
    rng = random.Random(5)
    words = list({"".join(rng.choice("ab") for _ in range(rng.randrange(1, 9))) for _ in range(400)})
    i, j = spelling_variants.one_letter_apart(words, words)
    assert sorted(zip(i.tolist(), j.tolist())) == [
        (a, b) for a in range(len(words)) for b in range(len(words)) if _near(words[a], words[b])]


def _targets(sizes, weights, share, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, full = {}, set()
    while True:
        left = share * sum(sizes.values()) - sum(target[s] for s in full)
        rest = [s for s in order if s not in full]
        for s in rest:
            target[s] = left * weight[s] / sum(weight[x] for x in rest)
        above = {s for s in rest if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above
        target.update({s: most * sizes[s] for s in above})


@pytest.mark.parametrize("share", [0.3, 1.5, 2.0])
def test_mix_reaches_its_targets(spark, share):
    rng = random.Random(7)
    rows = [(k, "w  x\t\n" * rng.randrange(40), rng.choice(["a", "b", "b", "b", "B", "", None]), 1)
            for k in range(600)]
    rows += [(None, None, "a", 1), (600, "", "empty", 1), (601, "one", "single", 1), (601, "one", "single", 1),
             (602, "long " * 5000, "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, place int")
    got = source_mix.mix_sources(docs, share=share).collect()
    size = Counter((i, len(re.findall(r"[^ \t-\r]+", t or ""))) for i, t, _, _ in rows)
    assert Counter((r.doc_id, r["size"]) for r in got) == size
    source = {i: s for i, _, s, _ in rows}
    source[None] = "a"
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in got:
        s = source[r.doc_id]
        sizes[s] += r["size"]
        taken[s] += r.taken
        largest[s] = max(largest[s], r["size"] * (2 if s == "single" else 1))
        assert r.taken <= 2 * r["size"]
    target = _targets(sizes, (5, 2, 1), share, 2)
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and math.isclose(r.target, target[s], abs_tol=1e-6)
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6 for s in sizes)
    again = source_mix.mix_sources(docs.repartition(3), share=share).collect()
    assert Counter(again) == Counter(got)


def test_smaller_mix_is_part_of_the_larger(spark):
    docs = spark.createDataFrame([(k, "w " * (k % 9), "s") for k in range(300)], "doc_id long, text string, source string")
    small, large = ({r.doc_id for r in source_mix.mix_sources(docs, share=share).collect() if r.taken}
                    for share in (0.2, 0.6))
    assert small < large
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def _clusters(rows, count, rounds, length):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))][:count]

    def best(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(best(v)[1], []).append(v)
        centres = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c
                   for k, c in enumerate(centres)]
    found = [(i, *best(v)) for i, v in kept]
    inertia = Counter()
    for _, d, k in found:
        inertia[k] += d
    return Counter((i, k, d, inertia[k], sum(inertia.values()),
                    hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest()) for i, d, k in found)


def test_clusters_equal_brute_force(spark):
    rng = random.Random(11)
    rows = [(k, [rng.choice([-0.5, 0.5]) + rng.gauss(0, 0.2) for _ in range(4)]) for k in range(200)]
    rows += [(5, rows[5][1])] * 50 + [(300, None), (301, []), (302, [1.0] * 3), (303, [1.0, None, 0.0, 0.0]),
                                      (304, [float("nan")] * 4), (305, [float("-inf")] * 4), (306, [1000.0] * 4)]
    # the extra column has the name of one inside the job
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, v int")
    got = centroids.cluster_vectors(vectors, clusters=6, rounds=3, length=4)
    assert Counter(tuple(r) for r in got.collect()) == _clusters(rows, 6, 3, 4)
    few = centroids.cluster_vectors(vectors.where("vec_id < 3"), clusters=6, rounds=2, length=4)
    assert Counter(tuple(r) for r in few.collect()) == _clusters(rows[:3], 6, 2, 4)
    assert centroids.cluster_vectors(vectors.limit(0), length=4).count() == 0
