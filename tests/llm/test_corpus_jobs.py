"""Corpus jobs against brute force and round trips, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

import corpus_pipeline
from lendspark.llm import (
    arc_to_warc, byte_bpe, components, decontaminate, exact_dedup, language_filters, ngram_model,
    personal_data, shared, similar_texts, token_files, url_lists)
from lendspark.llm.elias_fano import EliasFano
from lendspark.session import run_folder

TEXTS = [None, "", " \n ", "a", "A", "same text here", "same text here", "x" * 50_000, "ünï 字 🎉  two",
         "one two three four five six seven eight nine ten eleven twelve"]


@pytest.fixture(scope="module")
def docs(spark):
    # a column that the jobs use as a name inside; it must not get in their way
    return spark.createDataFrame([(i, t, "z") for i, t in enumerate(TEXTS)], "doc_id long, text string, digest string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return byte_bpe.tokenizer_from_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("counters", [1, 3, 1024])
def test_exact_duplicates(docs, none, counters):
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs, counters=counters).collect()}
    for i, text in enumerate(TEXTS):
        same = [k for k, t in enumerate(TEXTS) if (t or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert exact_dedup.duplicate_groups(none).count() == 0


def _groups(texts, width, percent):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^ \t-\r]+", (t or "").lower())
        runs = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}
        sets[i] = runs or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_groups_equal_brute_force(spark, none, width, percent):
    rng = random.Random(width)
    base = [[str(rng.randrange(300)) for _ in range(n)] for n in (4, 12, 40, 120)]
    texts = dict(enumerate(TEXTS[:7]))
    for i in range(10, 130):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = str(rng.randrange(300))
        texts[i] = " ".join(words)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in similar_texts.similar_groups(rows, width, percent).collect()}
    assert got == _groups(texts, width, percent)
    assert similar_texts.similar_groups(none).count() == 0


def test_texts_of_shared_passages_are_not_similar(spark):
    """Made-up texts put together from a few passages: they share most shingles and only some are near copies."""
    rng = random.Random(9)
    passages = [" ".join(str(rng.randrange(900)) for _ in range(60)) for _ in range(6)]
    texts = {i: " ".join([*rng.sample(passages, 4), *(str(rng.randrange(900)) for _ in range(rng.choice([3, 30])))])
             for i in range(90)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_groups(rows, 5, 80).collect()}
    assert got == _groups(texts, 5, 80)


def test_written_steps_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in files.split("\n") if "shuffle_" in name}

    before = shuffled()
    rows = shared.stage(spark.range(1000).repartition("id"), "rows")
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffled() - before
    assert rows.count() == 1000


def test_bitmaps_never_show_too_large_a_difference():
    rng = np.random.default_rng(4)
    for a, b in [(1, 1), (3, 70), (64, 65), (500, 900), (1000, 1000)]:
        x = np.unique(rng.integers(0, 1 << 63, a).astype(np.uint64))
        y = np.unique(np.concatenate([x[:a // 2], rng.integers(0, 1 << 63, b).astype(np.uint64)]))
        maps = [np.frombuffer(similar_texts.parity_bitmap(s), np.uint8) for s in (x, y)]
        assert 0 < similar_texts.least_difference(*maps) <= len(np.setxor1d(x, y))
        assert similar_texts.least_difference(maps[0], maps[0]) == 0


def test_words_of_a_long_text_equal_those_of_its_parts():
    from lendspark.llm import words

    text = (b"one two  three\n" * 200_000) + b"x" * 1_500_000 + b" end"
    whole, _ = words.word_hashes(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    alone = [words.word_hashes(np.frombuffer(w, np.uint8), np.array([0, len(w)]))[0][0]
             for w in (b"one", b"two", b"three", b"x" * 1_500_000, b"end")]
    assert whole.tolist() == alone[:3] * 200_000 + alone[3:]


def test_components_of_a_path_and_a_hub(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    got = components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 140)}


def test_bpe_equals_the_rank_library_and_decodes(docs, none, tokenizer):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = dict(load_tiktoken_bpe(path))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(docs, tokenizer, offsets=True)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(rows[i].ids == library.encode_ordinary(t or "") for i, t in enumerate(TEXTS))
    assert all(len(r.ids) == len(r.offsets) for r in rows.values())
    assert {r.doc_id: r.text for r in byte_bpe.decode(encoded, tokenizer).collect()} == {
        i: t or "" for i, t in enumerate(TEXTS)}
    assert byte_bpe.encode(none, tokenizer).count() == 0


def _encoded(encoder, texts):
    data = [t.encode() for t in texts]
    ids, ends = encoder.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    return [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]


def test_pieces_of_a_text_have_the_ids_of_the_whole(tokenizer):
    """Made-up mixes of letters, marks, apostrophes and all kinds of white space, with pieces forgotten in between."""
    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    encoder = byte_bpe.PieceEncoder(tokenizer, cached=100)
    rng = random.Random(3)
    parts = [*"ab'.s ,t\n\t x1é×÷ñ\r_%-—“日жℕ½€", "\u0301", "\xa0", "\u2003", "\u3000", "\x85", "\x1c",
             " '", "'ll", "<|endoftext|>"]
    for _ in range(8):
        texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(2000)]
        expected = whole.encode_batch_fast(texts, add_special_tokens=False)
        assert _encoded(encoder, texts) == [e.ids for e in expected]


def test_a_word_is_encoded_once_whatever_mark_follows(tokenizer):
    encoder = byte_bpe.PieceEncoder(tokenizer)
    _encoded(encoder, ["so kalo, kalo. kalo!\nkalo $kalo", " kalo: kalo; (kalo)"])
    assert len(encoder.pieces) == len({"so", " kalo", ",", ".", "!", "\n", "kalo", " $", ":", ";", " (", ")"})


def test_workers_return_their_free_memory(monkeypatch):
    """A worker gives memory back after a task, and again once its tokenizer has been idle."""
    returned = []
    monkeypatch.setattr(shared, "return_free_memory", lambda: returned.append("task"))
    monkeypatch.setattr(byte_bpe, "return_free_memory", lambda: returned.append("tokenizer"))
    assert list(shared.tidy(lambda batches: (b + 1 for b in batches))(iter([1, 2]))) == [2, 3]
    byte_bpe._Kept.give_up()
    assert returned == ["task", "tokenizer"]


def test_token_files(spark, docs, none, tokenizer):
    path = run_folder(spark, "t_tokens")
    token_files.write_token_files(docs, path, tokenizer)
    stored = token_files.read_token_files(spark, path)
    sums = {r.doc_id: r for r in token_files.document_starts(token_files.id_checksums(stored)).collect()}
    start = 0
    for r in stored.orderBy("doc_id").collect():
        assert r.ids[-1] == 0 and r.n_tokens == len(r.ids) and sums[r.doc_id].start == start
        assert sums[r.doc_id].ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        start += r.n_tokens
    token_files.write_token_files(none, path + "-none", tokenizer)


def test_passages_with_edits_are_found(spark, none):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    passages = [(k, " ".join(rng.choices(words, k=25))) for k in range(5)] + [(8, None), (9, "short")]
    edited = passages[1][1][:40] + "X" + passages[1][1][42:]
    texts = [(0, " ".join(rng.choices(words, k=300))), (1, "é before " + passages[0][1].upper() + " after"),
             (2, "b " + edited + " a"), (3, None), (4, ""), (5, passages[2][1][:60])]
    bench = spark.createDataFrame(passages, "item_id long, text string")
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    for block in (100, 1 << 20):
        got = {(r.doc_id, r.item_id): (r.start, r.end)
               for r in decontaminate.find_passages(rows, bench, block_bytes=block).collect()}
        assert got.keys() == {(1, 0), (2, 1)} and got[1, 0] == (9, 9 + len(passages[0][1]))
    assert decontaminate.find_passages(none, bench).count() == 0


def test_passages_are_found_wherever_they_start():
    rng = random.Random(4)
    passage = np.array(rng.choices(range(97, 110), k=50), np.uint8)
    edited = passage.copy()
    edited[[14, 23, 32]] = ord("z")  # leaves just as many common q-grams as the bound asks for
    index = decontaminate.PassageIndex.of([(1, passage)], 0.06)
    for start in range(64, 128):
        text = np.concatenate([np.full(start, ord("y"), np.uint8), edited, np.full(90, ord("y"), np.uint8)])
        assert [*decontaminate._search(index, text)] == [(1, start, start + 50, 3)]


def test_short_passages_are_found_as_whole_words(spark):
    bench = spark.createDataFrame([(1, "Who is  Ada?"), (2, "caf"), (3, ""), (4, "is")], "item_id long, text string")
    rows = spark.createDataFrame([(1, "é “who IS ada?” x"), (2, "café cafe"), (3, "a caf"), (4, None), (5, "this is, is")],
                                 "doc_id long, text string")
    got = sorted(tuple(r) for r in decontaminate.find_passages(rows, bench).collect())
    assert got == [(1, 1, 3, 14, 0), (1, 4, 7, 9, 0), (3, 2, 2, 5, 0), (5, 4, 5, 7, 0), (5, 4, 9, 11, 0)]


def test_passages_need_one_set_of_workers(spark):
    """Rows made in Python, even none, would start a second Python worker for every core."""
    docs = spark.range(3).selectExpr("id AS doc_id", "concat('who is ada ', id) AS text")
    bench = spark.range(1).selectExpr("id AS item_id", "'who is ada' AS text")
    found = decontaminate.find_passages(docs, bench)
    assert "ExistingRDD" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 3
    nothing = decontaminate.find_passages(docs, bench.where("false"))
    assert nothing.dtypes == found.dtypes and nothing.count() == 0


def test_personal_data(spark, none):
    # made-up contacts; the last kind of number is known only by the word before it
    rows = [(i, f"call phone: +1 555 123 {1000 + i} or a{i}@b.example.com") for i in range(20)]
    rows += [(50, "call phone: X5Y77 now"), (51, None), (52, ""), (53, "1.2.3.256 x 4111 1111 1111 1111"), (54, "9" * 9999)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[3].base == "email:31:47,phone:12:27"
    assert (got[50].base, got[50].spans) == ("", "phone:12:17")
    assert got[53].base == "card:12:31" and got[51].spans == got[52].spans == got[54].spans == ""
    assert personal_data.find_personal_data(none).count() == 0


def _plain_spans(text):
    """The fixed forms by plain regular expressions, as kind:start:end."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    forms = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(n) < 256 for n in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, (form, valid) in forms.items()
                    for m in re.finditer(form, text) if valid(m.group()))


def test_fixed_forms_equal_plain_expressions(spark):
    # made-up contacts, whole and broken, in random order
    parts = ["a@b.c", "@", ".", "x.y@z-1.org", " ", " ", "-", "1.2.3.4", "255.256.1.1", "4111 1111 1111 1111", "+1 (555) 123-4567",
             "+", "7", "字🎉", "word", "\n", "4111-1111-1111-1112", "001.2.3.4.5"]
    rng = random.Random(7)
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts.append(" ".join(f"id {i} mail u{i}@x.org" for i in range(20_000)))
    got = {r.doc_id: r for r in personal_data.find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        assert got[i].base == _plain_spans(text), text[:200]
        assert set(filter(None, got[i].base.split(","))) <= set(got[i].spans.split(","))


def test_url_lists_by_date(spark):
    entries = [("l", "example.com", "block", "2025-02-01"), ("l", "example.com", "remove", "2025-03-01"),
               ("l", "example.com/ok", "allow", "2025-01-01"), ("l", None, "block", "2025-01-01")]
    captures = [(1, "http://a.EXAMPLE.com/x", "2025-01-31"), (2, "http://a.example.com/x", "2025-02-01"),
                (3, "http://example.com/ok/y", "2025-02-02"), (4, "http://example.com/", "2025-03-01"),
                (5, None, "2025-02-02"), (6, "example.com", "2025-02-02"), (7, "http://example.com", None)]
    listed = spark.createDataFrame(entries, "list_name string, pattern string, action string, d string").selectExpr(
        "list_name", "pattern", "action", "cast(d as timestamp) listed_at")
    seen = spark.createDataFrame(captures, "page_id long, url string, d string").selectExpr(
        "page_id", "url", "cast(d as timestamp) fetched_at")
    got = {r.page_id: r.blocked for r in url_lists.judge_captures(seen, listed).collect()}
    assert got == {k: k == 2 for k in range(1, 8)}


def test_archives_round_trip(spark):
    data = bytes(range(256))
    first = b"filedesc://x 0.0.0.0 2025 text/plain 4\n1 0\n"
    second = b"filedesc://x 0.0.0.0 2025 text/plain 4\n2 0\n"
    rows = [(1, first + b"http://a b/ 1.2.3.4 20240102030405 image/png 256\n" + data + b"\n"), (2, None), (3, b"junk"),
            (4, second + b"http://c/ 1.2.3.4 2024 image/png 200 - - 0 f 256\n" + data + b"\n")]
    path = run_folder(spark, "t_warc")
    arc_to_warc.convert_archives(spark.createDataFrame(rows, "archive_no long, content binary"), path)
    got = {r.archive_no: r for r in arc_to_warc.read_warc(spark, path).collect()}
    assert got.keys() == {1, 3, 4} and bytes(got[1].payload) == data and got[1].url == "http://a b/"
    assert (got[4].record_type, got[4].refers_to_no, got[4].payload_bytes) == ("revisit", 1, 256)
    assert got[4].payload_digest == got[1].payload_digest == arc_to_warc.sha1(data)


@pytest.mark.parametrize("run_bytes", [1, 3000, 1 << 24])
def test_archives_equal_their_payloads(spark, run_bytes):
    # made-up pages: repeated, empty, with blank lines at either end, and one of several megabytes
    rng = random.Random(8)
    kinds = [b"", b"\r\n\r\n", b"\n\nWARC/1.1\r\n\r\n", b"<p>a</p>\r\n\r\n", rng.randbytes(900), rng.randbytes(5 << 20)]
    pages = {n: rng.choices(kinds, [4, 4, 4, 4, 4, 1], k=3) for n in range(20)}
    first = b"filedesc://x 0.0.0.0 2025 text/plain 4\n1 0\n"
    archives = [(n, first + b"".join(b"http://x/%d 1.2.3.4 2024 text/html %d\n%s\n" % (k, len(p), p) for k, p in enumerate(each)))
                for n, each in pages.items()]
    path = run_folder(spark, "t_warc")
    arc_to_warc.convert_archives(spark.createDataFrame(archives, "archive_no long, content binary"), path, run_bytes=run_bytes)
    got = {(r.archive_no, r.url): r for r in arc_to_warc.read_warc(spark, path).collect()}
    seen = {}
    for n, each in pages.items():
        for k, payload in enumerate(each):
            r = got.pop((n, f"http://x/{k}"))
            assert (r.payload_bytes, r.payload_digest) == (len(payload), arc_to_warc.sha1(payload))
            assert r.refers_to_no == seen.get(payload) and r.payload == (None if payload in seen else payload)
            seen.setdefault(payload, n)
    assert not got


def test_no_archives(spark):
    path = run_folder(spark, "t_warc")
    arc_to_warc.convert_archives(spark.createDataFrame([], "archive_no long, content binary"), path)
    assert arc_to_warc.read_warc(spark, path).count() == 0


def test_languages_on_held_out_rows(spark, none):
    rng = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["str", "ung", "ech", "ver"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_filters.predict(
        table, language_filters.train(table.where("doc_id < 80"))).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and got[900] == got[901] == "und"
    untrained = language_filters.train(none.selectExpr("doc_id", "text", "text lang"))
    assert {r.lang_pred for r in language_filters.predict(table, untrained).collect()} == {"und"}


def test_more_languages_than_one_layer_holds(spark):
    # made-up languages, each with words of its own two letters
    pairs = [a + b for a in "abcdefghi" for b in "klmnopqr"][:70]
    texts = [(k, " ".join([pair * n for n in (2, 3, 4)] * 5), pair) for k, pair in enumerate(pairs)]
    table = spark.createDataFrame(texts, "doc_id int, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_filters.predict(table, language_filters.train(table)).collect()}
    assert got == {k: lang for k, _, lang in texts}


def test_texts_of_other_languages_are_dropped(spark):
    # made-up languages; the last text but one borrows a single word
    rng = random.Random(6)
    rows = [(i, " ".join("".join(rng.choices(["ka", "lo", "mi", "ta"], k=3)) for _ in range(20)), "aa") for i in range(40)]
    rows += [(50, "kalomi " + "bruch zwerg pfund " * 5, None), (51, "kalo mita", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(40), 51}


def test_elias_fano_finds_what_is_there():
    rng = np.random.default_rng(3)
    for universe, size in ((5, 0), (10, 10), (1 << 20, 3000)):
        values = np.sort(rng.choice(universe, size, replace=False))
        asked = np.concatenate([values, rng.integers(0, universe, 500)])
        want = {v: k for k, v in enumerate(values.tolist())}
        assert EliasFano.of(values, universe).find(asked).tolist() == [want.get(v, -1) for v in asked.tolist()]


def test_quantised_counts_are_exact_or_close():
    counts = np.array([0, 1, 2, 2047, 2048, 2049, 5000, 123_456_789, 1 << 40])
    back = ngram_model.restored(ngram_model.quantised(counts))
    assert (back[:5] == counts[:5]).all() and (back <= counts).all() and (back >= counts * (1 - 2 ** -10)).all()


@pytest.mark.parametrize("block_tokens", [2, 1000])
def test_model_scores(spark, docs, none, block_tokens):
    from pyspark.sql import functions as F

    got = {r.doc_id: r for r in ngram_model.score_documents(docs, F.col("doc_id") == 9, block_tokens).collect()}
    tokens = {i: [*re.findall(r"[^ \t-\r]+", (t or "").lower()), ""] for i, t in enumerate(TEXTS)}
    known = [w for i, t in tokens.items() if i != 9 for w in t]
    for i, t in tokens.items():
        base = sum(np.log10((known.count(w) + 1) / (len(known) + len(set(known)) + 1)) for w in t)
        assert got[i].base_score == pytest.approx(base) and got[i].n_tokens == len(t) and got[i].score <= 0
        assert got[i].n_known == sum(w in known for w in t) and got[i].train_tokens == len(known)
    assert ngram_model.score_documents(none, F.lit(False)).count() == 0


@pytest.mark.parametrize("block_tokens, shard_tokens", [(100, 40), (5000, 300), (1 << 22, 1 << 21)])
def test_model_counts_every_pair_and_triple(spark, monkeypatch, block_tokens, shard_tokens):
    from pyspark.sql import functions as F

    monkeypatch.setattr(ngram_model, "SCORED_TOGETHER", 70)

    rng = random.Random(5)
    words = [f"w{k}" for k in range(1500)]
    texts = [["", *rng.choices(words, [1 / (k + 1) for k in range(1500)], k=rng.randrange(60)), ""] for _ in range(120)]
    train = [t for i, t in enumerate(texts) if i % 5]
    ones = Counter(w for t in train for w in t[1:])
    twos = Counter(x for t in train for x in zip(t, t[1:]))
    threes = Counter(x for t in train for x in zip(t, t[1:], t[2:]))
    after = Counter(x[:-1] for x in [*twos, *threes])

    def chance(*gram):
        if len(gram) == 1:
            return (ones[gram[0]] + 1) / (ones.total() + len(ones) + 1)
        before, shorter = gram[:-1], chance(*gram[1:])
        seen, hits = (ones[before[0]], twos[gram]) if len(gram) == 2 else (twos[before], threes[gram])
        return (max(hits - 0.75, 0) + 0.75 * after[before] * shorter) / seen if seen else shorter

    rows = spark.createDataFrame([(i, " ".join(t[1:-1])) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in ngram_model.score_documents(
        rows, F.col("doc_id") % 5 == 0, block_tokens, shard_tokens).collect()}
    assert got == {i: pytest.approx(sum(np.log10(chance(*t[max(0, k - 2):k + 1])) for k in range(1, len(t))))
                   for i, t in enumerate(texts)}
