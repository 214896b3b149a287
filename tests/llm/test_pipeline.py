"""The stages from documents to token ids together, on small made-up documents with odd rows among them."""

import os
import random

from tiktoken.load import load_tiktoken_bpe

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, n int"


def _run(spark, folder, documents, benchmark):
    rows = [(i, text, lang, None, None, "z", 1) for i, text, lang in documents]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_each_stage_takes_out_its_own(spark, tmp_path):
    rng = random.Random(4)

    def words(n):
        return ["".join(rng.choices(["ka", "lo", "mi", "ta", "re", "su"], k=rng.randrange(2, 5))) for _ in range(n)]

    clean = {i: " ".join(words(60)) for i in range(30)}
    passage = " ".join(words(25))
    documents = [(i, text, "aa") for i, text in clean.items()]
    documents += [(3, clean[3], "aa")] * 3  # whole rows repeated
    documents += [(100, clean[5], "aa"), (101, clean[5], None)]  # the copy with the largest id stays
    documents += [(102, clean[7] + " kalo", "aa")]  # a near copy: the smallest id stays
    documents += [(103, " ".join(words(20)) + " " + passage + " " + " ".join(words(20)), "aa")]
    documents += [(104, None, "aa"), (105, "", None), (106, " 12 !", "aa"), (107, "bruch zwerg pfund " * 9, None)]
    got = _run(spark, tmp_path, documents, [(1, passage), (2, None), (3, "")])
    ids = {r.doc_id: r.ids for r in got}
    assert sorted(r.doc_id for r in got) == sorted({*clean, 101} - {5})
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = {rank: piece for piece, rank in ranks.items()}
    assert all(b"".join(known[i] for i in ids[k]).decode() == clean[k] for k in clean if k != 5)
    assert all(r.n_tokens == len(r.ids) for r in got)


def test_empty_tables(spark, tmp_path):
    assert _run(spark, tmp_path, [], []) == []
