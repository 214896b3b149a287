"""Personal data in texts: fixed forms first, then identifiers that stand where those stand.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They are the seeds of a bootstrap: the word before an identifier is a pattern,
a pattern is as sure as the share of its occurrences that are followed by known
identifiers, and an identifier is as sure as its patterns together.  A few
rounds over this graph find identifiers whose form alone says nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from lendspark.llm.shared import stage

# A match starts where a run of its characters starts, or where the match before
# it ended: starts within a run that failed would fail too, at a cost that grows
# with the square of the run.  Loops give nothing back, for the same reason.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMS)
_IP_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: Steps over an array of any length.
_POWERS = [1 << e for e in range(31)]


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"\A{_IP_PART}(?:\.{_IP_PART}){{3}}\z")
    if kind == "card":
        return F.length(_digits(found)).between(13, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running_sums(sizes: Column) -> Column:
    """The sum of each number and all before it, in log(n) passes: each adds the sums that lie twice as far back."""
    passes = F.filter(F.array(*map(F.lit, _POWERS)), lambda back: back < F.size(sizes))
    return F.aggregate(passes, sizes, lambda sums, back: F.transform(
        sums, lambda total, i: total + F.coalesce(F.get(sums, i - back), F.lit(0))))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern from left to right: start, end, match and the text before it.

    Places count characters, ends are exclusive.  They follow from the lengths
    of the matches and of the pieces between them.
    """
    def placed(pairs: Column) -> Column:
        ends = _running_sums(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["found"])))
        return F.zip_with(pairs, ends, lambda p, end: F.struct(
            (end - F.length(p["found"])).alias("start"), end.alias("end"), p["found"].alias("found"),
            p["gap"].alias("gap")))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _let(_let(found, lambda f: F.arrays_zip(
        f.alias("found"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(f)).alias("gap"))), placed)


def _form_spans(text: Column, kind: str) -> Column:
    valid = F.filter(matches(text, FORMS[kind]), lambda m: _valid(kind, m["found"]))
    spans = F.transform(valid, lambda m: F.struct(
        F.lit(KINDS.index(kind)).alias("kind_no"), m["start"].alias("start"), m["end"].alias("end"),
        m["found"].alias("found")))
    possible = text.contains("@") if kind == "email" else text.rlike("[0-9]")
    return F.when(possible, spans).otherwise(F.array().cast("array<struct<kind_no:int,start:int,end:int,found:string>>"))


def _overlapping(spans: Column, start: Column, end: Column) -> Column:
    """The first of `spans` that shares a character with start:end, else null; found by halving.

    `spans` are in order and apart from each other.
    """
    before = F.aggregate(F.array(*map(F.lit, reversed(_POWERS))), F.lit(0), lambda n, step: F.when(
        F.get(spans, n + step - 1)["end"] <= start, n + step).otherwise(n))
    near = F.when(F.size(spans) > 0, F.get(spans, before))
    return F.when(near["start"] < end, near)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind_no"] == KINDS.index(kind))).cast("long")


def _identifiers(text: Column) -> Column:
    """Words with a digit or @, without outer punctuation, and the word before each in lower case."""
    def trimmed(m: Column) -> Column:
        inner = F.regexp_replace(m["found"], r"^[^\p{L}\p{N}]++", "")
        word = F.regexp_extract(inner, r"^.*[\p{L}\p{N}]", 0)
        start = m["end"] - F.length(inner)
        return F.struct(m["start"].alias("at"), start.alias("start"), (start + F.length(word)).alias("end"), word.alias("word"),
                        F.lower(F.regexp_extract(m["gap"], r"(?<!\S)(\S++)\s++\z", 1)).alias("before"))

    none = F.array().cast("array<struct<at:int,start:int,end:int,word:string,before:string>>")
    return F.when(text.rlike("[0-9@]"), F.transform(matches(text, _IDENTIFIER), trimmed)).otherwise(none)


def _discover(texts: DataFrame, found: DataFrame, rounds: int, least_support: int, least_sure: float) -> DataFrame:
    """`doc_id`, `kind_no`, `start`, `end` of further identifiers."""
    seen = found.select("doc_id", F.explode("identifiers").alias("i")).select(
        "doc_id", "i.*").where("before <> '' and word <> ''")
    # within a longer span only its first word tells what comes before an identifier
    seen = seen.where("known is null or known.start >= at")
    seen = seen.withColumn("word", F.coalesce("known.found", "word"))
    edges = seen.groupBy("before", "word", F.col("known.kind_no").alias("seed")).agg(F.count("*").alias("times"))
    leading = edges.groupBy("before").agg(F.countDistinct("word").alias("support"))
    leading = leading.where(F.col("support") >= least_support).select("before")
    words = texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("before"))
    # counted before the join: each word then moves once per task, not once per occurrence
    totals = words.groupBy("before").agg(F.count("*").alias("total")).join(leading, "before")
    graph = stage(edges.join(totals, "before"), "identifier-graph")

    sure = graph.where("seed is not null").select("word", F.col("seed").alias("kind_no"), F.lit(1.0).alias("sure"))
    seeds = sure.distinct()
    sure = seeds
    for _ in range(rounds):
        patterns = (graph.join(sure, "word").groupBy("before", "kind_no")
                    .agg((F.sum(F.col("times") * F.col("sure")) / F.first("total")).alias("share"),
                         F.countDistinct("word").alias("support"))
                    .where((F.col("support") >= least_support) & (F.col("share") >= 0.5)))
        reached = (graph.where("seed is null").select("before", "word").distinct().join(patterns, "before")
                   .groupBy("word", "kind_no")
                   .agg((1 - F.exp(F.sum(F.log1p(-F.least("share", F.lit(0.999)))))).alias("sure")))
        sure = stage(seeds.unionByName(reached.join(seeds, ["word", "kind_no"], "left_anti")), "identifier-scores")
    best = (sure.join(seeds.select("word"), "word", "left_anti").where(F.col("sure") >= least_sure)
            .groupBy("word").agg(F.max_by("kind_no", F.struct("sure", -F.col("kind_no"))).alias("kind_no")))
    return seen.where("known is null").join(best, "word").select("doc_id", "kind_no", "start", "end")


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind_no"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, rounds: int = 3, least_support: int = 3,
                       least_sure: float = 0.7) -> DataFrame:
    """Counts and spans of personal data in every whole text.

    Columns: doc_id, the number of spans of each fixed form (n_email, n_ip,
    n_card, n_phone), `base` with these spans, and `spans` with the discovered
    ones too, each as kind:start:end in characters, by kind and start.  A
    pattern needs `least_support` distinct identifiers and must be followed by
    identifiers at least every other time; an identifier needs a score of
    `least_sure`.  A null text counts as empty; an empty table gives no rows.
    Rows that share a doc_id each get the identifiers discovered in any of them.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = texts.select("doc_id", _identifiers(F.col("text")).alias("identifiers"),
                         *(_form_spans(F.col("text"), kind).alias(kind) for kind in KINDS))
    found = stage(spans.select("doc_id", F.concat(*KINDS).alias("base"), F.transform(
        "identifiers", lambda i: i.withField("known", F.coalesce(
            *(_overlapping(F.col(kind), i["start"], i["end"]) for kind in KINDS)))).alias("identifiers")), "personal-data")
    more = _discover(texts, found, rounds, least_support, least_sure).groupBy("doc_id").agg(
        F.collect_set(F.struct("kind_no", "start", "end", F.lit("").alias("found"))).alias("more"))
    counts = [_count(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS]
    every = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))
    return found.select("doc_id", "base").join(more, "doc_id", "left").select(
        "doc_id", *counts, _joined(F.col("base")).alias("base"), _joined(every).alias("spans"))
