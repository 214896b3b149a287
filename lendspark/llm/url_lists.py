"""URL filtering by dated lists: every capture is judged by the entries active when it was fetched.

A list entry names a domain (`example.com`, subdomains included) or a path
prefix on a host (`example.com/ads`), an action and the time from which it
holds.  It holds until the next entry of the same list for the same pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

REMOVE = "remove"


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*+://(?:[^/?#@]*+@)?+([^/?#:\s]++)", 1)
    host = F.regexp_replace(host, r"\.+$", "")
    return F.when(host != "", host)


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host and parent domains, and its host with each leading path."""
    host = url_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*+://[^/?#]*+/([^?#\s]*+)", 1)
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    paths = F.when(F.size(parts) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1))),
        lambda k: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, k), "/"))))
    return F.concat(domains, F.coalesce(paths, F.array().cast("array<string>")))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Entries (`list_name`, `pattern`, `action`, `listed_at`) with the time at which each ends.

    An entry ends when the next one of its list and pattern begins; the last
    one stays open.  Of entries of the same instant, the last by name of the
    action holds.  An entry to remove only ends the one before it.  Entries
    without a pattern, action or time are left out, repeated ones count once.
    """
    entries = (entries.select("list_name", F.lower(F.regexp_extract("pattern", r"^[^/]*+", 0)).alias("host"),
                              "pattern", "action", "listed_at")
               .select("list_name", F.concat("host", F.regexp_extract("pattern", r"^[^/]*+(.*?)/*$", 1))
                       .alias("pattern"), "action", "listed_at")
               .dropna(subset=["pattern", "action", "listed_at"]).distinct())
    following = Window.partitionBy("list_name", "pattern").orderBy("listed_at", "action")
    return (entries.withColumn("ends_at", F.lead("listed_at").over(following))
            .where((F.col("action") != REMOVE) &
                   (F.col("ends_at").isNull() | (F.col("ends_at") > F.col("listed_at")))))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture (`page_id`, `url`, `fetched_at`) with the entry that decides.

    Of the active entries that cover the URL, the longest pattern decides, then
    `block` before other actions, then the first list by name.  `blocked` is
    false where no entry is active, and for a capture without a host or time.
    Repeated captures give one row.
    """
    active = validity_intervals(entries).select(F.col("pattern").alias("covering"), "list_name", "action",
                                                "listed_at", "ends_at")
    covered = captures.select("page_id", "url", "fetched_at", F.explode_outer(url_patterns(F.col("url"))).alias("key"))
    met = covered.join(active, (F.col("key") == F.col("covering")) & (F.col("fetched_at") >= F.col("listed_at")) &
                       (F.col("ends_at").isNull() | (F.col("fetched_at") < F.col("ends_at"))), "left")
    entry = F.when(F.col("covering").isNotNull(), F.struct(
        (-F.length("covering")).alias("order"), (F.col("action") != "block").alias("milder"), "list_name",
        F.col("covering").alias("pattern"), "action", "listed_at"))
    return (met.groupBy("page_id", "url", "fetched_at").agg(F.min(entry).alias("entry"))
            .select("page_id", "url", "fetched_at", url_host(F.col("url")).alias("host"),
                    F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked"),
                    "entry.list_name", "entry.pattern", "entry.action", "entry.listed_at"))
