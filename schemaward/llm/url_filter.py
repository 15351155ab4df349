"""Judge URLs by rules for hosts and paths.

Each distinct URL is expanded into the expressions that a rule could hold: every suffix of
its host that ends a domain, joined to every beginning of its path.  Expressions meet the
rules in an equi-join on the first bytes of their digests, which keeps the join narrow; full
digests are then compared, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of a digest that the join compares.
PREFIX = 8


def host_and_path(url: Column) -> Column:
    """Struct of a URL's host, in lower case, and path; both empty for null or without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    lower = F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.struct(
        F.coalesce(lower, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """All rows and columns of ``pages`` with ``judged``: host, path, rule and verdict.

    ``rules`` has ``host``, ``path`` (with its first slash) and ``verdict``, each host and
    path once.  A rule fits its host and all subdomains where the URL's path begins with the
    rule's path.  The longest fitting rule decides, on equal length the one with the longer
    host; without any, ``rule`` is null and the verdict is ``default``.  Null and
    malformed URLs fit no rule."""
    marked = rules.select(
        F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length")
    ).withColumn("digest", F.sha2("rule", 256))
    # Only as many labels and characters as some rule has can match: two short lists.
    sizes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
        F.collect_set(F.length("path")).alias("lengths"),
    ).first()
    decided = (
        pages.select(F.col(url).alias("judged_url")).where("judged_url is not null").distinct()
        .select("judged_url", F.explode(_expressions(F.col("judged_url"), *sizes)).alias("expression"))
        .withColumn("full", F.sha2("expression", 256))
        .withColumn("short", F.substring("full", 1, PREFIX))
        .join(marked.withColumn("short", F.substring("digest", 1, PREFIX)), "short")
        .where("full = digest")
        .groupBy("judged_url")
        .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "host_length")).alias("decided"))
    )
    parts = host_and_path(F.col(url))
    judged = F.struct(
        parts["host"].alias("host"),
        parts["path"].alias("path"),
        decided["decided"]["rule"].alias("rule"),
        F.coalesce(decided["decided"]["verdict"], F.lit(default)).alias("verdict"),
    )
    joined = pages.join(decided, pages[url] == decided["judged_url"], "left")
    return joined.select(*[pages[name] for name in pages.columns], judged.alias("judged"))


def _expressions(url: Column, labels: list[int], lengths: list[int]) -> Column:
    """Host suffixes of so many labels, each with path beginnings of so many characters."""
    parts = host_and_path(url)
    names = F.split(parts["host"], r"\.")
    suffixes = F.array(
        *[F.when(F.size(names) >= n, F.array_join(F.slice(names, -n, n), ".")) for n in labels]
    )
    starts = F.array(
        *[F.when(F.length(parts["path"]) >= n, F.substring(parts["path"], 1, n)) for n in lengths]
    )
    return F.flatten(
        F.transform(
            F.array_compact(suffixes),
            lambda host: F.transform(F.array_compact(starts), lambda path: F.concat(host, path)),
        )
    )
