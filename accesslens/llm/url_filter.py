"""Judge URLs by host and path rules, the way safe-browsing lists are looked up.

A rule names a host and the start of a path.  Each URL is expanded into the
expressions a rule could have (host suffixes times path prefixes), the short
hash prefixes of these are equi-joined with those of the rules, and only a
match of the full digest counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.text import ascii_lower

HASH_PREFIX_CHARS = 8


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return ascii_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(
    pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow"
) -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, winning ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` ('allow' or 'block').  A
    rule fits its host and all subdomains when the URL's path starts with the
    rule's path.  The longest fitting rule wins; of equally long ones the one
    with the longer host, then a block.  Pages that no rule fits get
    ``default``.  Null URLs and URLs without ``://`` have an empty host and
    path.  Repeated pages stay repeated; other columns of ``pages`` are left
    out; rules with a null host, path or verdict are ignored.
    """
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    known = rules.select(
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.struct(
            (F.length("host") + F.length("path")).alias("length"),
            F.length("host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            F.concat("host", "path").alias("rule"),
            F.col("verdict").alias("verdict"),
        ).alias("found"),
    ).withColumn("short_hash", F.substring("rule_digest", 1, HASH_PREFIX_CHARS))

    parts = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    counted = parts.groupBy("key", "host", "path").agg(F.count(F.lit(1)).alias("copies"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    expressions = (
        counted.withColumn("suffix", F.explode(suffixes))
        .withColumn("prefix", F.explode_outer(prefixes))
        .withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
        .withColumn("short_hash", F.substring("digest", 1, HASH_PREFIX_CHARS))
    )
    judged = (
        expressions.join(known, "short_hash", "left")
        .withColumn("found", F.when(F.col("digest") == F.col("rule_digest"), F.col("found")))
        .groupBy("key", "host", "path", "copies")
        .agg(F.max("found").alias("found"))
    )
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        F.col("key").alias(key),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
