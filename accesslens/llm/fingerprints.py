"""I-Match fingerprints: hashes of the terms that characterise a text.

The lexicon keeps terms of middling document frequency.  A text's terms in
the lexicon, distinct and sorted, are hashed once for each of several random
subsets of the lexicon.  An edit changes only the subsets that hold one of
its terms, so related texts share many of the hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.text import ascii_lower, word_array

#: Subsets come in groups; those of a group are disjoint and keep one lexicon term in so many.  Short texts are best
#: compared by the dense groups, long ones by the sparse groups.
SPARSITIES = (8, 32, 128, 512)
GROUP = 8
LEAST_SHARE = 0.001
MOST_SHARE = 0.2


def terms(text: Column) -> Column:
    """Distinct lower-case words of a text."""
    return F.array_distinct(word_array(ascii_lower(text)))


def lexicon(texts: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> DataFrame:
    """Terms found in at least ``least_share`` and at most ``most_share`` of all texts.

    There can be no more than (mean distinct terms per text) / ``least_share``
    of them, however large the corpus is.  A term must occur in two texts.
    """
    total = texts.count()
    least = max(2, least_share * total)
    return (
        texts.select(F.explode(terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("texts"))
        .where((F.col("texts") >= least) & (F.col("texts") <= max(2, most_share * total)))
        .select("term")
    )


def _subset_hash(term_hashes: Column, j: int) -> Column:
    """Hash of the sorted terms in subset ``j``, as 8 hex digits; '-' when it holds none."""
    group = j // GROUP
    kept = F.filter(term_hashes, lambda h: F.pmod(F.shiftright(h, 12 * group), F.lit(SPARSITIES[group])) == j % GROUP)
    return F.when(F.size(kept) > 0, F.substring(F.lpad(F.hex(F.xxhash64(kept)), 16, "0"), 1, 8)).otherwise("-")


def fingerprint(texts: DataFrame, lexicon_terms: DataFrame, keys: list[str], carried: list[str], text: str = "text") -> DataFrame:
    """``keys``, ``carried`` and ``fingerprint`` of every row of ``texts``; rows must be unique by ``keys``.

    A text without lexicon terms is fingerprinted by all its terms, an empty
    or null one gets only '-'.  ``lexicon_terms`` is broadcast: ``lexicon``
    bounds its size.
    """
    known = F.broadcast(lexicon_terms.select(F.col("term"), F.xxhash64("term").alias("hash")))
    words = texts.select(*keys, *carried, terms(F.col(text)).alias("terms"))
    last = F.col("term") == ""  # no term is empty: one more row per text keeps what it carries
    whole_text = F.when(F.size("terms") > 0, F.xxhash64(F.sort_array("terms")))
    found = (
        words.select(*keys, *carried, whole_text.alias("all_terms"), F.explode(F.array_append("terms", "")).alias("term"))
        .join(known, "term", "left")
        .where(last | F.col("hash").isNotNull())
        .select(*keys, "hash", *(F.when(last, F.col(c)).alias(c) for c in [*carried, "all_terms"]))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("hash")).alias("hashes"), *(F.max(c).alias(c) for c in [*carried, "all_terms"]))
    )
    whole = F.substring(F.lpad(F.hex("all_terms"), 16, "0"), 1, 8)
    parts = [
        F.when(F.size("hashes") > 0, _subset_hash(F.col("hashes"), j)).otherwise(F.coalesce(whole, F.lit("-")))
        for j in range(GROUP * len(SPARSITIES))
    ]
    return found.select(*keys, *carried, F.concat_ws(".", *parts).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 (equal).

    Within each group of subsets this is the share of equal hashes among the
    subsets that hold terms of either text; the best group counts, of those
    with at least three such subsets.
    """
    pairs = F.arrays_zip(F.split(a, r"\.").alias("a"), F.split(b, r"\.").alias("b"))
    shares = []
    for g in range(len(SPARSITIES)):
        used = F.filter(F.slice(pairs, g * GROUP + 1, GROUP), lambda p: (p["a"] != "-") | (p["b"] != "-"))
        same = F.filter(used, lambda p: p["a"] == p["b"])
        shares.append(F.when(F.size(used) >= 3, F.size(same) / F.size(used)).otherwise(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(*shares))


def range_bounds(rows: DataFrame, key: str, ranges: int) -> list[int]:
    """Ascending first keys of all but the first of ``ranges`` ranges with about the same number of rows."""
    if ranges < 2:
        return []
    shares = [i / ranges for i in range(1, ranges)]
    return sorted(set(rows.agg(F.percentile_approx(key, shares, max(10_000, 50 * ranges))).first()[0] or []))


def range_of(key: Column, bounds: list[int], first: int = 0) -> Column:
    """Number of the range that holds ``key``, by binary search in ``bounds``."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(key < bounds[middle], range_of(key, bounds[:middle], first)).otherwise(
        range_of(key, bounds[middle + 1:], first + middle + 1))


def next_keys(rows: DataFrame, key: str) -> DataFrame:
    """``key`` and ``next_key``: each distinct key's successor in ascending order, the first after the last.

    Keys are ranged over partitions and only each range's bounds are compared
    across ranges, so no task sorts all keys.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lowest = rows.agg(F.min(key)).first()[0]
    if lowest is None:
        return rows.select(F.col(key), F.col(key).alias("next_key")).limit(0)
    bounds = range_bounds(rows, key, ranges)
    ranged = rows.where(F.col(key).isNotNull()).select(key).distinct().withColumn(
        "range", range_of(F.col(key), bounds)
    )
    firsts = ranged.groupBy("range").agg(F.min(key).alias("first_key"))
    following = firsts.select("range", F.lead("first_key", 1, lowest).over(Window.orderBy("range")).alias("following"))
    within = F.lead(key).over(Window.partitionBy("range").orderBy(key))
    return ranged.withColumn("next_key", within).join(following, "range").select(
        key, F.coalesce("next_key", "following").alias("next_key")
    )
