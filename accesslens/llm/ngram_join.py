"""Exact similarity join of texts by the Jaccard similarity of their word shingles.

Two similar sets share a shingle among the few that come first in any fixed
order.  Here rare shingles come before frequent ones.  A text with enough rare
shingles is found by these alone.  A text made mostly of frequent shingles is
also indexed by combinations: its shingles are dealt to numbered cells, more
than similar sets can differ in, and the combination in each cell is a key.
All candidates are verified on their whole sets.

Exact copies are joined once, by one representative.  Keys that very many
texts hold do not produce all pairs: their texts are compared with a few
hubs first, and only texts that stay outside the main component are compared
with the rest, in blocks.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.components import connected_components
from accesslens.llm.shingles import distinct, mix, shingle_set
from accesslens.session import FREE_SHUFFLES, scratch_path, using

SIMILARITY = Fraction(4, 5)
#: A key is frequent when more texts than this hold it.
FREQUENT = 30
HUBS = 3
BLOCK = 1000
#: Candidate keys are shortened to so many bits; a clash costs a verification, not a wrong link.
KEY_BITS = 48
#: Most ids, or pairs of ids, that are sent to every task.
BROADCAST_IDS = 1_000_000


def _indexed_share(n: float) -> float:
    """Share of the key range that a set of ``n`` shingles is indexed by; falls with ``n``."""
    return min(1.0, 0.21 + 1.5 / np.sqrt(max(n, 1)))


def _prefix(n: int) -> int:
    """How many first shingles of a set of ``n`` must hold one of any similar set."""
    return n + int(-n * SIMILARITY // 1) + 1


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size, identity and index keys of every text's set.

    A partner may be smaller, down to the similarity, and then needs more of
    the range, so keys go that far; ``spare`` counts how many keys of the
    set's own range it can lose to frequent ones before they are too few.
    """
    top = 1 << KEY_BITS
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            found = shingle_set(text)
            n = len(found)
            own, widest = int(_indexed_share(n) * top), int(_indexed_share(n * float(SIMILARITY)) * top)
            keys = (found >> np.uint64(64 - KEY_BITS)).view(np.int64)
            keys = distinct(keys[: np.searchsorted(keys, widest, "right")])
            rows.append((doc_id, n, int(found.sum(dtype=np.uint64).view(np.int64)), int((found * found).sum(dtype=np.uint64).view(np.int64)),
                         keys, own, int(np.searchsorted(keys, own, "right")) - _prefix(n)))
        yield pd.DataFrame(rows, columns=["doc_id", "n", "set_a", "set_b", "keys", "own", "spare"])


INDEX = "doc_id long, n long, set_a long, set_b long, keys array<long>, own long, spare long"


def _near_sizes(a: Column, b: Column) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return F.least(a, b) * SIMILARITY.denominator >= F.greatest(a, b) * SIMILARITY.numerator


def _pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` with the number of keys they share, from rows of ``key`` and ``member`` (n, id).

    Only for keys that few texts hold.
    """
    groups = members.groupBy("key").agg(F.sort_array(F.collect_set("member")).alias("m"))
    pairs = F.flatten(F.transform("m", lambda x, i: F.transform(
        F.filter(F.slice("m", i + 2, F.size("m")), lambda y: _near_sizes(x["n"], y["n"])),
        lambda y: F.struct(F.least(x["id"], y["id"]).alias("a"), F.greatest(x["id"], y["id"]).alias("b")))))
    return groups.select(F.explode(pairs).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("shared"))


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The whole set of every text, so that no text is hashed again for each of its pairs."""
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingle_set(text).view(np.int64) for text in batch["text"]]})


SETS = "doc_id long, shingles array<long>"


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar, from saved pairs. Sets are compared row by row, so no batch of them is ever held.

    Sets are far larger than pairs, so pairs go to the first sets while they are few.
    """
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return _sent(pairs).join(first, "a").join(second, "b").where(
        shared * SIMILARITY.denominator >= union * SIMILARITY.numerator).select(pairs.columns)


def _stars(links: DataFrame) -> DataFrame:
    """Links from texts ``a`` to hubs ``b``, with fewer that connect the same texts: one from each text, and some between hubs."""
    hubs = links.groupBy("a").agg(F.sort_array(F.collect_set("b")).alias("hubs"))
    first = F.col("hubs")[0]
    ends = F.transform("hubs", lambda hub, i: F.struct(F.when(i == 0, F.col("a")).otherwise(first).alias("a"), hub.alias("b")))
    return hubs.select(F.explode(ends).alias("link")).select("link.*").distinct()


def _sent(ids: DataFrame) -> DataFrame:
    """The same rows of ids, to be broadcast only while they are few."""
    return F.broadcast(ids) if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids


def _only(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows with (or, by ``left_anti``, without) one of the ids."""
    return rows.join(_sent(ids), "doc_id", how)


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Combination keys of sets that hold few rare shingles.

    Similar sets of ``n`` shingles differ in at most a quarter of ``n``.  Dealt
    to cells that leave more than that many cells filled, at least one cell
    holds the same combination in both.  The number of cells depends on the
    size class; each set also takes part in the next class.
    """
    ratio = float(1 / SIMILARITY)
    for batch in batches:
        rows = []
        for doc_id, shingles in zip(batch["doc_id"], batch["shingles"], strict=True):
            found = shingles.view(np.uint64)
            own_class = int(np.log(len(found)) / np.log(ratio) + 1e-9)
            for size_class in (own_class, own_class + 1):
                largest = ratio ** (size_class + 1)
                cells = int(largest / 3 if largest > 250 else largest if largest > 60 else 64 * largest) + 1
                place = mix(found ^ np.uint64(size_class + 1)) % np.uint64(cells)
                order = np.argsort(place, kind="stable")
                starts = np.flatnonzero(np.diff(place[order], prepend=np.uint64(cells)))
                keys = mix(np.add.reduceat(mix(found[order] + np.uint64(1)), starts) + place[order][starts] * np.uint64(31) + np.uint64(size_class))
                rows.append((doc_id, len(found), keys.astype(np.int64)))
        yield pd.DataFrame(rows, columns=["doc_id", "n", "keys"])


def _compare_blocks(group: pd.DataFrame) -> pd.DataFrame:
    """Similar pairs of an outsider and a member, from one block of each."""
    sets = [shingles.view(np.uint64) for shingles in group["shingles"]]
    outsiders = np.flatnonzero(group["outsider"])
    members = np.flatnonzero(~group["outsider"])
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate([sets[m] for m in members]) if len(members) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(members)), sizes[members])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    ids, found = group["doc_id"].to_numpy(), []
    for o in outsiders:
        low, high = np.searchsorted(shingles, sets[o], "left"), np.searchsorted(shingles, sets[o], "right")
        spans = high - low
        at = np.repeat(low - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
        shared = np.bincount(owner[at], minlength=len(members))
        union = sizes[o] + sizes[members] - shared
        for m in members[shared * SIMILARITY.denominator >= union * SIMILARITY.numerator]:
            if ids[m] != ids[o]:
                found.append((min(ids[o], ids[m]), max(ids[o], ids[m])))
    return pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def _links_of_frequent(heavy: DataFrame, links: DataFrame, save) -> DataFrame:
    """Links among texts made mostly of frequent shingles, found by combinations.

    ``heavy`` has ``doc_id``, ``shingles`` and ``weight``, by which hubs are chosen.
    """
    keyed = save(heavy.select("doc_id", "shingles").mapInPandas(_cells, "doc_id long, n long, keys array<long>").select(
        "doc_id", "n", F.explode("keys").alias("key")).join(heavy.select("doc_id", "weight"), "doc_id"), "combinations")
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    few = keyed.join(counts.where(F.col("texts") <= FREQUENT), "key").select("key", F.struct("n", F.col("doc_id").alias("id")).alias("member"))
    pairs = _pairs(few).select("a", "b")

    common = keyed.join(counts.where(F.col("texts") > FREQUENT), "key")
    ranked = common.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("weight"), "doc_id"))).where(
        F.col("rank") <= HUBS)
    hubs = ranked.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("doc_id").alias("hub")))).alias("hubs"))
    near = save(common.join(hubs, "key").groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_set("hubs.hub"))).alias("hubs"),
        F.collect_set(F.col("hubs")[0]["hub"]).alias("clusters")), "hubs")
    to_hubs = near.select(F.col("doc_id").alias("a"), F.explode("hubs").alias("b")).where("a != b")
    sought = save(pairs.withColumn("to_hub", F.lit(False)).unionByName(to_hubs.withColumn("to_hub", F.lit(True))), "pairs-of-frequent")
    checked = save(_verified(sought, heavy), "checked")
    links = save(links.unionByName(checked.where("NOT to_hub").select("a", "b")).unionByName(_stars(checked.where("to_hub"))), "links-of-frequent")

    placed = near.select("doc_id", F.explode("clusters").alias("cluster")).join(
        connected_components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    sizes = placed.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("texts"))
    main = sizes.groupBy("cluster").agg(F.max(F.struct("texts", "component")).alias("main"), F.sum("texts").alias("texts"))
    sided = placed.join(main, "cluster").select(
        "doc_id", "cluster", (F.col("component") != F.col("main.component")).alias("outsider"),
        F.ceil(F.col("texts") / BLOCK).alias("blocks"), F.xxhash64("doc_id").alias("hash"))
    block = F.pmod("hash", "blocks")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    outsiders = sided.where("outsider").select("doc_id", "cluster", F.lit(True).alias("outsider"), block.alias("i"), F.explode(every).alias("j"))
    sought = outsiders.select("cluster", "i").distinct()
    members = sided.withColumn("j", block).join(sought, "cluster").select("doc_id", "cluster", F.lit(False).alias("outsider"), "i", "j")
    rest = outsiders.unionByName(members).join(heavy.select("doc_id", "shingles"), "doc_id").groupBy("cluster", "i", "j").applyInPandas(
        _compare_blocks, "a long, b long")
    return links.unionByName(rest)


def similar_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document with ``doc_id`` and ``text``.

    Documents link when the Jaccard similarity of their sets is at least
    ``SIMILARITY``; a component's id is its smallest ``doc_id``.  Null, empty
    and blank texts have no shingles and are their own component.  Rows
    without ``doc_id`` are left out, repeated rows are repeated, other columns
    are ignored.
    """
    with using(documents.sparkSession, FREE_SHUFFLES):
        return _similar_texts(documents)


def _similar_texts(documents: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    folder = scratch_path(spark, "similar-texts")

    def save(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = save(texts.mapInPandas(_index, INDEX), "index")
    sets = index.where("n > 0").groupBy("set_a", "set_b", "n").agg(F.min("doc_id").alias("first_id"))
    copies = save(index.join(sets, ["set_a", "set_b", "n"]).where("doc_id != first_id").select("doc_id"), "copies")
    single = _only(index.where("n > 0"), copies, "left_anti")
    is_own = (F.col("key") <= F.col("own")).cast("long")
    posted = single.select("doc_id", "n", "own", F.explode("keys").alias("key")).select(
        "key", "doc_id", (F.col("n") * 2 + is_own).alias("n_own"))
    counts = save(posted.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "counts")
    shared = save(posted.join(counts, "key").select(
        "doc_id", "key", "texts", F.shiftright("n_own", 1).alias("n"), (F.col("n_own") % 2 == 1).alias("own")), "shared")

    rare = shared.where(F.col("texts") <= FREQUENT).select("key", F.struct("n", F.col("doc_id").alias("id")).alias("member"))
    lost = shared.where((F.col("texts") > FREQUENT) & F.col("own")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("lost"))
    short = save(single.select("doc_id", "n", "spare").join(lost, "doc_id", "left").withColumn("lost", F.coalesce("lost", F.lit(0))), "spare")

    # A set differs from a similar one in fewer shingles than its prefix has, so they share more than its spare keys.
    least = F.col("spare") - F.col("lost") + 1
    pairs = save(
        _pairs(rare).join(short.select(F.col("doc_id").alias("a"), least.alias("least_a")), "a")
        .join(short.select(F.col("doc_id").alias("b"), least.alias("least_b")), "b")
        .where(F.col("shared") >= F.greatest("least_a", "least_b")).select("a", "b"), "pairs")
    heavy_ids = save(short.where(F.col("lost") > F.col("spare")).select(
        "doc_id", (F.col("lost") / F.col("n")).alias("weight")).dropDuplicates(["doc_id"]), "heavy")

    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    links = save(_verified(pairs, save(_only(texts, ends).mapInPandas(_sets, SETS), "candidates")), "links")
    if not heavy_ids.isEmpty():
        heavy = save(_only(texts, heavy_ids.select("doc_id")).mapInPandas(_sets, SETS).join(heavy_ids, "doc_id"), "heavy-sets")
        links = save(_links_of_frequent(heavy, links, save), "all-links")

    components = connected_components(links).withColumnRenamed("id", "first_id")
    joined = sets.join(components, "first_id", "left").select("set_a", "set_b", "n", F.coalesce("component", "first_id").alias("component"))
    return index.select("doc_id", "n", "set_a", "set_b").join(joined, ["set_a", "set_b", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
