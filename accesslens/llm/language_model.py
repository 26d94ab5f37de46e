"""Word n-gram language model with Katz backoff over three words.

A word's probability after two others is looked up in turn among word
triples, pairs and single words.  Triples and pairs of the training texts keep
a Good-Turing discounted share of their history's count.  What the discounts
free goes to all other words in proportion to their probability after one word
less, through a backoff weight that makes each history's probabilities sum to
exactly one.

The model is a table of counted triples, dealt into buckets by the middle
word, so that one bucket holds everything that follows a word: its pairs,
their histories and all backoff weights come from the bucket itself.  A middle
word too frequent for one bucket is split by the word before it, and its pairs,
which no single bucket can count, are counted across buckets and handed to
each of them.  Texts are scored by sending their triples to the buckets.
Buckets hold a fixed number of tokens, so a larger corpus has more of them.

Words above a fixed share of all tokens, of which there can be no more than
one by that share, have short numbers and known probabilities in every task;
the others are known by their hash and looked up in the table of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.shingles import mix, word_hashes
from accesslens.session import FREE_SHUFFLES, scratch_path, using

#: Good-Turing discounts apply up to this count; higher counts are reliable as they are.
LARGEST_DISCOUNTED = 7
#: Least share of all training tokens of a frequent word; at most ``1 / share`` of them exist.
FREQUENT_SHARE = 5e-7
#: Training tokens of a bucket, which one task holds in memory.
BUCKET_TOKENS = 1_000_000
#: Characters of the texts that a task counts together before it passes them on; bounds its memory.
CHARACTERS_AT_ONCE = 4_000_000
#: Numbers of the end token, which is scored, and of the start, which is only a history.
END = np.uint64(1)
START = np.uint64(2)
#: Stands for a pair's word where a row holds what the rare words after a history have in all.
RARE_WORDS = -(1 << 63)

#: Passes over the buckets in which texts are scored; each has its share of the texts in shuffle files.
SCORING_PASSES = 2

#: Settings of the jobs whose results are saved: Python gets few rows and bytes at a time, as packed rows are large.
SETTINGS = FREE_SHUFFLES | {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
PACKED = "bucket long, kind int, width int, length long, packed binary"
TRIPLES, FOLLOWERS, TEXTS, TOTALS = 0, 1, 2, 3
#: Odd factors that keep the columns of a joint hash apart.
FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


class Model(NamedTuple):
    """``words``: word, count and log10 probability; ``buckets``: packed triples and followers; the rest describes them."""

    words: DataFrame
    buckets: DataFrame
    layout: Layout
    ratios: tuple[np.ndarray, np.ndarray]
    tokens: int
    vocabulary: int


class Layout(NamedTuple):
    """How words are numbered and triples dealt out.

    ``frequent`` holds the sorted hashes of the frequent words and ``ranks``
    their numbers, 0 for the most frequent.  By number, ``log_p`` has the log10
    probability and ``pieces`` how many pieces the word's triples are split into.
    """

    frequent: np.ndarray
    ranks: np.ndarray
    log_p: np.ndarray
    pieces: np.ndarray
    buckets: int

    def coded(self, words: np.ndarray) -> np.ndarray:
        """Rank among the frequent words, or the negative hash of other words."""
        hashed = -(words >> np.uint64(2)).astype(np.int64) - 1
        if not len(self.frequent):
            return hashed
        place = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[place] == words, self.ranks[place], hashed)

    def pieces_of(self, words: np.ndarray) -> np.ndarray:
        return np.where(words >= 0, self.pieces[np.maximum(words, 0)], 1) if len(self.pieces) else np.ones(len(words), np.int64)

    def known(self, words: np.ndarray) -> np.ndarray:
        """log10 probability of frequent words by themselves."""
        return self.log_p[np.maximum(words, 0)] if len(self.log_p) else np.zeros(len(words))

    def places(self, middle: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Numbers whose order puts buckets, and middle words inside them, together."""
        return keyed(middle, piece)

    def bucket(self, places: np.ndarray) -> np.ndarray:
        return ((places >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)).astype(np.int64)


def spread(codes: np.ndarray) -> np.ndarray:
    """An evenly spread hash of each number."""
    return mix(codes.astype(np.int64, copy=False).view(np.uint64) + np.uint64(1))


def joint(*hashes: np.ndarray) -> np.ndarray:
    """One hash per row of columns of hashes."""
    return sum(h * factor for h, factor in zip(hashes, FACTORS))


def keyed(*codes: np.ndarray) -> np.ndarray:
    """One hash per row of columns of numbers."""
    return joint(*map(spread, codes))


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of each distinct key, in the keys' order, and each row's place among the distinct keys."""
    order = np.argsort(keys)
    fresh = np.ones(len(keys), bool)
    np.not_equal(keys[order[1:]], keys[order[:-1]], out=fresh[1:])
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return order[fresh], place


def pack(columns: list[np.ndarray]) -> bytes:
    """Compress columns of 64-bit numbers, each byte of the numbers by itself."""
    planes = np.empty((len(columns), 8, len(columns[0])), np.uint8)
    for column, into in zip(columns, planes):
        numbers = np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            into[byte] = numbers[:, byte]
    return pa.Codec("zstd", 1).compress(planes, asbytes=True)


def unpack(packed: bytes, width: int, length: int) -> list[np.ndarray]:
    raw = np.frombuffer(pa.Codec("zstd").decompress(packed, width * length * 8, asbytes=True), np.uint8).reshape(width, 8, length)
    columns = [np.empty((length, 8), np.uint8) for _ in raw]
    for planes, into in zip(raw, columns):
        for byte in range(8):
            into[:, byte] = planes[byte]
    return [column.view(np.int64).ravel() for column in columns]


def _added_up(columns: list[np.ndarray], n: np.ndarray | None = None) -> list[np.ndarray]:
    """Distinct rows of the columns and how often each occurs."""
    first, place = grouped(keyed(*columns))
    return [c[first] for c in columns] + [np.bincount(place, n, len(first)).astype(np.int64)]


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in parts of a few texts."""
    for batch in batches:
        part = batch["text"].str.len().fillna(0).cumsum() // CHARACTERS_AT_ONCE
        for _, rows in batch.groupby(part.to_numpy()):
            yield rows


def _tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Two starts, the words and the end of all texts in a row; tokens per text."""
    tokens = [np.concatenate(([START, START], word_hashes(text), [END])) for text in texts]
    return np.concatenate(tokens), np.array([len(t) for t in tokens])


def _words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in _parts(batches):
        distinct, n = np.unique(_tokens(part["text"])[0], return_counts=True)
        yield pd.DataFrame({"word": distinct.view(np.int64), "n": n})[distinct != START]


def _triples(layout: Layout, by_text: bool) -> Callable:
    """Counted triples of each part of the texts, packed by bucket; with the text's ``doc_id`` if asked."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _parts(batches):
            tokens, lengths = _tokens(part["text"])
            words = layout.coded(tokens)
            scored = np.ones(len(words), bool)
            starts = np.cumsum(lengths) - lengths
            scored[starts] = scored[starts + 1] = False
            at = np.flatnonzero(scored)
            columns, hashes = [words[at - 1], words[at - 2], words[at]], [tokens[at - 1], tokens[at - 2], tokens[at]]
            if by_text:
                columns.append(np.repeat(part["doc_id"].to_numpy(np.int64), lengths - 2))
                hashes.append(spread(columns[-1]))
            first, place = grouped(joint(*hashes))
            n = np.bincount(place, minlength=len(first))
            del hashes, place
            places = layout.places(columns[0][first], spread(columns[1][first]) % layout.pieces_of(columns[0][first]).astype(np.uint64))
            order = np.argsort(places >> np.uint64(32) << np.uint64(32) | first.astype(np.uint64))  # a bucket is known by the upper half
            columns = [c[first[order]] for c in columns] + [n[order]]
            buckets = layout.bucket(places[order])
            yield _by_bucket(TEXTS if by_text else TRIPLES, buckets, columns)
            if by_text:
                yield _by_bucket(TOTALS, buckets[:1].repeat(len(part)), _totals(layout, part["doc_id"].to_numpy(np.int64), words[at], lengths - 2))

    return count


def _totals(layout: Layout, texts: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Per text: its id, number of tokens, number of frequent ones, and their log10 probability as bits."""
    text, frequent = np.repeat(np.arange(len(texts)), lengths), words >= 0
    base = np.bincount(text, np.where(frequent, layout.known(words), 0.0), len(texts))
    return [texts, lengths, np.bincount(text, frequent, len(texts)).astype(np.int64), base.view(np.int64)]


def _by_bucket(kind: int, buckets: np.ndarray, columns: list[np.ndarray]) -> pd.DataFrame:
    """One packed row for each run of equal buckets."""
    edges = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
    return pd.DataFrame([(buckets[a], kind, len(columns), b - a, pack([c[a:b] for c in columns])) for a, b in zip(edges, edges[1:])],
                        columns=["bucket", "kind", "width", "length", "packed"])


def _unpacked(rows: pd.DataFrame) -> list[np.ndarray]:
    parts = [unpack(*row) for row in zip(rows["packed"], rows["width"], rows["length"])]
    return parts[0] if len(parts) == 1 else [np.concatenate(column) for column in zip(*parts)]


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """All triples of a bucket, those of one middle word and one word before it together."""
    *columns, n = _unpacked(rows)
    columns = _added_up(columns, n)
    order = np.lexsort((columns[1], columns[0]))
    return _by_bucket(TRIPLES, np.full(len(order), rows["bucket"].iloc[0]), [c[order] for c in columns])


def _kinds(n: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(n, LARGEST_DISCOUNTED + 2), minlength=LARGEST_DISCOUNTED + 3)[1: LARGEST_DISCOUNTED + 2]


def _pairs(layout: Layout) -> Callable:
    """Pairs to be counted across buckets or to be joined with their rare word, and how many triples and pairs have each small count."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(len(batch)):
                middle, _, word, n = _unpacked(batch.iloc[i: i + 1])
                triples = _kinds(n)
                middle, word, n = _added_up([middle, word], n)
                split = layout.pieces_of(middle) > 1
                out = split | (word < 0)
                yield pd.DataFrame({"history": middle[out], "word": word[out], "n": n[out], "split": split[out], "size": 0})
                for size, kinds in ((3, triples), (2, _kinds(n[~split]))):
                    yield pd.DataFrame({"history": np.arange(1, len(kinds) + 1), "word": 0, "n": kinds, "split": False, "size": size})

    return find


def _handed_out(layout: Layout) -> Callable:
    """What is known of the followers of a word, sent to each bucket that holds a piece of that word."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = layout.pieces_of(batch["history"].to_numpy())
            rows = batch.loc[batch.index.repeat(pieces)]
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            yield rows.assign(bucket=layout.bucket(layout.places(rows["history"].to_numpy(), piece))).drop_duplicates()

    return send


def _pack_followers(rows: pd.DataFrame) -> pd.DataFrame:
    columns = [rows["history"].to_numpy(), rows["word"].to_numpy(), rows["value"].to_numpy(float).view(np.int64)]
    return _by_bucket(FOLLOWERS, rows["bucket"].to_numpy(), columns)


def discounts(counts_of_counts: dict[int, int], largest: int = LARGEST_DISCOUNTED) -> dict[int, float]:
    """Katz's discount ratio for counts up to ``largest``; 1 where the counts of counts give no valid one."""
    n = counts_of_counts
    ratios = {}
    common = (largest + 1) * n.get(largest + 1, 0) / n[1] if n.get(1) else 1.0
    for r in range(1, largest + 1):
        valid = n.get(r) and n.get(r + 1) and common < 1
        ratio = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if valid else 1.0
        ratios[r] = ratio if 0 < ratio < 1 else 1.0
    return ratios


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a table that this run wrote and has no more use for."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(place, True)


def train(texts: DataFrame, frequent_share: float = FREQUENT_SHARE, bucket_tokens: int = BUCKET_TOKENS) -> Model:
    """Learn from the column ``text``; null texts count as empty and have only an end token."""
    spark = texts.sparkSession
    folder = scratch_path(spark, "language-model")

    def save(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    texts = texts.select("text")
    with using(spark, SETTINGS):
        counted = save(texts.mapInPandas(_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
        sums = counted.agg(F.sum("n"), F.count("n")).first()
        tokens, vocabulary = sums[0] or 0, sums[1]
        often = counted.where(F.col("n") >= max(2, frequent_share * tokens)).toArrow().to_pandas()
        often = often.assign(word=often["word"].to_numpy(np.int64).view(np.uint64)).sort_values("word")
        n = often["n"].to_numpy(np.int64)
        buckets = -(-tokens // bucket_tokens) or 1
        by_rank = np.argsort(-n, kind="stable")
        ranks = np.empty(len(n), np.int64)
        ranks[by_rank] = np.arange(len(n))
        n = n[by_rank]
        layout = Layout(often["word"].to_numpy(), ranks, np.log10((n + 1) / (tokens + vocabulary + 1)),
                        np.maximum(1, np.ceil(2 * n * buckets / max(1, tokens))).astype(np.int64) if buckets > 1 else np.ones(len(n), np.int64), buckets)

        def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(word=layout.coded(batch["word"].to_numpy(np.int64).view(np.uint64)))

        words = counted.mapInPandas(code, "word long, n long").withColumn("log_p", F.log10((F.col("n") + 1) / F.lit(float(tokens + vocabulary + 1))))
        triples = save(texts.mapInPandas(_triples(layout, False), PACKED).groupBy("bucket").applyInPandas(_merge, PACKED), "triples")

        found = save(triples.mapInPandas(_pairs(layout), "history long, word long, n long, split boolean, size int"), "pairs")
        split = found.where("split").groupBy("history", "word").agg(F.sum("n").alias("n"))
        kinds = found.where("size > 0").select("size", F.col("history").alias("n"), F.col("n").alias("pairs")).unionByName(
            split.where(F.col("n") <= LARGEST_DISCOUNTED + 1).groupBy("n").agg(F.count("*").alias("pairs")).withColumn("size", F.lit(2)))
        seen = {(row["size"], row["n"]): row["pairs"] for row in kinds.groupBy("size", "n").agg(F.sum("pairs").alias("pairs")).collect()}
        ratios = tuple(np.array([0.0, *discounts({r: n for (s, r), n in seen.items() if s == size}).values(), 1.0]) for size in (2, 3))

        rare = found.where("size = 0 and not split").select("history", "word").unionByName(split.where("word < 0").select("history", "word"))
        shares = rare.join(words.where("word < 0"), "word").groupBy("history").agg(F.sum(F.pow(F.lit(10.0), "log_p")).alias("value"))
        followers = split.select("history", "word", F.col("n").cast("double").alias("value")).unionByName(
            shares.select("history", F.lit(RARE_WORDS).alias("word"), "value"))
        followers = save(followers.mapInPandas(_handed_out(layout), "history long, word long, value double, bucket long")
                         .groupBy("bucket").applyInPandas(_pack_followers, PACKED), "followers")
        _remove_own(spark, f"{folder}/pairs")
    return Model(words, triples.unionByName(followers), layout, ratios, tokens, vocabulary)


class _Table:
    """Values by key; ``find`` returns those of the given keys and which of them are known."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        order = np.argsort(keys)
        at = np.empty(len(keys), np.int64)
        at[order] = np.minimum(np.searchsorted(self.keys, keys[order]), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.values[at], 0.0), known


def _sums(keys: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    first, place = grouped(keys)
    return keys[first], place, [np.bincount(place, w, len(first)) for w in weights]


class Bucket:
    """Probabilities of all words after the middle words of one bucket."""

    def __init__(self, layout: Layout, ratios: tuple[np.ndarray, np.ndarray], triples: list[np.ndarray], followers: list[np.ndarray]):
        """Empties ``triples``, as columns and tables together would take twice the memory."""
        self.layout = layout
        self.after_one, self.pairs = self._after_one(ratios[0], triples, followers)
        self.after_two, self.triples = self._after_two(ratios[1], triples)

    def _after_one(self, ratio: np.ndarray, triples: list[np.ndarray], followers: list[np.ndarray]) -> tuple[_Table, _Table]:
        """Backoff weights of single words, and probabilities of the words seen after them."""
        middle, _, word, n = triples
        history, follower, value = followers[0], followers[1], followers[2].view(float)
        counted = follower != RARE_WORDS

        whole = self.layout.pieces_of(middle) == 1
        first, second, pair_n = _added_up([middle[whole], word[whole]], n[whole])
        first, second = np.concatenate((first, history[counted])), np.concatenate((second, follower[counted]))
        pair_n = np.concatenate((pair_n, value[counted]))
        alone = np.where(second >= 0, 10 ** self.layout.known(second), 0.0)
        keys, place, (total, lower) = _sums(keyed(first), pair_n, alone)
        p = self._discounted(ratio, pair_n) / (total[place] + 1)
        rare, _ = _Table(keyed(history[~counted]), value[~counted]).find(keys)
        left = np.log10((1 - np.bincount(place, p, len(keys))) / (1 - lower - rare))
        return _Table(keys, left), _Table(keyed(first, second), np.log10(p))

    def _after_two(self, ratio: np.ndarray, triples: list[np.ndarray]) -> tuple[_Table, _Table]:
        """Backoff weights of pairs of words, and probabilities of the words seen after them."""
        middle, before, word, n = triples
        triples.clear()
        pairs, histories, whole = keyed(middle, word), keyed(middle, before), keyed(middle, before, word)
        del middle, before, word
        lower = 10 ** self.pairs.find(pairs)[0]
        del pairs
        keys, place, (total, lower) = _sums(histories, n, lower)
        del histories
        p = self._discounted(ratio, n) / (total[place] + 1)
        left = np.log10((1 - np.bincount(place, p, len(keys))) / (1 - lower))
        del n, place
        return _Table(keys, left), _Table(whole, np.log10(p))

    @staticmethod
    def _discounted(ratio: np.ndarray, n: np.ndarray) -> np.ndarray:
        return ratio[np.minimum(n, len(ratio) - 1).astype(np.int64)] * n

    def score(self, middle: np.ndarray, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each word, and which of them still lack that of a rare word by itself."""
        lacking = np.zeros(len(word), bool)
        score, found = self.triples.find(keyed(middle, before, word))
        left = np.flatnonzero(~found)
        score[left] = self.after_two.find(keyed(middle[left], before[left]))[0]
        pair, found = self.pairs.find(keyed(middle[left], word[left]))
        score[left] += pair
        left = left[~found]
        score[left] += self.after_one.find(keyed(middle[left]))[0] + np.where(word[left] >= 0, self.layout.known(word[left]), 0.0)
        lacking[left] = word[left] < 0
        return score, lacking


def _score(layout: Layout, ratios: tuple[np.ndarray, np.ndarray]) -> Callable:
    """Sums per text over each packed part; rows with a ``word`` are rare words to look up, and how many of them backed off."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, parts, bucket = None, {}, None
        for batch in batches:
            for i, row in enumerate(batch.itertuples(index=False)):
                if row.bucket != number:
                    number, parts, bucket = row.bucket, {}, None
                columns = unpack(row.packed, row.width, row.length)
                if row.kind == TOTALS:
                    texts, n, known, base = columns
                    yield pd.DataFrame({"doc_id": texts, "word": None, "n_tokens": n, "n_known": known, "copies": 1, "backed_off": 0,
                                        "base": base.view(float), "score": 0.0})
                    continue
                if row.kind != TEXTS:
                    parts[row.kind] = columns
                    del columns
                    continue
                if bucket is None:
                    nothing = np.zeros(0, np.int64)
                    bucket = Bucket(layout, ratios, parts.get(TRIPLES, [nothing] * 4), parts.get(FOLLOWERS, [nothing] * 3))
                    parts = {}
                middle, before, word, text, n = columns
                score, lacking = bucket.score(middle, before, word)
                first, place = grouped(text)
                yield pd.DataFrame({"doc_id": text[first], "word": None, "n_tokens": 0, "n_known": 0, "copies": 0, "backed_off": 0,
                                    "base": 0.0, "score": np.bincount(place, n * score, len(first))})
                rare = word < 0
                yield pd.DataFrame({"doc_id": text[rare], "word": word[rare], "n_tokens": n[rare], "n_known": 0, "copies": 0,
                                    "backed_off": (n * lacking)[rare], "base": 0.0, "score": 0.0})

    return run


def score_texts(documents: DataFrame, model: Model, passes: int = SCORING_PASSES) -> DataFrame:
    """Score every row of ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (seen in
    training), ``base_score`` (log10 probability by words alone, with one
    added to each count) and ``score`` (log10 probability by the model).  Null
    and empty texts have only the end token.  Equal rows give one result; different texts of one
    ``doc_id`` give their mean.  Rows without ``doc_id`` are left out.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "language-scores")
    documents = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sought(which: Column) -> DataFrame:
        return documents.where(which).mapInPandas(_triples(model.layout, True), PACKED)

    with using(spark, SETTINGS):
        for turn in range(passes):
            share = sought(F.pmod(F.xxhash64("doc_id"), F.lit(passes)) == turn)
            model.buckets.unionByName(share).repartition("bucket").sortWithinPartitions("bucket", "kind").mapInPandas(
                _score(model.layout, model.ratios),
                "doc_id long, word long, n_tokens long, n_known long, copies long, backed_off long, base double, score float",
            ).write.mode("append").parquet(folder)
    sums = spark.read.parquet(folder)
    unseen = -float(np.log10(model.tokens + model.vocabulary + 1))
    rare = sums.where("word is not null").select("doc_id", "word", "n_tokens", "backed_off").join(
        model.words.where("word < 0").select("word", "log_p"), "word", "left")
    log_p = F.coalesce("log_p", F.lit(unseen))
    rare = rare.select("doc_id", F.lit(0).alias("n_tokens"), F.when(F.col("log_p").isNotNull(), F.col("n_tokens")).otherwise(0).alias("n_known"),
                       F.lit(0).alias("copies"), (F.col("n_tokens") * log_p).alias("base"), (F.col("backed_off") * log_p).alias("score"))
    total = sums.where("word is null").select(rare.columns).unionByName(rare).groupBy("doc_id")
    return total.agg(*(F.sum(c).alias(c) for c in rare.columns[1:])).select(
        "doc_id", F.floor(F.col("n_tokens") / F.col("copies")).alias("n_tokens"), F.floor(F.col("n_known") / F.col("copies")).alias("n_known"),
        (F.col("base") / F.col("copies")).alias("base_score"), (F.col("score") / F.col("copies")).alias("score"))
