"""Language identification by cross-parsing entropy.

A sample of labelled text per language is indexed by a suffix automaton.  A
new text is parsed greedily into the longest phrases that occur in a
language's sample; the language that needs the fewest phrases, normalised by
the size of its sample, wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Bytes of labelled text per language that the automata are built from, and the number of texts they come from.
SAMPLE_BYTES = 40_000
SAMPLE_TEXTS = 40
#: Length of the pieces that stand for a text of which a sample can't hold all.
EXCERPT = 250
CHUNK = 1024
BATCH_BYTES = 16_000_000


def letters(text: Column) -> Column:
    """Lower-case letters and their marks with single spaces for everything else; empty without any letter or text."""
    return F.when(F.regexp_like(text, F.lit(r"\p{L}")), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))).otherwise("")


def spread_excerpt(text: bytes, size: int) -> bytes:
    """The whole text or, if it is longer than ``size``, pieces from all over it that have this size together."""
    if len(text) <= size:
        return text
    pieces = max(1, size // EXCERPT)
    starts = np.linspace(0, len(text) - size // pieces, pieces).astype(int)
    return b"".join(text[start: start + size // pieces] for start in starts)


def fair_shares(sizes: list[int], total: int) -> list[int]:
    """Shares of ``total`` for texts of these sizes: equal ones, but what short texts leave goes to the longer ones."""
    shares = [0] * len(sizes)
    for done, i in enumerate(sorted(range(len(sizes)), key=sizes.__getitem__)):
        shares[i] = min(sizes[i], total // (len(sizes) - done))
        total -= shares[i]
    return shares


def learn_samples(
    labelled: DataFrame, key: str = "doc_id", sample_bytes: int = SAMPLE_BYTES, sample_texts: int = SAMPLE_TEXTS
) -> dict[str, bytes]:
    """Sample of labelled text per language, from rows of ``key``, ``text`` and ``lang``.

    Up to ``sample_texts`` different texts per language are drawn by a hash of
    their key.  Together they give ``sample_bytes``: short ones all they have,
    long ones pieces from their whole length.  This bounds what reaches the
    driver, whatever the size of the table.  Rows without language or letters
    are not used.
    """
    texts = labelled.where(F.col("lang").isNotNull() & (F.trim("text") != ""))
    counts = {row["lang"]: row["n"] for row in texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return {}
    draw = F.xxhash64(F.col(key)).cast("double") / float(1 << 63) / 2 + 0.5
    wanted = F.lit(False)
    for lang, n in counts.items():
        wanted = wanted | ((F.col("lang") == lang) & (draw <= min(1.0, 3 * sample_texts / n)))

    def excerpts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[spread_excerpt(text.encode(), sample_bytes) for text in batch["text"]])

    rows = texts.where(wanted).select("lang", draw.alias("draw"), letters(F.col("text")).alias("text")).where("text != ''").mapInPandas(
        excerpts, "lang string, draw double, text binary").collect()
    samples: dict[str, bytes] = {}
    for lang in sorted(counts):
        own = [bytes(row["text"]) for row in sorted(rows, key=lambda row: row["draw"]) if row["lang"] == lang]
        chosen = list(dict.fromkeys(own))[:sample_texts]
        if chosen:
            shares = fair_shares([len(text) for text in chosen], sample_bytes)
            samples[lang] = b" ".join(spread_excerpt(text, share) for text, share in zip(chosen, shares, strict=True))
    return samples


class SuffixAutomaton:
    """All substrings of a sample as a dense table: state and symbol give the next state, 0 for none."""

    def __init__(self, sample: bytes) -> None:
        used = sorted(set(sample))
        self.symbol = np.zeros(256, np.int64)
        self.symbol[used] = np.arange(1, len(used) + 1)
        following: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for byte in sample:
            state = len(following)
            following.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at != -1 and byte not in following[at]:
                following[at][byte] = state
                at = link[at]
            if at != -1:
                target = following[at][byte]
                if length[at] + 1 == length[target]:
                    link[state] = target
                else:
                    copy = len(following)
                    following.append(dict(following[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    while at != -1 and following[at].get(byte) == target:
                        following[at][byte] = copy
                        at = link[at]
                    link[target] = link[state] = copy
            last = state
        unseen = len(following)  # a symbol that the sample lacks is a phrase of its own
        self.width = len(used) + 1
        table = np.zeros((unseen + 1, self.width), np.int32)
        for state, edges in enumerate(following):
            for byte, target in edges.items():
                table[state, self.symbol[byte]] = target
        table[0][table[0] == 0] = unseen
        self.start = table[0].copy()
        self.table = table.ravel()

    def phrases(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of longest-match phrases of each piece of ``data``; pieces are parsed side by side, longest first."""
        symbols = self.symbol[data]
        state = self.start[symbols[starts]]
        counts = np.ones(len(starts), np.int64)
        running = np.searchsorted(-lengths, -np.arange(1, int(lengths[0])), side="left")
        for i, n in enumerate(running, 1):
            symbol = symbols[starts[:n] + i]
            after = self.table[state[:n] * self.width + symbol]
            ended = after == 0
            counts[:n] += ended
            state[:n] = np.where(ended, self.start[symbol], after)
        return counts


@lru_cache(maxsize=1)
def _automata(samples: tuple[tuple[str, bytes], ...]) -> list[SuffixAutomaton]:
    """Kept by the worker process, so that its later tasks need not build them again."""
    return [SuffixAutomaton(sample) for _, sample in samples]


def phrase_rates(texts: list[bytes], samples: tuple[tuple[str, bytes], ...]) -> np.ndarray:
    """Normalised phrases per byte of each non-empty text (rows) for each language (columns).

    Texts are cut into pieces of ``CHUNK`` bytes, each a start of a new phrase.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    pieces = -(-sizes // CHUNK)
    owner = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + nth * CHUNK
    lengths = np.minimum(CHUNK, sizes[owner] - nth * CHUNK)
    order = np.argsort(-lengths, kind="stable")
    rates = np.empty((len(texts), len(samples)))
    for column, (automaton, (_, sample)) in enumerate(zip(_automata(samples), samples, strict=True)):
        counts = automaton.phrases(data, starts[order], lengths[order])
        rates[:, column] = np.bincount(owner[order], counts, len(texts)) * np.log2(len(sample) + 1) / sizes
    return rates


def identify_languages(documents: DataFrame, samples: dict[str, bytes], key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every text.

    ``score`` is how much fewer phrases the best language needs than the
    second best, from 0 to 1.  Texts that are null or have no letter get
    ``und`` and 0, as do all texts when there are no samples.  Equal rates go
    to the language that sorts first.  Other columns are left out.
    """
    learned = tuple(sorted(samples.items()))
    rows = documents.select(key, letters(F.col("text")).alias("text"))
    kind = rows.schema[key].dataType.simpleString()

    def judge(texts: list[bytes]) -> tuple[list[str], list[float]]:
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        lettered = [i for i, text in enumerate(texts) if text] if learned else []
        if lettered:
            rates = phrase_rates([texts[i] for i in lettered], learned)
            best = rates.argmin(axis=1)
            two = np.partition(rates, 1, axis=1)[:, :2] if len(learned) > 1 else np.column_stack([rates[:, 0] * 0, rates[:, 0]])
            for i, b, (low, high) in zip(lettered, best, two, strict=True):
                names[i], scores[i] = learned[b][0], float(1 - low / high)
        return names, scores

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text.encode() for text in batch["text"]]
            ends = np.cumsum([len(text) for text in texts]) // BATCH_BYTES
            names, scores = [], []
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                more_names, more_scores = judge([texts[i] for i in part])
                names += more_names
                scores += more_scores
            yield pd.DataFrame({key: batch[key], "lang_pred": names, "score": scores})

    return rows.mapInPandas(predict, f"`{key}` {kind}, lang_pred string, score double")
