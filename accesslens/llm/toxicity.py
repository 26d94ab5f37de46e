"""Toxicity by multiple-instance learning.

Only whole documents are labelled.  Each sentence gets a probability from its
words; a document is toxic unless all of its sentences are clean (noisy-or).
Training this against document labels finds the sentences that explain them.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: Word starts of these lengths are features beside the whole word, for inflected and compound words.
STARTS = (4, 5, 6, 7)
TRAINING_DOCUMENTS = 8000
TRAINING_CHARS = 40_000_000
LEAST_DOCUMENTS = 4
#: Log-odds of a sentence without any known word; low, so that length alone never makes a text toxic.
CLEAN = -9.0
ROUNDS = 300
REMEMBERED = 400_000


class Model(NamedTuple):
    weights: dict[str, float]


def features(word: str) -> list[str]:
    """The word itself and its starts."""
    return [f"{word}$", *(word[:n] for n in STARTS if len(word) > n)]


def fit(texts: list[str], toxic: list[int], penalty: float = 2e-4, rate: float = 0.3) -> Model:
    """Fit feature weights so that noisy-or over sentences explains the labels.

    A fixed share of toxic labels is taken as noise that no sentence explains.
    Weights are kept non-negative and sparse by an L1 penalty.
    """
    seen, hits = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        found = {f for word in set(WORD.findall(text.lower())) for f in features(word)}
        seen.update(found)
        if label:
            hits.update(found)
    base = (sum(toxic) + 1) / (len(toxic) + 2)
    names = sorted(f for f, n in seen.items() if n >= LEAST_DOCUMENTS and hits[f] > 1.5 * base * n)
    if not names:
        return Model({})
    number = {f: i for i, f in enumerate(names)}
    del seen, hits
    column, sentence, owner = array("q"), array("q"), array("q")
    for i, text in enumerate(texts):
        for part in SENTENCE.findall(text.lower()):
            known = {number[f] for word in set(WORD.findall(part)) for f in features(word) if f in number}
            if known:
                column.extend(sorted(known))
                sentence.extend([len(owner)] * len(known))
                owner.append(i)
    column, sentence, owner = (np.frombuffer(x, np.int64) if x else np.zeros(0, np.int64) for x in (column, sentence, owner))
    label = np.array(toxic, float)
    noise = 0.02
    weights, mean, square = np.zeros(len(names)), np.zeros(len(names)), np.zeros(len(names))
    for step in range(1, ROUNDS + 1):
        logit = np.clip(np.bincount(sentence, weights[column], len(owner)) + CLEAN + 4 * max(0, 1 - step / 100), -30, 30)
        chance = 1 / (1 + np.exp(-logit))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(texts))) * (1 - noise)
        pull = np.where(label > 0, clean / np.maximum(1 - clean, 1e-9), -1.0)  # of the log-likelihood, by a sentence's logit / chance
        slope = np.bincount(column, (pull[owner] * chance)[sentence], len(names)) / len(texts)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        scale = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weights = np.maximum(0, weights + scale * (mean / (1 - 0.9**step) - penalty))
    return Model({f: float(w) for f, w in zip(names, weights, strict=True) if w > 1e-3})


def learn(labelled: DataFrame, key: str = "doc_id", documents: int = TRAINING_DOCUMENTS, chars: int = TRAINING_CHARS) -> Model:
    """Fit on rows of ``key``, ``text`` and ``toxic``, drawn by a hash of the key.

    About ``documents`` rows at most are drawn, and fewer if their texts would
    exceed about ``chars`` characters together; this bounds what reaches the
    driver.  Texts are used whole, since a label can rest on any sentence.
    Rows without text or label are not used.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("toxic").isNotNull())
    draw = F.xxhash64(F.col(key)).cast("double") / float(1 << 63) / 2 + 0.5
    share = min(1.0, documents / max(1, usable.count()))
    # Only the texts of drawn rows are measured, so that a join before this moves no others.
    drawn_chars = usable.where(draw <= share).agg(F.sum(F.length("text"))).first()[0] or 0
    share *= min(1.0, chars / max(1, drawn_chars))
    rows = usable.where(draw <= share).select(key, "text", F.col("toxic").cast("int"))
    drawn = sorted(rows.collect(), key=lambda row: str(row[key]))
    return fit([row["text"] for row in drawn], [row["toxic"] for row in drawn])


def judge_text(text: str, remembered: dict[str, float], weights: dict[str, float]) -> tuple[float, list[dict]]:
    """Chance that a text is toxic, and its sentences with a chance of a half or more."""
    clean, offending = 1.0, []
    for match in SENTENCE.finditer(text):
        total = 0.0
        for word in set(WORD.findall(match[0].lower())):
            weight = remembered.get(word)
            if weight is None:
                weight = remembered[word] = sum(weights.get(f, 0.0) for f in features(word))
            total += weight
        if total > 0:
            chance = 1 / (1 + np.exp(-min(30.0, total + CLEAN)))
            clean *= 1 - chance
            if chance >= 0.5:
                offending.append({"start": match.start(), "end": match.end(), "score": float(chance)})
    return 1 - clean, offending


def score_toxicity(documents: DataFrame, model: Model, key: str = "doc_id") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``sentences``, the offending ones with their place in the text.

    Null and empty texts score 0 and have no offending sentences.  Repeated
    rows are scored each; other columns are left out.
    """
    rows = documents.select(key, F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema[key].dataType.simpleString()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        remembered: dict[str, float] = {}
        for batch in batches:
            found = []
            for text in batch["text"]:
                found.append(judge_text(text, remembered, model.weights))
                if len(remembered) > REMEMBERED:
                    remembered.clear()
            yield pd.DataFrame({key: batch[key], "score": [s for s, _ in found], "sentences": [x for _, x in found]})

    return rows.mapInPandas(score, f"`{key}` {kind}, score double, sentences array<struct<start:int,end:int,score:double>>")
