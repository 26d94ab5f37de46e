"""The language model against a direct computation of Katz backoff on small texts."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from accesslens.llm import language_model
from accesslens.session import using

END = "</end>"


class DirectModel:
    """Counts in dictionaries; ``p`` backs off one word at a time."""

    def __init__(self, texts):
        self.counts = [None, Counter(), Counter(), Counter()]
        for text in texts:
            words = ["<start>"] * 2 + (text or "").lower().split() + [END]
            for i in range(2, len(words)):
                for size in (1, 2, 3):
                    self.counts[size][tuple(words[i - size + 1: i + 1])] += 1
        self.histories = [None, None, Counter(), Counter()]
        self.ratios = [None, None]
        for size in (2, 3):
            for words, n in self.counts[size].items():
                self.histories[size][words[:-1]] += n
            self.ratios.append(language_model.discounts(Counter(self.counts[size].values())))
        self.tokens, self.vocabulary = self.counts[1].total(), len(self.counts[1])

    def p(self, *words):
        size = len(words)
        n = self.counts[size][words]
        if size == 1:
            return (n + 1) / (self.tokens + self.vocabulary + 1)
        history = self.histories[size][words[:-1]]
        if n:
            return self.ratios[size].get(n, 1.0) * n / (history + 1)
        if not history:
            return self.p(*words[1:])
        after = [w for w in self.counts[size] if w[:-1] == words[:-1]]
        return (1 - sum(self.p(*w) for w in after)) / (1 - sum(self.p(*w[1:]) for w in after)) * self.p(*words[1:])

    def log_p(self, text):
        words = ["<start>"] * 2 + (text or "").lower().split() + [END]
        return sum(math.log10(self.p(*words[i - 2: i + 1])) for i in range(2, len(words)))


@pytest.fixture(scope="module")
def texts():
    """One word is a third of all; many words occur once."""
    draw = random.Random(3)
    words = ["the"] * 12 + list("abcdefgh") * 2 + [f"rare{i}" for i in range(8)]
    return [" ".join(draw.choice(words) for _ in range(draw.randrange(30))) for _ in range(60)] + ["the the the the", "", None, "once only here"]


@pytest.mark.parametrize("bucket_tokens", [language_model.BUCKET_TOKENS, 60])
def test_scores_equal_direct_backoff(spark, texts, bucket_tokens):
    direct = DirectModel(texts)
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), bucket_tokens=bucket_tokens)
    assert (model.tokens, model.vocabulary) == (direct.tokens, direct.vocabulary)
    assert (model.layout.pieces.max() > 1) == (bucket_tokens == 60)
    asked = texts + ["new words here", "the a unseen b the", "once the only A", "rare1 rare2 rare3 once only"]
    rows = language_model.score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()
    assert len(rows) == len(asked)
    for row in rows:
        words = (asked[row["doc_id"]] or "").lower().split() + [END]
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum((w,) in direct.counts[1] for w in words))
        assert row["base_score"] == pytest.approx(sum(math.log10(direct.p(w)) for w in words))
        assert row["score"] == pytest.approx(direct.log_p(asked[row["doc_id"]]))


def test_probabilities_after_each_history_sum_to_one(spark, texts):
    direct = DirectModel(texts)
    vocabulary = [w for w, in direct.counts[1]] + ["unseen"]
    for history in [("the", "the"), ("the", "a"), ("a", "unseen"), ("rare1", "the"), ("once", "only"), ("unseen", "unseen")]:
        assert sum(direct.p(*history, w) for w in vocabulary) == pytest.approx(1)

    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), bucket_tokens=60)
    words = [w for w in vocabulary if w != END]
    # Texts that differ in their last word only; the end after each is taken off again by the direct model.
    asked = [f"the a {w}" for w in words] + ["the a"]
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(
        spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()}
    before = math.log10(direct.p("<start>", "<start>", "the")) + math.log10(direct.p("<start>", "the", "a"))
    total = sum(10 ** (scores[i] - before - math.log10(direct.p("a", w, END))) for i, w in enumerate(words))
    assert total + 10 ** (scores[len(words)] - before) == pytest.approx(1)


def test_large_packed_rows_reach_python_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"bytes": [int(batch["packed"].str.len().sum())]})

    rows = spark.range(0, 40, 1, 1).select(F.encode(F.repeat(F.lit("x"), 1_000_000), "utf-8").alias("packed"))
    with using(spark, language_model.SETTINGS):
        seen = [r[0] for r in rows.mapInPandas(sizes, "bytes long").collect()]
    assert sum(seen) == 40_000_000 and max(seen) <= 6_000_000


def test_triples_are_given_up_while_a_bucket_is_built():
    n, draw = 200_000, np.random.default_rng(5)
    nothing, ratios = np.zeros(0, np.int64), (np.full(9, 0.5),) * 2
    layout = language_model.Layout(nothing.view(np.uint64), nothing, np.zeros(0), nothing, 1)
    packed = language_model.pack([draw.integers(-n, 0, n), draw.integers(-n, 0, n), np.arange(-n, 0), np.ones(n, np.int64)])
    rows = pd.DataFrame([(0, language_model.TRIPLES, 4, n, packed), (0, language_model.TEXTS, 5, 1, language_model.pack([np.full(1, -1)] * 5))],
                        columns=["bucket", "kind", "width", "length", "packed"])
    tracemalloc.start()
    try:
        found = pd.concat(language_model._score(layout, ratios)(iter([rows])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 2
    assert peak < 5.5 * 32 * n  # four columns of 8 bytes
