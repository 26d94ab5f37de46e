"""The similarity join leaves no shuffle files behind and shuffles few sets."""

from __future__ import annotations

import os

from accesslens.llm.ngram_join import _verified, similar_texts
from accesslens.session import using


def _shuffle_files(spark):
    places = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    return {name for place in places for _, _, names in os.walk(place.getPath()) for name in names if name.startswith("shuffle_")}


def test_shuffle_files_are_deleted_as_steps_end(spark):
    texts = [(i, " ".join(f"w{(i // 3) * 50 + k}" for k in range(40)) + f" end{i}") for i in range(60)]
    before = _shuffle_files(spark)
    found = similar_texts(spark.createDataFrame(texts, "doc_id long, text string"))
    assert not _shuffle_files(spark) - before
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i // 3 * 3 for i, _ in texts}


def test_few_pairs_are_sent_to_the_sets(spark):
    sets = spark.createDataFrame([(i, list(range(i // 2 * 100, i // 2 * 100 + 9))) for i in range(6)], "doc_id long, shingles array<long>")
    pairs = spark.createDataFrame([(0, 1), (1, 2), (2, 3)], "a long, b long")
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        similar = _verified(pairs, sets)
        assert {tuple(r) for r in similar.collect()} == {(0, 1), (2, 3)}
        assert "BroadcastHashJoin [a#" in similar._jdf.queryExecution().executedPlan().toString()
