"""Every stage of the corpus pipeline on small made-up documents with odd rows among them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(draw, language, n=40):
    return " ".join(draw.choice(("the river ran under old bridges while", "der alte fluss lief unter den")[language].split()) + draw.choice("aeiou")
                    for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """100 plain documents; then null, empty, mark-only, toxic, nearly copied and leaking ones."""
    draw = random.Random(8)
    rows = [(i, sentence(draw, i % 2), ("en", "de")[i % 2], ("a", "b", None)[i % 3], 1) for i in range(100)]
    insult = "you awful grobnik."
    rows += [(100 + i, f"{sentence(draw, 0)}. {insult}", "en", "a", 1) for i in range(20)]
    long = [f"w{draw.randrange(9999)}" for _ in range(200)]
    item = " ".join(f"q{draw.randrange(9999)}" for _ in range(40))
    rows += [(200, None, None, None, None), (201, "", "en", "a", 0), (202, "́ 12", "en", "a", 4), (203, " ".join(long), "en", "a", 1),
             (204, " ".join([*long[:-1], "end"]), "en", "b", 1), (205, f"{sentence(draw, 0)} {item}", None, "b", 1), (0, rows[0][1], "en", "a", 1)]
    at = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{at}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i in range(115)] + [(200, 1, 1), (None, None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{at}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{at}/benchmark.parquet")
    return str(at)


DROPPED = {"language": {200, 201, 202}, "toxicity": set(range(100, 120)), "near_copies": {204}, "benchmark": {205}}


@pytest.mark.parametrize("name", DROPPED)
def test_stage_drops_only_what_it_should(spark, folder, name):
    stage = dict(pipeline.STAGES)[name]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert {r["doc_id"] for r in docs.select("doc_id").collect()} - {r["doc_id"] for r in kept.collect()} == DROPPED[name]
    assert kept.columns == docs.columns and kept.where("doc_id = 0").count() == 2
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_the_mix_takes_its_targets_and_no_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").dropDuplicates(["doc_id"])
    mixed = pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.where("text IS NULL OR text = '' OR taken <= 0").isEmpty()
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert row["taken"] == pytest.approx(row["target"], rel=0.1)
    assert pipeline.mix_to_weights(spark, docs.limit(0), folder).collect() == []


def test_documents_stay_when_no_language_is_labelled(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    assert pipeline.keep_identified(spark, docs, folder).count() == docs.count()


def test_all_stages_in_a_row(spark, folder):
    kept = {r["doc_id"] for r in pipeline.run(spark, folder).collect()}
    assert kept <= {*range(100), 203} and len(kept) > 60
