"""Prepare a corpus for training: five stages from raw documents to a weighted mix.

Every stage takes the documents that the one before it kept.  ``run`` writes
each stage's result to the shared folder, so a lost executor or a failed stage
never repeats the earlier ones.

Documents are told apart by ``doc_id``; rows without one are dropped.  Repeated
rows share their fate.  Every stage returns an empty table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import decontamination, language, mixing, ngram_join, toxicity
from accesslens.llm.queries import toxicity_labels
from accesslens.llm.text import WORD
from accesslens.session import scratch_path
from accesslens.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or any letter.

    Without a single labelled text there is nothing to tell languages by, and all documents stay.
    """
    samples = language.learn_samples(docs)
    if not samples:
        return docs
    predicted = language.identify_languages(docs, samples)
    known = predicted.where(F.col("lang_pred") != language.UNDETERMINED)
    return docs.join(known.select("doc_id"), "doc_id", "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; those without text are not."""
    labelled = docs.join(toxicity_labels(spark, sf_dir), "doc_id").select("doc_id", "text", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.learn(labelled))
    return docs.join(scored.where(F.col("score") < 0.5).select("doc_id"), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of similar texts; those without text are in none."""
    grouped = ngram_join.similar_texts(docs)
    return docs.join(grouped.where(F.col("doc_id") == F.col("component_id")).select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also a re-parameterised one."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix of sources uses, with the number of words it takes from each, repeats included.

    Documents without words can't add any and are left out; those without a source form a source of their own.
    """
    sized = docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"))
    plan = mixing.mix_sources(sized)[0].where("taken > 0").select("doc_id", "size", "source_size", "target", "taken")
    return docs.join(plan, "doc_id")


STAGES = [
    ("language", keep_identified),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    folder = scratch_path(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
