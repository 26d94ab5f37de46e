"""The corpus operators applied to whole tables of a folder.

Each function takes ``(spark, folder)`` and returns one row per document or
page with the figures a reader needs to judge the operator's result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import (
    clustering, credentials, decontamination, fingerprints, language, language_model, licenses, mixing, ngram_join, periodic_runs,
    toxicity, url_filter,
)
from accesslens.llm.text import WORD, fold
from accesslens.sources.tables import read_table

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, winning rule and verdict of every crawled page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, folder, "pages"), rules)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources to their target weights takes."""
    sized = read_table(spark, folder, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    return mixing.mix_sources(sized)[0]


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, of an edited copy of it, and their likeness.

    The edited copy has its last quarter replaced by the start of the next
    document, which shows how well fingerprints survive a large edit while
    unrelated neighbours stay apart.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = documents.repartition("doc_id")
    sized = documents.select("doc_id", F.length("text").alias("n_chars"))
    following = fingerprints.next_keys(sized, "doc_id")
    wanted = sized.join(following, "doc_id").select(
        F.col("doc_id").alias("_id"), F.col("next_key").alias("doc_id"), F.floor(F.col("n_chars") / 4).cast("int").alias("n_new")
    )
    heads = texts.join(wanted, "doc_id").select(
        F.col("_id").alias("doc_id"), F.col("doc_id").alias("next_id"), "n_new",
        F.expr("substring(text, 1, n_new)").alias("head"),
    )
    n_chars = F.length("text")
    edited = F.concat(F.expr("substring(text, 1, length(text) - n_new)"), F.col("head"))
    both = texts.join(heads, "doc_id").select(
        "doc_id", "next_id", n_chars.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text")),
                          F.struct(F.lit(True).alias("is_edited"), edited.alias("text")))).alias("version"),
    ).select("doc_id", "next_id", "n_chars", "edited_sha256", "version.*")
    terms = fingerprints.lexicon(documents)
    printed = fingerprints.fingerprint(both, terms, ["doc_id", "is_edited"], ["next_id", "n_chars", "edited_sha256"])
    paired = printed.groupBy("doc_id").agg(
        *(F.max(c).alias(c) for c in ("next_id", "n_chars", "edited_sha256")),
        F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited_fingerprint"),
    )
    neighbours = printed.where(~F.col("is_edited")).select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return paired.join(neighbours, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document: where the known phrases stand, and all labels found."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    base, more = F.col("phrases.label"), F.col("detections.label")
    certainty = F.coalesce(F.array_max("detections.priority") / 100, F.lit(0.0))
    return found.select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").cast("long").alias("first_word"),
        F.array_max("phrases.first").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_distinct(F.concat(base, more))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(certainty).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other numbers, names or units."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    samples = language.learn_samples(documents.where(fold(F.col("doc_id"), 5) != 0))
    predicted = language.identify_languages(documents, samples)
    return predicted.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score")


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One ``toxic`` label per labelled document; 1 where labels disagree."""
    return read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document with its worst sentences; a fifth of the documents is held out from learning."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labelled = documents.where(fold(F.col("doc_id"), 5) != 0).join(toxicity_labels(spark, folder), "doc_id")
    scored = toxicity.score_toxicity(documents, toxicity.learn(labelled))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by near-equal wording."""
    return ngram_join.similar_texts(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of the corpus; a seventh of the documents is held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 7) == 2
    model = language_model.train(documents.where(~held_out))
    return language_model.score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding of 64 finite numbers after three rounds, with how tight the clusters are.

    Components count in steps of 1/64.  The first centroids are 16 vectors
    drawn by a hash of their ids.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").where((F.size("embedding") == 64) & sound).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    draw = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(16).collect()
    members, centroids = clustering.cluster_vectors(vectors, [row["vector"] for row in first], rounds=3)
    inertia = {row["cluster"]: row["inertia"] for row in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), ",".join(map(str, c))) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid string")
    return members.join(F.broadcast(described), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets left in every document: counts of the plain kinds, and the places of all."""
    found = credentials.find_secrets(read_table(spark, folder, "documents"))
    plain = ["assign", "access", "hex"]

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in plain),
        F.sha2(places(F.filter("spans", lambda s: s["kind"].isin(plain))), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"),
    )


def repetition_digests(texts: DataFrame) -> DataFrame:
    """Number of runs of every text, its most repetitive one, and digests of all runs and of the collapsed text."""
    found = periodic_runs.find_runs(texts)
    run = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("_run", run).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_run.start")).alias("start"), F.col("_run.length").alias("length"),
        (-F.col("_run.period")).alias("period"), F.expr("1000 * _run.length div -_run.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
