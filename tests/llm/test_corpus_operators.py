"""Corpus operators on small made-up texts, against direct computations and for odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from accesslens.llm import (
    decontamination, fingerprints, language, language_model, licenses, mixing, ngram_join, toxicity, url_filter, warc,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, score double"


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, symbol-only, very long and repeated texts, with a column that clashes with results."""
    rows = [(1, None, None, None, 1.0), (2, "", "en", "a", None), (3, " \n\t", "en", "a", 1.0), (4, "%%% 123 !", "fr", None, 1.0),
            (5, "word " * 50_000, "en", "b", 1.0), (6, "same words here", "en", "b", 1.0), (7, "same words here", "en", "b", 1.0)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(texts):
    sets = {i: shingles(text) for i, text in texts.items()}
    component = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if a < b and both and 5 * both >= 4 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in texts}


@pytest.mark.parametrize("frequent", [2, 30])
def test_similarity_join_equals_brute_force(spark, monkeypatch, frequent):
    """Also where nearly all shingles count as frequent, so that combinations, hubs and blocks do the work."""
    monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_join, "HUBS", 2)
    draw = random.Random(3)
    word = lambda: f"w{draw.randrange(3000)}"
    texts = {}
    for base in range(4):
        original = [word() for _ in range(60 + 40 * base)]
        for i in range(12):
            copy = [w if draw.random() > 0.012 * (i % 4) else word() for w in original]
            texts[100 * base + i] = " ".join(copy)
    texts |= {900: "A b", 901: "a  B", 902: "", 903: None}
    got = ngram_join.similar_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row[0]: (row[1], row[2]) for row in got} == brute_components(texts)


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block")], "host string, path string, verdict string")
    urls = ["http://WWW.a.org/xy?q", "http://ba.org/x", "http://a.org", None, "a.org/x", "http://a.org/x", "http://a.org/x"]
    pages = spark.createDataFrame(list(enumerate(urls[:-1])) + [(5, urls[-1])], "page_id long, url string")
    got = sorted(map(tuple, url_filter.judge_urls(pages, rules).collect()), key=str)
    assert got == [(0, "www.a.org", "/xy", "a.org/x", "block"), (1, "ba.org", "/x", "org/", "allow"), (2, "a.org", "", None, "allow"),
                   (3, "", "", None, "allow"), (4, "", "", None, "allow"), (5, "a.org", "/x", "a.org/x", "block"),
                   (5, "a.org", "/x", "a.org/x", "block")]


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "abc"[i % 3] if i % 10 else None, 1 + i % 7) for i in range(3000)] + [(5000, "a", 0), (5000, "a", 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing.mix_sources(sized)[0].collect()
    assert len(plan) == len(rows)
    assert all(row["taken"] <= 3 * row["size"] for row in plan)
    for source in ("a", "b", "c", None):
        own = [row for row in plan if row["source"] == source]
        assert abs(sum(row["taken"] for row in own) - own[0]["target"]) < 0.02 * own[0]["target"] + 10
    assert sorted(map(str, plan)) == sorted(map(str, mixing.mix_sources(sized)[0].collect()))


def test_small_sources_meet_their_target_in_a_large_mix(spark):
    small = {"b": 100, "c": 500, "d": 1000, "e": 2100, "f": 5000, "g": 1}
    rows = [(i, "a", 5_000_000) for i in range(1000)]
    rows += [(10_000 * k + i, source, size // n) for k, (source, size) in enumerate(small.items(), 1)
             for n in [min(size, 10)] for i in range(n)]
    plan, slots = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    sums = plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(sums) == 7
    assert all(abs(row["taken"] - row["target"]) <= 0.01 * row["target"] for row in sums)
    assert {row["source"]: row["taken"] for row in sums if row["source"] != "a"} == {s: 3 * n for s, n in small.items()}
    in_slots = {row["source"]: row["n"] for row in slots.groupBy("source").agg(F.sum("block_words").alias("n")).collect()}
    assert in_slots == {row["source"]: row["taken"] for row in sums}


def test_leaks_with_changed_numbers_need_consistent_slots(spark):
    item = "a shop sells 12 apples every day and 12 pears every week so how many"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    texts = [item, "Well, " + item.replace("12", "35"), item.replace("12", "35", 1), "nothing of the kind", None]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    assert {(row["doc_id"], row["same_values"]) for row in found.collect()} == {(0, True), (1, False)}


def test_leaks_are_found_across_inserted_words_and_longer_names(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(400)]
    short = words[:44]
    inserted = short[:11] + ["really"] + short[11:22] + ["very"] + short[22:33] + ["quite", "so"] + short[33:]
    named = [w if i % 11 != 5 else "Tom" for i, w in enumerate(words[350:394])]
    benchmark = spark.createDataFrame(
        [(1, " ".join(short)), (2, " ".join(named)), (3, " ".join(words[50:350]))], "item_id long, text string")
    texts = [" ".join(inserted), "we met Mary Ann. " + " ".join(named).replace("Tom", "Mary Ann"), "text " * 3000 + " ".join(words[100:180]) + " goes on",
             " ".join(short[:8] + ["other"] * 30), " ".join(short + short)]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    assert sorted((r["doc_id"], r["item_id"], r["first_word"], round(r["coverage"], 2), r["same_values"]) for r in found.collect()) == [
        (0, 1, 0, 1.0, True), (1, 2, 4, 1.0, False), (2, 3, 2950, 0.27, True), (4, 1, 0, 1.0, True), (4, 1, 44, 1.0, True)]


def test_items_of_mostly_numbers_are_found_verbatim(spark):
    table = "3 14 15 92 65 35 89 79 32 38 46 26"
    benchmark = spark.createDataFrame([(1, "Compute 12 * 15 + 3"), (2, table)], "item_id long, text string")
    texts = ["Please compute 12 * 15 + 3 now", "Please compute 13 * 15 + 3 now", f"figures {table} end", table.replace("5", "6")]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 1.0, True), (2, 2, 1, 1.0, True)]


def test_license_phrases_and_suppression(spark):
    text = "Under the MIT License. Licensed under the Apache License, Version 2.0; under the mit license"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["n_words"] == 16
    assert sorted((p["label"], p["first"]) for p in row["phrases"]) == [("apache-2", 7), ("mit", 0), ("mit", 12)]
    assert {d["label"] for d in row["detections"]} == {"mit", "apache-2"}
    assert sum(d["label"] == "apache-2" for d in row["detections"]) == 1


def test_every_known_licence_is_found_without_other_words_on_licensing(spark):
    names = {
        "mit": "MIT License", "apache-1.1": "Apache 1.1", "apache-2": "Apache 2.0", "gpl-2": "GPL v2", "gpl-3": "GPL v3",
        "lgpl-2.1": "GNU LGPL 2.1", "lgpl-3": "LGPLv3", "agpl-3": "AGPL 3.0", "gfdl-1.3": "GNU Free Documentation License 1.3",
        "bsd-2-clause": "2-clause BSD", "bsd-3-clause": "new BSD", "isc": "ISC License", "zlib": "zlib License",
        "mpl-1.1": "Mozilla Public License 1.1", "mpl-2": "MPL 2.0", "epl-1": "Eclipse Public License 1.0",
        "epl-2": "Eclipse Public License 2.0", "eupl-1.2": "EUPL 1.2", "cddl-1": "CDDL 1.0", "artistic-2": "Artistic License 2.0",
        "bsl-1": "Boost Software License 1.0", "ofl-1.1": "SIL Open Font License 1.1", "odbl-1": "Open Database License",
        "wtfpl": "WTFPL", "unlicense": "Unlicense", "cc0": "CC0", "cc-by": "Creative Commons Attribution 4.0",
        "cc-by-sa": "Creative Commons Attribution-ShareAlike 4.0", "cc-by-nd": "CC BY-ND 4.0",
        "cc-by-nc": "Creative Commons Attribution-NonCommercial 4.0", "cc-by-nc-sa": "CC BY-NC-SA", "cc-by-nc-nd": "CC BY-NC-ND",
        "public-domain": "public domain",
    }
    assert set(names) | {"postgresql"} == {rule.label for rule in licenses.signature_rules()}
    ways = ["Released under the {}", "distributed under {}", "dedicated to the {}", "subject to {}", "Governed by the {}", "Under {}"]
    texts = [(label, way.format(name)) for label, name in names.items() for way in ways]
    found = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert len(found) == len(texts)
    assert [r for r in found if r["doc_id"] not in {d["label"] for d in r["detections"]}] == []


def test_language_model_sums_to_one_and_prefers_its_corpus(spark):
    texts = spark.createDataFrame([("a b a b a c",), ("a b c",), (None,)], "text string")
    model = language_model.train(texts)
    rows = {row["doc_id"]: row for row in language_model.score_texts(
        spark.createDataFrame([(1, "a b"), (2, "b z"), (3, None)], "doc_id long, text string"), model).collect()}
    assert (model.tokens, model.vocabulary) == (12, 4)
    assert [(rows[i]["n_tokens"], rows[i]["n_known"]) for i in (1, 2, 3)] == [(3, 3), (3, 2), (1, 1)]
    repeated = language_model.score_texts(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string"), model)
    assert [row.asDict() for row in repeated.collect()] == [rows[1].asDict()]
    vocabulary = ["a", "b", "c", "unseen"]
    ends = spark.createDataFrame([(0, "a")] + [(i + 1, f"a {w}") for i, w in enumerate(vocabulary)], "doc_id long, text string")
    assert all(row["score"] < 0 for row in language_model.score_texts(ends, model).collect())


def test_language_model_knows_bigrams_seen_once(spark):
    model = language_model.train(spark.createDataFrame([("x y",), ("q r",)], "text string"))
    scores = {row["doc_id"]: row for row in language_model.score_texts(
        spark.createDataFrame([(1, "x y"), (2, "x r")], "doc_id long, text string"), model).collect()}
    assert scores[1]["base_score"] == pytest.approx(scores[2]["base_score"])
    assert scores[1]["score"] > scores[2]["score"] + 0.1


def test_languages_and_toxicity_from_labels(spark):
    draw = random.Random(1)
    speak = lambda words: " ".join(draw.choice(words) for _ in range(40))
    known = {"aa": ["baka", "tiko", "rumo"], "bb": ["schlenz", "wurgt", "pflim"]}
    rows = [(i, speak(known[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    samples = language.learn_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "Tiko baka"), (2, "wurgt!"), (3, "42"), (4, None)], "doc_id long, text string")
    assert [row["lang_pred"] for row in language.identify_languages(asked, samples).orderBy("doc_id").collect()] == ["aa", "bb", "und", "und"]
    texts = [f"{speak(known['aa'])}. {'you grubble' if i % 3 == 0 else 'rumo'}. {speak(known['bb'])}" for i in range(120)]
    model = toxicity.fit(texts, [int(i % 3 == 0) for i in range(120)])
    asked = spark.createDataFrame([(1, "Tiko. You grubble! Baka."), (2, "Tiko baka. " * 2000), (3, None)], "doc_id long, text string")
    scored = {row["doc_id"]: row for row in toxicity.score_toxicity(asked, model).collect()}
    assert scored[1]["score"] > 0.5 > scored[2]["score"] and scored[3]["score"] == 0
    assert [(s["start"], s["end"]) for s in scored[1]["sentences"]] == [(5, 17)]


def test_derivative_records_link_to_their_response(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\n\r\n<p>One &amp; two<script>x</script><p>three"
    sources = spark.createDataFrame([("<r1>", "http://a/", "2026-01-01T00:00:00Z", block), ("<r2>", None, None, None)],
                                    "record_id string, target_uri string, date string, block binary")
    rows = {(row["source_id"], row["record_type"]): row for row in warc.derive_records(sources).collect()}
    text = rows["<r1>", "conversion"]
    assert bytes(text["block"]).decode() == "One & two\nthree"
    headers = {h["name"]: h["value"] for h in text["headers"]}
    assert headers["WARC-Refers-To"] == "<r1>" and headers["WARC-Concurrent-To"] == rows["<r1>", "metadata"]["record_id"]
    assert b"source-header-X-A: 1" in bytes(rows["<r1>", "metadata"]["block"])
    assert rows["<r2>", "conversion"]["source_payload_digest"] == warc.digest(b"")


def test_fingerprints_of_equal_and_unlike_texts(spark):
    draw = random.Random(2)
    texts = [" ".join(f"w{draw.randrange(400)}" for _ in range(60)) for _ in range(40)]
    documents = spark.createDataFrame(list(enumerate([*texts, texts[0], None])), "doc_id long, text string")
    prints = {row[0]: row[1] for row in fingerprints.fingerprint(documents, fingerprints.lexicon(documents), ["doc_id"], []).collect()}
    assert prints[0] == prints[40] != prints[1] and set(prints[41]) == {"-", "."}
    following = fingerprints.next_keys(documents, "doc_id").collect()
    assert {row[0]: row[1] for row in following} == {i: (i + 1) % 42 for i in range(42)}


def test_one_far_key_leaves_ranges_even(spark):
    keys = [*range(1000), 10**15]
    rows = spark.createDataFrame([(k,) for k in keys], "doc_id long")
    bounds = fingerprints.range_bounds(rows, "doc_id", 8)
    sizes = rows.groupBy(fingerprints.range_of(F.col("doc_id"), bounds).alias("range")).count().collect()
    assert len(sizes) == 8 and max(row["count"] for row in sizes) < 150
    assert dict(map(tuple, fingerprints.next_keys(rows, "doc_id").collect())) == dict(zip(keys, keys[1:] + keys[:1]))


def test_odd_and_empty_tables(odd, empty):
    samples = language.learn_samples(odd)
    for documents, n in ((odd, 7), (empty, 0)):
        assert licenses.scan_licenses(documents).count() == n
        assert language.identify_languages(documents, samples).count() == n
        assert toxicity.score_toxicity(documents, toxicity.Model({})).count() == n
        assert ngram_join.similar_texts(documents).count() == n
        sized = documents.select("doc_id", "source", F.length("text").alias("size"), "score")
        assert mixing.mix_sources(sized)[0].count() == n
        assert language_model.score_texts(documents, language_model.train(documents)).count() == n
        assert fingerprints.next_keys(documents, "doc_id").count() == n
        assert decontamination.find_leaks(documents, documents.withColumnRenamed("doc_id", "item_id").limit(0)).count() == 0


def test_learning_reads_whole_texts(spark):
    """A sentence far into a long text, and a language of which there are only two long texts."""
    filler = "all is well here. " * 2000
    rows = [(i, filler + ("you awful grobnik." if i % 3 == 0 else "you kind friend."), int(i % 3 == 0)) for i in range(60)]
    model = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert toxicity.judge_text("you awful grobnik.", {}, model.weights)[0] > 0.5 > toxicity.judge_text("you kind friend.", {}, model.weights)[0]
    texts = [(1, "ab " * 30_000 + "cd " * 30_000, "x"), (2, "ef " * 9_000, "x"), (3, "gh", "y")]
    samples = language.learn_samples(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    assert abs(len(samples["x"]) - language.SAMPLE_BYTES) < 500 and all(w in samples["x"] for w in (b"ab ab", b"cd cd", b"ef ef"))
    assert samples["y"] == b"gh"


def test_marks_are_no_letters_and_only_ascii_hosts_are_folded(spark):
    asked = spark.createDataFrame([(1, "\u0301\u0302 12"), (2, "\u0301a")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language.identify_languages(asked, {"x": b"a b"}).orderBy("doc_id").collect()] == ["und", "x"]
    pages = spark.createDataFrame([(1, "http://\u00c9COLE.Org/A")], "page_id long, url string")
    rules = spark.createDataFrame([("org", "/A", "block")], "host string, path string, verdict string")
    assert tuple(url_filter.judge_urls(pages, rules).first())[1:] == ("\u00c9cole.org", "/A", "org/A", "block")
