"""Runs of repeated words against a direct search, and for odd texts."""

from __future__ import annotations

import random

import pytest

from accesslens.llm import periodic_runs
from accesslens.llm.queries import repetition_digests


def brute_runs(words, least_length=24, least_periods=3):
    """Every stretch of which no neighbour keeps the period, tried for all periods from the smallest."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_length, least_periods * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts():
    draw = random.Random(5)
    texts = []
    for i in range(120):
        words = [draw.choice("abcdefg"[: draw.randint(1, 7)]) for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            unit = [draw.choice("abc") for _ in range(draw.randint(1, 12))]
            words += (unit * draw.randint(1, 9))[: draw.randint(1, 90)]
        texts.append(words)
    return texts


@pytest.mark.parametrize("at_once", [60, 150_000])
def test_runs_equal_a_direct_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(periodic_runs, "LOOKED_UP_AT_ONCE", at_once)
    texts = made_up_texts()
    coded = [[w.encode() for w in words] for words in texts]
    for lengths in ((24, 3), (6, 2), (5, 4)):
        got = periodic_runs.runs_of_texts(coded, *lengths)
        want = [(i, *run) for i, words in enumerate(texts) for run in brute_runs(words, *lengths)]
        assert got == want
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    for row in periodic_runs.find_runs(rows).collect():
        words = texts[row["doc_id"]]
        runs = brute_runs(words)
        assert [tuple(r) for r in row["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_texts(spark):
    long_unit = [f"w{i}" for i in range(20_000)]
    rows = [(1, None, 0), (2, "", 0), (3, " \n\t ", 0), (4, "one two", 0), (4, "one two", 0), (None, "été " * 30, 0), (6, "x " * 50_000, 0),
            (7, " ".join(long_unit * 4), 0)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {row["doc_id"]: row for row in periodic_runs.find_runs(texts).collect()}
    assert [found[i]["runs"] for i in (1, 2, 3, 4)] == [[]] * 4
    assert [found[i]["collapsed"] for i in (1, 2, 3, 4, None, 6)] == ["", "", "", "one two", "été", "x"]
    assert [tuple(r) for r in found[6]["runs"]] == [(0, 50_000, 1)]
    assert [tuple(r) for r in found[7]["runs"]] == [(0, 80_000, 20_000)]
    assert periodic_runs.find_runs(texts).count() == len(rows)
    assert periodic_runs.find_runs(texts.limit(0)).collect() == []


def test_the_most_repetitive_run_is_reported(spark):
    """Of equally repetitive runs the first counts; texts without runs have none."""
    text = " ".join(["a b c d"] * 8 + ["stop"] + ["e f g h"] * 8 + ["stop"] + ["i j k l m n o p q"] * 3)
    texts = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, none = repetition_digests(texts).orderBy("doc_id").collect()
    assert (one["n_runs"], one["start"], one["length"], one["period"], one["exponent_milli"]) == (3, 0, 32, 4, 8000)
    assert (none["n_runs"], none["start"], none["exponent_milli"]) == (0, None, None)
    assert none["runs_sha256"] == none["collapsed_sha256"]
