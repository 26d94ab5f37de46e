"""Benchmark items in long documents, wherever blocks of words begin and end."""

import random

import pytest

from accesslens.llm import decontamination

ITEM = "how many red apples does the old farmer sell at the small market when it rains"


@pytest.mark.parametrize("broadcast_rows", [decontamination.BROADCAST_ROWS, 0])
def test_items_are_found_at_any_place_of_a_long_text(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    draw = random.Random(2)
    filler = [draw.choice(["river", "stone", "cloud", "green"]) for _ in range(5000)]
    places = [0, 1000, 1015, 1020, 1023, 1024, 1025, 2040, 2048, 4999]
    rows = [(at, " ".join([*filler[:at], ITEM, *filler[at:]])) for at in places] + [(-1, " ".join(filler)), (-2, None), (-3, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, ITEM), (8, None)], "item_id long, text string")
    found = decontamination.find_leaks(documents, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first_word"], r["coverage"], r["same_values"]) for r in found) == [
        (at, 7, at, 1.0, True) for at in places]


def test_joined_names_of_all_earlier_blocks_count_as_words(spark):
    text = "we saw Mary Ann there and " * 1000 + ITEM
    found = decontamination.find_leaks(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                                       spark.createDataFrame([(7, ITEM)], "item_id long, text string")).collect()
    assert [r["first_word"] for r in found] == [6000]
