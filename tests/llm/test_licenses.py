"""Licence labels of statements, names and the licences' own words."""

import random

from pyspark.sql import functions as F

from accesslens.llm import licenses

GPL_NOTICE = ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the "
              "License, or (at your option) any later version.")
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that: "
LABELS = {
    "Her work was covered by MIT Technology Review": "",
    "She worked under MIT supervision": "",
    "Licensed under MIT.": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Released under the MIT licence": "mit",
    "under a Creative Commons Attribution-NoDerivatives 4.0 license": "cc-by-nd",
    "Licensed under Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
    "available under CC BY-NC-ND 3.0": "cc-by-nc-nd",
    "see https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    BSD + "1. notices are kept.": "bsd-2-clause",
    BSD + "neither the name of the owner nor of its contributors may be used to endorse or promote products": "bsd-3-clause",
    "redistribute it " + GPL_NOTICE: "gpl-3",
    "the share of commercial licensing grew": "",
}


def test_labels_of_statements_and_of_licence_texts(spark):
    found = licenses.scan_licenses(spark.createDataFrame([(text,) for text in LABELS], "text string"), key="text")
    labels = found.select("text", F.array_join(F.array_sort(F.array_distinct("detections.label")), ",")).collect()
    assert {text: label for text, label in labels} == LABELS


def test_detections_are_the_unbeaten_ones_of_a_direct_search(spark):
    draw = random.Random(4)
    kind = "id int, found array<struct<label:string,priority:int,first:int,last:int>>"
    rows = []
    for i in range(60):
        firsts = [draw.randrange(1 + 5 * i) for _ in range(i * 2)]
        rows.append((i, list({(draw.choice("ab"), draw.randrange(3), first, first + draw.randrange(9)) for first in firsts})))
    ordered = spark.createDataFrame(rows, kind).select("id", licenses.in_order(F.col("found")).alias("found"))
    result = ordered.select("id", licenses.unsuppressed(F.col("found"))).collect()

    def beaten(d, o):
        return o[2] <= d[2] and o[3] >= d[3] and (o[1], o[3] - o[2]) > (d[1], d[3] - d[2])

    expected = {i: {d for d in found if not any(beaten(d, o) for o in found)} for i, found in rows}
    assert {i: set(map(tuple, found)) for i, found in result} == expected


def test_every_statement_of_a_long_text_counts(spark):
    text = "Licensed under the MIT License. Some more words. " * 20_000
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [d["first"] for d in row["detections"]] == list(range(0, 160_000, 8))
    assert len(row["phrases"]) == 20_000 and row["phrases"][-1]["first"] == 159_993
