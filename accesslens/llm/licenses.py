"""Find licence statements in texts with ordered signature rules.

Texts are reduced to lower-case words joined by single spaces.  A text is
tried only against the rules whose own keywords it holds: one of the licence's
name and one of the way to state it.  Where detections overlap, one that lies
inside another of higher priority is suppressed.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.text import ascii_lower

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Marks the first word of a match; a control character, so that it cannot be part of a word.
MATCH_MARK = "\x01"

#: Phrases whose exact words name a licence.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)


class Licence(NamedTuple):
    label: str
    keyword: str  # text that every form of the name holds; a leading space starts a word
    name: str  # regular expression over the words of the name
    certain: bool = True  # false for names of other things too, which only count after words that speak of licensing


V1, V2, V3 = "(?: version| v)? ?v?1(?: 0)?", "(?: version| v)? ?v?2(?: 0)?", "(?: version| v)? ?v?3(?: 0)?"
LICENCES = (
    Licence("mit", " mit", "mit(?: expat)? licen[cs]e"),
    Licence("mit", " mit", "mit", certain=False),
    Licence("apache-1.1", " apache", "apache(?: software)?(?: licen[cs]e)?(?: version| v)? 1 1"),
    Licence("apache-2", " apache", f"apache(?: software)?(?: licen[cs]e)?{V2}"),
    Licence("gpl-2", " general public", f"(?:gnu )?general public licen[cs]e{V2}"),
    Licence("gpl-3", " general public", f"(?:gnu )?general public licen[cs]e{V3}"),
    Licence("gpl-2", " gpl", f"(?:gnu )?gpl{V2}"),
    Licence("gpl-3", " gpl", f"(?:gnu )?gpl{V3}"),
    Licence("lgpl-2.1", " lesser general", "(?:gnu )?lesser general public licen[cs]e(?: version| v)? 2 1"),
    Licence("lgpl-3", " lesser general", f"(?:gnu )?lesser general public licen[cs]e{V3}"),
    Licence("lgpl-2.1", " lgpl", "(?:gnu )?lgpl(?: version| v)? ?v?2 1"),
    Licence("lgpl-3", " lgpl", f"(?:gnu )?lgpl{V3}"),
    Licence("agpl-3", " affero", f"(?:gnu )?affero general public licen[cs]e{V3}"),
    Licence("agpl-3", " agpl", f"(?:gnu )?agpl{V3}"),
    Licence("gfdl-1.3", " free documentation", "(?:gnu )?free documentation licen[cs]e(?: version| v)? 1 3"),
    Licence("bsd-2-clause", " bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[cs]e)?"),
    Licence("bsd-3-clause", " bsd", "(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)(?: licen[cs]e)?"),
    Licence("isc", " isc ", "isc licen[cs]e"),
    Licence("zlib", " zlib", "zlib(?: libpng)? licen[cs]e"),
    Licence("mpl-1.1", " mozilla", "mozilla public licen[cs]e(?: version| v)? 1 1"),
    Licence("mpl-2", " mozilla", f"mozilla public licen[cs]e{V2}"),
    Licence("mpl-2", " mpl", f"mpl{V2}"),
    Licence("epl-1", " eclipse", f"eclipse public licen[cs]e{V1}"),
    Licence("epl-2", " eclipse", f"eclipse public licen[cs]e{V2}"),
    Licence("eupl-1.2", " eupl", "eupl(?: version| v)? ?1 2"),
    Licence("cddl-1", " cddl", "cddl(?: version| v)? ?1 [01]"),
    Licence("artistic-2", " artistic", f"artistic licen[cs]e{V2}"),
    Licence("bsl-1", " boost", f"boost software licen[cs]e{V1}"),
    Licence("ofl-1.1", " open font", "(?:sil )?open font licen[cs]e(?: version| v)? 1 1"),
    Licence("odbl-1", " database", "open (?:data commons open )?database licen[cs]e"),
    Licence("wtfpl", " wtfpl", "wtfpl"),
    Licence("unlicense", " unlicense", "unlicense"),
    Licence("cc0", " cc0", "cc0(?: 1 0)?"),
    Licence("cc0", " creative commons zero", "creative commons zero(?: 1 0)?"),
    Licence("public-domain", " public domain", "public domain"),
)

#: Terms that a Creative Commons licence adds to attribution: code, and forms of its name.
NC, SA, ND = ("nc", "non ?commercial"), ("sa", "share ?alike"), ("nd", "no ?deriv(?:ative)?s?(?: works)?")
CREATIVE_COMMONS = ((), (SA,), (ND,), (NC,), (NC, SA), (NC, ND))
CC_VERSION = "(?: [1-4] [05])?"

#: Ways to state a licence, each with text that all its forms hold, and whether it speaks of licensing by itself.
STATEMENTS = (
    ("ed under ", "licen[cs]ed under (?:the |an? )?(?:terms of the )?{name}", 90, True),
    (" under ", "(?:released|published|distributed|available|provided) under (?:the |an? )?(?:terms of the )?{name}", 85, False),
    (" the ", "(?:released|dedicated|placed) (?:in|into|to) the {name}", 80, False),
    ("subject to ", "subject to (?:the )?(?:terms of the )?{name}", 75, False),
    ("ed by ", "(?:governed|covered) by (?:the )?{name}", 70, False),
    ("under ", "under (?:the |an? )?(?:terms of the )?{name}", 60, False),
    ("spdx licen", "spdx licen[cs]e identifier {name}", 95, True),
    ("licen", "licen[cs]e {name}", 50, True),
)

PUBLISHED = "as published by the free software foundation(?: either)? version"
#: Words of the licences themselves, of the notices they ask for and of their addresses: label, text that all forms hold, pattern.
SIGNATURES = (
    ("mit", "hereby granted free", "permission is hereby granted free of charge to any person obtaining a copy of this software"
                                   "(?: and associated documentation files)?"),
    ("bsl-1", "hereby granted free", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "with or without fee", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("postgresql", "written agreement", "for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd-2-clause", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"
                                                "(?: [^ ]+){{1,150}}? may be used to endorse or promote products"),
    ("zlib", "held liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("apache-2", "apache license", "apache license version 2 0 january 2004"),
    ("apache-2", "apache org", "apache org licenses license 2 0"),
    ("gpl-2", "free software foundation", "gnu general public license {published} 2"),
    ("gpl-3", "free software foundation", "gnu general public license {published} 3"),
    ("lgpl-2.1", "free software foundation", "gnu lesser general public license {published} 2 1"),
    ("lgpl-3", "free software foundation", "gnu lesser general public license {published} 3"),
    ("agpl-3", "free software foundation", "gnu affero general public license {published} 3"),
    ("gpl-2", "general public license", "gnu general public license version 2 june 1991"),
    ("gpl-3", "general public license", "gnu general public license version 3 29 june 2007"),
    ("gpl-2", "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gnu org", "gnu org licenses gpl 3 0"),
    ("mit", "opensource org", "opensource org licenses? mit"),
    ("bsd-2-clause", "opensource org", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org", "opensource org licenses? bsd 3 clause"),
    ("mpl-2", "mozilla org", "mozilla org mpl 2 0"),
    ("wtfpl", "want to public license", "do what the fuck you want to public license"),
    ("unlicense", "unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("cc0", "creativecommons org", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons org", "creativecommons org publicdomain mark 1 0"),
)
#: Priority of the licences' own words over statements that name a licence.
OWN_WORDS = 98


class Rule(NamedTuple):
    label: str
    keyword: str
    cue: str
    pattern: str
    priority: int


def whole_words(pattern: str) -> str:
    """``pattern`` matching only whole words of a text joined by single spaces."""
    return f"(?<![^ ])(?:{pattern})(?![^ ])"


def _creative_commons() -> tuple[list[Licence], list[tuple[str, str, str]]]:
    """Names and addresses of the Creative Commons licences, by code, in words or mixed."""
    names, addresses = [], []
    for terms in CREATIVE_COMMONS:
        codes = ["by", *(code for code, _ in terms)]
        more = "".join(f" (?:{code}|{words})" for code, words in terms) + CC_VERSION
        label = "-".join(["cc", *codes])
        names.append(Licence(label, " cc ", f"cc (?:by|attribution){more}"))
        names.append(Licence(label, " creative commons", f"creative commons (?:by|attribution){more}"))
        addresses.append((label, "creativecommons org", f"creativecommons org licenses {' '.join(codes)}{CC_VERSION}"))
    return names, addresses


def signature_rules() -> list[Rule]:
    """Every licence in every way to state it, and the words of the licences themselves."""
    names, addresses = _creative_commons()
    stated = [
        Rule(licence.label, licence.keyword, cue, whole_words(statement.format(name=licence.name)), priority)
        for licence in (*LICENCES, *names)
        for cue, statement, priority, on_licensing in STATEMENTS
        if licence.certain or on_licensing
    ]
    written = [(label, held, pattern.format(published=PUBLISHED)) for label, held, pattern in SIGNATURES]
    return stated + [Rule(label, held, held, whole_words(pattern), OWN_WORDS) for label, held, pattern in (*written, *addresses)]


def normal_words(text: Column) -> Column:
    """Lower-case words joined by single spaces; digits, a-z and all non-ASCII characters form words."""
    return F.trim(F.regexp_replace(ascii_lower(text), NOT_IN_WORDS, " "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def spans(words: Column, pattern: Column) -> Column:
    """First and last word number (from 0) of every match of ``pattern``, in order."""
    found = F.regexp_extract_all(words, pattern, F.lit(0))
    marked = F.split(F.regexp_replace(words, pattern, F.lit(MATCH_MARK + "$0")), " ")
    starts = F.filter(F.transform(marked, lambda word, i: F.when(word.startswith(MATCH_MARK), i)), lambda i: i.isNotNull())
    placed = F.transform(F.arrays_zip(starts.alias("first"), found.alias("match")), lambda m: F.struct(
        m["first"].alias("first"), (m["first"] + _spaces(m["match"])).alias("last")))
    return F.when(F.regexp_like(words, pattern), placed).otherwise(F.array().cast("array<struct<first:int,last:int>>"))


def phrase_spans(words: Column, phrase: str, label: str) -> Column:
    """Every place where the words of ``phrase`` stand consecutively, with ``label``."""
    return F.transform(spans(words, F.lit(whole_words(phrase))), lambda s: F.struct(
        F.lit(label).alias("label"), s["first"].alias("first"), s["last"].alias("last")))


def detect(words: Column, rules: list[Rule]) -> Column:
    """Every detection of ``rules`` in normalised words: label, priority, first and last word."""
    rows = json.dumps([rule._asdict() for rule in rules])
    table = F.from_json(F.lit(rows), "array<struct<label:string,keyword:string,cue:string,pattern:string,priority:int>>")
    tried = F.filter(table, lambda r: F.contains(words, r["keyword"]) & F.contains(words, r["cue"]))
    return F.flatten(F.transform(tried, lambda r: F.transform(spans(words, r["pattern"]), lambda s: F.struct(
        r["label"].alias("label"), r["priority"].alias("priority"), s["first"].alias("first"), s["last"].alias("last")))))


def in_order(found: Column) -> Column:
    """Detections by first word, those that may suppress another before it."""
    keys = F.transform(found, lambda d: F.struct(
        d["first"].alias("first"), (-d["last"]).alias("to"), (-d["priority"]).alias("rank"), d["label"].alias("label")))
    return F.transform(F.array_sort(keys), lambda k: F.struct(
        k["label"].alias("label"), (-k["rank"]).alias("priority"), k["first"].alias("first"), (-k["to"]).alias("last")))


def reach(ordered: Column) -> Column:
    """How many detections before one can hold it: the least of a few numbers that is enough for all, else all."""
    longest = F.array_max(F.transform(ordered, lambda d: d["last"] - d["first"]))

    def least(longest: Column) -> Column:
        def enough(k: Column) -> Column:
            far = F.transform(ordered, lambda d, i: (i < k) | (F.get(ordered, i - k)["first"] < d["first"] - longest))
            return F.forall(far, lambda x: x)

        return F.get(F.filter(F.array(*map(F.lit, (8, 32, 128, 512))), enough), F.lit(0))

    return F.coalesce(F.get(F.transform(F.array(longest), least), F.lit(0)), F.size(ordered))


def unsuppressed(ordered: Column) -> Column:
    """Detections that lie inside no other of higher priority, or of equal priority and greater length.

    Takes detections ``in_order``, of which each is compared with those before it that reach so far.
    """
    def beaten(d: Column, other: Column) -> Column:
        inside = (other["first"] <= d["first"]) & (other["last"] >= d["last"])
        longer = (other["last"] - other["first"]) > (d["last"] - d["first"])
        return inside & ((other["priority"] > d["priority"]) | ((other["priority"] == d["priority"]) & longer))

    def rest(near: Column) -> Column:
        return F.filter(ordered, lambda d, i: ~F.exists(
            F.sequence(F.greatest(i - near, F.lit(0)), i), lambda j: beaten(d, F.get(ordered, j))))

    # As an element of an array, the reach is worked out once and not for every detection.
    return F.flatten(F.transform(F.array(reach(ordered)), rest))


def _holds_any(words: Column, keywords: list[str]) -> Column:
    """Whether ``words`` hold any of ``keywords``; those that hold another one themselves need no test of their own."""
    shortest = [k for k in dict.fromkeys(keywords) if not any(other in k for other in keywords if other != k)]
    return reduce(or_, (F.contains(words, F.lit(k)) for k in shortest))


def scan_licenses(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: word count, exact phrases and detected licences.

    ``phrases`` and ``detections`` hold the spans; both are empty for null and
    empty texts.  Only ``key`` is kept of the document's own columns.
    """
    words = documents.select(F.col(key), normal_words(F.col(text)).alias("words")).select(
        key, "words", F.when(F.col("words") == "", 0).otherwise(_spaces(F.col("words")) + 1).cast("long").alias("n_words")
    )
    phrased = _holds_any(F.col("words"), [phrase for phrase, _ in PHRASES])
    rules = signature_rules()
    named = _holds_any(F.col("words"), [rule.keyword for rule in rules])
    exact = F.concat(*(phrase_spans(F.col("words"), phrase, label) for phrase, label in PHRASES))
    kind = "array<struct<label:string,priority:int,first:int,last:int>>"
    found = words.select(
        key, "n_words",
        F.when(phrased, exact).otherwise(F.array().cast("array<struct<label:string,first:int,last:int>>")).alias("phrases"),
        F.when(named, detect(F.col("words"), rules)).otherwise(F.array().cast(kind)).alias("found"),
    )
    ordered = found.select(key, "n_words", "phrases", in_order(F.col("found")).alias("found"))
    return ordered.select(key, "n_words", "phrases", unsuppressed(F.col("found")).alias("detections"))
