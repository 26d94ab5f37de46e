"""Secret scan against plain regular expressions. All secrets here are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib

from accesslens.llm import credentials

PLAIN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def brute_spans(text):
    found = []
    for order, (kind, (form, group, least)) in enumerate(PLAIN.items()):
        found += [(m.start(), order, kind, m.end()) for m in form.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def found_spans(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[tuple(s) for s in row["spans"]] for row in credentials.find_secrets(rows).orderBy("doc_id").collect()]


def test_plain_kinds_equal_whole_text_search(spark):
    draw = random.Random(2)
    parts = ["password", "PassWd", "secret", "secretoken", "api_key", "ApiKey", "=", ":", " ", "  ", "'", '"', "AKIA", "AKIAAKIA",
             "ABCDEF0123456789", "0123456789abcdef", "deadbeef" * 3, "é", "ſecret", "toKen", "x1", "\n", "日本", "\0", "A", "f" * 23]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(800)]
    for text, spans in zip(texts, found_spans(spark, texts), strict=True):
        assert [s for s in spans if s[0] in PLAIN] == brute_spans(text)


def checked_token(prefix, body):
    rest, digits = zlib.crc32(body.encode()), ""
    while rest:
        rest, digit = divmod(rest, 62)
        digits = credentials.BASE62[digit] + digits
    return prefix + body + digits.rjust(6, "0")


def test_checksums_decide(spark):
    token = checked_token("ghp_", "madeUpForThisTest0000000000000")
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    number = int.from_bytes(payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4], "big")
    wallet = ""
    while number:
        number, digit = divmod(number, 58)
        wallet = chr(credentials.BASE58[digit]) + wallet
    key = lambda size: ("-----BEGIN RSA PRIVATE KEY-----\n" + base64.b64encode(b"\x30\x82\x01\x00" + bytes(size)).decode()
                        + "\n-----END RSA PRIVATE KEY-----")
    changed = lambda text: text[:20] + ("a" if text[20] != "a" else "b") + text[21:]
    texts = [f"ünlock {token}.", changed(token), checked_token("npm_", "b" * 30), f"{wallet} ", changed(wallet), key(256), key(255)]
    kinds = [[s for s in spans if s[0] not in PLAIN] for spans in found_spans(spark, texts)]
    assert kinds == [[("github", 7, 7 + len(token))], [], [("npm", 0, 40)], [("wallet", 0, 111)], [], [("private_key", 0, len(key(256)))], []]


def test_odd_texts(spark):
    texts = [None, "", "%%%", "token=abcdef " * 20_000, "0" * 300_000]
    spans = found_spans(spark, texts)
    assert spans[:3] == [[], [], []]
    assert len(spans[3]) == 20_000
    assert spans[4] == [("hex", 0, 300_000)]
    rows = spark.createDataFrame([(None, "secret: abcdef", 1)] * 2, "doc_id long, text string, spans int")
    assert [[tuple(s) for s in r["spans"]] for r in credentials.find_secrets(rows).collect()] == [[("assign", 0, 14)]] * 2
    assert credentials.find_secrets(rows.limit(0)).collect() == []
