"""Passwords, keys and tokens left in texts.

One Aho-Corasick pass finds the keywords of all kinds of secrets.  A kind's
regular expression is only tried where one of its keywords stands, anchored
there.  Formats that carry a checksum or a length are then recomputed, so that
look-alikes such as examples in manuals are left alone.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: long, end: long>>"
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
#: Stands for any lower-case hexadecimal digit where runs of these are searched.
DIGIT = b"\x00"
HEX_RUN = 24
SHAPES = bytes.maketrans(b"0123456789abcdef", DIGIT * 16)


def _has_crc(match: re.Match[bytes]) -> bool:
    """The last six characters are the CRC-32 of the thirty before, in base 62."""
    body, check = match[1][:30], match[1][30:].decode()
    rest, digits = zlib.crc32(body), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return digits == check


def _has_double_hash(match: re.Match[bytes]) -> bool:
    """The base-58 value ends in the first four bytes of its own double SHA-256."""
    number = 0
    for c in match[0]:
        number = number * 58 + BASE58.index(c)
    value = number.to_bytes(82, "big") if number < 256 ** 82 else b""
    return hashlib.sha256(hashlib.sha256(value[:-4]).digest()).digest()[:4] == value[-4:]


def _has_whole_key(match: re.Match[bytes]) -> bool:
    """The encoded key is as long as its own header says."""
    try:
        key = base64.b64decode(re.sub(rb"\s", b"", match[2]), validate=True)
    except binascii.Error:
        return False
    if key[:1] != b"\x30" or len(key) < 2:
        return key.startswith(b"openssh-key-v1\x00")
    wide = key[1] & 0x7F if key[1] & 0x80 else 0
    length = int.from_bytes(key[2: 2 + wide], "big") if wide else key[1]
    return len(key) == 2 + wide + length


class Kind(NamedTuple):
    """A secret's name, the lower-case keywords it starts with, its form, and the test of a match."""

    name: str
    keywords: tuple[bytes, ...]
    form: re.Pattern[bytes]
    holds: Callable[[re.Match[bytes]], bool]


KINDS = [
    Kind("assign", (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key"),
         re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I),
         lambda m: len(m[2]) >= 6),
    Kind("access", (b"akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind("hex", (DIGIT * HEX_RUN,), re.compile(rb"[0-9a-f]+"), lambda m: len(m[0]) >= HEX_RUN),
    Kind("github", (b"ghp_", b"gho_", b"ghu_", b"ghs_", b"ghr_"),
         re.compile(rb"gh[pousr]_([0-9A-Za-z]{36})(?![0-9A-Za-z])"), _has_crc),
    Kind("npm", (b"npm_",), re.compile(rb"npm_([0-9A-Za-z]{36})(?![0-9A-Za-z])"), _has_crc),
    Kind("wallet", (b"xprv",), re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![0-9A-Za-z])"), _has_double_hash),
    Kind("private_key", (b"-----begin ",),
         re.compile(rb"-----BEGIN ([A-Z0-9 ]{0,20})PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END \1PRIVATE KEY-----"),
         _has_whole_key),
]


def find_secrets(texts: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``spans`` of every text: kind, start and end of each secret, by start and then by kind.

    Places count code points; ends are exclusive.  Spans of one kind never
    overlap: the leftmost wins, also over text that then fails its test.
    Spans of different kinds may overlap.  Null and empty texts have no spans.
    Rows are independent, so repeated keys give repeated rows.
    """
    rows = texts.select(F.col(key).alias("id"), F.col("text").cast("binary").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, spans {SPANS}"
    return rows.mapInArrow(_scan, schema).withColumnRenamed("id", key)


def keyword_automaton() -> ahocorasick.Automaton:
    """Finds every keyword of ``KINDS``; a hit carries its kind's number and the keyword's length."""
    automaton = ahocorasick.Automaton()
    for number, kind in enumerate(KINDS):
        for word in kind.keywords:
            automaton.add_word(word.decode("latin-1"), (number, len(word)))
    automaton.make_automaton()
    return automaton


def secret_spans(data: bytes, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """Start, kind number and end, in bytes, of every secret of a UTF-8 text."""
    hits = defaultdict(list)
    for view in (data.lower(), data.translate(SHAPES)):
        for last, (number, length) in automaton.iter(view.decode("latin-1")):
            hits[number].append(last + 1 - length)
    found = []
    for number, starts in hits.items():
        free = 0
        for start in sorted(starts):
            if start >= free and (match := KINDS[number].form.match(data, start)):
                free = match.end()
                if KINDS[number].holds(match):
                    found.append((start, number, free))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = keyword_automaton()
    form = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = []
        for text in batch.column("text"):
            data = text.as_py() or b""
            found = secret_spans(data, automaton)
            if found and not data.isascii():
                before = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
                found = [(int(before[start]), number, int(before[end])) for start, number, end in found]
            spans.append([{"kind": KINDS[number].name, "start": start, "end": end} for start, number, end in found])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, form)], ["id", "spans"])
