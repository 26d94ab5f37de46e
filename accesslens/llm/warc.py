"""Derive metadata and plain-text records from archived web responses.

Every WARC ``response`` record gives two linked records: a ``metadata``
record with the source's HTTP headers and digests, and a ``conversion``
record with the page's plain text.  Both refer to the response they come
from, and each names the other as captured together.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = (
    "source_id string, record_id string, record_type string, target_uri string, content_type string, "
    "block_digest string, source_payload_digest string, headers array<struct<name:string,value:string>>, block binary"
)
#: Namespace of record ids, so that the same response always gives the same derivative ids.
NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "warc-derivatives")

HIDDEN = {"script", "style", "template", "noscript", "head"}
BREAKS = {
    "address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "figure", "footer", "form", "h1", "h2", "h3",
    "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "tr", "ul",
}


class _Text(HTMLParser):
    """Collects the visible text of a page; block elements start new lines."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.hidden: list[str] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body":
            self.hidden.clear()
        elif tag in HIDDEN:
            self.hidden.append(tag)
        elif tag in BREAKS:
            self.parts.append("\n")

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            del self.hidden[self.hidden.index(tag):]
        elif tag in BREAKS:
            self.parts.append("\n")

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(re.sub(r"\s+", " ", data))


def html_text(html: str) -> str:
    """Visible text of a page, one line per block, without blank lines."""
    parser = _Text()
    parser.feed(html)
    parser.close()
    lines = (re.sub(" +", " ", line).strip() for line in "".join(parser.parts).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    """SHA-1 in the form that WARC headers carry."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and payload as sent of an HTTP response; a block without headers is all payload."""
    if not block.startswith(b"HTTP/"):
        return "", [], block
    end = re.search(rb"\r?\n\r?\n", block)
    head, payload = (block[: end.start()], block[end.end():]) if end else (block, b"")
    status, *lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("latin-1")).splitlines() or [""]
    named = (line.partition(":") for line in lines if ":" in line)
    return status, [(name.strip(), value.strip()) for name, _, value in named], payload


def _unchunked(payload: bytes) -> bytes:
    parts, at = [], 0
    while found := re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n").match(payload, at):
        size = int(found[1], 16)
        if not size:
            break
        parts.append(payload[found.end(): found.end() + size])
        at = found.end() + size
    return b"".join(parts) if parts else payload


def decoded(payload: bytes, headers: dict[str, str]) -> str:
    """Payload text after undoing chunks, compression and character set; broken parts stay as they are."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _unchunked(payload)
    coding = headers.get("content-encoding", "").lower()
    try:
        if coding in ("gzip", "x-gzip"):
            payload = gzip.decompress(payload)
        elif coding == "deflate":
            payload = zlib.decompress(payload, -15 if payload[:1] != b"\x78" else 15)
    except (OSError, EOFError, zlib.error):
        pass  # some servers announce a compression that they don't apply
    charset = re.search(r"charset=[\"']?([\w.:-]+)", headers.get("content-type", ""), re.I)
    try:
        return payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def _derive(source_id: str, uri: str | None, date: str | None, block: bytes) -> Iterator[tuple]:
    status, http, payload = split_response(block)
    headers = {name.lower(): value for name, value in http}
    ids = {kind: f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{source_id} {kind}')}>" for kind in ("metadata", "conversion")}
    text = decoded(payload, headers)
    if "html" in headers.get("content-type", "html").lower():
        text = html_text(text)
    payload_digest = digest(payload)
    fields = [("source-block-digest", digest(block)), ("source-payload-digest", payload_digest), ("source-status", status)]
    fields += [(f"source-header-{name}", value) for name, value in http]
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields).encode()),
        "conversion": ("text/plain; charset=utf-8", text.encode("utf-8", "replace")),
    }
    for kind, other in (("metadata", "conversion"), ("conversion", "metadata")):
        content_type, content = blocks[kind]
        named = [
            ("WARC-Type", kind), ("WARC-Record-ID", ids[kind]), ("WARC-Date", date), ("WARC-Target-URI", uri),
            ("WARC-Refers-To", source_id), ("WARC-Refers-To-Target-URI", uri), ("WARC-Refers-To-Date", date),
            ("WARC-Concurrent-To", ids[other]), ("WARC-Block-Digest", digest(content)),
            ("Content-Type", content_type), ("Content-Length", str(len(content))),
        ]
        pairs = [{"name": name, "value": value} for name, value in named if value is not None]
        yield source_id, ids[kind], kind, uri, content_type, digest(content), payload_digest, pairs, content


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (as WARC text)
    and ``block``, the HTTP response as archived.  A null or empty block gives
    records of an empty payload.  Rows with a null ``record_id`` are left out,
    since nothing could refer to them; repeated responses give equal records
    again.  Other columns are ignored.
    """
    needed = responses.where(F.col("record_id").isNotNull()).select(
        F.col("record_id").cast("string"), F.col("target_uri").cast("string"), F.col("date").cast("string"),
        F.coalesce(F.col("block"), F.lit(b"")).alias("block"),
    )
    columns = [field.split()[0] for field in RECORDS.replace("struct<name:string,value:string>", "x").split(", ")]

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [record for row in batch.itertuples(index=False) for record in _derive(*row)]
            yield pd.DataFrame(made, columns=columns)

    return needed.mapInPandas(derive, RECORDS)


def write_warc(records: DataFrame, path: str) -> None:
    """Write text records as WARC 1.1 files, one per partition, gzip-compressed."""
    head = F.concat(F.lit("WARC/1.1\r\n"), F.array_join(
        F.transform("headers", lambda h: F.concat(h["name"], F.lit(": "), h["value"])), "\r\n"), F.lit("\r\n\r\n"))
    record = F.concat(head, F.decode("block", "UTF-8"), F.lit("\r\n"))
    records.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)
