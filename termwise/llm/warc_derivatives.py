"""Builds the derivatives of a web archive from its responses.

Each WARC response record gives two records that refer to it: ``metadata``, a
JSON account of the HTTP headers and the page's links, and ``conversion``, its
plain text. Both keep the response's address, date and payload digest, so a
text can be traced to the very bytes it came from.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.llm.markup import plain_text
from termwise.llm.shared import bounded_batches

RECORDS = ("record_id string, record_type string, refers_to string, target_uri string, record_date string, content_type string, "
           "source_headers map<string,string>, payload_digest string, block_digest string, block binary")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
_LINK = re.compile(r"<(a|area|link|img|script|iframe)\b[^<>]*?\s(?:href|src)\s*=\s*(?:\"([^\"<>]*)\"|'([^'<>]*)'|([^\s\"'<>]+))", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers (names in lower case, repeated ones joined) and body of an HTTP response."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not head.startswith(b"HTTP/") or not gap:
        return "", {}, block
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return status, headers, body


def _decoded(headers: dict[str, str], body: bytes) -> str:
    """The page as text; a body that is not in its declared encoding is taken as it is."""
    try:
        if "gzip" in headers.get("content-encoding", ""):
            body = gzip.decompress(body)
        elif "deflate" in headers.get("content-encoding", ""):
            body = zlib.decompress(body)
    except (OSError, EOFError, zlib.error):
        pass
    declared = _CHARSET.search(headers.get("content-type", "")) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(declared[1] if declared else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _derived(record_id: str | None, uri: str | None, date: str | None, block: bytes | None) -> Iterator[tuple]:
    status, headers, body = split_response(bytes(block or b""))
    page, source = _decoded(headers, body), digest(body)
    title = _TITLE.search(page)
    links = [{"tag": m[1].lower(), "url": html.unescape(m[2] or m[3] or m[4] or "")} for m in _LINK.finditer(page)]
    account = {"status": status, "headers": headers, "title": html.unescape(title[1]).strip() if title else None, "links": links}
    for kind, content_type, data in (("metadata", "application/json", json.dumps(account, ensure_ascii=False).encode("utf-8", "replace")),
                                     ("conversion", "text/plain; charset=utf-8", plain_text(page).encode("utf-8", "replace"))):
        own = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {record_id} {uri} {date} {source}")
        yield f"<urn:uuid:{own}>", kind, record_id, uri, date, content_type, headers, source, digest(data), data


def derivatives(responses: DataFrame, id_col: str = "record_id", uri_col: str = "target_uri", date_col: str = "record_date",
                block_col: str = "block") -> DataFrame:
    """Two records, ``metadata`` and ``conversion``, for each response.

    ``responses`` holds the WARC record id, address and date as text and the
    block as bytes: an HTTP response with its headers. A block without HTTP
    headers is all body; a null one is an empty page. Digests are SHA-1 in
    base 32, of the body as it was stored and of the new block. Record ids
    depend on the response alone, so a rerun gives the same ones, and repeated
    responses give repeated records. Other columns are left out.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = [r for row in batch.iloc[at: at + 500].itertuples(index=False, name=None) for r in _derived(*row)]
                yield pd.DataFrame(rows, columns=names)

    bounded_batches(responses.sparkSession)
    return responses.select(id_col, uri_col, date_col, F.col(block_col).cast("binary").alias("block_")).mapInPandas(build, RECORDS)


def warc_record() -> Column:
    """The whole WARC/1.0 record, headers and block, of a row of :func:`derivatives`."""
    fields = {"WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri", "WARC-Date": "record_date",
              "WARC-Source-Payload-Digest": "payload_digest", "WARC-Block-Digest": "block_digest", "Content-Type": "content_type"}
    lines = [F.concat(F.lit(f"{name}: "), F.col(column)) for name, column in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.0"), *lines, length, F.lit("\r\n")).cast("binary"), F.col("block"), F.lit("\r\n\r\n").cast("binary"))
