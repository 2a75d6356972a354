"""Derive metadata and plain-text records from archived web responses (WARC).

Each response gives a ``conversion`` record with its readable text and a ``metadata`` record
with the source's headers and digests. Both name the response they come from, and the
metadata names the conversion. Record ids follow from the response's id, so a repeated run gives
the same archive.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "warc-derivative")

#: A page's head. Its closing tag may be missing, so it also ends before the first element that cannot stand in it.
HEAD = (
    r"<head\b[^>]*>(?:[^<]++|<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|noframes)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<title\b[^>]*>.*?(?=</title\b|<body\b|\Z)|<(?:meta|link|base|basefont|bgsound)\b[^>]*>|</(?!(?:head|body|html)\b)|<(?![a-z/]|!--))*+(?:</head\s*>)?"
)
#: Content that is never shown as text.
HIDDEN = re.compile(HEAD + r"|<!--.*?(?:-->|\Z)|<(?P<tag>script|style|template|noscript)\b[^>]*>.*?(?:</(?P=tag)\s*>|\Z)", re.S | re.I)
BREAK = re.compile(r"<(?:/?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|blockquote|pre|title|hr)\b[^>]*)>", re.I)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
SPACE, LINES = re.compile(r"[^\S\n]+"), re.compile(r"\s*\n\s*")

RECORD = "record_id string, warc_type string, refers_to string, target_uri string, date string, content_type string, block_digest string, content string, header string"


def plain_text(page: str) -> str:
    """Readable text of an HTML page, one line per block; entities are decoded once."""
    text = TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", page.replace("\n", " "))))
    return LINES.sub("\n", SPACE.sub(" ", html.unescape(text))).strip()


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def derived_id(source: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{kind} {source}')}>"


def _one_line(value: object) -> str:
    return " ".join(str(value).split())


def build_record(kind: str, source: str, uri: str | None, date: str | None, content_type: str, content: str) -> tuple:
    """A derived record as a row, with its serialised header last."""
    body = content.encode("utf-8", "replace")
    record_id, block = derived_id(source, kind), digest(body)
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source), ("WARC-Target-URI", uri), ("WARC-Date", date),
        ("WARC-Block-Digest", block), ("Content-Type", content_type), ("Content-Length", len(body)),
    ]
    head = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in fields if value is not None)
    return record_id, kind, source, uri, date, content_type, block, content, f"WARC/1.1\r\n{head}"


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``responses``: ``record_id``, ``target_uri``, ``date``, ``headers``, ``payload``.

    ``headers`` is the HTTP header block and ``payload`` the page, both text. Missing headers or
    payloads are read as empty, missing addresses and dates are left out of the record, and a
    response without an id is named by the digest of its payload.
    """

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for source, uri, date, headers, payload in batch.itertuples(index=False):
                payload = payload or ""
                body = payload.encode("utf-8", "replace")
                whole = digest(body)
                source = source or f"<{whole}>"
                rows.append(text := build_record("conversion", source, uri, date, "text/plain; charset=utf-8", plain_text(payload)))
                facts = [("conversion", text[0]), ("conversion-digest", text[6]), ("source-payload-digest", whole), ("source-payload-length", len(body))]
                facts += [(f"source-{n.strip().lower()}", v) for n, found, v in (line.partition(":") for line in (headers or "").splitlines()) if found]
                rows.append(build_record("metadata", source, uri, date, "application/warc-fields", "".join(f"{n}: {_one_line(v)}\r\n" for n, v in facts)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])

    columns = ("record_id", "target_uri", "date", "headers", "payload")
    return responses.select(*[F.col(c).cast("string").alias(c) for c in columns]).mapInPandas(derive, RECORD)


def write_archive(records: DataFrame, path: str) -> None:
    """Write ``header`` and ``content`` of each row to compressed WARC files under ``path``, one per partition."""
    records.select(F.concat("header", F.lit("\r\n"), "content")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
