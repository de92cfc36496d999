"""Derive metadata and plain-text records from web captures in the WARC format.

Each response record gives a metadata record (status and headers of the source,
its digests and whether they still hold, title and text length) and, where the
payload is HTML or plain text, a conversion record with the readable text. Chunked
and compressed payloads are decoded first; those in codings other than gzip and
deflate give no text. Both records
refer to the response by its id and keep its target and date. New ids follow
from the source's id, so that a repeated run makes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
HIDDEN = re.compile(r"(?i)<!--|<(script|style|template|noscript|svg|head|title)\b")  # what begins a part that isn't shown
ENDS = {name: re.compile(rf"(?i)</{name}\s*+>") for name in ("script", "style", "template", "noscript", "svg", "head", "title")} | {"": re.compile("-->")}
BREAKS = re.compile(r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b")
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
BLANKS = re.compile(r"[^\S\n]+")
CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
PIECE = 1 << 16  # compressed bytes read at a time, so that those before a fault are kept
LINES = re.compile(r" ?\n[ \n]*")
SCHEMA = (
    "page_id long, record_type string, record_id string, refers_to string, target_uri string, date string,"
    " source_digest string, digest_holds boolean, text string, warc binary"
)


def parse_record(record: bytes) -> tuple[bytes, dict[str, str], bytes] | None:
    """(first line, headers by lower-case name, block) of a WARC record or an HTTP message; None without a header part.

    Repeated headers are joined by commas, and continued lines belong to the one before.
    """
    head, gap, block = record.partition(b"\r\n\r\n")
    if not gap:
        return None
    first, *lines = re.sub(rb"\r\n[ \t]+", b" ", head).split(b"\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            key = name.strip().lower()
            headers[key] = f"{headers[key]}, {value.strip()}" if key in headers else value.strip()
    return first, headers, block


def format_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """A WARC record as it stands in a file, with its length and the two line ends that follow it."""
    lines = [VERSION, *(f"{name}: {value}".encode() for name, value in headers), f"Content-Length: {len(block)}".encode()]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_holds(stated: str | None, data: bytes) -> bool | None:
    """Whether a stated digest fits, in base 32 or hexadecimal; None where it is missing or of an unknown kind."""
    kind, _, value = (stated or "").partition(":")
    if kind.lower() not in ("sha1", "sha256", "md5"):
        return None
    own = hashlib.new(kind.lower(), data).digest()
    return value.upper() in (base64.b32encode(own).decode(), own.hex().upper())


def without_chunks(payload: bytes) -> bytes:
    """The payload of a chunked message. What is not chunked, as some crawlers store it, stays as it is."""
    parts, at = [], 0
    while size := CHUNK.match(payload, at):
        start, end = size.end(), size.end() + int(size[1], 16)
        if start == end:
            return b"".join(parts)
        if payload[end : end + 2] not in (b"\r\n", b"\r", b""):
            break
        parts.append(payload[start:end])
        at = end + 2
    return b"".join(parts) + payload[at:]


def inflated(data: bytes) -> bytes:
    """Data compressed by gzip or deflate, as far as it is readable; other data as it is."""
    for bits in (47, -15):  # with a gzip or zlib header, and without any
        out, rest, whole = [], data, False
        try:
            while rest:
                stream, at = zlib.decompressobj(bits), 0
                while at < len(rest) and not stream.eof:
                    out.append(stream.decompress(rest[at : at + PIECE]))
                    at += PIECE
                whole = stream.eof
                rest = stream.unused_data + rest[at:]
        except zlib.error:
            pass
        if any(out) and (bits > 0 or whole) or whole:
            return b"".join(out)
    return data


def decoded(payload: bytes, codings: str) -> bytes | None:
    """The payload without the listed codings, the last one undone first; None where one of them cannot be read."""
    for coding in reversed([c.strip().lower() for c in codings.split(",")]):
        if coding in ("gzip", "x-gzip", "deflate"):
            payload = inflated(payload)
        elif coding == "chunked":
            payload = without_chunks(payload)
        elif coding not in ("", "identity"):
            try:
                payload.decode()  # stored without the coding that the header still names
            except UnicodeDecodeError:
                return None
    return payload


def hidden_parts(page: str, names: tuple[str, ...]) -> Iterator[tuple[int, int, int, int]]:
    """(start, content start, content end, end) of comments (named "") and elements, from left to right.

    An end that was looked for in vain isn't looked for again, so broken pages take no longer than others.
    """
    at, without_end = 0, set()
    while begin := HIDDEN.search(page, at):
        at, name = begin.end(), (begin[1] or "").lower()
        if name not in names or name in without_end:
            continue
        inner = page.find(">", at) + 1 if name else at
        end = ENDS[name].search(page, inner) if inner else None
        if end:
            yield begin.start(), inner, end.start(), end.end()
            at = end.end()
        else:
            without_end.add(name)


def readable_text(page: str) -> str:
    """The text of an HTML page, one line per block, without scripts, styles and comments."""
    shown, at = [], 0
    for start, _, _, end in hidden_parts(page, ("", "script", "style", "template", "noscript", "svg", "head")):
        shown.append(page[at:start])
        at = end
    text = " ".join([*shown, page[at:]]).replace("\r", " ").replace("\n", " ")
    last = text.rfind(">") + 1  # no tag ends after it
    text = TAG.sub(lambda tag: "\n" if BREAKS.match(tag[0]) else "", text[:last]) + text[last:]
    return LINES.sub("\n", BLANKS.sub(" ", html.unescape(text))).strip()


def charset_text(payload: bytes, content_type: str) -> str:
    """The payload decoded by the charset it states, or as UTF-8."""
    stated = re.search(r"charset=[\"']?([\w.:-]+)", content_type, re.I)
    try:
        return payload.decode(stated[1] if stated else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derived_id(source_id: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source_id + '#' + kind)}>"


def derive(page_id: int | None, record: bytes | None) -> list[tuple]:
    """Rows of ``SCHEMA`` for one record: none unless it is a response with an id."""
    parsed = parse_record(record or b"")
    if not parsed or not parsed[0].startswith(b"WARC/") or parsed[1].get("warc-type") != "response" or "warc-record-id" not in parsed[1]:
        return []
    _, headers, block = parsed
    length = headers.get("content-length", "")
    block = block[: int(length)] if length.isdecimal() else block.removesuffix(b"\r\n\r\n")
    status, http, payload = parse_record(block) or (b"", {}, block)
    source, stated = headers["warc-record-id"], headers.get("warc-payload-digest")
    holds = digest_holds(stated, payload)
    body = decoded(payload, http.get("transfer-encoding", ""))
    if holds is False and body is not None:
        holds = digest_holds(stated, body)  # some crawlers take it before the message is chunked
    body = None if body is None else decoded(body, http.get("content-encoding", ""))
    kind = http.get("content-type", headers.get("content-type", ""))
    media = kind.partition(";")[0].strip().lower()
    title, text = "", None
    if body is None:
        pass
    elif media in ("text/html", "application/xhtml+xml"):
        page = charset_text(body, kind)
        _, start, end, _ = next(hidden_parts(page, ("title",)), (0, 0, 0, 0))
        title = " ".join(html.unescape(page[start:end]).split())
        text = readable_text(page)
    elif media == "text/plain":
        text = charset_text(body, kind)
    kept = [("WARC-Refers-To", source)]
    kept += [(name, headers[name.lower()]) for name in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID") if name.lower() in headers]
    fields = [("http-status", status.decode("utf-8", "replace")), *((f"http-{name}", value) for name, value in http.items())]
    fields += [(f"source-{name}", headers[f"warc-{name}"]) for name in ("block-digest", "payload-digest") if f"warc-{name}" in headers]
    fields += [("payload-digest-holds", "unknown" if holds is None else str(holds).lower()), ("title", title)]
    fields += [("text-characters", str(len(text)))] if text is not None else []
    blocks = [("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in fields).encode(), None)]
    if text is not None:
        blocks.append(("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"), text))
    out = []
    for name, content_type, content, shown in blocks:
        own = derived_id(source, name)
        lines = [("WARC-Type", name), ("WARC-Record-ID", own), *kept, ("WARC-Block-Digest", digest(content)), ("Content-Type", content_type)]
        out.append((page_id, name, own, source, headers.get("warc-target-uri"), headers.get("warc-date"), stated, holds, shown, format_record(lines, content)))
    return out


def derived_records(captures: DataFrame) -> DataFrame:
    """The records derived from ``captures`` (page_id, warc), a row for each with its fields and its bytes.

    ``warc`` holds one record as it stands in an uncompressed WARC file. Records that
    are null, broken or no responses give no rows; repeated ones give repeated rows.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SCHEMA.split(",")]
        kinds = [pa.int64(), *[pa.string()] * 6, pa.bool_(), pa.string(), pa.binary()]
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                out = [row for page, record in zip(*part.columns) for row in derive(page.as_py(), record.as_py())]
                columns = zip(*out) if out else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return captures.select(F.col("page_id").cast("long"), F.col("warc").cast("binary")).mapInArrow(rows, SCHEMA)
