"""Metadata and plain-text records derived from archived web responses.

A response record is given by its WARC headers and its block, the HTTP message as it was
received.  Two records are derived from it.  The ``metadata`` record keeps the status line,
every HTTP header and the digests of the source, and says whether the payload still matches
its digest.  The ``conversion`` record holds the text of the page.  Both refer to the source by
its record id, and the metadata names the conversion.  Ids are derived from the source's id,
so a task that runs again writes the same records.

Defined results: a record that isn't a response, or has no id, yields nothing.  A payload that
is neither HTML nor plain text yields only metadata, as does an empty message.  Damaged
encodings are read as far as they go.  Repeated responses yield repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsift.llm.batches import replace_column
from starsift.llm.html_wrappers import read_blocks

FIELDS = ["warc_type", "record_id", "refers_to", "target_uri", "block", "record"]
END = "\r\n\r\n"  # between two records of a file


def _dechunked(body: bytes) -> bytes:
    out, at = [], 0
    while size := re.compile(rb"\s*([0-9a-fA-F]+)[^\r\n]*\r?\n").match(body, at):
        length = int(size[1], 16)
        if not length:
            break
        out.append(body[size.end():size.end() + length])
        at = size.end() + length
    return b"".join(out)


def _inflated(body: bytes, coding: str) -> bytes:
    for bits in ((31,) if "gzip" in coding else (15, -15)):
        reader = zlib.decompressobj(bits)
        out = []
        try:
            while body:
                out.append(reader.decompress(body, 1 << 20))
                body = reader.unconsumed_tail
                if reader.eof and bits == 31:  # a gzip payload may have several members
                    body, reader = reader.unused_data, zlib.decompressobj(bits)
            return b"".join(out)
        except zlib.error:
            if out:
                return b"".join(out)
    return b""


def read_message(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """The status line, the headers in order, and the payload as sent."""
    head, _, payload = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("latin-1").split("\r\n")
    return first, [(n.strip(), v.strip()) for n, _, v in (line.partition(":") for line in lines) if n.strip()], payload


def payload_text(headers: dict[str, str], payload: bytes) -> str | None:
    """The text of a payload, or None if it isn't HTML or plain text, or is compressed in an unknown way.

    Header names are in lower case.
    """
    kind = headers.get("content-type", "text/html").lower()
    if not kind.startswith(("text/html", "application/xhtml", "text/plain")):
        return None
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _dechunked(payload)
    coding = headers.get("content-encoding", "").strip().lower()
    if coding in ("gzip", "x-gzip", "deflate"):
        payload = _inflated(payload, coding)
    elif coding not in ("", "identity"):
        return None
    charset = re.search(r"charset=[\"']?([\w-]+)", kind) or re.search(
        r"<meta[^>]+charset=[\"']?([\w-]+)", payload[:2048].decode("latin-1"), re.I)
    try:
        text = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    return text if kind.startswith("text/plain") else "\n".join(block.text for block in read_blocks(text))


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _matches(payload: bytes, digest: str) -> str:
    algorithm, _, value = digest.partition(":")
    if algorithm.lower() not in ("sha1", "sha256", "md5"):
        return "unknown"
    found = hashlib.new(algorithm.lower(), payload).digest()
    return "yes" if value.upper() in (base64.b32encode(found).decode(), found.hex().upper()) else "no"


def _record(kind: str, source: dict[str, str], record_id: str, content_type: str, block: str) -> dict[str, str]:
    data = block.encode("utf-8", "replace")
    headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source["warc-record-id"],
               "WARC-Target-URI": source.get("warc-target-uri", ""), "WARC-Date": source.get("warc-date", ""),
               "WARC-Block-Digest": _sha1(data), "Content-Type": content_type, "Content-Length": str(len(data))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return dict(zip(FIELDS, [kind, record_id, source["warc-record-id"], source.get("warc-target-uri"), block,
                             f"WARC/1.1\r\n{lines}\r\n{block}"]))


# Headers of the source that every derived record has itself.
REPEATED = {"warc-record-id", "warc-target-uri", "warc-date"}


def derive(headers: dict[str, str], block: bytes | None) -> list[dict[str, str]]:
    """The records derived from one source record."""
    source = {name.lower(): (value or "").strip() for name, value in headers.items()}
    if source.get("warc-type") != "response" or not source.get("warc-record-id"):
        return []
    new_id = lambda kind: f"<{uuid.uuid5(uuid.NAMESPACE_URL, kind + source['warc-record-id']).urn}>"
    status, fields, payload = read_message(block or b"")
    text = payload_text({n.lower(): v for n, v in fields}, payload) if payload else None
    digest = source.get("warc-payload-digest", "")
    known = [*((f"source-{n.removeprefix('warc-')}", v) for n, v in source.items() if n not in REPEATED),
             ("payload-matches-digest", _matches(payload, digest) if digest else ""), ("http-status-line", status),
             *((f"http-header-{n}", v) for n, v in fields), ("conversion", "" if text is None else new_id("conversion"))]
    described = "".join(f"{name}: {value}\r\n" for name, value in known if value)
    out = [_record("metadata", source, new_id("metadata"), "application/warc-fields", described)]
    if text is not None:
        out.append(_record("conversion", source, new_id("conversion"), "text/plain; charset=utf-8", text))
    return out


def derive_records(responses: DataFrame, headers_col: str = "headers", block_col: str = "block") -> DataFrame:
    """One row per derived record; ``record`` is the whole record as it stands in a file."""
    kind = pa.list_(pa.struct([(name, pa.string()) for name in FIELDS]))
    spark_kind = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in FIELDS]))

    def convert(sources: list[dict]) -> list[pa.Array]:
        return [pa.array([derive(dict(x["headers"] or {}), x["block"]) for x in sources], kind)]

    packed = responses.select(F.struct(F.col(headers_col).alias("headers"), F.col(block_col).alias("block")).alias("s"))
    made = replace_column(packed, "s", [T.StructField("made", spark_kind)], convert, rows=64)
    return made.select(F.explode("made").alias("r")).select("r.*")


def write_records(records: DataFrame, path: str) -> None:
    """Write the records as a folder of WARC files, one per partition."""
    records.select("record").write.option("lineSep", END).option("compression", "none").text(path)
