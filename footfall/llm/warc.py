"""Write web pages to WARC 1.1 archives and read WARC records.

All I/O goes through Spark's text data source, so archives can be on any file system Spark supports,
retried tasks leave no partial output, and a compressed file is never fully loaded into memory.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    md5,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.corpus import checkpoint, text_bytes
from footfall.llm.texts import iter_batch_slices
from footfall.operators.joins import join_totals
from footfall.sources.files import FileSystem

# Records start with this prefix and a minor version digit. A blank line ends both header and block.
_OPENING, _BLANK_LINE = b"WARC/1.", b"\r\n\r\n"
# The standard profile URI for a revisit whose payload is identical to an earlier response's.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_BYTES_PER_BATCH = 4 << 20

_FIELDS = pa.map_(pa.string(), pa.string())
_RECORD = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "fields": _FIELDS,
        "http_line": pa.string(),
        "http_fields": _FIELDS,
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "complete": pa.bool_(),
    }
)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _record_id(capture_id: bytes, role: str) -> str:
    digest = hashlib.sha1(capture_id + role.encode()).digest()
    return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URL_PUNCTUATION)


def _serialize_capture(page: dict, date: str) -> bytes:
    """Serialize a page's response (or revisit), request and metadata as one gzip member each."""
    target_uri = _target_uri(page["url"])
    original = page["original"]
    response_id = _record_id(page["capture"], "answer")

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_headers: dict,
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        headers |= {"WARC-Target-URI": target_uri, **extra_headers}
        headers |= {"Content-Type": content_type, "Content-Length": len(block)}
        return gzip.compress(
            _format_headers("WARC/1.1", headers) + block + _BLANK_LINE, 4, mtime=0
        )

    def build_concurrent_record(
        record_type: str, content_type: str, block: bytes
    ) -> bytes:
        extra_headers = {"WARC-Concurrent-To": response_id}
        return build_record(
            record_type,
            _record_id(page["capture"], record_type),
            content_type,
            block,
            extra_headers,
        )

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["bytes"]),
    }
    record_type, block = "revisit", _format_headers("HTTP/1.1 200 OK", http_headers)
    extra_headers = {
        "WARC-Payload-Digest": f"sha1:{_base32(hashlib.sha1(page['bytes']).digest())}"
    }
    if original:
        extra_headers["WARC-Profile"] = _IDENTICAL_PAYLOAD
        extra_headers["WARC-Refers-To"] = _record_id(original["capture"], "answer")
        extra_headers["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        extra_headers["WARC-Refers-To-Date"] = date
    else:
        record_type, block = "response", block + page["bytes"]
    host, _, path = target_uri.partition("#")[0].partition("://")[2].partition("/")
    request = _format_headers(f"GET /{path} HTTP/1.1", {"Host": host})
    metadata = (
        b"" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n".encode()
    )
    return (
        build_record(
            record_type,
            response_id,
            "application/http; msgtype=response",
            block,
            extra_headers,
        )
        + build_concurrent_record(
            "request", "application/http; msgtype=request", request
        )
        + build_concurrent_record("metadata", "application/warc-fields", metadata)
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write pages (`page_id`, `url`, `html`) to WARC archives in a new directory.

    Each page produces a request, a response and a metadata record containing its id. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id keeps the
    response, and the others get a revisit record that refers to it. `captured_at` defaults to now.

    Null html is treated as empty, a null URL becomes `about:blank`, and a null id ranks lowest. Rows
    that match on all three columns get the same record ids, so they count as one capture. Extra
    columns are ignored.
    """
    capture_time = (captured_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC)
    date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")
    capture_key = to_json(struct("page_id", "url", "content"))
    captures = (
        pages.select("page_id", col("url").cast("string"), text_bytes("html"))
        .withColumn("content", unhex(sha2("bytes", 256)))
        .withColumn("capture", unhex(md5(capture_key)))
    )

    candidates = checkpoint(
        captures.where(octet_length("bytes") >= min_revisit_bytes).drop("bytes")
    )
    original = F.max(struct("page_id", "capture", "url")).alias("original")
    duplicates = (
        candidates.groupBy("content")
        .agg(original, count("*").alias("n"))
        .where("n > 1")
    )
    revisits = checkpoint(
        join_totals(candidates.select("content", "capture"), duplicates, ["content"])
        .where(col("capture") != col("original.capture"))
        .select("capture", "original")
        .distinct()
    )

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, _ in iter_batch_slices(batches):
            members = [
                _serialize_capture(page, date).removesuffix(b"\0")
                for page in batch.to_pylist()
            ]
            yield pa.record_batch({"value": members})

    # The text writer appends a separator to each row. A small gzip member ends in a zero byte (the
    # high byte of its size field), so that byte is stripped above and restored as the separator.
    with_revisits = captures.drop("content").join(revisits, "capture", "left")
    serialized = with_revisits.mapInArrow(serialize_partition, "value binary")
    serialized.select(col("value").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    fs = FileSystem(pages.sparkSession, output_dir)
    for name in fs.names(output_dir):
        fs.rename(
            f"{output_dir}/{name}", f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )


def _parse_headers(raw_headers: bytes) -> tuple[str, list[tuple[str, str]]]:
    """Parse a header section into its start line and (lowercase name, value) pairs."""
    start_line, *lines = _FOLDED_LINE.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    parts = (line.partition(":") for line in lines)
    return start_line, [
        (name.strip().lower(), value.strip()) for name, colon, value in parts if colon
    ]


def _build_record_row(
    archive: str, headers: list[tuple[str, str]], block: bytes, is_complete: bool
) -> dict:
    fields = dict(headers)
    http_line = None
    http_fields = None
    payload = block
    if fields.get("content-type", "").lower().startswith("application/http"):
        raw_headers, _, payload = block.partition(_BLANK_LINE)
        http_line, http_headers = _parse_headers(raw_headers)
        http_fields = dict(http_headers)
    return {
        "archive": archive,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type", "").lower(),
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "fields": fields,
        "http_line": http_line,
        "http_fields": http_fields,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": _base32(hashlib.sha1(payload).digest()),
        "complete": is_complete,
    }


def _parse_records(archive: str, chunks: Iterator[bytes]) -> Iterator[dict]:
    """Parse an archive's records from chunks split at every version prefix, even inside a block."""
    for chunk in chunks:
        while (
            _BLANK_LINE not in chunk and (next_chunk := next(chunks, None)) is not None
        ):
            chunk = (
                chunk + _OPENING + next_chunk if chunk[1:3] == b"\r\n" else next_chunk
            )
        raw_headers, blank_line, rest = chunk.partition(_BLANK_LINE)
        _, headers = _parse_headers(raw_headers)
        content_length = dict(headers).get("content-length", "")
        if not (blank_line and content_length.isdecimal()):
            continue
        block = bytearray(rest)
        length = int(content_length)
        while len(block) < length and (next_chunk := next(chunks, None)) is not None:
            block += _OPENING + next_chunk
        yield _build_record_row(
            archive, headers, bytes(block[:length]), len(block) >= length
        )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `.warc.gz` files in `input_dir`, returning one row per record.

    Each row has the `archive` path, `record_id`, `record_type`, `concurrent_to` ids and all WARC
    header `fields`. An HTTP message is split into `http_line`, `http_fields` and `payload`; for any
    other record the whole block is the payload. `payload_bytes` and `payload_digest` (base32 SHA-1)
    are computed from the bytes read. Field names are lowercased, and a repeated field keeps its last
    value.

    Bytes between records are skipped, and `complete` is false for a truncated block.
    """

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (batch.to_pydict().values() for batch, _ in iter_batch_slices(batches))
        chunks = (chunk for columns in slices for chunk in zip(*columns))
        buffer, buffer_bytes = [], 0
        for archive, archive_chunks in groupby(chunks, itemgetter(0)):
            for record in _parse_records(archive, map(itemgetter(1), archive_chunks)):
                buffer.append(record)
                buffer_bytes += record["payload_bytes"] + 1024
                if buffer_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD)

    # Gzip files aren't splittable, so a single task receives all of a file's chunks in order.
    text_df = spark.read.text(
        input_dir, lineSep=_OPENING.decode(), pathGlobFilter="*.warc.gz"
    )
    chunks = text_df.select("_metadata.file_path", text_bytes("value"))
    return chunks.mapInArrow(parse_partition, from_arrow_schema(_RECORD))
