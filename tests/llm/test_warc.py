"""Test WARC round trips and reading archives as written by other crawlers."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pyarrow as pa

from footfall.llm.captures import (
    build_archive_inventory,
    archive_pages,
    assemble_captures,
)
from footfall.llm.warc import read_warc, write_warc
from tests.llm.made_up import (
    sort_rows,
    generate_text,
    create_df,
    with_conflicting_columns,
)

# Synthetic data: a page that looks like a WARC record, and a URL that looks like a header field.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 1\r\n\r\n\0\r\n\r\nWARC/1."
EDGE_CASE_PAGES = [
    (1, "http://a.example/\r\nWARC-Type: request", WARC_LIKE_PAYLOAD),
    (2, None, None),
    (3, "https://b.example/é?x=1#top", ""),
    (4, "http://c.example/", generate_text("long page", 700_000)),
    (None, "http://d.example/", "﻿shared"),
    (-5, "http://d.example/", "﻿shared"),
]


def create_pages_df(spark, rows):
    return create_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def expected_inventory(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    canonical_ids = {html or "": page_id for page_id, _, html in sorted_rows}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = canonical_ids[html or ""]
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_reference


def make_warc_record(record_type, record_id, *concurrent_ids, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <urn:{record_id}>",
    ]
    lines += [
        f"WARC-Concurrent-To: <urn:{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def test_archive_pages_lists_every_page(spark, corpus_dir, supplied):
    expected = expected_inventory(supplied("pages", "page_id", "url", "html"))
    assert sort_rows(archive_pages(spark, corpus_dir).collect()) == sort_rows(expected)


def test_edge_case_pages_round_trip_losslessly(spark, tmp_path):
    archive_dir = str(tmp_path / "web archive")
    write_warc(
        with_conflicting_columns(
            create_pages_df(spark, EDGE_CASE_PAGES + EDGE_CASE_PAGES[:2])
        ),
        archive_dir,
    )
    inventory = build_archive_inventory(spark, archive_dir).collect()
    assert sort_rows(inventory) == sort_rows(expected_inventory(EDGE_CASE_PAGES))

    captures = {
        row.metadata[0].payload: row
        for row in assemble_captures(read_warc(spark, archive_dir)).collect()
    }
    assert captures[b"page-id: 1\r\n"].response.payload == WARC_LIKE_PAYLOAD.encode()
    assert captures[b"page-id: 3\r\n"].request.http_line == "GET /%C3%A9?x=1 HTTP/1.1"
    assert captures[b"page-id: 3\r\n"].request.http_fields == {"host": "b.example"}
    revisit = captures[b""].response
    assert revisit.payload == b"" and revisit.http_fields["content-length"] == "9"
    assert revisit.fields["warc-refers-to"] == captures[b"page-id: -5\r\n"].capture_id


def test_writes_one_gzip_member_per_record_and_no_revisits_for_small_payloads(
    spark, tmp_path
):
    write_warc(
        create_pages_df(spark, EDGE_CASE_PAGES[4:]),
        str(tmp_path / "out"),
        min_revisit_bytes=10,
    )
    record_types = []
    for file in (tmp_path / "out").glob("part-*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            member = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
            record_types.append(member.split(b"\r\n")[1].removeprefix(b"WARC-Type: "))
    assert record_types == [b"response", b"request", b"metadata"] * 2


def test_records_are_joined_in_either_direction_and_across_files(spark, tmp_path):
    # The garbage bytes and the truncated record are synthetic.
    first_records = [
        make_warc_record("warcinfo", "i"),
        make_warc_record("request", "q1"),
        b"stray WARC/1. bytes",
    ]
    first_records += [
        make_warc_record("metadata", "m2", "q2"),
        make_warc_record("response", "a2"),
        make_warc_record("request", "q3", "lost"),
    ]
    second_records = [
        make_warc_record("response", "a1", "q1"),
        make_warc_record("metadata", "m1", "q1", "a1"),
    ]
    second_records += [
        make_warc_record("metadata", "m0", "a1"),
        make_warc_record("request", "q2", "a2"),
    ]
    second_records += [make_warc_record("resource", "a4", block=b"0123456789")[:-9]]
    for name, records in (("one", first_records), ("other", second_records)):
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(b"".join(records)))

    captures_df = assemble_captures(read_warc(spark, str(tmp_path)))
    columns = [
        "request.record_id",
        "response.record_id",
        "metadata.record_id",
        "response.complete",
    ]
    assert sort_rows(captures_df.select(*columns).collect()) == [
        ("<urn:q1>", "<urn:a1>", ["<urn:m0>", "<urn:m1>"], True),
        ("<urn:q2>", "<urn:a2>", ["<urn:m2>"], True),
        ("<urn:q3>", None, [], None),
        (None, "<urn:a4>", [], False),
    ]


def test_empty_input_produces_no_captures(spark, tmp_path):
    write_warc(create_pages_df(spark, []), str(tmp_path / "out"))
    assert build_archive_inventory(spark, str(tmp_path / "out")).count() == 0
