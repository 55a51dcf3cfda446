"""WARC read and write tests. All pages and archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import zlib

import pytest

from milkrun.llm import warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    collect_by_id,
    make_dataframe,
    with_conflicting_columns,
)


def record(record_type, record_id, *headers, block=""):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        *headers,
    ]
    return "\r\n".join(
        [*lines, f"Content-Length: {len(block)}", "", block, "\r\n"]
    ).encode()


def test_pages_round_trip_and_large_duplicates_become_revisits(spark, tmp_path):
    embedded_record = record("response", "not-a-record", block="é").decode()
    htmls = (
        EDGE_CASE_TEXTS
        + ["é" * 500] * 3
        + ["x" * 999] * 2
        + [embedded_record, "\r\n\r\n", "y" * (17 << 20)]
    )
    urls = [
        None,
        "",
        "http://a.example/\r\nWARC-Type: revisit",
        "http://é.example/a b?c=%s#d",
    ]
    rows = [(n, urls[n % 4], html) for n, html in enumerate(htmls)] + [
        (None, "x", "é" * 500)
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, rows + rows[7:10], 3),
        "digest",
        "about",
        "original",
    )

    warc.write_archives(pages_df, str(tmp_path / "out"))
    restored = warc.restore_pages(
        warc.read_captures(spark, str(tmp_path / "out"))
    ).collect()

    pages_by_id = {row.page_id: row for row in restored}
    assert len(restored) == len(rows)
    for page_id, url, html in rows:
        payload = (html or "").encode()
        page = pages_by_id[page_id]
        assert (page.url, page.html.encode(), page.payload_bytes) == (
            url,
            payload,
            len(payload),
        )
        assert page.payload_digest == hashlib.sha1(payload).hexdigest()
        expected = ("revisit", 9) if page_id in (7, 8, None) else ("response", None)
        assert (page.record_type, page.refers_to) == expected


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    pages_df = make_dataframe(
        spark, PAGES_SCHEMA, [(n, f"http://a.example/{n}", "<p>") for n in range(4)], 1
    )

    warc.write_archives(pages_df, str(tmp_path / "out"))

    remaining = b"".join(p.read_bytes() for p in tmp_path.glob("out/*.warc.gz"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(members) == 12
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )


def test_concurrent_records_are_joined_across_files_in_either_direction(
    spark, tmp_path
):
    content_type = "Content-Type: application/http"
    (tmp_path / "a.warc").write_bytes(
        record("warcinfo", "info")
        + record(
            "response",
            "r1",
            "WARC-Concurrent-To:\r\n <q1>",
            content_type,
            block="200\r\n\r\nbody",
        )
        + record(
            "metadata", "m2", "WARC-Concurrent-To: <r2>", "WARC-Concurrent-To: <q2>"
        )
        + record("response", "alone")
        + record("request", "orphan", "WARC-Concurrent-To: <lost>")
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(
            record("request", "q1") * 2
            + record("metadata", "m1", "WARC-Concurrent-To: <q1>", block="via: seed")
            + record("revisit", "r2", "WARC-Refers-To: <r1>")
            + record("request", "q2", "WARC-Concurrent-To: <r2>")
            + record("metadata", "m3", "WARC-Concurrent-To: <r2>")
        )
    )

    captures = collect_by_id(warc.read_captures(spark, str(tmp_path)), "capture_id")

    assert {
        capture_id: [related.record_id for related in row.requests + row.metadata]
        for capture_id, row in captures.items()
    } == {
        "<r1>": ["<q1>", "<m1>"],
        "<r2>": ["<q2>", "<m2>", "<m3>"],
        "<alone>": [],
        "<orphan>": ["<orphan>"],
    }
    assert (captures["<r1>"].payload, captures["<r1>"].metadata[0].payload) == (
        b"body",
        b"via: seed",
    )
    assert (
        captures["<r2>"].response.refers_to == "<r1>"
        and captures["<orphan>"].response is None
    )


@pytest.mark.parametrize(
    "content", [record("response", "a", block="0123456789")[:-9], b"<html>"]
)
def test_corrupt_archive_error_includes_file_name(content):
    with pytest.raises(ValueError, match="bad.warc"):
        list(warc.parse_archive("bad.warc", content))


def test_empty_input_round_trips(spark, tmp_path):
    warc.write_archives(make_dataframe(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))

    assert (
        warc.restore_pages(warc.read_captures(spark, str(tmp_path / "out"))).collect()
        == []
    )
