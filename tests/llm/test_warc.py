"""Tests for WARC round trips, input splits and corruption. All pages and records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from clickpath.llm import jobs, warc
from tests.llm.made_up import to_multiset, make_edge_case_rows, generate_text


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(
        {name: lit(0) for name in ("payload", "digest", "page", "original")}
    )


def make_gzip_member(payload: bytes, level: int = 6) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def expected_captures(rows) -> list[tuple]:
    first_id_by_payload, captures = {}, []
    for page_id, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        captures.append((page_id, len(payload), digest, *type_and_reference))
    return captures


def test_sample_pages_round_trip(spark, small_data, sample):
    expected = expected_captures(
        (page["page_id"], page["html"]) for page in sample("pages")
    )
    assert to_multiset(
        jobs.warc_round_trip(spark, small_data).drop("url")
    ) == to_multiset(expected)


def test_edge_case_and_duplicate_pages_round_trip(spark, out):
    fake_header_html = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = make_edge_case_rows() + [
        (page_id, fake_header_html) for page_id in (300, 90, 1000)
    ]
    urls = {1: "http://a.example/é b\r\nWARC-Type: x", 2: "http://a.example/?q=%20&r"}
    warc.write_warc(
        pages(spark, [(n, urls.get(n), html) for n, html in rows]), f"{out} é"
    )
    records = warc.read_warc(spark, f"{out} é", split_bytes=500)
    captures = warc.list_captures(records)
    assert to_multiset(captures.drop("url")) == to_multiset(expected_captures(rows))
    payloads = {bytes(record.payload) for record in records.collect()}
    assert payloads == {(html or "").encode() for _, html in rows}
    escaped_url = "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20x"
    assert {row.url for row in captures.collect()} == {
        "about:blank",
        escaped_url,
        urls[2],
    }


@pytest.mark.parametrize("split_bytes", [997, 30_000, 1 << 30])
def test_reads_each_record_once_despite_embedded_gzip_headers(
    spark, tmp_path, split_bytes
):
    rng = random.Random(0)
    inner_archive = b"".join(make_gzip_member(rng.randbytes(900)) for _ in range(150))
    payloads = [
        warc.GZIP_MAGIC * 50,
        gzip.compress(b"plain"),
        inner_archive,
        b"",
        make_gzip_member(b"last"),
    ]
    payloads[1:1] = [generate_text(n, 200).encode() for n in range(40)]
    members = [make_gzip_member(payload, level=0) for payload in payloads]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    records = (
        warc.read_warc(spark, str(tmp_path), split_bytes).orderBy("offset").collect()
    )
    assert [bytes(record.payload) for record in records] == payloads


def test_split_can_end_at_any_byte_offset(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        make_gzip_member(b"a") + make_gzip_member(b"b") + make_gzip_member(b"c")
    )
    (tmp_path / "empty.warc.gz").touch()
    records = warc.read_warc(spark, str(tmp_path), split_bytes=1).collect()
    assert sorted(record.payload for record in records) == [b"a", b"b", b"c"]


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-3], lambda data: data[:1100] + data[1101:]]
)
def test_corrupt_archive_fails_job(spark, tmp_path, damage):
    # Deliberately corrupted for the test.
    valid_archive = b"".join(
        make_gzip_member(random.Random(n).randbytes(400)) for n in range(6)
    )
    (tmp_path / "a.warc.gz").write_bytes(damage(valid_archive))
    with pytest.raises(PythonException, match="DamagedArchive"):
        warc.read_warc(spark, str(tmp_path), split_bytes=300).collect()


def test_empty_input_produces_no_records(spark, out):
    assert warc.write_warc(pages(spark, []), out).isEmpty()
    assert warc.list_captures(warc.read_warc(spark, out)).isEmpty()


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "other").touch()
    with pytest.raises(FileExistsError):
        warc.write_warc(pages(spark, []), str(tmp_path))
