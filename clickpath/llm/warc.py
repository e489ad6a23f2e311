"""A deduplicating writer and a splittable reader for web archives (``.warc.gz``).

Each record is a separate gzip member. The reader needs no index: a task scans its byte range for
the gzip magic bytes, validates each candidate by decoding its WARC header, and reads the records
that start in the range. Executors access the files through PyArrow file systems.
"""

from __future__ import annotations

import base64
import gzip
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    explode,
    isnull,
    lit,
    lpad,
    md5,
    sequence,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from clickpath.llm.columns import attach_per_row, let, text_or_empty
from clickpath.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    open_file,
    stage,
    task_file,
)
from clickpath.llm.salting import salted_join
from clickpath.session import estimate_num_tasks
from clickpath.sources import files

# Constants defined by the gzip, deflate, base32, URI and WARC 1.1 specifications.
GZIP_MAGIC = b"\x1f\x8b\x08"
MAX_STORED_BLOCK_BYTES = 65_535
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
VERSION_PREFIX = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS_SCHEMA = "file string, offset long, headers map<string, string>, payload binary"

_READ_BYTES = 1 << 14
_BATCH_BYTES = 1 << 22
_MIN_TASK_BYTES = 1 << 20


class DamagedArchive(ValueError):
    """Raised when the bytes at an offset are not a gzip member with one complete WARC record."""


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new folder and return one row per ``file``.

    Every input row becomes a record. Among pages with identical payloads, the one with the smallest
    id is written as a response and the rest as revisits that refer to it. Null ids sort last and
    the URL breaks ties; rows equal in all three columns produce duplicate records. A null ``html``
    becomes an empty payload, a null URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Other columns are ignored, and empty input produces no files. ``captured_at``
    defaults to the current time.
    """
    folder = files.ensure_empty_folder(pages.sparkSession, folder)
    payload = text_or_empty("html").cast("binary")
    df = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    row_hash = md5(to_json(struct("page_id", "url", "digest")))
    page = struct(
        isnull("page_id").alias("last"), "page_id", "url", row_hash.alias("identity")
    )
    df = df.select("digest", "payload", page.alias("page"))
    digest_stats = stage(
        df.groupBy("digest").agg(
            F.min("page").alias("original"), F.count("*").alias("count")
        )
    )
    originals = digest_stats.drop("count")
    digest_counts = digest_stats.drop("original")
    records = salted_join(df, originals, digest_counts, join=attach_per_row)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    options = {"folder": folder, "date": date, "level": compression_level}
    return stage(
        map_batches(records, _write_archive, "file string, records long", **options)
    )


def read_warc(spark: SparkSession, path: str, split_bytes: int = 64 << 20) -> DataFrame:
    """Read records from a ``.warc.gz`` file, or a folder of them, in byte-range splits.

    Returns each record's ``file``, ``offset``, ``headers`` (keyed by lowercase name) and
    ``payload`` (the content block without HTTP headers). The result is independent of
    ``split_bytes``. A corrupt or truncated file fails the job; records are never silently skipped.
    """
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    starts = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    splits = listing.filter("length > 0").select(
        "path", "length", explode(starts).alias("start")
    )
    total_bytes = listing.agg(F.sum("length")).first()[0] or 0
    num_tasks = estimate_num_tasks(
        spark, total_bytes, max(split_bytes, _MIN_TASK_BYTES)
    )
    repartitioned = splits.repartition(num_tasks, "path", "start")
    return map_batches(
        repartitioned, _read_splits, RECORDS_SCHEMA, split_bytes=split_bytes
    )


def list_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with the size and digest of its resolved payload.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type``, ``refers_to`` (the page id of a revisit's response) and ``url``. Size and
    digest are computed from the stored bytes, and are null for a revisit whose response is missing
    from ``records``.
    """
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    response_id_header = when(is_revisit, "warc-refers-to").otherwise("warc-record-id")
    captures = stage(
        records.withColumn("record_type", headers["warc-type"])
        .filter(col("record_type").isin("response", "revisit"))
        .select(
            headers["page-id"].try_cast("long").alias("page_id"),
            "record_type",
            headers["warc-target-uri"].alias("url"),
            headers[response_id_header].alias("holder"),
            F.length("payload").cast("long").alias("size"),
            F.sha1("payload").alias("sha1"),
        )
    )
    responses = (
        captures.filter(~is_revisit)
        .groupBy("holder")
        .agg(F.min(struct("page_id", "size", "sha1")).alias("response"))
    )
    revisit_counts = captures.filter(is_revisit).groupBy("holder").count()
    return salted_join(captures, responses, revisit_counts, "left").select(
        "page_id",
        col("response.size").alias("payload_bytes"),
        let(col("response.sha1"), _base32).alias("payload_digest"),
        "record_type",
        when(is_revisit, col("response.page_id")).alias("refers_to"),
        "url",
    )


def _base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight characters."""
    chunks = [
        lpad(conv(substring(sha1, i, 10), 16, 32), 8, "0") for i in range(1, 40, 10)
    ]
    return translate(
        concat(*chunks), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_ALPHABET
    )


def _write_archive(
    batches: Batches, folder: str, date: str, level: int
) -> Iterator[Columns]:
    rows = (row for batch in batches for row in batch.to_pylist())
    if (first_row := next(rows, None)) is None:
        return
    path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    count = 0
    with task_file(path) as archive:
        for row in chain([first_row], rows):
            archive.write(gzip.compress(_format_record(date, **row), level, mtime=0))
            count += 1
    yield [path], [count]


def _format_record(
    date: str, digest: str, payload: bytes, page: dict, original: dict
) -> bytes:
    is_response = page == original
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        payload if is_response else b""
    )
    fields = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if not is_response:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        fields["WARC-Refers-To-Date"] = date
    return _format_header("WARC/1.1", fields) + block + BLANK_LINE


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def _record_id(page: dict) -> str:
    return f"<{uuid.UUID(page['identity'], version=3).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=URI_PUNCTUATION)


class _Record(NamedTuple):
    offset: int
    end: int
    headers: dict[str, str]
    payload: bytes


def _read_splits(batches: Batches, split_bytes: int) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        path = split["path"]
        length = split["length"]
        start = split["start"]
        with open_file(path) as file:
            try:
                for record in _iter_split_records(
                    file, start, min(start + split_bytes, length), length
                ):
                    rows.append(
                        (
                            path,
                            record.offset,
                            list(record.headers.items()),
                            record.payload,
                        )
                    )
                    buffered_bytes += len(record.payload) + record.end - record.offset
                    if buffered_bytes >= _BATCH_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
            except DamagedArchive as error:
                raise DamagedArchive(f"{path}: {error}") from error
    if rows:
        yield list(zip(*rows))


def _iter_split_records(
    file: BinaryIO, start: int, end: int, length: int
) -> Iterator[_Record]:
    offset = _find_first_record_offset(file, start, end, length) if start else 0
    if offset is None:
        return
    while offset < end:
        record = _read_record(file, offset)
        offset = record.end
        yield record
    # Raise on corruption just past this split, which the next task would skip as a false positive.
    _validate_record_chain(file, offset, length)


def _find_first_record_offset(
    file: BinaryIO, start: int, end: int, length: int
) -> int | None:
    for window_start in range(start, end, _READ_BYTES):
        file.seek(window_start)
        window = file.read(min(_READ_BYTES, end - window_start) + len(GZIP_MAGIC) - 1)
        magic_pos = -1
        while (magic_pos := window.find(GZIP_MAGIC, magic_pos + 1)) >= 0:
            try:
                _validate_record_chain(file, window_start + magic_pos, length)
            except DamagedArchive:
                continue
            return window_start + magic_pos
    return None


def _validate_record_chain(file: BinaryIO, offset: int, length: int) -> None:
    """Require contiguous valid records up to EOF or beyond the maximum deflate stored block size.

    A payload that is itself an archive is incompressible, so its records appear verbatim in the
    outer file. These nested records cannot continue past the deflate block that stores them.
    """
    scan_end = min(length, offset + MAX_STORED_BLOCK_BYTES + 1)
    while offset < scan_end:
        offset = _read_record(file, offset).end


def _read_record(file: BinaryIO, offset: int) -> _Record:
    content, end = _inflate_member(file, offset)
    header, _, body = content.partition(BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.lower(): value.strip() for name, _, value in fields}
    size = headers.get("content-length", "")
    if (
        "warc-type" not in headers
        or not size.isdecimal()
        or body[int(size) :] != BLANK_LINE
    ):
        raise DamagedArchive(f"the member at byte {offset} is not one WARC record")
    payload = body[: int(size)]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(BLANK_LINE)[2]
    return _Record(offset, end, headers, payload)


def _inflate_member(file: BinaryIO, offset: int) -> tuple[bytes, int]:
    """Return a gzip member's decompressed content and end offset. Fail fast on non-WARC content."""
    file.seek(offset)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := file.read(_READ_BYTES)):
            raise DamagedArchive(f"the member at byte {offset} is cut short")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise DamagedArchive(
                f"no sound gzip member starts at byte {offset}"
            ) from error
        if not VERSION_PREFIX.startswith(content[: len(VERSION_PREFIX)]):
            raise DamagedArchive(f"the member at byte {offset} has no WARC header")
    return bytes(content), file.tell() - len(decompressor.unused_data)
