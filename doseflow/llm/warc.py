"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records.

Each record is compressed separately, so it can be fetched by offset. I/O goes through Spark's
built-in writer and reader, so any file system works and a failed task leaves no partial archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    expr,
    lit,
    sha1,
    struct,
    timestamp_add,
    timestamp_seconds,
    unhex,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from doseflow.llm.tasks import (
    map_batches,
    map_slices,
    materialize_and_clean_shuffle,
    text_or_empty,
)
from doseflow.operators.joins import lookup_join

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_HEADER_TERMINATOR = b"\r\n\r\n"
_UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x20\x7f]")

_GZIP_WBITS = 31
# A gzip member ends with its uncompressed length, so its last byte is zero if that is under 16 MB.
# Having Spark append that byte as the line separator lets the text writer produce valid archives.
_MAX_MEMBER_BYTES = (1 << 24) - 1
_LAST_BYTE = "\0"
_READ_BYTES = 1 << 13
_BATCH_BYTES = 1 << 22

_RECORDS_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("page_id", pa.int64()),
        ("refers_to", pa.int64()),
        ("url", pa.string()),
        ("date", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _build_target_uri(page: dict) -> str:
    return (
        _UNSAFE_HEADER_PATTERN.sub(lambda match: quote(match[0]), page["url"])
        or _PLACEHOLDER_URL
    )


def _build_record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {_build_target_uri(page)} {page['date']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _serialize_record(
    page: dict, original: dict | None, digest: str, size: int, payload: bytes
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _build_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _build_target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR


def _compress_record(record: bytes, compression_level: int) -> bytes:
    members = []
    for start in range(0, len(record), _MAX_MEMBER_BYTES):
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        members += [
            compressor.compress(record[start : start + _MAX_MEMBER_BYTES]),
            compressor.flush(),
        ]
    return b"".join(members)


def write_archives(
    pages: DataFrame,
    path: str,
    fetched_at: Column | None = None,
    records_per_archive: int = 5000,
    compression_level: int = 1,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new directory.

    Among pages with identical payloads, the one with the smallest id is written as a response and
    the others as revisits of it. Rows tied for the smallest id are all responses, and null ids sort
    last. Null HTML becomes an empty payload, and payloads are never truncated. A missing URL
    defaults to about:blank and a missing `fetched_at` to the Unix epoch. Empty input produces a
    directory with no records.
    """
    fetch_time = coalesce(lit(fetched_at).cast("timestamp"), timestamp_seconds(lit(0)))
    fetch_time_utc = timestamp_add(
        "SECOND", unix_seconds(fetch_time), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    date = date_format(fetch_time_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date")
    page_id = col("page_id").cast("long").alias("page_id")
    page = struct(
        page_id.isNull().alias("unnumbered"), page_id, date, text_or_empty("url")
    )
    payloads_df = pages.select(
        page.alias("page"), text_or_empty("html").cast("binary").alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", unhex(sha1("payload")))

    digest_counts_df = payloads_df.groupBy("digest").agg(
        count("*").alias("n"), F.min("page").alias("first")
    )
    duplicates_df = materialize_and_clean_shuffle(
        digest_counts_df.where("n > 1").drop("n"), "repeated-payloads"
    )
    is_revisit = expr(
        "first IS NOT NULL AND first.page_id IS DISTINCT FROM page.page_id"
    )
    records_df = lookup_join(
        payloads_df, duplicates_df, "digest", spread_by="page"
    ).select(
        "page",
        when(is_revisit, col("first")).alias("original"),
        "digest",
        F.length("payload").alias("size"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )

    def compress_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        records = (
            _serialize_record(**row | {"digest": _encode_base32(row["digest"])})
            for row in batch.to_pylist()
        )
        return pa.record_batch(
            {
                "value": [
                    _compress_record(record, compression_level)[:-1]
                    for record in records
                ]
            }
        )

    members_df = map_slices(
        records_df, compress_batch, "value binary", column="payload"
    )
    writer = members_df.select(col("value").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_archive).text(
        path, "none", _LAST_BYTE
    )


def _iter_gzip_members(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the end offset and decompressed content of each gzip member."""
    offset = 0
    while offset < len(archive):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if not (chunk := archive[offset : offset + _READ_BYTES]):
                raise ValueError("it is cut off")
            parts.append(decompressor.decompress(chunk))
            offset += len(chunk) - len(decompressor.unused_data)
        yield offset, b"".join(parts)


def _parse_header(message: bytes, start: int = 0) -> tuple[dict[str, str], int]:
    """Return the header fields, keyed by lowercase name, and the offset of the body."""
    end = message.index(_HEADER_TERMINATOR, start)
    header = message[start:end].decode(errors="replace")
    lines = (line.partition(":") for line in header.split("\r\n"))
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, end + len(
        _HEADER_TERMINATOR
    )


def _iter_records(
    archive: memoryview,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield (offset, length, header fields, content block) for each record.

    The offset and length refer to the gzip members that contain the record.
    """
    offset, buffer = 0, b""
    for end, content in _iter_gzip_members(archive):
        buffer, start = buffer + content, 0
        while buffer.find(_HEADER_TERMINATOR, start) >= 0:
            fields, body_start = _parse_header(buffer, start)
            body_end = body_start + int(fields["content-length"])
            if len(buffer) < body_end + len(_HEADER_TERMINATOR):
                break
            yield offset, end - offset, fields, buffer[body_start:body_end]
            start = body_end + len(_HEADER_TERMINATOR)
        if not (buffer := buffer[start:]):
            offset = end
    if buffer:
        raise ValueError("it is cut off")


def _parse_capture(fields: dict[str, str], block: bytes) -> dict:
    http_headers, body_start = (
        _parse_header(block) if block.startswith(b"HTTP/") else ({}, 0)
    )
    declared_digest = fields.get("warc-payload-digest", "")
    if fields["warc-type"] == "response":
        payload = block[body_start:]
        size = len(payload)
        digest = _encode_base32(hashlib.sha1(payload).digest())
        if declared_digest.startswith("sha1:") and declared_digest != f"sha1:{digest}":
            raise ValueError(
                f"the payload of {fields['warc-record-id']} has another digest"
            )
    else:
        payload = None
        size = _get_int_field(http_headers, "content-length")
        digest = declared_digest.removeprefix("sha1:")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": _get_int_field(fields, "page-id"),
        "refers_to": _get_int_field(fields, "refers-to-page-id"),
        "url": fields["warc-target-uri"],
        "date": fields["warc-date"],
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _get_int_field(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _iter_captures(archive_path: str, archive: memoryview) -> Iterator[dict]:
    try:
        for offset, length, fields, block in _iter_records(archive):
            if fields["warc-type"] in ("response", "revisit"):
                location = {"archive": archive_path, "offset": offset, "length": length}
                yield location | _parse_capture(fields, block)
    except (KeyError, ValueError, zlib.error) as error:
        raise ValueError(
            f"{archive_path} is no sound WARC archive: {error!r}"
        ) from error


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from all compressed archives in a directory.

    `offset` and `length` locate a record in its `archive`. `payload_bytes` and `payload_digest`
    describe the full payload even for a revisit, whose `payload` is null. Responses are validated
    against their digests, and a corrupt archive raises an error that includes its path.
    """
    schema = (
        _RECORDS_SCHEMA
        if payloads
        else _RECORDS_SCHEMA.remove(_RECORDS_SCHEMA.get_field_index("payload"))
    )

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures, buffered_bytes = [], 0
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                for capture in _iter_captures(
                    archive_path, memoryview(content.as_buffer())
                ):
                    captures.append(capture)
                    buffered_bytes += capture["length"] + len(capture["payload"] or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(captures, schema)
                        captures, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(captures, schema)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files_df, parse_archives, from_arrow_schema(schema))
