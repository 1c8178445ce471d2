"""Read and write WARC archives (ISO 28500) as a table of payload chunks, so no record has to fit in memory.

A record is one or more rows with the same ``record_id``, numbered from 0 by ``chunk_no``. Each row has the WARC
``headers``, the ``http_head`` if the block is an HTTP message, and a size-bounded payload chunk in ``data``.
The reader also adds ``bytes_so_far``, ``digest_so_far`` (base32 SHA-1) and ``last_chunk``, so the last
row of a record holds the size and digest of the full payload.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starload.filesystem import qualify_path
from starload.llm.runtime import (
    create_file,
    repartition_by_file,
    open_file,
    ship_library,
    stored,
)

CHUNK_BYTES = 2**16
BATCH_BYTES = 2**22
ARCHIVE_BYTES = 10**9
MAX_HEADER_BYTES = 2**20
COMPRESSION_LEVEL = 1

GZIP_MAGIC = b"\x1f\x8b"
RECORD_END = b"\r\n\r\n"

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "last_chunk": pa.bool_(),
    }
)


class ArchiveError(ValueError):
    """Raised when an archive is truncated or malformed, or when chunks do not form a complete record."""


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of every file matching a path or glob pattern, without reading file contents."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the plain or gzip archives listed in ``path`` into the chunk table, one file per task.

    Header names are canonicalized, and the values of repeated headers are joined with commas. An empty payload
    produces one empty chunk. A corrupt archive fails the job with the file name instead of dropping records.
    """
    ship_library(archives.sparkSession)
    files = repartition_by_file(archives.select("path"))
    return files.mapInArrow(
        partial(_read_archives, chunk_bytes), from_arrow_schema(CHUNK_SCHEMA)
    )


def restore_record_order(chunks: DataFrame) -> DataFrame:
    """Co-locate and sort the chunks of each record after they have been stored or shuffled."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def write_chunks(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Stream chunks, which must be in record order, into archives with one gzip member per record.

    Returns ``path``, ``n_records`` and ``n_bytes`` for each file. Each task attempt uses unique file names, so
    orphaned files from a lost executor are not included. Use this list to read the archives back.
    """
    spark = chunks.sparkSession
    ship_library(spark)
    header_cols = (
        F.when(F.col("chunk_no") == 0, F.col(name)).alias(name)
        for name in ("headers", "http_head")
    )
    write_fn = partial(_write_archives, qualify_path(spark, folder), archive_bytes)
    projected = chunks.select("record_id", "chunk_no", *header_cols, "data")
    return stored(
        projected.mapInArrow(write_fn, "path string, n_records long, n_bytes long")
    )


def _write_archives(
    folder: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        batch[start : start + 64]
        for batch in batches
        for start in range(0, batch.num_rows, 64)
    )
    chunks = chain.from_iterable(rows.to_pylist() for rows in sub_batches)
    for first_file_chunk in chunks:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        with create_file(path) as output:
            for first_record_chunk in chain([first_file_chunk], chunks):
                compressor = zlib.compressobj(
                    COMPRESSION_LEVEL, wbits=zlib.MAX_WBITS + 16
                )
                for part in _serialize_record(first_record_chunk, chunks):
                    output.write(compressor.compress(part))
                output.write(compressor.flush())
                n_records += 1
                if output.tell() >= archive_bytes:
                    break
            file_stats = {
                "path": path,
                "n_records": n_records,
                "n_bytes": output.tell(),
            }
        yield pa.RecordBatch.from_pylist([file_stats])


def _serialize_record(first_chunk: dict, chunks: Iterator[dict]) -> Iterator[bytes]:
    """Yield the serialized bytes of one record, consuming chunks until its Content-Length is reached."""
    record_id, chunk_no = first_chunk["record_id"], 0
    if first_chunk["chunk_no"] != 0:
        raise ArchiveError(
            f"Record {record_id} begins with chunk {first_chunk['chunk_no']}."
        )
    headers = {
        name: value for name, value in first_chunk["headers"] if value is not None
    }
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers.items()
    )
    block_prefix = (first_chunk["http_head"] or b"") + first_chunk["data"]
    yield "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block_prefix
    remaining_bytes = int(headers["Content-Length"]) - len(block_prefix)
    while remaining_bytes:
        chunk, chunk_no = next(chunks, None), chunk_no + 1
        if (
            remaining_bytes < 0
            or chunk is None
            or (chunk["record_id"], chunk["chunk_no"]) != (record_id, chunk_no)
        ):
            raise ArchiveError(
                f"The chunks of record {record_id} do not add up to its Content-Length."
            )
        remaining_bytes -= len(chunk["data"])
        yield chunk["data"]
    yield RECORD_END


def _read_archives(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for row in _read_archive_chunks(path, chunk_bytes):
            rows.append(row)
            size += (
                len(row["data"])
                + len(row["http_head"] or b"")
                + sum(map(len, row["headers"].values()))
                + 1024
            )
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _read_archive_chunks(path: str, chunk_bytes: int) -> Iterator[dict]:
    with open_file(path) as source:
        is_gzip = source.read(len(GZIP_MAGIC)) == GZIP_MAGIC
        source.seek(0)
        stream = (
            gzip.GzipFile(fileobj=source, mode="rb")
            if is_gzip
            else io.BufferedReader(source)
        )
        try:
            while line := stream.readline(MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record_chunks(stream, chunk_bytes)
                elif line.strip():
                    raise ArchiveError(f"a record begins with {line[:20]!r}")
        except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ArchiveError(f"{path} is damaged: {error}") from error


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    headers = _parse_headers(_read_header_block(stream, MAX_HEADER_BYTES))
    if not headers.get("Content-Length", "").isdecimal():
        raise ArchiveError("a record has no valid Content-Length")
    payload_bytes = int(headers["Content-Length"])
    http_head = None
    if headers.get("Content-Type", "").lower().startswith("application/http"):
        http_head = _read_header_block(stream, min(payload_bytes, MAX_HEADER_BYTES))
        payload_bytes -= len(http_head)
    record = {
        "record_id": headers.get("WARC-Record-ID"),
        "headers": headers,
        "http_head": http_head,
    }
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_bytes)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ArchiveError("it ends inside a record")
        digest.update(data)
        progress = {
            "bytes_so_far": end,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
        }
        yield record | progress | {
            "chunk_no": chunk_no,
            "data": data,
            "last_chunk": end == payload_bytes,
        }


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read lines up to and including the first blank line."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    headers = {}
    for line in re.sub(rb"\r?\n[ \t]+", b" ", header_block).splitlines():
        name, colon, value = line.decode(errors="replace").partition(":")
        if colon:
            name = _canonicalize_header_name(name)
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


@lru_cache(maxsize=1024)
def _canonicalize_header_name(name: str) -> str:
    return re.sub(
        r"\b(Warc|Id|Uri|Ip)\b", lambda match: match[0].upper(), name.strip().title()
    )
