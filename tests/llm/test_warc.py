import base64
import gzip
import hashlib
import tracemalloc
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starload.llm import queries
from starload.llm.page_archive import chunks_to_pages, pages_to_chunks
from starload.llm.warc import (
    _read_archive_chunks,
    restore_record_order,
    list_archives,
    read_chunks,
    write_chunks,
)
from tests.helpers import collect_row_counts, override_conf
from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns

CAPTURE_TIME = datetime(2024, 5, 1, tzinfo=UTC)
RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_expected_record(page_id, html, record_type="response", refers_to=None):
    payload = (html or "").encode()
    return page_id, len(payload), digest(payload), record_type, refers_to


def record(block: bytes, *headers: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def write_warc_pages(spark, rows, output_dir, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    return write_chunks(
        pages_to_chunks(pages_df, CAPTURE_TIME, **options), str(output_dir)
    )


def test_full_table_round_trips(spark, medium_dir):
    expected = Counter(
        make_expected_record(*row)
        for row in read_table_rows(medium_dir, "pages", "page_id", "html")
    )
    assert (
        collect_row_counts(
            queries.archive_round_trip(spark, medium_dir), *RESULT_COLUMNS
        )
        == expected
    )


def test_edge_case_rows_and_duplicate_payloads_round_trip(
    spark, no_broadcast, tmp_path
):
    long_page = "é😀" + generate_text(1, 200_000)
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [
        (1, "u", None),
        (2, None, ""),
        (3, "a\r\nWARC-Type: x", warc_like_payload),
        (None, "u", long_page),
    ]
    rows += [(4, "u", long_page), (4, "u", long_page), (None, None, "alone")]
    rows += [(page_id, f"u{page_id}", "not found") for page_id in range(100, 400)]
    expected = [
        make_expected_record(1, "", "revisit", 2),
        make_expected_record(2, ""),
        make_expected_record(3, warc_like_payload),
        make_expected_record(None, "alone"),
    ]
    expected += [
        make_expected_record(4, long_page),
        *(
            make_expected_record(page_id, long_page, "revisit", 4)
            for page_id in (None, 4)
        ),
    ]
    expected += [
        make_expected_record(page_id, "not found", "revisit", 399)
        for page_id in range(100, 399)
    ]
    chunks_df = read_chunks(write_warc_pages(spark, rows, tmp_path))
    assert collect_row_counts(chunks_to_pages(chunks_df), *RESULT_COLUMNS) == Counter(
        [*expected, make_expected_record(399, "not found")]
    )

    last_chunks = chunks_df.filter("last_chunk").drop("data").collect()
    assert len({chunk["record_id"] for chunk in last_chunks}) == len(rows)
    for chunk in last_chunks:
        if chunk["headers"]["WARC-Type"] == "response":
            assert (
                chunk["headers"]["WARC-Payload-Digest"]
                == f"sha1:{chunk['digest_so_far']}"
            )
        else:
            assert chunk["bytes_so_far"] == 0


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    pages_df = chunks_to_pages(
        read_chunks(write_warc_pages(spark, rows, tmp_path, least_revisit_bytes=4))
    )
    expected = [
        make_expected_record(1, "abc"),
        make_expected_record(2, "abc"),
        make_expected_record(3, "abcd", "revisit", 4),
        make_expected_record(4, "abcd"),
    ]
    assert collect_row_counts(pages_df, *RESULT_COLUMNS) == Counter(expected)


def test_empty_table_produces_no_records(spark, tmp_path):
    assert (
        chunks_to_pages(read_chunks(write_warc_pages(spark, [], tmp_path))).count() == 0
    )


def test_external_archives_are_chunked_with_running_digests_and_round_trip(
    spark, tmp_path
):
    payload = bytes(range(250))
    http_head = b"HTTP/1.1 200 OK\r\n\r\n"
    response = record(
        http_head + payload,
        "warc-record-id: <a>",
        "Content-Type: application/http;\r\n msgtype=response",
    )
    (tmp_path / "in put.warc").write_bytes(
        response + record(b"", "WARC-Record-ID: <b>", "To: x", "To: y")
    )
    (tmp_path / "more.warc.gz").write_bytes(
        gzip.compress(record(b"x" * 200, "WARC-Record-ID: <c>"))
    )

    chunks_df = read_chunks(
        list_archives(spark, f"{tmp_path}/*.warc*"), chunk_bytes=100
    )
    columns = (
        "record_id",
        "chunk_no",
        "http_head",
        "data",
        "digest_so_far",
        "last_chunk",
    )
    expected = [
        (
            "<a>",
            n,
            http_head,
            payload[100 * n :][:100],
            digest(payload[: 100 * n + 100]),
            n == 2,
        )
        for n in range(3)
    ]
    expected += [
        ("<c>", n, None, b"x" * 100, digest(b"x" * (100 * n + 100)), n == 1)
        for n in range(2)
    ]
    expected += [("<b>", 0, None, b"", digest(b""), True)]
    assert collect_row_counts(chunks_df, *columns) == Counter(expected)
    assert chunks_df.filter("record_id = '<b>'").first()["headers"]["To"] == "x, y"

    copied_archives_df = write_chunks(
        restore_record_order(chunks_df.repartition(4)),
        str(tmp_path / "copy"),
        archive_bytes=1,
    )
    assert collect_row_counts(copied_archives_df, "n_records") == {1: 3}
    assert collect_row_counts(
        read_chunks(copied_archives_df, chunk_bytes=100), *columns
    ) == Counter(expected)
    with pytest.raises(Exception, match="do not add up"):
        write_chunks(chunks_df.filter(F.col("chunk_no") != 1), str(tmp_path / "gaps"))


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 25 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    pages_df = spark.range(300).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(id || ' ', 20000) AS html"
    )
    chunks_df = pages_to_chunks(pages_df, CAPTURE_TIME).coalesce(1)
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        archives_df = write_chunks(
            chunks_df.mapInArrow(fail_first_attempt, chunks_df.schema), str(tmp_path)
        )
    assert len(list(tmp_path.glob("*.warc.gz"))) > archives_df.count()
    assert collect_row_counts(
        chunks_to_pages(read_chunks(archives_df)), "page_id"
    ) == dict.fromkeys(range(300), 1)


def test_reads_large_record_with_bounded_memory(tmp_path):
    path, size = tmp_path / "huge.warc.gz", 2**26
    path.write_bytes(gzip.compress(record(bytes(size), "WARC-Record-ID: <a>"), 1))
    tracemalloc.start()
    bytes_read = sum(
        len(chunk["data"]) for chunk in _read_archive_chunks(str(path), 2**16)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak_bytes < 2**21


# All of these inputs are deliberately corrupt.
@pytest.mark.parametrize(
    "content",
    [
        record(b"x" * 50)[:-20],
        gzip.compress(record(b"x" * 50), mtime=0)[:-9],
        b"<html>",
        b"WARC/1.1\r\n\r\n",
    ],
)
def test_corrupt_archive_error_includes_file_name(tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(ValueError, match="bad.warc is damaged"):
        list(_read_archive_chunks(str(tmp_path / "bad.warc"), 16))
