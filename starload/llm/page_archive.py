"""Convert web pages to and from WARC records, deduplicating identical payloads with revisit records."""

from datetime import UTC, datetime
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.runtime import stored
from starload.llm.warc import CHUNK_BYTES
from starload.operators.joins import lookup

PAGE_ID_HEADER = "Page-ID"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

# The WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    least_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each row of ``pages`` (page_id, url, html) to a record, chunked in record order for ``write_chunks``.

    The payload is the UTF-8 encoded html, or empty if null. Payloads of at least ``least_revisit_bytes`` are
    deduplicated: the page with the largest id becomes the response and the others become revisits. Smaller payloads
    are always responses. Null ids sort lowest, and only one of any tied or duplicate rows becomes the response. A
    null url is written as ``about:blank``. Extra columns are ignored, and empty input produces no records.
    """
    page = F.struct(
        F.col("page_id").cast("long").alias("id"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
    )
    payloads = pages.select(
        page.alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    is_dedup_eligible = F.octet_length("payload") >= least_revisit_bytes

    # Partial aggregation deduplicates payloads before the shuffle. The remaining steps run without those payloads.
    by_content = payloads.filter(is_dedup_eligible).groupBy("content")
    deduplicated = by_content.agg(
        F.max("page").alias("page"), F.first("payload").alias("payload")
    )
    responses = deduplicated.select(
        "page",
        "payload",
        F.sha1("payload").alias("sha1"),
        _make_record_id("content", "page"),
    )
    page_metadata = stored(
        payloads.select(
            "content",
            "page",
            F.when(~is_dedup_eligible, F.col("payload")).alias("payload"),
            F.sha1("payload").alias("sha1"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    canonical_pages = (
        page_metadata.filter("payload IS NULL")
        .groupBy("content")
        .agg(F.max(F.struct("page", "serial")).alias("owner"))
    )
    remaining_records = lookup(page_metadata, canonical_pages, ["content"]).filter(
        "NOT serial <=> owner.serial"
    )
    original_ref = F.struct(_make_record_id("content", "owner.page"), "owner.page.url")
    remaining_records = remaining_records.select(
        "page",
        "payload",
        "sha1",
        _make_record_id("content", "page", "serial"),
        F.when(F.col("owner").isNotNull(), original_ref).alias("original"),
    )
    return _records_to_chunks(
        responses.unionByName(remaining_records, allowMissingColumns=True),
        captured_at,
        chunk_bytes,
    )


def chunks_to_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in the output of ``read_chunks``.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    Size and digest are computed from the bytes actually read. A revisit inherits them from the response it
    references, whose page id is ``refers_to``; all three are null if that response is missing from ``chunks``.
    """
    headers = F.col("headers")
    records = chunks.filter(
        F.col("last_chunk") & headers["WARC-Type"].isin("response", "revisit")
    ).select(
        headers[PAGE_ID_HEADER].try_cast("long").alias("page_id"),
        headers["WARC-Type"].alias("record_type"),
        headers["WARC-Target-URI"].alias("url"),
        F.expr(
            "IF(headers['WARC-Type'] = 'revisit', headers['WARC-Refers-To'], record_id) AS holder"
        ),
        "bytes_so_far",
        "digest_so_far",
    )
    records = stored(records)
    payloads = records.filter("record_type = 'response'").dropDuplicates(["holder"])
    payloads = payloads.selectExpr(
        "holder",
        "page_id AS holder_page",
        "bytes_so_far AS payload_bytes",
        "digest_so_far AS payload_digest",
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("holder_page")).alias(
        "refers_to"
    )
    resolved = lookup(records, payloads, ["holder"])
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to, "url"
    )


def _records_to_chunks(
    records: DataFrame, captured_at: datetime, chunk_bytes: int
) -> DataFrame:
    payload = F.coalesce("payload", F.lit(b""))
    is_revisit = F.col("original").isNotNull()
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("page.url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_HEADER: F.col("page.id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(payload) + len(HTTP_HEAD)).cast("string"),
    }
    all_headers = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    headers = F.map_filter(all_headers, lambda _, value: value.isNotNull())
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.octet_length(payload), F.lit(1)), F.lit(chunk_bytes)
    )
    chunks = F.transform(
        chunk_starts, lambda start: payload.substr(start, F.lit(chunk_bytes))
    )
    with_headers = records.withColumns(
        {"headers": headers, "http_head": F.lit(HTTP_HEAD)}
    )
    return with_headers.select(
        "record_id",
        "headers",
        "http_head",
        F.posexplode(chunks).alias("chunk_no", "data"),
    )


def _make_record_id(*columns: str) -> Column:
    """Build a deterministic version 8 UUID from a hash of ``columns``, so that task retries produce the same ids."""
    digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    urn = F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    return urn.alias("record_id")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32, mapping every ten hex digits to eight base32 digits."""
    groups = (
        F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*groups), (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
    )
