"""Queries that run each operator on a full table in a data directory, with the signature ``(spark, data_dir)``.

The queries return checksums instead of large outputs. Where a query has a matching ``*_SQL`` constant, that is its
reference implementation in DuckDB SQL, and the tests compare the two.
"""

from datetime import UTC, datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.decontamination import find_contamination
from starload.llm.language import identify_language, train_language_model
from starload.llm.line_dedup import dedup_lines
from starload.llm.near_duplicates import find_near_duplicate_groups
from starload.llm.neighbours import build_index, find_nearest_neighbours
from starload.llm.packing import split_into_pieces, pack_pieces
from starload.llm.page_archive import chunks_to_pages, pages_to_chunks
from starload.llm.sharding import assign_shards, rendezvous_shard
from starload.llm.token_files import read_token_documents, write_token_files
from starload.llm.tokens import get_tokenizer_path
from starload.llm.warc import read_chunks, write_chunks
from starload.scratch import new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
FILE_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
SHARDS = 40

_LOWERED = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document piece with its position in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    chunks = pages_to_chunks(read_table(spark, data_dir, "pages"), datetime.now(UTC))
    return chunks_to_pages(
        read_chunks(write_chunks(chunks, new_scratch_path(spark, "archives")))
    )


ARCHIVE_ROUND_TRIP_SQL = """
WITH hashed AS (
    SELECT page_id, url, coalesce(html, '') AS payload, sha1(payload) AS hex,
        max(page_id) OVER (PARTITION BY payload) AS response
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (('0x' || substr(hex, n // 8 * 10 + 1, 10))::BIGINT >> (35 - n % 8 * 5)) % 32]), '') AS payload_digest,
    CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response, page_id) AS refers_to, coalesce(url, 'about:blank') AS url
FROM hashed
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with a five-word shingle Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE words AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(w[i:i + 4], ' ') AS shingle
    FROM words, unnest(range(1, greatest(len(w) - 3, 2))) AS starts(i) WHERE len(w) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = component_id AS kept
FROM reached GROUP BY doc_id
"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in 10-grams shared with the benchmark, and the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(
        F.array_distinct(F.col("matches.item_id").cast("array<string>"))
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


_WORDS = (
    rf"coalesce(regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS w FROM documents),
items AS (SELECT DISTINCT item_id, {_WORDS} AS w, least(len(w), 10) AS width FROM benchmark WHERE width > 0),
item_windows AS (
    SELECT item_id, width, i, array_to_string(w[i:i + width - 1], ' ') AS passage
    FROM items, unnest(range(1, len(w) - width + 2)) AS starts(i)),
doc_windows AS (
    SELECT doc_id, unnest(starts) AS d,
        unnest(list_transform(starts, lambda s: array_to_string(w[s:s + width - 1], ' '))) AS passage
    FROM (SELECT *, range(1, len(w) - width + 2) AS starts FROM docs, (SELECT DISTINCT width FROM items))),
found AS (
    SELECT *, d - i AS diagonal, d - dense_rank() OVER (PARTITION BY doc_id, item_id, d - i ORDER BY d) AS run
    FROM doc_windows JOIN item_windows USING (passage)),
matches AS (
    SELECT doc_id, item_id::VARCHAR AS item, range(min(d), max(d + width)) AS hit
    FROM found GROUP BY doc_id, item_id, diagonal, run)
SELECT doc_id, len(w) AS n_words, len(list_distinct(flatten(list(hit)))) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated,
    coalesce(max(len(hit)), 0) AS longest_match
FROM docs LEFT JOIN matches USING (doc_id) GROUP BY doc_id, n_words
"""


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and checksum each document's token ids."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, get_tokenizer_path(FILE_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return (
        read_token_documents(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot under equal weights, and its shard after one more shard is added."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(text).cast("long") + 16
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(docs, "doc_id", [1] * SHARDS)
    return sharded.withColumn(
        "grown_shard", rendezvous_shard(F.col("doc_id"), [1] * (SHARDS + 1))
    )


def _count_findings(field: str, value: str) -> Column:
    return (
        F.size(F.filter("findings", lambda finding: finding[field] == value))
        .cast("long")
        .alias(f"n_{value}")
    )


def _format_spans(findings: Column) -> Column:
    spans = F.transform(
        findings,
        lambda finding: F.concat_ws(
            ":", finding["kind"], finding["start"], finding["end"]
        ),
    )
    return F.array_join(spans, ",")
