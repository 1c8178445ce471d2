"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns the retained documents with their input columns, except the
last, which returns the packed pieces. ``sf_dir`` contains ``documents.parquet`` and ``benchmark.parquet``.
Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.decontamination import drop_contaminated
from starload.llm.language import identify_language, train_language_model
from starload.llm.line_dedup import dedup_lines, has_content
from starload.llm.near_duplicates import drop_near_duplicates
from starload.llm.packing import split_into_pieces, pack_pieces
from starload.llm.queries import END_ID, PACKING_TOKENIZER, SEQUENCE_TOKENS, read_table
from starload.llm.runtime import with_row_struct, stored
from starload.llm.tokens import get_tokenizer_path

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labeled documents and keep those scoring at least ``MIN_LANGUAGE_SCORE``.

    Texts that are null, empty or have no letters are dropped. Documents with a null ``lang`` are scored like any
    other, but if no document is labeled, all are dropped. Duplicate rows are kept or dropped together.
    """
    scored_df = identify_language(
        with_row_struct(docs, "text"), train_language_model(docs)
    )
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``.

    A document is dropped only if removing lines left it without content, so null and blank texts pass through.
    """
    deduped_df = dedup_lines(with_row_struct(docs, "doc_id", "text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    retained_df = deduped_df.filter(
        (F.col("n_removed") == 0) | has_content(F.col("text"))
    )
    return retained_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep one row per cluster, with the lowest id."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_contaminated_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece with its token ``ids`` and position, which ``assemble_sequences`` turns into training rows."""
    pieces_df = split_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    packed_df = pack_pieces(pieces_df, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated_docs),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
