"""Readers for incoming text files, and a reader and writer for CSV exports."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.schema import Schema, to_ddl
from starload.scratch import materialize

# Multiline CSV files are not splittable, so cap each file at a row count that a single task can read.
ROWS_PER_EXPORT_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files of any size as ``file_name`` (the full path), ``line_no`` (1-based) and ``line_text``.

    Large files are read in multiple splits. Lines are numbered within each split and then offset by the
    line count of the preceding splits, so no task has to read a whole file.
    """
    lines_df = materialize(
        spark.read.text(list(paths)).select(
            F.col("_metadata.file_path").alias("address"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    splits_df = lines_df.groupBy("address", "split_start").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("address").orderBy("split_start")
    )
    decoded_path = F.url_decode(F.replace("address", F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )
    offsets_df = splits_df.select(
        "address",
        "split_start",
        decoded_path,
        (cumulative_lines - F.col("last")).alias("shift"),
    )
    return lines_df.join(materialize(offsets_df), ["address", "split_start"]).select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def read_whole_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read small files, which may contain multiline records, as one ``file_name`` and ``file_text`` row each."""
    files_df = spark.read.format("binaryFile").load(list(paths))
    return files_df.select(
        F.col("path").alias("file_name"),
        F.col("content").cast("string").alias("file_text"),
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write RFC 4180 CSV files with a header. Nulls are written as empty fields and empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_EXPORT_FILE).mode(
        mode
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the output of ``write_csv``, failing on any file or record that does not match the schema."""
    # Spark reads an unquoted empty field as nullValue. A sentinel that matches no real value keeps "" an empty string.
    strict_options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return (
        spark.read.schema(to_ddl(schema))
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(path)
    )
