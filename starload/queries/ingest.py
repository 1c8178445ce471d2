"""Ingest delivered files into the source table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.parsing import check_headers
from starload.plans import ingest
from starload.queries.inputs import (
    FEED_LINES_TABLE,
    UPLOAD_FILES_TABLE,
    read_table,
    sandbox_scope,
    create_sandbox_warehouse,
)
from starload.queries.sql_parts import (
    VALIDATED_LINES_CTE,
    VALIDATED_RECORDS_CTE,
    HEADERS_CTE,
    SALE_COLUMNS_SQL,
    UPLOADED_RECORDS_CTE,
)
from starload.reports.source_health import summarize_delivery_by_file
from starload.schema import HEADER_NAMES, SALE_SCHEMA, SOURCE_SCHEMA, SOURCE_TABLE


@sandbox_scope()
def source_file_load(
    spark: SparkSession, data_dir: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Append the valid lines of ``file_names`` (all files by default) as a new load and return the source table."""
    lines = read_table(spark, data_dir, FEED_LINES_TABLE)
    if file_names is not None:
        lines = lines.filter(F.col("file_name").isin(list(file_names)))
    warehouse = create_sandbox_warehouse(spark, data_dir, SOURCE_TABLE)
    ingest.load_lines(warehouse, lines)
    return warehouse.source.read().select(*SOURCE_SCHEMA)


SOURCE_FILE_LOAD_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT {SALE_COLUMNS_SQL}, load_no FROM source_cars
UNION ALL
SELECT {SALE_COLUMNS_SQL}, (SELECT coalesce(max(load_no), 0) + 1 FROM source_cars) FROM checked WHERE good
"""


@sandbox_scope()
def source_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that fail validation and return them with their rejection reasons."""
    rejected_lines = ingest.quarantine_invalid_lines(
        create_sandbox_warehouse(spark, data_dir),
        read_table(spark, data_dir, FEED_LINES_TABLE),
        "validation",
    )
    return rejected_lines.withColumnsRenamed(
        {"position": "line_no", "text": "line_text"}
    )


SOURCE_FILE_REJECTS_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, line_no, line_text, CASE WHEN well_shaped THEN 'bad_number' ELSE 'bad_shape' END AS reason,
    CASE WHEN well_shaped THEN bad_columns[1] END AS bad_column
FROM checked WHERE NOT good
"""


@sandbox_scope()
def source_file_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the files in which every line is valid and return the load result for each file."""
    lines = read_table(spark, data_dir, FEED_LINES_TABLE)
    load_result = ingest.load_clean_files(
        create_sandbox_warehouse(spark, data_dir), lines
    )
    return summarize_delivery_by_file(
        lines, load_result.loaded, load_result.rejected
    ).select(
        "file_name",
        "data_lines",
        "bad_lines",
        "first_bad_line",
        (F.col("bad_lines") == 0).alias("loaded"),
        "rows_loaded",
        "revenue_loaded",
    )


SOURCE_FILE_LOAD_STRICT_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, count(line_no) AS data_lines, count(line_no) FILTER (NOT good) AS bad_lines,
    min(line_no) FILTER (NOT good) AS first_bad_line, bad_lines = 0 AS loaded,
    CASE WHEN loaded THEN data_lines ELSE 0 END AS rows_loaded,
    CASE WHEN loaded THEN sum(revenue)::BIGINT END AS revenue_loaded
FROM (SELECT DISTINCT file_name FROM feed_lines) LEFT JOIN checked USING (file_name)
GROUP BY file_name
"""


@sandbox_scope()
def source_file_load_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lines with unparseable numbers set to null and return the loaded rows with their file name and line number."""
    load_result = ingest.load_lines_leniently(
        create_sandbox_warehouse(spark, data_dir),
        read_table(spark, data_dir, FEED_LINES_TABLE),
    )
    return load_result.loaded.select(
        "file_name", F.col("position").alias("line_no"), *SALE_SCHEMA, "nulled_fields"
    )


SOURCE_FILE_LOAD_LENIENT_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, line_no, {SALE_COLUMNS_SQL}, len(bad_columns)::INT AS nulled_fields FROM checked WHERE well_shaped
"""


@sandbox_scope()
def source_file_load_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage files, deduplicated by content, and return the file registry with the staged line count per file."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    ingest.stage_new_files(warehouse, read_table(spark, data_dir, FEED_LINES_TABLE))
    staged_line_counts = (
        ingest.staging(warehouse)
        .read()
        .groupBy("file_name")
        .agg(F.count("*").alias("lines_taken"))
    )
    files = (
        ingest.file_register(warehouse)
        .read()
        .join(staged_line_counts, "file_name", "left")
        .fillna(0, subset=["lines_taken"])
    )
    return files.select(
        "file_name", "original_file", "loaded", "data_lines", "lines_taken"
    )


SOURCE_FILE_LOAD_ONCE_SQL = """
WITH contents AS (
    SELECT file_name, list(line_text ORDER BY line_no) AS content,
        count(*) FILTER (line_no <> 1 AND line_text <> '') AS data_lines
    FROM feed_lines GROUP BY file_name)
SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original_file, file_name = original_file AS loaded,
    data_lines, CASE WHEN loaded THEN data_lines ELSE 0 END AS lines_taken
FROM contents
"""


def source_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected columns that are missing or duplicated in each uploaded file's header, and whether it is loadable."""
    return check_headers(read_table(spark, data_dir, UPLOAD_FILES_TABLE)).drop(
        "file_text", "header"
    )


SOURCE_HEADER_CHECK_SQL = f"""
WITH {UPLOADED_RECORDS_CTE}, {HEADERS_CTE}
SELECT file_name, len(header)::INT AS field_count,
    coalesce(array_to_string(missing, ','), '') AS missing_names,
    coalesce(array_to_string(doubled, ','), '') AS doubled_names,
    len(list_filter(header, lambda field: field NOT IN {[name.lower() for name in HEADER_NAMES]}))::INT AS extra_fields,
    loadable
FROM verdicts
"""


@sandbox_scope()
def source_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded files, mapping columns by header name rather than position, and return the loaded rows."""
    load_result = ingest.load_whole_files(
        create_sandbox_warehouse(spark, data_dir),
        read_table(spark, data_dir, UPLOAD_FILES_TABLE),
    )
    return load_result.loaded.select(
        "file_name", F.col("position").alias("record_no"), *SALE_SCHEMA
    )


SOURCE_LOAD_BY_HEADER_SQL = f"""
WITH {UPLOADED_RECORDS_CTE}, {HEADERS_CTE}, {VALIDATED_RECORDS_CTE}
SELECT file_name, record_no, {SALE_COLUMNS_SQL} FROM checked WHERE good
"""
