"""Ingest an inbox folder with an audit trail that covers every file and record.

Files under ``feed`` can be any size and have one record per line. Files under ``upload`` are small, manually created
and may have multiline records. Each file is parsed using its own header and identified by its path within the inbox.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.filesystem import escape_glob, list_name_suffixes, qualify_path
from starload.functions.delimited import split_records
from starload.operators.joins import union_all
from starload.operators.parsing import (
    BAD_HEADER,
    REJECTED_SCHEMA,
    check_headers,
    validate_lines,
    validate_records,
)
from starload.plans.ingest import deliver, read_delivered_lines
from starload.schema import to_ddl
from starload.scratch import materialize
from starload.sources.files import read_whole_files
from starload.sources.tables import SlicedFolder
from starload.sources.warehouse import Warehouse

FILE = {"origin": "string", "file_name": "string"}
COUNTS = dict.fromkeys(
    ["rows_loaded", "records_rejected", "revenue", "units_sold"], "bigint"
)
ACCOUNT = FILE | {"accepted": "boolean"} | COUNTS | {"max_date_id": "string"}


def file_accounts(warehouse: Warehouse) -> SlicedFolder:
    """Return the audit table: for each processed inbox file, whether its header was ``accepted`` and its load metrics."""
    return SlicedFolder(warehouse.layer("control"), "file_accounts", ACCOUNT)


def load_inbox(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load or quarantine every record in the files with no audit row yet, and return the full stored audit table.

    Audit rows are written last, so the next run overwrites a failed run's output. File names are collected to the driver.
    """
    spark, audit_table, folder = (
        warehouse.spark,
        file_accounts(warehouse),
        qualify_path(warehouse.spark, folder),
    )
    listed_files = [
        (origin, file_name)
        for origin in _CHECKS
        for file_name in list_name_suffixes(spark, f"{folder}/{origin}", "")
    ]
    visible_files = spark.createDataFrame(listed_files, to_ddl(FILE)).filter(
        ~F.col("file_name").rlike("^[._]")
    )
    new_files = materialize(
        visible_files.join(audit_table.read(), list(FILE), "left_anti")
    )
    if file_rows := new_files.collect():
        slice_name = audit_table.next_name("inbox")
        paths_by_origin = defaultdict(list)
        for origin, file_name in file_rows:
            paths_by_origin[origin].append(
                escape_glob(f"{folder}/{origin}/{file_name}")
            )
        validated = union_all(
            _CHECKS[origin](spark, paths) for origin, paths in paths_by_origin.items()
        )
        validated = materialize(
            validated.withColumn("text", F.expr("IF(reason IS NULL, NULL, text)"))
        )
        records = validated.filter("loadable IS NULL")
        deliver(
            warehouse,
            records.filter("reason IS NULL"),
            records.filter("reason IS NOT NULL").select(*REJECTED_SCHEMA),
            slice_name,
        )
        audit_table.replace_slice(slice_name, _build_file_audit(new_files, validated))
    return audit_table.read().select(*ACCOUNT)


def _validate_feeds(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the validated records, plus one marker row per ``loadable`` file."""
    lines = read_delivered_lines(spark, paths)
    headers = lines.filter("line_no = layout.header_line").selectExpr(
        "file_name", "true AS loadable"
    )
    return union_all([validate_lines(lines), headers])


def _validate_uploads(spark: SparkSession, paths: list[str]) -> DataFrame:
    files = materialize(read_whole_files(spark, paths))
    header_checks = check_headers(files)
    records = F.posexplode(split_records(F.col("file_text"))).alias("position", "text")
    bad_header_records = header_checks.filter("NOT loadable").select(
        "file_name", records, F.lit(BAD_HEADER).alias("reason")
    )
    return union_all(
        [
            validate_records(files),
            bad_header_records,
            header_checks.filter("loadable").select("file_name", "loadable"),
        ]
    )


_CHECKS = {"feed": _validate_feeds, "upload": _validate_uploads}


def _build_file_audit(files: DataFrame, validated: DataFrame) -> DataFrame:
    valid_filter = "FILTER (WHERE loadable IS NULL AND reason IS NULL)"
    metrics_by_path = validated.groupBy("file_name").agg(
        F.bool_or("loadable").alias("accepted"),
        F.expr(f"count(*) {valid_filter} AS rows_loaded"),
        F.count("reason").alias("records_rejected"),
        F.expr(f"sum(revenue) {valid_filter} AS revenue"),
        F.expr(f"sum(units_sold) {valid_filter} AS units_sold"),
        F.expr(f"max(date_id) {valid_filter} AS max_date_id"),
    )
    path_parts = F.split("file_name", "/")
    file_metrics = metrics_by_path.withColumns(
        {
            "origin": F.element_at(path_parts, -2),
            "file_name": F.element_at(path_parts, -1),
        }
    )
    return (
        files.join(file_metrics, list(FILE), "left")
        .fillna({"accepted": False} | dict.fromkeys(COUNTS, 0))
        .select(*ACCOUNT)
    )
