"""Ingest delivered files into the typed source table.

The loaders differ in how they handle an invalid record: null its unparseable numbers (``load_lines_leniently``),
or reject the row (``load_lines``), its file (``load_clean_files``) or the whole delivery (``load_lines_atomically``).
Each writes one quarantine slice and then one source table slice, so a failed load is safe
to retry.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.constants import null_safe_isin
from starload.operators.fingerprints import compute_file_fingerprints
from starload.operators.joins import lookup, union_all
from starload.operators.parsing import (
    BAD_HEADER,
    BAD_SHAPE,
    LAYOUT_SCHEMA,
    REJECTED_SCHEMA,
    bad_lines,
    validate_lines,
    validate_records,
    is_data_line,
    reject_unloadable_files,
    with_header_layouts,
)
from starload.plans.load_numbers import next_load_no, record_load_no
from starload.schema import LINES_SCHEMA, ORIGIN_SCHEMA, SALE_SCHEMA
from starload.scratch import materialize
from starload.sources.database import DatabaseSource
from starload.sources.files import read_lines
from starload.sources.tables import SLICE_COLUMN, SlicedFolder, VersionedTable
from starload.sources.warehouse import Warehouse

REGISTER = {
    "file_name": "string",
    "fingerprint": "string",
    "data_lines": "bigint",
    "original_file": "string",
    "loaded": "boolean",
}


@dataclass(frozen=True)
class IngestResult:
    """The rows that one load wrote to the source table and to the quarantine table."""

    loaded: DataFrame
    rejected: DataFrame


def quarantine(warehouse: Warehouse) -> SlicedFolder:
    """Return the table of rejected records, with their origin, raw text and rejection reason."""
    return SlicedFolder(warehouse.layer("source"), "quarantine", REJECTED_SCHEMA)


def staging(warehouse: Warehouse) -> SlicedFolder:
    """Return the staging table, which holds the data lines of files deduplicated by content."""
    return SlicedFolder(warehouse.layer("source"), "staging", LINES_SCHEMA)


def file_register(warehouse: Warehouse) -> VersionedTable:
    """Return the register that maps each file seen by ``stage_new_files`` to the staged file with the same content."""
    return VersionedTable(warehouse.layer("control"), "file_register", REGISTER)


def read_delivered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files of any size as lines with their header layouts, so the loaders parse each file by its own header."""
    return with_header_layouts(read_lines(spark, paths))


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    name: str | None = None,
    load_no: int | None = None,
) -> IngestResult:
    """Append valid lines to the source table and quarantine the rest.

    By default this creates a new delivery with the next load number. Reusing a ``name`` overwrites that delivery.
    """
    return deliver(
        warehouse,
        validate_lines(lines).filter("reason IS NULL"),
        bad_lines(lines),
        name,
        load_no,
    )


def load_lines_leniently(warehouse: Warehouse, lines: DataFrame) -> IngestResult:
    """Append every well-formed line, setting unparseable numbers to null and counting them in ``nulled_fields``."""
    is_malformed = null_safe_isin("reason", [BAD_HEADER, BAD_SHAPE])
    return deliver(
        warehouse,
        validate_lines(lines).filter(~is_malformed),
        bad_lines(lines).filter(is_malformed),
    )


def load_clean_files(warehouse: Warehouse, lines: DataFrame) -> IngestResult:
    """Append only fully valid files. Invalid lines are quarantined first and fail only their own files."""
    name = _next_delivery_name(warehouse)
    rejected = quarantine_invalid_lines(warehouse, lines, name)
    failed_files = rejected.select("file_name").distinct()
    valid_records = validate_lines(
        lookup(lines, failed_files, ["file_name"], "left_anti")
    )
    return IngestResult(
        _append_to_source(warehouse, valid_records, name, next_load_no(warehouse)),
        rejected,
    )


def load_lines_atomically(warehouse: Warehouse, lines: DataFrame) -> IngestResult:
    """Append the lines if all are valid. Otherwise quarantine the invalid ones, append nothing and raise ``ValueError``."""
    name = _next_delivery_name(warehouse)
    rejected = quarantine_invalid_lines(warehouse, lines, name)
    if invalid_row := rejected.first():
        raise ValueError(
            f"Nothing was loaded: {invalid_row['reason']} in line {invalid_row['position']} of {invalid_row['file_name']}."
        )
    return IngestResult(
        _append_to_source(
            warehouse, validate_lines(lines), name, next_load_no(warehouse)
        ),
        rejected,
    )


def load_whole_files(warehouse: Warehouse, files: DataFrame) -> IngestResult:
    """Append valid records from files whose header maps to the schema, and quarantine all other files and records."""
    validated = materialize(
        validate_records(files).withColumn(
            "text", F.expr("IF(reason IS NULL, NULL, text)")
        )
    )
    invalid_records = union_all(
        [
            validated.filter("reason IS NOT NULL").select(*REJECTED_SCHEMA),
            reject_unloadable_files(files),
        ]
    )
    return deliver(warehouse, validated.filter("reason IS NULL"), invalid_records)


def load_lines_to_database(
    warehouse: Warehouse, lines: DataFrame, database: DatabaseSource
) -> IngestResult:
    """Atomically insert valid lines into a database's source table, and quarantine the rest."""
    rejected = quarantine_invalid_lines(
        warehouse,
        lines,
        f"database-{quarantine(warehouse).last_number('database') + 1}",
    )
    loaded = materialize(
        validate_lines(lines).filter("reason IS NULL").select(*SALE_SCHEMA)
    )
    database.append(loaded)
    return IngestResult(loaded, rejected)


def quarantine_invalid_lines(
    warehouse: Warehouse, lines: DataFrame, name: str
) -> DataFrame:
    """Validate lines without loading them. Quarantine invalid lines in the slice ``name`` and return the stored rows."""
    return quarantine(warehouse).replace_slice(name, bad_lines(lines))


def append_sales(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Append rows that are already typed and have a ``load_no`` column."""
    name = _next_delivery_name(warehouse)
    record_load_no(warehouse, name, None)
    return warehouse.source.replace_slice(name, sales)


def stage_new_files(warehouse: Warehouse, lines: DataFrame) -> None:
    """Register the files and stage the data lines of new ones, deduplicating by content regardless of file name.

    The staged slice is named after the current register version. It is committed once the next version
    is published; until then, the next run overwrites it.
    """
    register = file_register(warehouse)
    registered = register.read()
    unregistered = materialize(
        compute_file_fingerprints(lines).join(
            registered, ["file_name", "fingerprint"], "left_anti"
        )
    )
    if unregistered.isEmpty():
        return
    originals = (
        unregistered.groupBy("fingerprint")
        .agg(F.min("file_name").alias("first_unseen"))
        .join(
            registered.filter("loaded").select("fingerprint", "original_file"),
            "fingerprint",
            "left",
        )
        .select(
            "fingerprint",
            F.coalesce("original_file", "first_unseen").alias("original_file"),
        )
    )
    is_original = F.col("file_name") == F.col("original_file")
    entries = materialize(
        lookup(unregistered, originals, ["fingerprint"]).withColumn(
            "loaded", is_original
        )
    )

    new_files = entries.filter("loaded").select("file_name")
    new_lines = lookup(
        lines.filter(is_data_line(lines)), new_files, ["file_name"], "left_semi"
    )
    staging(warehouse).replace_slice(f"staged-{register.version()}", new_lines)
    register.publish(registered.unionByName(entries))


def load_new_files(warehouse: Warehouse, lines: DataFrame) -> IngestResult:
    """Stage new files, then load every committed staging slice that is not yet in the source table."""
    stage_new_files(warehouse, lines)
    staging_table = staging(warehouse)
    uncommitted_slice = f"staged-{file_register(warehouse).version()}"
    pending_slices = [
        name
        for name in staging_table.slices()
        if name != uncommitted_slice and not warehouse.source.has_slice(name)
    ]
    for name in sorted(
        pending_slices, key=lambda name: int(name.removeprefix("staged-"))
    ):
        load_lines(warehouse, staging_table.read_slice(name, LAYOUT_SCHEMA), name)
    is_new = F.col(SLICE_COLUMN).isin(pending_slices)
    return IngestResult(
        warehouse.source.read().filter(is_new),
        quarantine(warehouse).read().filter(is_new),
    )


def deliver(
    warehouse: Warehouse,
    valid_records: DataFrame,
    invalid_records: DataFrame,
    name: str | None = None,
    load_no: int | None = None,
) -> IngestResult:
    """Quarantine ``invalid_records`` and append ``valid_records`` to the source table, writing one slice to each."""
    name = name or _next_delivery_name(warehouse)
    rejected = quarantine(warehouse).replace_slice(name, invalid_records)
    if load_no is None:
        load_no = next_load_no(warehouse, replacing=name)
    return IngestResult(
        _append_to_source(warehouse, valid_records, name, load_no), rejected
    )


def _append_to_source(
    warehouse: Warehouse, validated: DataFrame, name: str, load_no: int
) -> DataFrame:
    rows = validated.select(
        *SALE_SCHEMA, F.lit(load_no).alias("load_no"), *ORIGIN_SCHEMA, "nulled_fields"
    )
    record_load_no(warehouse, name, load_no)
    return warehouse.source.replace_slice(name, rows)


def _next_delivery_name(warehouse: Warehouse) -> str:
    return warehouse.source.next_name("delivery")
