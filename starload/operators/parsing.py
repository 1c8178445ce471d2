"""Parse raw delimited text into typed sales records.

Both line-based and whole-file inputs produce *validated records*: ``file_name``, ``position`` (the line or
record number), the original ``text``, the twelve sale columns, and the validation result:

* ``reason``: null for a valid record, otherwise ``bad_header``, ``bad_shape`` or ``bad_number``
* ``bad_column``: the first numeric column that failed to parse
* ``nulled_fields``: the number of numeric fields set to null because they failed to parse
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.delimited import (
    unescape_field,
    first_record,
    is_simple_record,
    split_fields,
    split_records,
    parse_integer,
)
from starload.operators.joins import lookup
from starload.operators.sizing import repartition_if_small
from starload.schema import HEADER_NAMES, NUMBER_COLUMNS, ORIGIN_SCHEMA, SALE_SCHEMA
from starload.scratch import materialize

BAD_HEADER = "bad_header"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

REJECTED_SCHEMA = ORIGIN_SCHEMA | {
    "text": "string",
    "reason": "string",
    "bad_column": "string",
}

# Layout derived from a file's header: its line number, the field index of each sale column, and the field count.
# Without a layout, the header is assumed to be line 1 and the fields to be in schema order.
LAYOUT_SCHEMA = {
    "layout": "struct<header_line: bigint, indexes: array<int>, field_count: int>"
}

# Records are repartitioned in contiguous runs of this size, because adjacent sales are similar and compress well.
RECORDS_PER_RUN = 1024


def is_data_line(lines: DataFrame) -> Column:
    """Return a predicate that is true for lines that are neither the file's header nor empty."""
    header_line = (
        "coalesce(layout.header_line, 1)" if "layout" in lines.columns else "1"
    )
    return F.expr(f"line_no != {header_line} AND line_text != ''")


def with_header_layouts(lines: DataFrame) -> DataFrame:
    """Add a ``layout`` column derived from the first non-empty line of each file.

    If that line is not a loadable header, the layout has no indexes and every line of the file is invalid.
    """
    first_line_numbers = (
        lines.filter("line_text != ''")
        .groupBy("file_name")
        .agg(F.min("line_no").alias("line_no"))
    )
    first_lines = materialize(
        lookup(
            lines,
            materialize(first_line_numbers),
            ["file_name", "line_no"],
            "left_semi",
        )
    )
    layout_sql = f"IF(loadable, line_no, 0) AS header_line, IF(loadable, {_header_indexes_sql()}, NULL) AS indexes, field_count"
    headers = check_headers(first_lines.withColumnRenamed("line_text", "file_text"))
    return lookup(
        lines,
        materialize(headers.selectExpr("file_name", f"struct({layout_sql}) AS layout")),
        ["file_name"],
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return one validated record per data line."""
    return _validate_lines(
        repartition_if_small(
            lines, "file_name", F.expr(f"line_no DIV {RECORDS_PER_RUN}")
        )
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid data lines as rejected records. Simple, well-formed lines are skipped without parsing."""
    is_simple = is_simple_record(F.col("line_text"), SALE_SCHEMA.values())
    if "layout" in lines.columns:
        is_simple &= F.expr(
            f"layout.indexes <=> sequence(0, {len(SALE_SCHEMA) - 1}) AND layout.field_count <=> {len(SALE_SCHEMA)}"
        )
    return (
        _validate_lines(lines.filter(~is_simple))
        .filter("reason IS NOT NULL")
        .select(*REJECTED_SCHEMA)
    )


def validate_records(files: DataFrame) -> DataFrame:
    """Parse each loadable file into validated records, using its header to map fields to columns."""
    loadable = check_headers(files).filter("loadable")
    layouts = loadable.selectExpr(
        "file_name", "file_text", "field_count", f"{_header_indexes_sql()} AS indexes"
    )
    records = layouts.select(
        "*", F.posexplode(split_records(F.col("file_text"))).alias("position", "text")
    )
    data_records = (
        records.filter("position > 0")
        .withColumn("position", F.expr("bigint(position)"))
        .drop("file_text")
    )
    repartitioned = repartition_if_small(
        data_records, "file_name", F.expr(f"position DIV {RECORDS_PER_RUN}")
    )
    return _validate_fields(
        repartitioned,
        indexes=[f"indexes[{index}]" for index in range(len(SALE_SCHEMA))],
        field_count="field_count",
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Add each file's lower-cased ``header`` and the results of comparing it with the expected column names.

    A file is ``loadable`` if its header contains every expected name exactly once, ignoring order and ASCII case.
    """
    lowercase_header = F.translate(
        first_record(F.col("file_text")), ascii_uppercase, ascii_lowercase
    )
    with_header_text = repartition_if_small(files, "file_name").withColumn(
        "header", lowercase_header
    )
    with_header_fields = with_header_text.withColumn(
        "header", F.coalesce(split_fields(F.col("header")), F.array())
    )
    occurrences = {
        name: f"(size(header) - size(array_remove(header, '{name.lower()}')))"
        for name in HEADER_NAMES
    }

    def matching_names_sql(count_condition: str) -> str:
        names = ", ".join(
            f"IF({count} {count_condition}, '{name}', NULL)"
            for name, count in occurrences.items()
        )
        return f"concat_ws(',', {names})"

    compared = with_header_fields.selectExpr(
        "*",
        "size(header) AS field_count",
        f"{matching_names_sql('= 0')} AS missing_names",
        f"{matching_names_sql('> 1')} AS doubled_names",
        f"size(header) - {' - '.join(occurrences.values())} AS extra_fields",
    )
    return compared.withColumn(
        "loadable", _as_optimizer_barrier("missing_names = '' AND doubled_names = ''")
    )


def reject_unloadable_files(files: DataFrame) -> DataFrame:
    """Return one rejected record, at position 0, for each file whose header does not match the column mapping."""
    unloadable = check_headers(files).filter("NOT loadable")
    return unloadable.selectExpr(
        "file_name", "0L AS position", "file_text AS text", f"'{BAD_HEADER}' AS reason"
    )


def _header_indexes_sql() -> str:
    indexes = ", ".join(
        f"int(array_position(header, '{name.lower()}')) - 1" for name in HEADER_NAMES
    )
    return f"array({indexes})"


def _validate_lines(lines: DataFrame) -> DataFrame:
    records = lines.filter(is_data_line(lines)).withColumnsRenamed(
        {"line_no": "position", "line_text": "text"}
    )
    if "layout" not in lines.columns:
        return _validate_fields(
            records,
            indexes=[str(index) for index in range(len(SALE_SCHEMA))],
            field_count=str(len(SALE_SCHEMA)),
        )
    indexes = [
        f"coalesce(layout.indexes[{index}], {index})"
        for index in range(len(SALE_SCHEMA))
    ]
    return _validate_fields(
        records,
        indexes,
        f"coalesce(layout.field_count, {len(SALE_SCHEMA)})",
        unmapped="layout.header_line = 0",
    )


def _validate_fields(
    records: DataFrame,
    indexes: Sequence[str],
    field_count: str,
    unmapped: str = "false",
) -> DataFrame:
    """Parse and validate the fields of each record.

    ``indexes``, ``field_count`` and ``unmapped`` are SQL expressions for the field index of each sale column,
    the expected number of fields, and whether the header is invalid.
    """
    fields = {
        column: f"get(fields, {index})"
        for column, index in zip(SALE_SCHEMA, indexes, strict=True)
    }
    values = {
        column: (
            parse_integer(F.expr(field), SALE_SCHEMA[column])
            if column in NUMBER_COLUMNS
            else unescape_field(F.expr(field))
        )
        for column, field in fields.items()
    }
    parsed = records.withColumn("fields", split_fields(F.col("text"))).withColumns(
        values
    )

    parse_failures = {
        column: f"{column} IS NULL AND coalesce({fields[column]}, '') != ''"
        for column in NUMBER_COLUMNS
    }
    bad_column = (
        "CASE"
        + "".join(
            f" WHEN {failed} THEN '{column}'"
            for column, failed in parse_failures.items()
        )
        + " END"
    )
    has_valid_shape = (
        f"(array_size(fields) <=> {field_count} AND ({unmapped}) IS NOT TRUE)"
    )
    error_conditions = {
        BAD_HEADER: unmapped,
        BAD_SHAPE: f"NOT {has_valid_shape}",
        BAD_NUMBER: f"{bad_column} IS NOT NULL",
    }
    reason = (
        "CASE"
        + "".join(
            f" WHEN {condition} THEN '{error}'"
            for error, condition in error_conditions.items()
        )
        + " END"
    )
    return parsed.select(
        *ORIGIN_SCHEMA,
        "text",
        *SALE_SCHEMA,
        _as_optimizer_barrier(reason).alias("reason"),
        F.expr(f"IF({has_valid_shape}, {bad_column}, NULL) AS bad_column"),
        F.expr(
            " + ".join(f"int({failed})" for failed in parse_failures.values())
        ).alias("nulled_fields"),
    )


def _as_optimizer_barrier(sql_expr: str) -> Column:
    """Wrap the expression in a one-row generator so Spark does not inline the whole parse into every filter on it."""
    return F.expr(f"explode(array({sql_expr}))")
