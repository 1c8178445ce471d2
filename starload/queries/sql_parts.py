"""Common table expressions and SQL fragments shared by the ``*_SQL`` statements."""

from starload.schema import (
    DIMENSIONS,
    FACT_KEYS,
    FILE_MAPPING,
    HEADER_NAMES,
    ID_COLUMNS,
    NUMBER_COLUMNS,
    SALE_SCHEMA,
    Dimension,
)

SALE_COLUMNS_SQL = ", ".join(SALE_SCHEMA)
ID_COLUMNS_SQL = ", ".join(ID_COLUMNS)
KEY_COLUMNS_SQL = ", ".join(FACT_KEYS)

REVENUE_PER_UNIT_SQL = "revenue / nullif(units_sold, 0)"
MEASURE_SUMS_SQL = (
    "sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold"
)
WATERMARK_SQL = "coalesce((SELECT last_load FROM water_table WHERE table_name = 'source_cars'), 'DT00000')"


def build_silver_cte(source: str) -> str:
    """Build the ``silver`` CTE, which adds ``model_category`` and ``revenue_per_unit`` to ``source``."""
    return f"""silver AS (
    SELECT *, string_split(model_id, '-')[1] AS model_category, {REVENUE_PER_UNIT_SQL} AS revenue_per_unit FROM {source})"""


SILVER_CTE = build_silver_cte("source_cars")

DATED_CTE = f"""{SILVER_CTE},
dated AS (
    SELECT *, try(make_date(sale_year, sale_month, sale_day)) AS sale_date FROM silver
    WHERE sale_year BETWEEN 1900 AND 2100 AND sale_date IS NOT NULL)"""

# Adds the watermark that would apply to each source row if an incremental copy ran after every load.
WATERMARKED_CTE = """load_watermarks AS (
    SELECT load_no, greatest('DT00000', max(max(date_id)) OVER (
        ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS watermark
    FROM source_cars GROUP BY load_no),
watermarked AS (SELECT * FROM source_cars JOIN load_watermarks USING (load_no))"""

CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def build_csv_fields_expr(record_expr: str) -> str:
    """Build an expression that parses a CSV record into a list of unquoted fields, or null on malformed quoting."""
    return f"""CASE WHEN regexp_full_match({record_expr} || ',', '(?:(?:{CSV_FIELD_PATTERN}),)+') THEN list_transform(
        regexp_extract_all({record_expr} || ',', '({CSV_FIELD_PATTERN}),', 1),
        lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) END"""


def build_validation_cte(source: str) -> str:
    """Build the ``checked`` CTE, which casts and validates rows of twelve string columns plus ``well_shaped``."""
    number_pattern = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"
    cast_exprs = {
        column: f"CASE WHEN regexp_full_match(t.{column}, {number_pattern})"
        f" THEN try_cast(string_split(trim(t.{column}), '.')[1] AS {SALE_SCHEMA[column]}) END"
        for column in NUMBER_COLUMNS
    }
    cast_failures = ", ".join(
        f"CASE WHEN t.{column} IS NOT NULL AND ({expr}) IS NULL THEN '{column}' END"
        for column, expr in cast_exprs.items()
    )
    return f"""checked AS (
    SELECT t.* REPLACE ({", ".join(f"{expr} AS {column}" for column, expr in cast_exprs.items())}),
        list_filter([{cast_failures}], lambda name: name IS NOT NULL) AS bad_columns,
        well_shaped AND len(bad_columns) = 0 AS good
    FROM {source} t)"""


VALIDATED_LINES_CTE = f"""line_fields AS (
    SELECT *, {build_csv_fields_expr("line_text")} AS fields FROM feed_lines WHERE line_no <> 1 AND line_text <> ''),
line_texts AS (
    SELECT *, coalesce(len(fields) = 12, false) AS well_shaped,
        {", ".join(f"nullif(fields[{position}], '') AS {column}" for position, column in enumerate(SALE_SCHEMA, start=1))}
    FROM line_fields),
{build_validation_cte("line_texts")}"""

_CSV_RECORD_PATTERN = r'(?:"[^"]*"|[^"\r\n])+'
UPLOADED_RECORDS_CTE = f"""records AS (
    SELECT file_name, regexp_extract_all(regexp_replace(file_text, '^' || chr(65279), ''), '{_CSV_RECORD_PATTERN}') AS records
    FROM upload_files)"""

# Defines ``verdicts``: each file in ``records`` with its parsed header and whether the header is valid.
HEADERS_CTE = f"""headers AS (
    SELECT *, list_transform(coalesce({build_csv_fields_expr("records[1]")}, []),
        lambda name: translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS header
    FROM records),
verdicts AS (
    SELECT *, {list(HEADER_NAMES)} AS mapped,
        list_filter(mapped, lambda name: NOT list_contains(header, lower(name))) AS missing,
        list_filter(mapped, lambda name: len(list_filter(header, lambda field: field = lower(name))) > 1) AS doubled,
        len(missing) + len(doubled) = 0 AS loadable
    FROM headers)"""

_FIELDS_BY_NAME_SQL = ", ".join(
    f"nullif(fields[list_position(header, '{name.lower()}')], '') AS {column}"
    for name, column, _ in FILE_MAPPING
)

VALIDATED_RECORDS_CTE = f"""numbered AS (
    SELECT file_name, header, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no
    FROM verdicts WHERE loadable),
record_fields AS (SELECT *, {build_csv_fields_expr("record")} AS fields FROM numbered WHERE record_no > 0),
record_texts AS (
    SELECT file_name, record_no, len(fields) = len(header) AS well_shaped, {_FIELDS_BY_NAME_SQL} FROM record_fields),
{build_validation_cte("record_texts")}"""


def build_members_cte(dimension: Dimension) -> str:
    """Build the ``<dimension>_members`` CTE, which holds the latest attribute for each natural key in ``silver``."""
    columns = ", ".join(dimension.member_columns)
    return f"""{dimension.name}_members AS (
    SELECT {columns} FROM silver WHERE {dimension.id} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {dimension.id}
        ORDER BY date_id DESC NULLS LAST, {dimension.member_columns[-1]} DESC NULLS LAST) = 1)"""


def build_upsert_cte(
    dimension: Dimension, stored: bool = True, with_facts: bool = False
) -> str:
    """Build the ``new_<table>`` CTE, which upserts the members of ``silver`` into the stored or an empty dimension.

    If ``with_facts`` is set, new surrogate keys must also be greater than those in the stored fact table.
    """
    surrogate_key = dimension.key
    natural_key = dimension.id
    attribute = dimension.attribute
    target = dimension.table if stored else f"(FROM {dimension.table} LIMIT 0)"
    used_keys = (
        f"(SELECT {surrogate_key} FROM {target} UNION ALL SELECT {surrogate_key} FROM factsales)"
        if with_facts
        else target
    )
    attribute_expr = (
        f"CASE WHEN m.{natural_key} IS NULL THEN d.{attribute} ELSE m.{attribute} END AS {attribute},"
        if attribute
        else ""
    )
    is_changed = (
        f"m.{natural_key} IS NOT NULL AND m.{attribute} IS DISTINCT FROM d.{attribute}"
        if attribute
        else "false"
    )
    return f"""{build_members_cte(dimension)},
new_{dimension.table} AS (
    SELECT d.{natural_key}, {attribute_expr} d.{surrogate_key}, d.{surrogate_key} AS stored_key,
        CASE WHEN {is_changed} THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM {target} d LEFT JOIN {dimension.name}_members m ON m.{natural_key} = d.{natural_key}
    UNION ALL
    SELECT m.*, (SELECT greatest(max({surrogate_key}), 0) FROM {used_keys}) + row_number() OVER (ORDER BY m.{natural_key}),
        NULL, 'inserted'
    FROM {dimension.name}_members m ANTI JOIN {target} d ON m.{natural_key} = d.{natural_key})"""


def build_all_upsert_ctes(stored: bool = True, with_facts: bool = False) -> str:
    """Combine the ``build_upsert_cte`` output for all four dimensions."""
    return ",\n".join(
        build_upsert_cte(dimension, stored, with_facts) for dimension in DIMENSIONS
    )


def build_key_lookup_cte(prefix: str = "", source: str = "silver") -> str:
    """Build the ``keyed`` CTE: ``source`` with the lowest surrogate key per natural key from ``<prefix>dim_*``."""
    joins = "\n".join(
        f"    LEFT JOIN (SELECT {d.id}, min({d.key}) AS {d.key} FROM {prefix}{d.table} GROUP BY {d.id}) USING ({d.id})"
        for d in DIMENSIONS
    )
    return f"keyed AS (SELECT * FROM {source}\n{joins})"


def build_dimension_joins(fact_table: str, prefix: str = "") -> str:
    """Build a FROM clause that left joins ``fact_table`` to each ``<prefix>dim_*`` table on its surrogate key."""
    return fact_table + "".join(
        f" LEFT JOIN {prefix}{d.table} USING ({d.key})" for d in DIMENSIONS
    )


def build_dimension_union(select_template: str) -> str:
    """Build a UNION ALL of one SELECT per dimension, substituting ``name``, ``table``, ``id``, ``key`` and ``value``."""
    return "\nUNION ALL\n".join(
        select_template.format(
            name=d.name,
            table=d.table,
            id=d.id,
            key=d.key,
            value=d.attribute or "NULL::VARCHAR",
        )
        for d in DIMENSIONS
    )


def build_grain_join_condition(left: str, right: str) -> str:
    """Build a null-safe join condition on the four surrogate keys that define the fact grain."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in FACT_KEYS
    )
