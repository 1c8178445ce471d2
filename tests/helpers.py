"""Helpers for building small test tables and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starload.operators.facts import denormalize_facts
from starload.operators.silver import to_silver
from starload.queries.inputs import TABLE_SCHEMAS
from starload.reports.star import union_dimension_members
from starload.schema import HEADER_NAMES, LINES_SCHEMA, SOURCE_SCHEMA
from starload.sources.warehouse import Warehouse
from starload.sources.watermarked import TableSource

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# All sales, names and files in the tests are synthetic.
DEFAULT_SALE = {
    "branch_id": "B1",
    "dealer_id": "D1",
    "model_id": "Ax-M1",
    "revenue": 100,
    "units_sold": 1,
    "date_id": "DT00001",
    "sale_day": 1,
    "sale_month": 1,
    "sale_year": 2024,
    "branch_name": "North",
    "dealer_name": "Alder Cars",
    "product_name": "Axel",
    "load_no": 1,
}
HEADER = ",".join(HEADER_NAMES)


class SimulatedCrash(Exception):
    """Raised to simulate a job failure at a chosen step."""


def make_sale(**overrides) -> dict:
    return DEFAULT_SALE | overrides


def line(**overrides) -> str:
    """Build a raw CSV line for a sale. Values are inserted verbatim, without quoting."""
    return ",".join(
        str(value)
        for column, value in make_sale(**overrides).items()
        if column != "load_no"
    )


def numbered(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def make_arrow_table(schema, rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({column: ARROW_TYPES[dtype] for column, dtype in schema.items()}),
    )


def table(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def sales(spark, *rows):
    return table(spark, SOURCE_SCHEMA, rows)


def silver(spark, *rows):
    return to_silver(sales(spark, *rows))


def source(warehouse: Warehouse, *rows) -> TableSource:
    return TableSource(sales(warehouse.spark, *rows), warehouse.control)


def feed(spark, **files):
    return table(spark, LINES_SCHEMA, numbered(files))


def write_tables(data_dir, tables: dict) -> str:
    """Write every input table as Parquet and return the directory. Tables not given are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_row_counts(df, *columns) -> Counter:
    """Count the occurrences of each row, keyed by tuple, or by value for a single column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def gold_rows(warehouse: Warehouse, *columns) -> Counter:
    """Return row counts for the stored facts, denormalized with their dimension ids and attributes."""
    return collect_row_counts(
        denormalize_facts(warehouse.fact.read(), warehouse.read_dimensions()), *columns
    )


def collect_dimension_members(warehouse: Warehouse) -> Counter:
    return collect_row_counts(union_dimension_members(warehouse.read_dimensions()))


def list_data_files(path: str) -> set[Path]:
    return set(Path(path.removeprefix("file:")).rglob("*.parquet"))


def source_rows(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/source_cars.parquet").to_pylist()


def get_priced_sales(rows: list[dict]) -> list[dict]:
    """Return the sales with positive revenue and units, each with its unit ``price`` added."""
    valid_rows = (
        row
        for row in rows
        if (row["revenue"] or 0) > 0 and (row["units_sold"] or 0) > 0
    )
    return [row | {"price": row["revenue"] / row["units_sold"]} for row in valid_rows]


def find_connected_components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (left, right) for left, right in edges if roots[left] != roots[right]
    ]:
        for left, right in unmerged_edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query, including duplicates."""
    connection = connect_duckdb(data_dir)
    actual = connection.from_arrow(result)
    expected = connection.sql(sql)
    assert list(zip(actual.columns, map(str, actual.types))) == list(
        zip(expected.columns, map(str, expected.types))
    )
    assert Counter(actual.fetchall()) == Counter(expected.fetchall())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return a new instance of the same warehouse, simulating a process restart."""
    return Warehouse(
        warehouse.spark, warehouse.root, warehouse.name, layout=warehouse.layout
    )


def create_session_with_conf(spark, values: dict[str, str]):
    session = spark.newSession()
    for key, value in values.items():
        session.conf.set(key, value)
    return session


@contextmanager
def override_conf(spark, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def simulate_crash(owner, step: str, after: bool = False):
    """Patch ``owner.step`` to raise and expect the block to fail. If ``after`` is set, the step runs first."""
    original = getattr(owner, step)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, step, crash)
        yield
