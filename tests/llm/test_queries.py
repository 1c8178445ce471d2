"""Check each corpus query that has reference SQL against the result of that SQL in DuckDB."""

from collections import Counter

import duckdb
import pytest

from starload.llm import queries

QUERY_NAMES = [
    constant.removesuffix("_SQL").lower()
    for constant in vars(queries)
    if constant.endswith("_SQL")
]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(spark, small_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
    actual = connection.from_arrow(getattr(queries, name)(spark, small_dir).toArrow())
    expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    assert Counter(actual.fetchall()) == Counter(expected.fetchall())
