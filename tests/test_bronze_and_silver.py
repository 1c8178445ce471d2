"""Tests for the watermark-based incremental copy to bronze and the silver layer built from it."""

from collections import Counter

import pytest
from starload.plans.silver import query_silver_files, rebuild_silver, refresh_slice
from starload.queries.bronze import bronze_file_inventory
from starload.queries.inputs import read_sales
from starload.queries.silver import SILVER_BUILD_SQL, silver_preview
from starload.schema import CONTROL_SCHEMA, INITIAL_WATERMARK
from starload.sources.watermarked import TableSource, get_watermark
from tests.helpers import (
    connect_duckdb,
    get_executed_plan,
    collect_row_counts,
    make_sale,
    sales,
    override_conf,
    source,
    table,
)


def make_sales_for_days(*days: int) -> list[dict]:
    return [make_sale(date_id=f"DT{day:05}") for day in days]


@pytest.mark.parametrize(
    "entries", [[], [("other", "DT00009")], [("source_cars", None)]]
)
def test_missing_watermark_defaults_to_initial_watermark(spark, entries):
    assert get_watermark(table(spark, CONTROL_SCHEMA, entries)) == INITIAL_WATERMARK


def test_both_slice_bounds_are_pushed_down_to_scan(spark, warehouse, small_dir):
    pending = TableSource(read_sales(spark, small_dir), warehouse.control).pending(
        "DT01000"
    )
    with override_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = get_executed_plan(pending.rows).partition("PushedFilters")[2]
    assert "GreaterThan(date_id,DT01000)" in pushed_filters
    assert f"LessThanOrEqual(date_id,{pending.bound})" in pushed_filters


def test_bronze_file_inventory_reconciles_with_source(spark, any_dir):
    slices = bronze_file_inventory(spark, any_dir).collect()
    expected = connect_duckdb(any_dir).sql(
        "SELECT load_no, count(*), count(*) - count(date_id), min(date_id), max(date_id) FROM source_cars GROUP BY 1"
    )
    assert sorted(row[:5] for row in slices) == sorted(expected.fetchall())
    assert all(row["total_bytes"] > row["file_count"] > 0 for row in slices)


def test_silver_preview_returns_up_to_five_complete_rows(spark, any_dir):
    reference_sql = f"SELECT * REPLACE (units_sold::VARCHAR AS units_sold) FROM ({SILVER_BUILD_SQL})"
    silver_rows = Counter(connect_duckdb(any_dir).sql(reference_sql).fetchall())
    preview_rows = collect_row_counts(silver_preview(spark, any_dir))
    assert preview_rows <= silver_rows
    assert preview_rows.total() == min(5, silver_rows.total())
