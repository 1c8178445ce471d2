"""Queries that build and inspect the silver layer, using the source table in place of bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans import silver
from starload.plans.replay import load_numbers
from starload.queries.inputs import read_sales, sandbox_scope, create_sandbox_warehouse
from starload.queries.sql_parts import (
    SALE_COLUMNS_SQL,
    SILVER_CTE,
    build_dimension_union,
)
from starload.reports.gold_health import member_pairs
from starload.schema import SALE_SCHEMA
from starload.sources.tables import SLICE_COLUMN


@sandbox_scope()
def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild silver and return every stored sale with its model category and revenue per unit."""
    return silver.rebuild_silver(
        create_sandbox_warehouse(spark, data_dir), read_sales(spark, data_dir)
    )


SILVER_BUILD_SQL = f"WITH {SILVER_CTE} SELECT {SALE_COLUMNS_SQL}, model_category, revenue_per_unit FROM silver"


@sandbox_scope()
def silver_slice_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one silver slice per load, rewrite the last, and return row counts and revenue per slice and category."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    sales = read_sales(spark, data_dir)
    loads = load_numbers(sales)
    for load_no in loads + loads[-1:]:
        silver.refresh_slice(
            warehouse,
            str(load_no),
            sales.filter(F.col("load_no") == load_no).select(*SALE_SCHEMA),
        )
    return (
        warehouse.silver.read()
        .groupBy(F.col(SLICE_COLUMN).cast("int").alias("load_no"), "model_category")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("revenue").alias("revenue"),
            F.max("revenue_per_unit").alias("max_revenue_per_unit"),
        )
    )


SILVER_SLICE_REFRESH_SQL = f"""
WITH {SILVER_CTE}
SELECT load_no, model_category, count(*) AS row_count, sum(revenue)::BIGINT AS revenue,
    max(revenue_per_unit) AS max_revenue_per_unit
FROM silver GROUP BY load_no, model_category
"""


@sandbox_scope()
def silver_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild cleansed silver and return the deduplicated sales with normalized text and occurrence counts."""
    return silver.rebuild_cleansed_silver(
        create_sandbox_warehouse(spark, data_dir), read_sales(spark, data_dir)
    )


_TO_UPPER_ARGS = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"

SILVER_CLEANSE_SQL = f"""
SELECT translate(nullif(trim(branch_id, ' '), ''), {_TO_UPPER_ARGS}) AS branch_id,
    translate(nullif(trim(dealer_id, ' '), ''), {_TO_UPPER_ARGS}) AS dealer_id,
    nullif(trim(model_id, ' '), '') AS model_id, revenue, units_sold,
    translate(nullif(trim(date_id, ' '), ''), {_TO_UPPER_ARGS}) AS date_id, sale_day, sale_month, sale_year,
    nullif(trim(branch_name, ' '), '') AS branch_name, nullif(trim(dealer_name, ' '), '') AS dealer_name,
    nullif(trim(product_name, ' '), '') AS product_name, count(*) AS copies, min(load_no) AS first_load
FROM source_cars GROUP BY ALL
"""


@sandbox_scope()
def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and return five stored rows, with units cast to string."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    silver.rebuild_silver(warehouse, read_sales(spark, data_dir))
    return silver.preview_silver(warehouse)


@sandbox_scope()
def dim_source_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dimension's distinct natural key and attribute pairs, queried directly from the silver files."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    silver.rebuild_silver(warehouse, read_sales(spark, data_dir))
    return member_pairs(silver.query_silver_files(warehouse))


DIM_SOURCE_PAIRS_SQL = f"WITH {SILVER_CTE}\n" + build_dimension_union(
    "SELECT DISTINCT '{name}' AS dimension, {id} AS member_id, {value} AS member_value FROM silver"
)
