"""End-to-end load queries, with results read back from the gold layer."""

from pyspark.sql import DataFrame, SparkSession

from starload.operators.facts import denormalize_facts
from starload.plans import load
from starload.plans.export import export_flat_sales
from starload.plans.history import load_history, get_point_in_time_sales
from starload.plans.replay import replay_loads, replay_merges
from starload.plans.summary import refresh_summary
from starload.queries.inputs import (
    DIMENSION_TABLES,
    FEED_LINES_TABLE,
    read_sales,
    read_table,
    read_sales_as_silver,
    sandbox_scope,
    create_sandbox_warehouse,
)
from starload.queries.sql_parts import (
    VALIDATED_LINES_CTE,
    ID_COLUMNS_SQL,
    KEY_COLUMNS_SQL,
    SILVER_CTE,
    MEASURE_SUMS_SQL,
    WATERMARK_SQL,
    WATERMARKED_CTE,
    build_all_upsert_ctes,
    build_dimension_union,
    build_key_lookup_cte,
    build_members_cte,
    build_grain_join_condition,
    build_silver_cte,
    build_dimension_joins,
)
from starload.reports.star import compute_dealer_category_totals, count_facts_per_member
from starload.schema import (
    BRANCH,
    CONTROL_TABLE,
    DEALER,
    DIMENSIONS,
    FACT_TABLE,
    FLAT_SALE_SCHEMA,
    ID_COLUMNS,
    MODEL,
    SALE_SCHEMA,
    SOURCE_TABLE,
)
from starload.sources.partitioned import PartitionLayout

QUARTERLY_LAYOUT = PartitionLayout(block_days=91)


@sandbox_scope()
def gold_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and the star schema in an empty warehouse and return the denormalized facts."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    load.rebuild_from_bronze(warehouse, read_sales(spark, data_dir))
    return denormalize_facts(warehouse.fact.read(), warehouse.read_dimensions())


GOLD_FIRST_LOAD_SQL = f"""
WITH {SILVER_CTE}, {build_members_cte(BRANCH)}, {build_members_cte(DEALER)}
SELECT branch_id, b.branch_name, dealer_id, d.dealer_name, model_id, model_category, date_id,
    revenue, units_sold, revenue_per_unit
FROM silver LEFT JOIN branch_members b USING (branch_id) LEFT JOIN dealer_members d USING (dealer_id)
"""


@sandbox_scope()
def gold_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the rows above the watermark and return all facts with their natural keys and names."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, SOURCE_TABLE, CONTROL_TABLE, *DIMENSION_TABLES, FACT_TABLE
    )
    load.load_increment(warehouse)
    return denormalize_facts(warehouse.fact.read(), warehouse.read_dimensions()).drop(
        "model_category", "revenue_per_unit"
    )


GOLD_INCREMENTAL_LOAD_SQL = f"""
WITH {build_silver_cte(f"source_cars WHERE date_id > {WATERMARK_SQL}")}, {build_all_upsert_ctes(with_facts=True)}, {build_key_lookup_cte("new_")},
totals AS (SELECT {KEY_COLUMNS_SQL}, {MEASURE_SUMS_SQL} FROM keyed GROUP BY {KEY_COLUMNS_SQL}),
facts AS (
    FROM totals
    UNION ALL
    SELECT {KEY_COLUMNS_SQL}, revenue, units_sold FROM factsales f ANTI JOIN totals t ON {build_grain_join_condition("t", "f")})
SELECT branch_id, branch_name, dealer_id, dealer_name, model_id, date_id, revenue, units_sold
FROM {build_dimension_joins("facts", "new_")}
"""


@sandbox_scope()
def files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed files through every layer of an empty warehouse and return sales per dealer and model category."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    load.load_files_to_gold(warehouse, read_table(spark, data_dir, FEED_LINES_TABLE))
    models = warehouse.dimension(MODEL).read()
    dealers = warehouse.dimension(DEALER).read()
    return compute_dealer_category_totals(warehouse.fact.read(), models, dealers)


FILES_TO_GOLD_SQL = f"""
WITH {VALIDATED_LINES_CTE}, {build_silver_cte("checked WHERE good AND date_id > 'DT00000'")}, {build_members_cte(DEALER)}
SELECT dealer_id, model_category, d.dealer_name, count(*) AS fact_rows, {MEASURE_SUMS_SQL}
FROM silver LEFT JOIN dealer_members d USING (dealer_id) GROUP BY dealer_id, model_category, d.dealer_name
"""


@sandbox_scope()
def gold_successive_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline once per load and return each dimension member's surrogate key, fact count and first load."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    first_loads = replay_loads(warehouse, read_sales(spark, data_dir))
    members = count_facts_per_member(warehouse.fact.read(), warehouse.read_dimensions())
    return members.join(first_loads, ["dimension", "member_key"]).select(
        "dimension",
        "member_id",
        "member_value",
        "first_load",
        "fact_rows",
        "member_key",
    )


GOLD_SUCCESSIVE_LOADS_SQL = f"""
WITH {WATERMARKED_CTE}, {build_silver_cte("watermarked WHERE date_id > watermark")}, {", ".join(map(build_members_cte, DIMENSIONS))}
""" + build_dimension_union(
    """
SELECT '{name}' AS dimension, {id} AS member_id, {value} AS member_value, first_load, fact_rows,
    row_number() OVER (ORDER BY first_load, {id}) AS member_key
FROM {name}_members
JOIN (SELECT {id}, min(load_no) AS first_load, count(*) AS fact_rows FROM silver GROUP BY {id}) USING ({id})"""
)


@sandbox_scope()
def gold_successive_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each load into a fact table with quarterly partitions and return revenue and units at the fact grain."""
    warehouse = create_sandbox_warehouse(spark, data_dir, layout=QUARTERLY_LAYOUT)
    replay_merges(warehouse, read_sales(spark, data_dir))
    return denormalize_facts(warehouse.fact.read(), warehouse.read_dimensions()).select(
        *ID_COLUMNS, "revenue", "units_sold"
    )


GOLD_SUCCESSIVE_MERGES_SQL = f"""
WITH {WATERMARKED_CTE} SELECT {ID_COLUMNS_SQL}, {MEASURE_SUMS_SQL} FROM watermarked WHERE date_id > watermark GROUP BY {ID_COLUMNS_SQL}
"""


@sandbox_scope()
def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sales into the existing star schema and return bronze, silver and fact control totals per date ID."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *DIMENSION_TABLES, FACT_TABLE)
    bronze = warehouse.bronze.replace_slice(
        "all", read_sales(spark, data_dir).select(*SALE_SCHEMA)
    )
    load.load_slice(warehouse, "all", bronze)
    return load.reconcile(warehouse)


LAYER_RECONCILIATION_SQL = f"""
WITH days AS (
    SELECT date_id, count(*) AS sales, count(DISTINCT [{ID_COLUMNS_SQL}]) AS grains,
        coalesce(sum(revenue), 0)::BIGINT AS revenue, coalesce(sum(units_sold), 0)::BIGINT AS units
    FROM source_cars GROUP BY date_id)
SELECT date_id, sales AS bronze_rows, sales AS silver_rows, grains AS fact_rows,
    revenue AS bronze_revenue, revenue AS silver_revenue, revenue AS fact_revenue,
    units AS bronze_units, units AS silver_units, units AS fact_units,
    0::BIGINT AS wrong_silver_grains, 0::BIGINT AS wrong_fact_grains, true AS balanced
FROM days
"""


@sandbox_scope()
def gold_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly dealer summary incrementally, one load at a time, and return the stored table."""
    return refresh_summary(
        create_sandbox_warehouse(spark, data_dir), read_sales(spark, data_dir)
    )


GOLD_SUMMARY_REFRESH_SQL = f"""
SELECT dealer_id, sale_year, sale_month, count(*) AS row_count, {MEASURE_SUMS_SQL},
    min(load_no) AS first_load, max(load_no) AS last_load
FROM source_cars GROUP BY dealer_id, sale_year, sale_month
"""


@sandbox_scope()
def gold_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema to denormalized CSV files and read them back."""
    return export_flat_sales(
        create_sandbox_warehouse(spark, data_dir, *DIMENSION_TABLES, FACT_TABLE)
    )


GOLD_FLAT_EXPORT_SQL = (
    f"SELECT {', '.join(FLAT_SALE_SCHEMA)} FROM {build_dimension_joins('factsales')}"
)


@sandbox_scope()
def gold_point_in_time_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 star schema load by load and return sales with branch and dealer names as of booking date."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    load_history(warehouse, read_sales_as_silver(spark, data_dir))
    return get_point_in_time_sales(warehouse)


_VERSIONS_CTE_TEMPLATE = """{0}_versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to FROM (
        SELECT {0}_id AS id, date_id AS valid_from, max({0}_name) AS name FROM source_cars
        WHERE {0}_id IS NOT NULL AND date_id IS NOT NULL AND {0}_name IS NOT NULL GROUP BY id, valid_from
        QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY id ORDER BY valid_from)))"""

GOLD_POINT_IN_TIME_LOAD_SQL = f"""
WITH {_VERSIONS_CTE_TEMPLATE.format("branch")}, {_VERSIONS_CTE_TEMPLATE.format("dealer")}
SELECT branch_id, b.name AS branch_name, b.valid_from AS branch_valid_from, b.valid_to AS branch_valid_to,
    dealer_id, d.name AS dealer_name, d.valid_from AS dealer_valid_from, d.valid_to AS dealer_valid_to,
    model_id, date_id, revenue, units_sold
FROM source_cars
LEFT JOIN branch_versions b ON b.id = branch_id AND date_id >= b.valid_from AND (date_id < b.valid_to) IS NOT false
LEFT JOIN dealer_versions d ON d.id = dealer_id AND date_id >= d.valid_from AND (date_id < d.valid_to) IS NOT false
"""
