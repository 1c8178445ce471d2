"""Streaming queries, each run until all available data in its input table is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.dimensions import describe_upsert
from starload.operators.facts import denormalize_facts
from starload.operators.joins import union_all
from starload.plans.dimensions import load_dimensions
from starload.queries.inputs import (
    DIMENSION_TABLES,
    FEED_LINES_TABLE,
    read_sales_as_silver,
    stream_table,
    sandbox_scope,
    create_sandbox_warehouse,
)
from starload.queries.sql_parts import (
    VALIDATED_LINES_CTE,
    DATED_CTE,
    ID_COLUMNS_SQL,
    KEY_COLUMNS_SQL,
    REVENUE_PER_UNIT_SQL,
    SALE_COLUMNS_SQL,
    SILVER_CTE,
    MEASURE_SUMS_SQL,
    build_all_upsert_ctes,
    build_key_lookup_cte,
    build_members_cte,
    build_upsert_cte,
)
from starload.schema import (
    BRANCH,
    DEALER,
    DIMENSIONS,
    FACT_KEYS,
    ID_COLUMNS,
    SALE_SCHEMA,
    SOURCE_TABLE,
)
from starload.sources.tables import SLICE_COLUMN
from starload.streaming import gold, layers, totals


@sandbox_scope()
def stream_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed lines into the source table, quarantining invalid lines, and return the loaded rows."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    layers.stream_lines(warehouse, stream_table(spark, data_dir, FEED_LINES_TABLE))
    return warehouse.source.read().select(
        "file_name", F.col("position").alias("line_no"), *SALE_SCHEMA
    )


STREAM_FILE_LOAD_SQL = f"WITH {VALIDATED_LINES_CTE} SELECT file_name, line_no, {SALE_COLUMNS_SQL} FROM checked WHERE good"


@sandbox_scope()
def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a stream of sales to silver and return the resulting table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    layers.stream_silver(warehouse, stream_table(spark, data_dir, SOURCE_TABLE))
    return warehouse.silver.read(extra={"load_no": "int"}).drop(SLICE_COLUMN)


STREAM_SILVER_APPEND_SQL = f"WITH {SILVER_CTE} SELECT {SALE_COLUMNS_SQL}, model_category, revenue_per_unit, load_no FROM silver"


@sandbox_scope()
def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of sales, regardless of how late duplicates arrive, and return the output."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    layers.stream_distinct_sales(warehouse, stream_table(spark, data_dir, SOURCE_TABLE))
    return layers.distinct_sales(warehouse).read().select(*SALE_SCHEMA)


STREAM_DROP_REPEATS_SQL = f"SELECT DISTINCT {SALE_COLUMNS_SQL} FROM source_cars"


@sandbox_scope()
def stream_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the branch dimension from a stream of sales and return each row with its previous surrogate key."""
    warehouse = create_sandbox_warehouse(spark, data_dir, BRANCH.table)
    initial_branches = warehouse.dimension(BRANCH).read()
    gold.stream_dimension(
        warehouse, BRANCH, stream_table(spark, data_dir, SOURCE_TABLE)
    )
    return describe_upsert(
        initial_branches, warehouse.dimension(BRANCH).read(), BRANCH
    ).drop("outcome")


STREAM_DIM_UPSERT_SQL = f"WITH {SILVER_CTE}, {build_upsert_cte(BRANCH)} SELECT * EXCLUDE (outcome) FROM new_dim_branch"


@sandbox_scope()
def stream_fact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed facts and the sales awaiting a late-arriving dimension member, labeled by ``destination``."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *DIMENSION_TABLES)
    gold.stream_facts(warehouse, stream_table(spark, data_dir, SOURCE_TABLE))
    tables = {
        "fact": gold.streamed_facts(warehouse),
        "waiting": gold.waiting_sales(warehouse),
    }
    routed_rows = union_all(
        table.read().withColumn("destination", F.lit(name))
        for name, table in tables.items()
    )
    return routed_rows.select(
        "destination", "revenue", "units_sold", *FACT_KEYS, *ID_COLUMNS
    )


STREAM_FACT_LOOKUP_SQL = f"""
WITH {SILVER_CTE}, {build_key_lookup_cte()},
routed AS (
    SELECT *, {" OR ".join(f"({d.id} IS NOT NULL AND {d.key} IS NULL)" for d in DIMENSIONS)} AS waits FROM keyed)
SELECT CASE WHEN waits THEN 'waiting' ELSE 'fact' END AS destination, revenue, units_sold, {KEY_COLUMNS_SQL},
    {", ".join(f"CASE WHEN waits THEN {column} END AS {column}" for column in ID_COLUMNS)}
FROM routed
"""


@sandbox_scope()
def waiting_facts_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed facts after loading late-arriving dimension members and reprocessing the waiting sales."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *DIMENSION_TABLES)
    gold.stream_facts(warehouse, stream_table(spark, data_dir, SOURCE_TABLE))
    load_dimensions(warehouse, read_sales_as_silver(spark, data_dir))
    gold.release_waiting_sales(warehouse)
    return gold.streamed_facts(warehouse).read().drop(SLICE_COLUMN)


WAITING_FACTS_RELEASE_SQL = f"""
WITH {SILVER_CTE}, {build_all_upsert_ctes()}, {build_key_lookup_cte("new_")} SELECT revenue, units_sold, revenue_per_unit, {KEY_COLUMNS_SQL} FROM keyed
"""


@sandbox_scope()
def stream_gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales into an empty star schema, aggregated to the fact grain, and return the denormalized facts."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    gold.stream_gold(warehouse, stream_table(spark, data_dir, SOURCE_TABLE))
    return denormalize_facts(warehouse.fact.read(), warehouse.read_dimensions())


STREAM_GOLD_LOAD_SQL = f"""
WITH {SILVER_CTE}, {build_members_cte(BRANCH)}, {build_members_cte(DEALER)},
totals AS (SELECT {ID_COLUMNS_SQL}, model_category, {MEASURE_SUMS_SQL} FROM silver GROUP BY {ID_COLUMNS_SQL}, model_category)
SELECT branch_id, branch_name, dealer_id, dealer_name, model_id, model_category, date_id,
    revenue, units_sold, {REVENUE_PER_UNIT_SQL} AS revenue_per_unit
FROM totals LEFT JOIN branch_members USING (branch_id) LEFT JOIN dealer_members USING (dealer_id)
"""


@sandbox_scope()
def stream_units_by_year_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain unit totals per year and branch name from a stream of sales and return the stored table."""
    sales = stream_table(spark, data_dir, SOURCE_TABLE)
    return totals.stream_yearly_branch_units(
        create_sandbox_warehouse(spark, data_dir), sales
    )


STREAM_UNITS_BY_YEAR_BRANCH_SQL = """
SELECT sale_year, branch_name, sum(units_sold)::BIGINT AS total_units, count(*) AS row_count
FROM source_cars GROUP BY sale_year, branch_name
"""


@sandbox_scope()
def stream_weekly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly totals per model category from a stream of sales and return the stored table."""
    sales = stream_table(spark, data_dir, SOURCE_TABLE)
    return totals.stream_weekly_category_totals(
        create_sandbox_warehouse(spark, data_dir), sales
    )


STREAM_WEEKLY_CATEGORY_REVENUE_SQL = f"""
WITH {DATED_CTE}
SELECT model_category, date_trunc('week', sale_date)::DATE AS week_start, count(*) AS row_count, {MEASURE_SUMS_SQL}
FROM dated GROUP BY 1, 2
"""
