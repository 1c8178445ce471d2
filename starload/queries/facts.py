"""Build, merge, repair and audit the fact table. The source table is used in place of silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.sales import parse_booking_day, format_date_id
from starload.plans import facts
from starload.plans.corrections import apply_corrections
from starload.queries.inputs import (
    DIMENSION_TABLES,
    read_dimensions,
    read_sales,
    read_table,
    read_watermark,
    read_sales_as_silver,
    sandbox_scope,
    create_sandbox_warehouse,
)
from starload.queries.sql_parts import (
    ID_COLUMNS_SQL,
    KEY_COLUMNS_SQL,
    REVENUE_PER_UNIT_SQL,
    SILVER_CTE,
    MEASURE_SUMS_SQL,
    WATERMARK_SQL,
    build_all_upsert_ctes,
    build_dimension_union,
    build_key_lookup_cte,
    build_grain_join_condition,
    build_silver_cte,
    build_dimension_joins,
)
from starload.reports import gold_health
from starload.schema import DIMENSIONS, FACT_KEYS, FACT_TABLE


@sandbox_scope()
def fact_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from silver using the surrogate keys of the stored dimensions, and return it."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *DIMENSION_TABLES)
    facts.rebuild_fact(warehouse, read_sales_as_silver(spark, data_dir))
    return warehouse.fact.read()


FACT_REBUILD_SQL = f"WITH {SILVER_CTE}, {build_key_lookup_cte()} SELECT revenue, units_sold, revenue_per_unit, {KEY_COLUMNS_SQL} FROM keyed"


@sandbox_scope()
def fact_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table with null foreign keys mapped to the unknown member, and return it."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *DIMENSION_TABLES)
    return facts.rebuild_fact_with_unknown_members(
        warehouse, read_sales_as_silver(spark, data_dir)
    )


FACT_UNKNOWN_MEMBERS_SQL = f"""
WITH {SILVER_CTE}, {build_key_lookup_cte()}
SELECT revenue, units_sold, revenue_per_unit, {", ".join(f"coalesce({key}, -1) AS {key}" for key in FACT_KEYS)},
    {" + ".join(f"(keyed.{key} IS NULL)::INT" for key in FACT_KEYS)} AS unknown_keys
FROM keyed
"""


@sandbox_scope()
def fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the silver rows with a fully resolved, unique composite key and return the fact table with each row's outcome."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *DIMENSION_TABLES, FACT_TABLE)
    return facts.merge_fact(warehouse, read_sales_as_silver(spark, data_dir))


FACT_MERGE_SQL = f"""
WITH {SILVER_CTE}, {build_key_lookup_cte()},
merged AS (
    SELECT revenue, units_sold, revenue_per_unit, {KEY_COLUMNS_SQL} FROM keyed
    WHERE {" AND ".join(f"{key} IS NOT NULL" for key in FACT_KEYS)} QUALIFY count(*) OVER (PARTITION BY {KEY_COLUMNS_SQL}) = 1)
SELECT m.*, 'matched' AS outcome FROM merged m JOIN factsales f ON {build_grain_join_condition("m", "f")}
UNION ALL
SELECT m.*, 'inserted' FROM merged m ANTI JOIN factsales f ON {build_grain_join_condition("m", "f")}
UNION ALL
SELECT f.*, 'kept' FROM factsales f ANTI JOIN merged m ON {build_grain_join_condition("m", "f")}
"""


@sandbox_scope()
def fact_merge_summed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver aggregated to the fact grain and return the fact table with each row's outcome."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *DIMENSION_TABLES, FACT_TABLE)
    return facts.merge_fact_totals(warehouse, read_sales_as_silver(spark, data_dir))


FACT_MERGE_SUMMED_SQL = f"""
WITH {SILVER_CTE}, {build_key_lookup_cte()},
sums AS (SELECT {KEY_COLUMNS_SQL}, {MEASURE_SUMS_SQL} FROM keyed GROUP BY {KEY_COLUMNS_SQL}),
merged AS (SELECT revenue, units_sold, {REVENUE_PER_UNIT_SQL} AS revenue_per_unit, {KEY_COLUMNS_SQL} FROM sums)
SELECT m.*, 'matched' AS outcome FROM merged m SEMI JOIN factsales f ON {build_grain_join_condition("m", "f")}
UNION ALL
SELECT m.*, 'inserted' FROM merged m ANTI JOIN factsales f ON {build_grain_join_condition("m", "f")}
UNION ALL
SELECT f.*, 'kept' FROM factsales f ANTI JOIN merged m ON {build_grain_join_condition("m", "f")}
"""


@sandbox_scope()
def fact_collapse_to_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table to one row per combination of its four foreign keys, and return it."""
    return facts.collapse_fact(create_sandbox_warehouse(spark, data_dir, FACT_TABLE))


FACT_COLLAPSE_TO_GRAIN_SQL = f"""
WITH sums AS (SELECT {KEY_COLUMNS_SQL}, {MEASURE_SUMS_SQL}, count(*) AS merged_rows FROM factsales GROUP BY {KEY_COLUMNS_SQL})
SELECT revenue, units_sold, {REVENUE_PER_UNIT_SQL} AS revenue_per_unit, {KEY_COLUMNS_SQL}, merged_rows FROM sums
"""


@sandbox_scope()
def dim_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and null-id dimension members and return the fact table remapped to the surviving keys."""
    return facts.repair_dimensions(
        create_sandbox_warehouse(spark, data_dir, *DIMENSION_TABLES, FACT_TABLE)
    )


_SURVIVOR_JOINS_SQL = "\n".join(f"""    LEFT JOIN (SELECT {d.key}, true AS stored,
        CASE WHEN {d.id} IS NOT NULL THEN min({d.key}) OVER (PARTITION BY {d.id}) END AS survivor
        FROM {d.table}) of_{d.key} USING ({d.key})""" for d in DIMENSIONS)
_NEW_KEYS_SQL = ", ".join(
    f"CASE WHEN of_{k}.stored THEN of_{k}.survivor ELSE f.{k} END AS new_{k}"
    for k in FACT_KEYS
)

DIM_DUPLICATE_REPAIR_SQL = f"""
WITH repaired AS (
    SELECT f.*, {_NEW_KEYS_SQL} FROM factsales f
{_SURVIVOR_JOINS_SQL})
SELECT revenue, units_sold, revenue_per_unit, {", ".join(f"new_{key} AS {key}" for key in FACT_KEYS)},
    {" + ".join(f"(new_{key} IS DISTINCT FROM repaired.{key})::INT" for key in FACT_KEYS)} AS changed_keys
FROM repaired
"""


def fact_grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch, dealer, model and date combinations shared by multiple sales, which would make a merge ambiguous."""
    return gold_health.grain_violations(read_sales(spark, data_dir))


FACT_GRAIN_VIOLATIONS_SQL = f"""
SELECT {ID_COLUMNS_SQL}, count(*) AS row_count, count(DISTINCT [revenue, units_sold]) AS versions,
    min(load_no) AS first_load, max(load_no) AS last_load, sum(revenue)::BIGINT AS revenue
FROM source_cars GROUP BY {ID_COLUMNS_SQL} HAVING count(*) > 1
"""


def gold_referential_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the star schema and return violation counts and a pass flag per dimension."""
    return gold_health.star_integrity(
        read_table(spark, data_dir, FACT_TABLE), read_dimensions(spark, data_dir)
    )


_INTEGRITY_VIOLATIONS_SQL = build_dimension_union("""
SELECT '{name}' AS dimension, count(*) AS member_rows, count(*) FILTER ({id} IS NULL) AS null_id_rows,
    (SELECT count({id}) FROM (SELECT {id} FROM {table} GROUP BY {id} HAVING count(*) > 1)) AS repeated_ids,
    max({key}) AS max_key,
    (SELECT count(*) FROM {table} ANTI JOIN factsales USING ({key})) AS unused_members,
    (SELECT count(*) FROM factsales WHERE {key} IS NULL) AS null_key_facts,
    (SELECT count({key}) FROM factsales ANTI JOIN {table} USING ({key})) AS orphan_facts
FROM {table}""")

GOLD_REFERENTIAL_CHECK_SQL = f"""
SELECT *, greatest(null_id_rows, repeated_ids, null_key_facts, orphan_facts) = 0 AS passed FROM ({_INTEGRITY_VIOLATIONS_SQL})
"""


def source_gold_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with the source at or below the watermark and return the missing, changed and extra grains."""
    return gold_health.diff_source_and_fact(
        read_sales(spark, data_dir),
        read_table(spark, data_dir, FACT_TABLE),
        read_dimensions(spark, data_dir),
        read_watermark(spark, data_dir),
    )


SOURCE_GOLD_DIFF_SQL = f"""
WITH sides AS (
    SELECT {ID_COLUMNS_SQL}, revenue, units_sold, true AS in_source FROM source_cars
    UNION ALL
    SELECT {ID_COLUMNS_SQL}, revenue, units_sold, false FROM {build_dimension_joins("factsales")}),
totals AS (
    SELECT {ID_COLUMNS_SQL}, count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS gold_rows,
        coalesce(sum(revenue) FILTER (in_source), 0)::BIGINT AS source_revenue,
        coalesce(sum(revenue) FILTER (NOT in_source), 0)::BIGINT AS gold_revenue,
        coalesce(sum(units_sold) FILTER (in_source), 0)::BIGINT AS source_units,
        coalesce(sum(units_sold) FILTER (NOT in_source), 0)::BIGINT AS gold_units
    FROM sides WHERE date_id <= {WATERMARK_SQL} GROUP BY {ID_COLUMNS_SQL})
SELECT {ID_COLUMNS_SQL},
    CASE WHEN gold_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra' ELSE 'changed' END AS outcome,
    * EXCLUDE ({ID_COLUMNS_SQL})
FROM totals WHERE gold_rows = 0 OR source_rows = 0 OR source_revenue <> gold_revenue OR source_units <> gold_units
"""


@sandbox_scope()
def fact_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the source's changes from its first booking day through the watermark and return the fact table."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *DIMENSION_TABLES, FACT_TABLE)
    sales = read_sales(spark, data_dir)
    watermark = read_watermark(spark, data_dir)
    min_date_id = sales.agg(format_date_id(F.min(parse_booking_day()))).first()[0]
    if min_date_id is None:
        return warehouse.fact.read().withColumn("outcome", F.lit("kept"))
    return apply_corrections(warehouse, sales, min_date_id, watermark)


_IN_PERIOD_SQL = f"""date_id <= {WATERMARK_SQL}
    AND date_id >= (SELECT min(date_id) FROM source_cars WHERE regexp_full_match(date_id, 'DT[0-9]{{5}}'))"""

FACT_CORRECTIONS_SQL = f"""
WITH {build_silver_cte(f"source_cars WHERE {_IN_PERIOD_SQL}")}, {build_all_upsert_ctes(with_facts=True)}, {build_key_lookup_cte("new_")},
totals AS (SELECT {KEY_COLUMNS_SQL}, {MEASURE_SUMS_SQL} FROM keyed GROUP BY {KEY_COLUMNS_SQL}),
sole AS (FROM factsales QUALIFY count(*) OVER (PARTITION BY {KEY_COLUMNS_SQL}) = 1),
already_right AS (
    FROM sole s SEMI JOIN totals t ON {build_grain_join_condition("s", "t")}
        AND s.revenue IS NOT DISTINCT FROM t.revenue AND s.units_sold IS NOT DISTINCT FROM t.units_sold)
SELECT *, 'kept' AS outcome FROM factsales ANTI JOIN (FROM dim_date WHERE {_IN_PERIOD_SQL}) USING (dim_date_key)
UNION ALL
SELECT *, 'kept' FROM already_right
UNION ALL
SELECT revenue, units_sold, {REVENUE_PER_UNIT_SQL}, {KEY_COLUMNS_SQL},
    CASE WHEN EXISTS (FROM factsales s WHERE {build_grain_join_condition("s", "t")}) THEN 'corrected' ELSE 'inserted' END
FROM totals t ANTI JOIN already_right r ON {build_grain_join_condition("r", "t")}
"""
