"""Load, preview and enrich the dimension tables. The source table is used in place of silver."""

from pyspark.sql import DataFrame, SparkSession

from starload.operators.dimensions import describe_upsert, extract_members
from starload.plans import dimensions
from starload.plans.change_feed import upsert_loads
from starload.queries.inputs import (
    DIMENSION_TABLES,
    read_dimensions,
    read_sales,
    read_sales_as_silver,
    sandbox_scope,
    create_sandbox_warehouse,
)
from starload.queries.sql_parts import (
    DATED_CTE,
    SILVER_CTE,
    build_all_upsert_ctes,
    build_dimension_union,
    build_members_cte,
    build_upsert_cte,
)
from starload.reports import gold_health
from starload.reports.star import union_dimension_members
from starload.schema import BRANCH, DATE, DEALER, DIMENSIONS, MODEL, Dimension


def dim_branch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch dimension after an SCD Type 1 upsert, with each row's previous key and outcome."""
    return _run_dimension_upsert(spark, data_dir, BRANCH)


DIM_BRANCH_UPSERT_SQL = (
    f"WITH {SILVER_CTE}, {build_upsert_cte(BRANCH)} FROM new_dim_branch"
)


def dim_dealer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dealer dimension after an SCD Type 1 upsert, with each row's previous key and outcome."""
    return _run_dimension_upsert(spark, data_dir, DEALER)


DIM_DEALER_UPSERT_SQL = (
    f"WITH {SILVER_CTE}, {build_upsert_cte(DEALER)} FROM new_dim_dealer"
)


def dim_model_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model dimension after an SCD Type 1 upsert, with each row's previous key and outcome."""
    return _run_dimension_upsert(spark, data_dir, MODEL)


DIM_MODEL_UPSERT_SQL = (
    f"WITH {SILVER_CTE}, {build_upsert_cte(MODEL)} FROM new_dim_model"
)


def dim_date_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after inserting new date ids, with each row's previous key and outcome."""
    return _run_dimension_upsert(spark, data_dir, DATE)


DIM_DATE_UPSERT_SQL = f"WITH {SILVER_CTE}, {build_upsert_cte(DATE)} FROM new_dim_date"


@sandbox_scope()
def _run_dimension_upsert(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir, dimension.table)
    existing_members = warehouse.dimension(dimension).read()
    incoming_members = extract_members(read_sales_as_silver(spark, data_dir), dimension)
    return describe_upsert(
        existing_members,
        dimensions.upsert_dimension(warehouse, dimension, incoming_members),
        dimension,
    )


@sandbox_scope()
def dim_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of all four dimensions after an initial load into an empty warehouse."""
    return union_dimension_members(
        dimensions.load_dimensions(
            create_sandbox_warehouse(spark, data_dir),
            read_sales_as_silver(spark, data_dir),
        )
    )


DIM_FIRST_LOAD_SQL = (
    f"WITH {SILVER_CTE}, {build_all_upsert_ctes(stored=False)}\n"
    + build_dimension_union(
        "SELECT '{name}' AS dimension, {id} AS member_id, {value} AS member_value, {key} AS member_key FROM new_{table}"
    )
)


def dim_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the four dimension upserts and return each member's old value, new value and expected outcome."""
    return gold_health.upsert_preview(
        read_sales_as_silver(spark, data_dir), read_dimensions(spark, data_dir)
    )


DIM_CHANGE_PREVIEW_SQL = (
    f"WITH {SILVER_CTE}, {', '.join(map(build_members_cte, DIMENSIONS))}\n"
    + build_dimension_union(
        """
SELECT '{name}' AS dimension, coalesce(d.id, m.id) AS member_id, stored_key, old_value, new_value,
    CASE WHEN stored_key IS NULL THEN 'insert' WHEN m.id IS NULL THEN 'absent'
        WHEN old_value IS DISTINCT FROM new_value THEN 'update' ELSE 'keep' END AS outcome
FROM (SELECT {id} AS id, {key} AS stored_key, {value} AS old_value FROM {table}) d
FULL JOIN (SELECT {id} AS id, {value} AS new_value FROM {name}_members) m ON d.id = m.id"""
    )
)


def dim_dense_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids missing from each dimension, with consecutive surrogate keys starting after its max stored key."""
    return gold_health.next_keys(
        read_sales(spark, data_dir), read_dimensions(spark, data_dir)
    )


DIM_DENSE_KEYS_SQL = build_dimension_union(
    """
SELECT '{name}' AS dimension, {id} AS member_id,
    (SELECT coalesce(max({key}), 0) FROM {table}) + row_number() OVER (ORDER BY {id}) AS member_key
FROM (SELECT {id} FROM source_cars WHERE {id} IS NOT NULL EXCEPT SELECT {id} FROM {table})"""
)


def dim_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch and dealer ids that have conflicting names, with the name that a load would keep."""
    return gold_health.name_conflicts(read_sales(spark, data_dir))


DIM_NAME_CONFLICTS_SQL = """
WITH named AS (
    SELECT 'branch' AS dimension, branch_id AS member_id, branch_name AS name, date_id FROM source_cars
    UNION ALL
    SELECT 'dealer', dealer_id, dealer_name, date_id FROM source_cars),
kept AS (
    SELECT *, first_value(name) OVER (
        PARTITION BY dimension, member_id ORDER BY date_id DESC NULLS LAST, name DESC NULLS LAST) AS kept_name
    FROM named WHERE member_id IS NOT NULL)
SELECT dimension, member_id, count(DISTINCT name) AS name_count, count(*) AS row_count, kept_name,
    count(*) FILTER (name IS NOT DISTINCT FROM kept_name) AS kept_rows
FROM kept GROUP BY dimension, member_id, kept_name HAVING name_count > 1
"""


@sandbox_scope()
def dim_date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension enriched with the calendar attributes of each id's most frequent sale date."""
    return dimensions.add_calendar(
        create_sandbox_warehouse(spark, data_dir, DATE.table),
        read_sales(spark, data_dir),
    )


DIM_DATE_CALENDAR_SQL = f"""
WITH {DATED_CTE},
usual AS (
    SELECT date_id, sale_date AS calendar_date, count(*) OVER (PARTITION BY date_id) AS date_count
    FROM dated GROUP BY date_id, sale_date
    QUALIFY row_number() OVER (PARTITION BY date_id ORDER BY count(*) DESC, sale_date) = 1)
SELECT dim_date_key, date_id, calendar_date, coalesce(date_count, 0) AS date_count,
    year(calendar_date)::INT AS calendar_year, quarter(calendar_date)::INT AS calendar_quarter,
    month(calendar_date)::INT AS calendar_month, isodow(calendar_date)::INT AS iso_weekday
FROM dim_date LEFT JOIN usual USING (date_id)
"""


@sandbox_scope()
def dim_model_add_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model dimension enriched with each model's most frequent product name."""
    return dimensions.add_product_names(
        create_sandbox_warehouse(spark, data_dir, MODEL.table),
        read_sales(spark, data_dir),
    )


DIM_MODEL_ADD_PRODUCT_SQL = """
WITH usual AS (
    SELECT model_id, product_name, count(*) AS name_rows, sum(count(*)) OVER (PARTITION BY model_id) AS all_rows
    FROM source_cars WHERE product_name IS NOT NULL GROUP BY model_id, product_name
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY count(*) DESC, product_name) = 1)
SELECT dim_model_key, model_id, model_category, product_name, coalesce(name_rows, 0) AS name_rows,
    coalesce(all_rows - usual.name_rows, 0)::BIGINT AS other_rows
FROM dim_model LEFT JOIN usual USING (model_id)
"""


@sandbox_scope()
def branch_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the SCD Type 2 history of branch names, with a validity range per version."""
    return dimensions.rebuild_name_history(
        create_sandbox_warehouse(spark, data_dir), BRANCH, read_sales(spark, data_dir)
    )


BRANCH_NAME_HISTORY_SQL = """
WITH daily AS (
    SELECT branch_id, date_id, max(branch_name) AS branch_name FROM source_cars
    WHERE branch_id IS NOT NULL AND date_id IS NOT NULL AND branch_name IS NOT NULL GROUP BY branch_id, date_id),
changes AS (
    FROM daily QUALIFY branch_name IS DISTINCT FROM lag(branch_name) OVER (PARTITION BY branch_id ORDER BY date_id))
SELECT branch_id, (row_number() OVER in_time)::INT AS version_no, branch_name, date_id AS valid_from,
    lead(date_id) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_time AS (PARTITION BY branch_id ORDER BY date_id)
"""


@sandbox_scope()
def dim_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of dimension inserts and updates for all loads, with each row's pre-existing key, if any."""
    change_feed = upsert_loads(
        create_sandbox_warehouse(spark, data_dir, *DIMENSION_TABLES),
        read_sales_as_silver(spark, data_dir),
    )
    existing_keys = union_dimension_members(
        read_dimensions(spark, data_dir)
    ).selectExpr("dimension", "member_key", "member_key stored_key")
    return change_feed.join(existing_keys, ["dimension", "member_key"], "left").select(
        "load_no",
        "dimension",
        "member_id",
        "stored_key",
        "member_key",
        "change_type",
        "old_value",
        "new_value",
    )


_MEMBER_SELECT_TEMPLATE = (
    "SELECT '{name}' AS dimension, {id} AS member_id, {value} AS v"
)
_INCOMING_MEMBERS_SQL = build_dimension_union(
    _MEMBER_SELECT_TEMPLATE + ", load_no, date_id FROM silver"
)
_STORED_MEMBERS_SQL = build_dimension_union(
    _MEMBER_SELECT_TEMPLATE + ", {key} AS stored_key FROM {table}"
)

DIM_CHANGE_FEED_SQL = f"""
WITH {SILVER_CTE}, offered AS (FROM ({_INCOMING_MEMBERS_SQL}) WHERE member_id IS NOT NULL), given AS ({_STORED_MEMBERS_SQL}),
newest AS (
    SELECT dimension, member_id, l.load_no, v AS new_value
    FROM (SELECT DISTINCT dimension, member_id, load_no FROM offered) l JOIN offered o USING (dimension, member_id)
    WHERE o.load_no <= l.load_no
    QUALIFY row_number() OVER (
        PARTITION BY dimension, member_id, l.load_no ORDER BY date_id DESC NULLS LAST, v DESC NULLS LAST) = 1),
new_keys AS (
    SELECT dimension, member_id, min(load_no) AS first_load,
        (SELECT greatest(max(stored_key), 0) FROM given WHERE dimension = n.dimension)
            + row_number() OVER (PARTITION BY dimension ORDER BY min(load_no), member_id) AS new_key
    FROM newest n ANTI JOIN given USING (dimension, member_id) GROUP BY dimension, member_id)
SELECT load_no, dimension, member_id, stored_key, coalesce(stored_key, new_key) AS member_key,
    CASE WHEN load_no = first_load THEN 'insert' ELSE 'update' END AS change_type,
    lag(new_value, 1, v) OVER (PARTITION BY dimension, member_id, stored_key ORDER BY load_no) AS old_value, new_value
FROM newest LEFT JOIN given USING (dimension, member_id) LEFT JOIN new_keys USING (dimension, member_id)
QUALIFY change_type = 'insert' OR old_value IS DISTINCT FROM new_value
"""
