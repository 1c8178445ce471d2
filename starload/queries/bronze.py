"""Watermark-based incremental loads from the source to bronze, and monitoring reports for both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.joins import union_all
from starload.plans.bronze import copy_to_bronze, own_source, reset, take_inventory
from starload.plans.ingest import append_sales
from starload.plans.replay import replay_copies
from starload.queries.inputs import (
    read_sales,
    read_watermark,
    sandbox_scope,
    create_sandbox_warehouse,
)
from starload.queries.sql_parts import (
    ID_COLUMNS_SQL,
    SALE_COLUMNS_SQL,
    WATERMARK_SQL,
    WATERMARKED_CTE,
)
from starload.reports import source_health
from starload.schema import CONTROL_TABLE, SALE_SCHEMA, SOURCE_TABLE
from starload.scratch import materialize
from starload.sources.tables import SLICE_COLUMN
from starload.sources.watermarked import count_sales_per_day


@sandbox_scope()
def bronze_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the rows above the stored watermark to bronze and return bronze with the updated watermark."""
    warehouse = create_sandbox_warehouse(spark, data_dir, SOURCE_TABLE, CONTROL_TABLE)
    source = own_source(warehouse)
    copy_to_bronze(warehouse, source)
    return warehouse.bronze.read().select(
        *SALE_SCHEMA, F.lit(source.watermark()).alias("new_watermark")
    )


BRONZE_INCREMENTAL_LOAD_SQL = f"""
SELECT {SALE_COLUMNS_SQL}, max(date_id) OVER () AS new_watermark FROM source_cars WHERE date_id > {WATERMARK_SQL}
"""


@sandbox_scope()
def bronze_successive_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental copy after each load and return the run log of arrived, copied and missed row counts."""
    return replay_copies(
        create_sandbox_warehouse(spark, data_dir), read_sales(spark, data_dir)
    )


BRONZE_SUCCESSIVE_LOADS_SQL = f"""
WITH {WATERMARKED_CTE}
SELECT load_no, watermark AS watermark_before, greatest(watermark, max(date_id)) AS watermark_after,
    count(*) AS rows_arrived, count(*) FILTER (date_id > watermark) AS rows_copied,
    rows_arrived - rows_copied AS rows_missed, (sum(revenue) FILTER (date_id > watermark))::BIGINT AS revenue_copied
FROM watermarked GROUP BY load_no, watermark
"""


@sandbox_scope()
def source_reset_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and watermark state before a reset, after it, and after rerunning the initial load."""
    warehouse = create_sandbox_warehouse(spark, data_dir, SOURCE_TABLE, CONTROL_TABLE)

    def snapshot_state(stage: str, rows_copied: int = 0) -> DataFrame:
        source = own_source(warehouse)
        # Materialize each snapshot immediately, because the next step overwrites the directory it reads from.
        return materialize(
            source_health.summarize_source(source.sales_per_day(), source.watermark())
        ).select(
            F.lit(stage).alias("stage"),
            "total_rows",
            "last_load",
            "pending_rows",
            F.lit(rows_copied).cast("bigint").alias("rows_copied"),
        )

    before_reset = snapshot_state("before")
    reset(warehouse)
    after_reset = snapshot_state("reset")
    append_sales(warehouse, read_sales(spark, data_dir))
    copy_result = copy_to_bronze(warehouse)
    return union_all(
        [
            before_reset,
            after_reset,
            snapshot_state("reloaded", copy_result.rows.count()),
        ]
    )


SOURCE_RESET_RELOAD_SQL = f"""
SELECT 'before' AS stage, count(*) AS total_rows, {WATERMARK_SQL} AS last_load,
    count(*) FILTER (date_id > {WATERMARK_SQL}) AS pending_rows, 0::BIGINT AS rows_copied
FROM source_cars
UNION ALL
SELECT 'reset', 0, 'DT00000', 0, 0
UNION ALL
SELECT 'reloaded', count(*), greatest(max(date_id), 'DT00000'), 0, count(*) FILTER (date_id > 'DT00000')
FROM source_cars
"""


@sandbox_scope()
def bronze_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source to bronze, one slice per load, and return each slice's file count, size, row count and date range."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    warehouse.bronze.overwrite(
        read_sales(spark, data_dir).withColumnRenamed("load_no", SLICE_COLUMN)
    )
    slice_stats = source_health.summarize_slice_sizes(take_inventory(warehouse))
    return slice_stats.withColumn(
        SLICE_COLUMN, F.col(SLICE_COLUMN).cast("int")
    ).withColumnRenamed(SLICE_COLUMN, "load_no")


def load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the source row count, the watermark and the number of rows pending for the next run."""
    return source_health.summarize_source(
        count_sales_per_day(read_sales(spark, data_dir)),
        read_watermark(spark, data_dir),
    )


LOAD_MONITOR_SQL = f"""
SELECT {WATERMARK_SQL} AS last_load, count(*) AS total_rows, min(date_id) AS min_date_id, max(date_id) AS max_date_id,
    count(*) FILTER (date_id > {WATERMARK_SQL}) AS pending_rows, count(*) FILTER (date_id <= {WATERMARK_SQL}) AS passed_rows,
    count(*) FILTER (date_id IS NULL) AS undated_rows
FROM source_cars
"""


def watermark_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows that an incremental copy after each load would miss, with the reason for each."""
    return source_health.late_rows(read_sales(spark, data_dir))


WATERMARK_LATE_ROWS_SQL = f"""
WITH {WATERMARKED_CTE}
SELECT {ID_COLUMNS_SQL}, revenue, units_sold, load_no, watermark,
    CASE WHEN date_id IS NULL THEN 'undated' WHEN date_id = watermark THEN 'same_day' ELSE 'late' END AS reason
FROM watermarked WHERE date_id IS NULL OR date_id <= watermark
"""


def date_id_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date id lengths in each load and whether the load is safe for lexicographic watermark comparison."""
    return source_health.date_id_widths(read_sales(spark, data_dir))


DATE_ID_WIDTH_CHECK_SQL = """
WITH widths AS (
    SELECT load_no, length(date_id)::INT AS width, count(*) AS row_count, count(DISTINCT date_id) AS distinct_ids,
        min(date_id) AS min_date_id, max(date_id) AS max_date_id
    FROM source_cars GROUP BY ALL)
SELECT *, width IS NOT DISTINCT FROM 7 AS width_ok,
    load_no NOT IN (SELECT load_no FROM widths WHERE width <> 7) AS load_ok
FROM widths
"""


def booking_day_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count per booking day, flagging missing days, duplicated data and abnormally low or high volume."""
    return source_health.daily_volumes(read_sales(spark, data_dir))


BOOKING_DAY_VOLUMES_SQL = f"""
WITH days AS (
    SELECT date_id[3:]::INT AS day, count(*) AS sales, count(*) - count(DISTINCT ({SALE_COLUMNS_SQL})) AS repeats
    FROM source_cars WHERE regexp_full_match(date_id, 'DT[0-9]{{5}}') GROUP BY date_id),
weekdays AS (SELECT *, median(sales) OVER (PARTITION BY day % 7) AS weekday_rows FROM days),
expected AS (
    SELECT *, list_transform([
        median(sales / weekday_rows) OVER (ORDER BY day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING),
        median(sales / weekday_rows) OVER (ORDER BY day RANGE BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
    ], lambda level: floor(round(level * weekday_rows, 6))::BIGINT) AS guesses
    FROM weekdays),
calendar AS (SELECT unnest(generate_series(min(day), max(day))) AS day FROM days)
SELECT printf('DT%05d', day) AS date_id, coalesce(sales, 0) AS row_count, coalesce(repeats, 0) AS repeated_rows,
    repeats / sales AS repeat_share, list_min(guesses) AS least_expected, list_max(guesses) AS most_expected,
    CASE WHEN sales IS NULL THEN 'missing' WHEN repeat_share >= 0.25 AND repeats >= 5 THEN 'doubled'
        WHEN least_expected > sales * 1.3 AND sqrt(least_expected) - sqrt(sales) > 2.5 THEN 'thin'
        WHEN sales > most_expected * 1.3 AND sqrt(sales) - sqrt(most_expected) > 2.5 THEN 'flooded'
        ELSE 'usual' END AS volume
FROM calendar LEFT JOIN expected USING (day)
"""


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sale column per load: null, blank and distinct counts, and min and max values."""
    return source_health.column_profile(read_sales(spark, data_dir))


SOURCE_QUALITY_PROFILE_SQL = "UNION ALL".join(f"""
SELECT load_no, '{column}' AS column_name, count(*) AS row_count, count(*) FILTER ({column} IS NULL) AS null_rows,
    count(*) FILTER (trim({column}::VARCHAR, ' ') = '') AS blank_rows, count(DISTINCT {column}) AS distinct_values,
    min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value
FROM source_cars GROUP BY load_no
""" for column in SALE_SCHEMA)
