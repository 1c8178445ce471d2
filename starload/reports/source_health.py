"""Data quality checks on deliveries, the source table and its watermark, to run before downstream processing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.sales import parse_booking_day, format_date_id, sum_measures
from starload.operators.joins import lookup, union_all
from starload.operators.parsing import is_data_line
from starload.operators.sizing import use_small_partitions
from starload.schema import (
    DATE_ID_WIDTH,
    ID_COLUMNS,
    INITIAL_WATERMARK,
    NUMBER_COLUMNS,
    SALE_SCHEMA,
    TEXT_COLUMNS,
)
from starload.scratch import materialize

NEIGHBOUR_DAYS = 7
# A day is anomalous only if it differs from the expected volume by both this factor and this many standard deviations.
# Over a few thousand days, four standard deviations can occur by chance.
ANOMALY_FACTOR = 1.3
ANOMALY_DEVIATIONS = 5
# Occasional duplicate sales are normal. A day is flagged as doubled once its duplicates reach both thresholds.
DUPLICATE_SHARE_THRESHOLD = 0.25
DUPLICATE_ROWS_THRESHOLD = 5


def summarize_source(sales_per_day: DataFrame, watermark: str) -> DataFrame:
    """Return a single-row summary of the source: its size, date range and row counts relative to the watermark."""
    date_id = F.col("date_id")

    def count_sales_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("sales"))), F.lit(0))

    return sales_per_day.agg(
        F.lit(watermark).alias("last_load"),
        count_sales_where(F.lit(True)).alias("total_rows"),
        F.min(date_id).alias("min_date_id"),
        F.max(date_id).alias("max_date_id"),
        count_sales_where(date_id > watermark).alias("pending_rows"),
        count_sales_where(date_id <= watermark).alias("passed_rows"),
        count_sales_where(date_id.isNull()).alias("undated_rows"),
    )


def with_watermarks(sales: DataFrame) -> DataFrame:
    """Add the ``watermark`` in effect when each row arrived, assuming an incremental copy ran after every load."""
    max_date_per_load = (
        sales.select("load_no", "date_id")
        .distinct()
        .groupBy("load_no")
        .agg(F.max("date_id").alias("newest"))
    )
    # An unpartitioned window is safe here because there is only one row per load.
    prior_loads_window = Window.orderBy("load_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    effective_watermark = F.greatest(
        F.max("newest").over(prior_loads_window), F.lit(INITIAL_WATERMARK)
    )
    return lookup(
        sales,
        materialize(
            max_date_per_load.select("load_no", effective_watermark.alias("watermark"))
        ),
        ["load_no"],
    )


def late_rows(sales: DataFrame) -> DataFrame:
    """Return rows an incremental copy after every load would miss: ``undated``, ``same_day`` as the watermark, or ``late``."""
    date_id = F.col("date_id")
    watermark = F.col("watermark")
    reason = (
        F.when(date_id.isNull(), "undated")
        .when(date_id == watermark, "same_day")
        .when(date_id < watermark, "late")
    )
    watermarked_sales = with_watermarks(
        sales.select(*ID_COLUMNS, "revenue", "units_sold", "load_no")
    )
    return watermarked_sales.withColumn("reason", reason).filter(F.isnotnull("reason"))


def date_id_widths(sales: DataFrame) -> DataFrame:
    """Check date id widths per load. Lexicographic order only matches date order if all ids have the same width."""
    id_counts = sales.groupBy("load_no", "date_id").count()
    widths = id_counts.groupBy("load_no", F.length("date_id").alias("width")).agg(
        F.sum("count").alias("row_count"),
        F.count("date_id").alias("distinct_ids"),
        F.min("date_id").alias("min_date_id"),
        F.max("date_id").alias("max_date_id"),
    )
    width_ok = F.col("width").eqNullSafe(DATE_ID_WIDTH)
    load_ok = F.bool_and(width_ok | F.isnull("width")).over(
        Window.partitionBy("load_no")
    )
    return widths.withColumns({"width_ok": width_ok, "load_ok": load_ok})


def daily_volumes(sales: DataFrame) -> DataFrame:
    """Return ``row_count``, ``repeat_share`` and a ``volume`` status for every booking day from first to last.

    The watermark silently advances past a lost or duplicated delivery. This check flags such days as ``missing``,
    ``doubled`` (many exact duplicates), ``thin`` or ``flooded`` instead of ``usual``. The preceding and following
    weeks each provide a weekday-adjusted baseline, and a day must deviate from both, so seasonal shifts are not
    flagged. The tolerance assumes Poisson-distributed counts. Malformed date ids are ignored.
    """
    sale_counts = (
        sales.groupBy(*SALE_SCHEMA)
        .count()
        .withColumn("day", parse_booking_day())
        .filter(F.isnotnull("day"))
    )
    per_day = sale_counts.groupBy("day").agg(
        F.sum("count").alias("sales"), F.count("*").alias("distinct_sales")
    )
    with use_small_partitions(sales):
        daily_counts = materialize(per_day)
    with_weekday_median = daily_counts.withColumn(
        "weekday_rows", F.median("sales").over(Window.partitionBy(F.col("day") % 7))
    )

    # Explode each day's weekday-adjusted volume to its neighbours. This is cheap: there are at most 100,000 booking days.
    offsets = F.array_remove(
        F.sequence(F.lit(-NEIGHBOUR_DAYS), F.lit(NEIGHBOUR_DAYS)), 0
    )
    neighbour_levels = with_weekday_median.select(
        "day",
        F.expr("sales / weekday_rows AS level"),
        F.explode(offsets).alias("ahead"),
    )
    baselines = neighbour_levels.groupBy(F.expr("day + ahead AS day")).agg(
        F.expr("median(level) FILTER (WHERE ahead > 0) AS before"),
        F.expr("median(level) FILTER (WHERE ahead < 0) AS after"),
    )
    date_spine = daily_counts.agg(
        F.sequence(F.min("day"), F.max("day")).alias("days")
    ).select(F.explode("days").alias("day"))
    daily_stats = (
        date_spine.join(with_weekday_median, "day", "left")
        .join(baselines, "day", "left")
        .select(
            format_date_id(F.col("day")).alias("date_id"),
            F.coalesce("sales", F.lit(0)).alias("row_count"),
            F.expr("coalesce(sales - distinct_sales, 0) AS repeated_rows"),
            F.expr("(sales - distinct_sales) / sales AS repeat_share"),
            F.expr(
                "bigint(round(least(before, after) * weekday_rows, 6)) AS least_expected"
            ),
            F.expr(
                "bigint(round(greatest(before, after) * weekday_rows, 6)) AS most_expected"
            ),
        )
    )

    def is_significantly_greater(larger: str, smaller: str) -> Column:
        """Check both anomaly thresholds. The square root of a Poisson count has a standard deviation of about 0.5, regardless of its mean."""
        z_score = f"2 * (sqrt({larger}) - sqrt({smaller}))"
        return F.expr(
            f"{larger} > {smaller} * {ANOMALY_FACTOR} AND {z_score} > {ANOMALY_DEVIATIONS}"
        )

    volume_status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(
            (F.col("repeat_share") >= DUPLICATE_SHARE_THRESHOLD)
            & (F.col("repeated_rows") >= DUPLICATE_ROWS_THRESHOLD),
            "doubled",
        )
        .when(is_significantly_greater("least_expected", "row_count"), "thin")
        .when(is_significantly_greater("row_count", "most_expected"), "flooded")
        .otherwise("usual")
    )
    return daily_stats.withColumn("volume", volume_status)


def column_profile(sales: DataFrame) -> DataFrame:
    """Profile each sale column per load in a single pass: row, null, blank and exact distinct counts, plus min and max."""
    text_structs = [
        f"struct('{name}' AS column_name, {name} AS text, bigint(NULL) AS number)"
        for name in TEXT_COLUMNS
    ]
    number_structs = [
        f"struct('{name}' AS column_name, string(NULL) AS text, {name} AS number)"
        for name in NUMBER_COLUMNS
    ]
    unpivoted = sales.selectExpr(
        "load_no", f"inline(array({', '.join(text_structs + number_structs)}))"
    )
    value_counts = unpivoted.groupBy("load_no", "column_name", "text", "number").count()

    row_count = F.col("count")
    is_null = F.isnull("text") & F.isnull("number")
    return value_counts.groupBy("load_no", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(is_null, row_count).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.trim("text") == "", row_count).otherwise(0)).alias("blank_rows"),
        F.count_if(~is_null).alias("distinct_values"),
        F.coalesce(F.min("text"), F.min("number").cast("string")).alias("min_value"),
        F.coalesce(F.max("text"), F.max("number").cast("string")).alias("max_value"),
    )


def summarize_delivery_by_file(
    lines: DataFrame, loaded: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Summarize each delivered file: data lines, rejected lines, first rejected position, and rows and revenue loaded."""
    events = union_all(
        [
            lines.select("file_name", is_data_line(lines).alias("is_data")),
            rejected.select("file_name", F.col("position").alias("bad_line")),
            loaded.select(
                "file_name", F.col("position").alias("loaded_line"), "revenue"
            ),
        ]
    )
    return events.groupBy("file_name").agg(
        F.count_if("is_data").alias("data_lines"),
        F.count("bad_line").alias("bad_lines"),
        F.min("bad_line").alias("first_bad_line"),
        F.count("loaded_line").alias("rows_loaded"),
        F.sum("revenue").alias("revenue_loaded"),
    )


def compute_daily_totals(sales: DataFrame) -> DataFrame:
    """Compute the control totals for a copy: row count, revenue and units per date id."""
    return sales.groupBy("date_id").agg(
        F.count("*").alias("row_count"), *sum_measures()
    )


def summarize_slice_sizes(bronze_files: DataFrame) -> DataFrame:
    """Aggregate the bronze file inventory by slice."""
    return bronze_files.groupBy("slice").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("undated_rows").alias("undated_rows"),
        F.min("min_date_id").alias("min_date_id"),
        F.max("max_date_id").alias("max_date_id"),
        F.count("*").alias("file_count"),
        F.sum("bytes").alias("total_bytes"),
    )
