"""Sketch-based approximate aggregations that scan the sales once and never shuffle the raw rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.sales import has_price
from starload.operators.silver import to_silver
from starload.schema import DIMENSIONS, ID_COLUMNS

# 2^14 hashes per theta sketch: exact up to that cardinality, with a standard error of 0.8% above it.
# Unlike HyperLogLog, the estimate depends only on the set of values, not on their order or duplicates.
SKETCH_LOG_SIZE = 14
SKETCH_MERGE_TASKS = 256

# The rank error of a price quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

HOT_KEY_MIN_SHARE = 0.0075
# Tracking this many IDs per dimension keeps the count error below 0.1% of all rows.
MAX_TRACKED_IDS = 4_000


def member_sketches(sales: DataFrame) -> DataFrame:
    """Build a mergeable theta ``sketch`` per load and ``subject`` (a dimension's natural key or the fact ``grain``)."""
    columns_by_subject = {
        dimension.name: [dimension.id] for dimension in DIMENSIONS
    } | {"grain": list(ID_COLUMNS)}

    def build_sketch(columns: list[str]) -> Column:
        all_not_null = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in columns)
        )
        return F.theta_sketch_agg(
            F.when(all_not_null, F.xxhash64(*columns)), SKETCH_LOG_SIZE
        )

    sketch_aggs = [
        build_sketch(id_columns).alias(name)
        for name, id_columns in columns_by_subject.items()
    ]
    partial_sketches = _with_salt(sales).groupBy("load_no", "lane").agg(*sketch_aggs)
    union_aggs = [
        F.theta_union_agg(name, SKETCH_LOG_SIZE).alias(name)
        for name in columns_by_subject
    ]
    merged_sketches = partial_sketches.groupBy("load_no").agg(*union_aggs)
    return merged_sketches.unpivot(
        "load_no", list(columns_by_subject), "subject", "sketch"
    )


def estimate_member_growth(sketches: DataFrame) -> DataFrame:
    """Estimate per-load (``in_load``) and cumulative (``so_far``) distinct counts from ``member_sketches`` output."""
    cumulative_window = Window.partitionBy("subject").orderBy("load_no")
    return sketches.select(
        "load_no",
        "subject",
        F.theta_sketch_estimate("sketch").alias("in_load"),
        F.theta_sketch_estimate(
            F.theta_union_agg("sketch", SKETCH_LOG_SIZE).over(cumulative_window)
        ).alias("so_far"),
    )


def price_bands(sales: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of revenue per unit for each model category and year."""
    quantiles = F.percentile_approx(
        "revenue_per_unit", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        to_silver(sales.filter(has_price()))
        .groupBy("model_category", "sale_year")
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def hot_members(sales: DataFrame) -> DataFrame:
    """Return each dimension's hot keys, whose ``estimated_rows`` is at least ``HOT_KEY_MIN_SHARE`` of all rows."""
    max_hot_keys = int(2 / HOT_KEY_MIN_SHARE)
    sketch_aggs = [
        F.expr(f"approx_top_k_accumulate({d.id}, {MAX_TRACKED_IDS})").alias(d.name)
        for d in DIMENSIONS
    ]
    partial_sketches = (
        _with_salt(sales).groupBy("lane").agg(F.count("*").alias("rows"), *sketch_aggs)
    )

    def estimate_top_k(name: str) -> Column:
        return F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(`{name}`, {MAX_TRACKED_IDS}), {max_hot_keys})"
        )

    # Spark cannot combine zero sketches. Group by a constant so that empty input yields no row to evaluate.
    frequent_items = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("all_rows"),
        *(estimate_top_k(d.name).alias(d.name) for d in DIMENSIONS),
    )
    return (
        frequent_items.unpivot(
            "all_rows",
            [dimension.name for dimension in DIMENSIONS],
            "dimension",
            "members",
        )
        .select(
            "dimension",
            "all_rows",
            F.inline("members").alias("member_id", "estimated_rows"),
        )
        .filter(
            F.isnotnull("member_id")
            & (F.col("estimated_rows") >= F.col("all_rows") * HOT_KEY_MIN_SHARE)
        )
        .drop("all_rows")
    )


def _with_salt(sales: DataFrame) -> DataFrame:
    """Add a ``lane`` salt column for two-stage aggregation, so no single task merges every input split's sketches."""
    return sales.withColumn(
        "lane", F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_TASKS))
    )
