"""Monthly price index, adjusted for changes in the mix of models sold.

The index is the least-squares fit of ``ln(price) = model effect + month effect``. The number of models is unbounded,
so their fixed effects are eliminated in Spark, leaving one normal equation per month. Only those equations are
collected and solved on the driver: at most 2,412, the number of months in the valid sale date range.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.constants import array_literal
from starload.functions.sales import (
    has_price,
    month_index,
    month_start,
    revenue_per_unit,
)
from starload.operators.silver import filter_valid_sale_dates
from starload.scratch import materialize

BASE_INDEX = 100


def price_index(sales: DataFrame) -> DataFrame:
    """Return ``month_start``, ``row_count`` and ``price_index``, with the earliest month as the base (100).

    The index is null for months that are not connected to the base month through a chain of shared models.
    """
    priced_sales = filter_valid_sale_dates(
        sales.filter(has_price() & F.isnotnull("model_id"))
    )
    model_month_totals = materialize(
        priced_sales.groupBy("model_id", month_index("sale_date").alias("month")).agg(
            F.count("*").alias("rows"),
            F.sum(F.ln(revenue_per_unit())).alias("log_prices"),
        )
    )
    months = sorted(
        row["month"] for row in model_month_totals.select("month").distinct().collect()
    )
    index_values = (
        _solve_price_index(_build_month_equations(model_month_totals, months))
        if months
        else []
    )
    month_position = F.array_position(
        array_literal(months, "int"), F.col("month")
    ).cast("int")
    return (
        model_month_totals.groupBy("month")
        .agg(F.sum("rows").alias("row_count"))
        .select(
            month_start(F.col("month")).alias("month_start"),
            "row_count",
            F.element_at(array_literal(index_values, "double"), month_position).alias(
                "price_index"
            ),
        )
    )


def _build_month_equations(
    model_month_totals: DataFrame, months: list[int]
) -> DataFrame:
    """Build one normal equation per month.

    ``rows`` is the row count, ``excess`` is the sum of log prices demeaned by model, and ``overlap`` is the
    weighted overlap in models with each month.
    """
    model_stats = model_month_totals.groupBy("model_id").agg(
        F.sum("rows").alias("model_rows"),
        (F.sum("log_prices") / F.sum("rows")).alias("model_mean"),
        F.map_from_entries(
            F.collect_list(F.struct("month", F.struct("rows", "log_prices")))
        ).alias("by_month"),
    )
    month_shares = F.transform(
        array_literal(months, "int"),
        lambda month: F.coalesce(F.try_element_at("by_month", month)["rows"], F.lit(0))
        / F.col("model_rows"),
    )
    with_shares = model_stats.withColumn("shares", array_to_vector(month_shares))
    return (
        with_shares.select(
            "model_mean", "shares", F.explode("by_month").alias("month", "cell")
        )
        .groupBy("month")
        .agg(
            F.sum("cell.rows").alias("rows"),
            F.sum(
                F.col("cell.log_prices") - F.col("cell.rows") * F.col("model_mean")
            ).alias("excess"),
            vector_to_array(
                Summarizer.sum(F.col("shares"), F.col("cell.rows").cast("double"))
            ).alias("overlap"),
        )
    )


def _solve_price_index(month_equations: DataFrame) -> list[float | None]:
    equations = sorted(month_equations.collect(), key=lambda row: row["month"])
    overlap = np.array([row["overlap"] for row in equations])
    matrix = np.diag([row["rows"] for row in equations]) - overlap
    rhs = np.array([row["excess"] for row in equations])

    connected = _connected_to_base_month(overlap > 0)
    free_indices = np.flatnonzero(connected)[1:]
    effects = np.zeros(len(equations))
    effects[free_indices] = np.linalg.solve(
        matrix[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    return [
        BASE_INDEX * float(np.exp(effect)) if is_connected else None
        for effect, is_connected in zip(effects, connected)
    ]


def _connected_to_base_month(adjacency: np.ndarray) -> np.ndarray:
    visited = frontier = np.arange(len(adjacency)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    return visited
