"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.joins import lookup, union_all
from starload.scratch import materialize

HISTOGRAM_CELLS = 100_000

# The first histogram uses log-scale bins, so it needs no value range: fewer than 400,000 bins cover all doubles.
_LOG_CELL_EXPR = "floor(signum(value) * log1p(abs(value)) * 256)"


def compute_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, num_bins: int = HISTOGRAM_CELLS
) -> DataFrame:
    """Return each group's keys and ``median``, the exact median of its finite, non-null values.

    Spark's built-in ``median`` collects all of a group's values in one task. Here each pass builds a
    histogram instead, and the next pass splits the bin containing the median into ``num_bins`` finer bins.
    Only counts are shuffled, and two passes are usually enough.
    """
    values = df.selectExpr(*keys, f"double({value_col}) AS value").filter(
        "value IS NOT NULL"
    )
    refined_bin_expr = (
        f"CASE WHEN value < low THEN -1 WHEN value > high THEN {num_bins + 1}"
        f" ELSE floor((value - low) / (high - low) * {num_bins}) END"
    )
    histograms = _build_histograms(values, keys, _LOG_CELL_EXPR)
    resolved = []
    while True:
        median_bins = materialize(_find_median_bins(histograms, keys))
        resolved.append(median_bins.filter("median IS NOT NULL").drop("low", "high"))
        unresolved = median_bins.filter("median IS NULL").drop("median")
        if unresolved.isEmpty():
            return union_all(resolved)
        histograms = _build_histograms(
            lookup(values, unresolved, keys, "inner", nulls_match=True),
            keys,
            refined_bin_expr,
        )


def _build_histograms(
    values: DataFrame, keys: Sequence[str], bin_expr: str
) -> DataFrame:
    """Compute ``low``, ``high`` and ``weight`` per group and bin. ``bin_expr`` is SQL, non-decreasing in the value."""
    return values.groupBy(*keys, F.expr(bin_expr).alias("cell")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("weight"),
    )


def _find_median_bins(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group, return the range of the bins containing the two middle ranks, and ``median`` if they determine it."""
    group_window = Window.partitionBy(*keys)
    cumulative = histograms.withColumns(
        {
            "through": F.sum("weight").over(group_window.orderBy("cell")),
            "size": F.sum("weight").over(group_window),
        }
    )
    median_bins = cumulative.filter(
        "through >= (size + 1) DIV 2 AND through - weight <= size DIV 2"
    )
    # If the middle ranks span two bins, they are the first bin's maximum and the second bin's minimum.
    # If they fall in a bin with a single distinct value, that value is the median.
    return median_bins.groupBy(*keys).agg(
        F.expr(
            "IF(count(*) = 2 OR min(low) = max(high), (min(high) + max(low)) / 2, NULL) AS median"
        ),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
