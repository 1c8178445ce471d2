"""Forecast monthly units sold per model category.

A single category is too noisy to estimate its own seasonality, so the forecast is top-down: trend and seasonality
are fitted to the whole market, then allocated to categories by recent market share. Only the monthly market totals
are collected to the driver, one value per month since the first sale. The full history is used for training.
"""

import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.constants import array_literal
from starload.functions.sales import month_index, month_start
from starload.operators.silver import filter_valid_sale_dates, to_silver
from starload.scratch import materialize

TREND_HALF_LIFE_MONTHS = 36
SHARE_HALF_LIFE_MONTHS = 4
# Fleet orders and bursts of duplicate rows are one-offs, so cap training months at this multiple of the rolling median.
SPIKE_FACTOR = 3
PEER_MONTHS = 6
# Shrinks trend and seasonality towards zero when the history is too short to estimate them.
RIDGE_PENALTY = 0.1


def forecast_units(
    sales: DataFrame, cutoff: datetime.date, months: int = 6
) -> DataFrame:
    """Return ``forecast_units`` and ``actual_units`` per category and month, starting at the cutoff.

    The cutoff must be the first day of a month. Only earlier sales are used for training, and categories
    without any are not forecast.
    """
    if cutoff.day != 1:
        raise ValueError(f"The cutoff must be the first day of a month: {cutoff}")
    cutoff_month = cutoff.year * 12 + cutoff.month - 1
    month_offset = (month_index("sale_date") - cutoff_month).alias("ahead")
    monthly_units = materialize(
        filter_valid_sale_dates(to_silver(sales.filter(F.isnotnull("model_id"))))
        .groupBy("model_category", month_offset)
        .agg(F.coalesce(F.sum("units_sold"), F.lit(0)).alias("units"))
    )
    history = _cap_spikes(monthly_units.filter("ahead < 0"))
    market_units = _get_market_history(history)
    market_forecast = array_literal(
        _forecast_market(market_units, months).tolist(), "double"
    )

    forecast = _compute_market_shares(history, market_units).select(
        "*", F.posexplode(market_forecast).alias("ahead", "market")
    )
    return forecast.join(monthly_units, ["model_category", "ahead"], "left").select(
        "model_category",
        month_start(F.col("ahead") + cutoff_month).alias("month_start"),
        F.coalesce("units", F.lit(0)).alias("actual_units"),
        (F.col("share") * F.col("market")).alias("forecast_units"),
    )


def _cap_spikes(history: DataFrame) -> DataFrame:
    rolling_window = (
        Window.partitionBy("model_category")
        .orderBy("ahead")
        .rangeBetween(-PEER_MONTHS, PEER_MONTHS)
    )
    baseline = F.greatest(F.percentile("units", 0.5).over(rolling_window), F.lit(1))
    return history.withColumn("units", F.least("units", baseline * SPIKE_FACTOR))


def _get_market_history(history: DataFrame) -> np.ndarray:
    """Return total units across all categories for each month from the first sale to the cutoff."""
    totals = history.groupBy("ahead").agg(F.sum("units").alias("units")).collect()
    market_units = np.zeros(-min((row["ahead"] for row in totals), default=-1))
    for row in totals:
        market_units[row["ahead"]] = max(row["units"], 0)
    return market_units


def _forecast_market(market_units: np.ndarray, months: int) -> np.ndarray:
    """Fit ``ln(units) = level + trend + month of year`` and extrapolate it.

    Months are weighted by units, so near-empty months caused by mistyped dates have little influence.
    Weights also decay with age. The trend is extrapolated at most ``months`` beyond the last sale.
    """
    if not market_units.any():
        return np.zeros(months)
    offsets = np.arange(-len(market_units), months)
    trend_years = (
        np.minimum(offsets - offsets[np.flatnonzero(market_units)[-1]], months) / 12
    )
    design_matrix = np.column_stack(
        [np.ones(len(offsets)), trend_years, np.eye(12)[offsets % 12]]
    )
    x_train = design_matrix[: len(market_units)]
    x_forecast = design_matrix[len(market_units) :]
    weights = market_units * 0.5 ** (
        -offsets[: len(market_units)] / TREND_HALF_LIFE_MONTHS
    )
    weighted_xt = x_train.T * (weights / weights.max())
    penalty = np.diag([0] + [RIDGE_PENALTY] * (design_matrix.shape[1] - 1))
    coefficients = np.linalg.solve(
        weighted_xt @ x_train + penalty,
        weighted_xt @ np.log(np.maximum(market_units, 1)),
    )
    return np.exp(x_forecast @ coefficients)


def _compute_market_shares(history: DataFrame, market_units: np.ndarray) -> DataFrame:
    """Compute each category's market ``share`` since its first sale, exponentially weighted towards recent months."""
    weights = 0.5 ** (np.arange(len(market_units))[::-1] / SHARE_HALF_LIFE_MONTHS)
    suffix_sums = np.cumsum((weights * market_units)[::-1])[::-1]
    weight = F.get(
        array_literal(weights.tolist(), "double"), F.col("ahead") + len(market_units)
    )
    start_index = F.min("ahead") + len(market_units)
    share = F.try_divide(
        F.sum(F.col("units") * weight),
        F.get(array_literal(suffix_sums.tolist(), "double"), start_index),
    )
    return history.groupBy("model_category").agg(
        F.greatest(F.round(share, 12), F.lit(0.0)).alias("share")
    )
