"""Predict the revenue per unit of a sale.

``ln(price) = level + dealer effect + drift``. The level is a median, so it is robust to mistyped amounts.
It comes from the sale's model, falling back to its make, its category and then all sales for unseen models.
The dealer effect and the drift are means of the residuals; the drift is weighted towards recent days.

The fitted model is a table of ``term``, ``member`` and ``effect``, and may be as large as the dimensions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.sales import (
    parse_booking_day,
    has_price,
    model_category,
    revenue_per_unit,
)
from starload.operators.joins import lookup, lookup_each, union_all
from starload.scratch import materialize
from starload.sources.tables import VersionedTable
from starload.sources.warehouse import Warehouse

PRICE_MODEL_SCHEMA = {"term": "string", "member": "string", "effect": "double"}

# Log prices are quantised to integer steps of 0.1%. This makes their sums independent of row order,
# and maps every price that can be derived from two bigints to fewer than 90,000 distinct values.
STEPS_PER_LOG_UNIT = 1_000
OUTLIER_FACTOR = 3
DRIFT_HALF_LIFE_DAYS = 30
# Age is measured from this quantile of the booking days, so a few mistyped date ids cannot dominate the weights.
CURRENT_DAY_QUANTILE = 0.99
# Shrinks each dealer effect towards 0, as if the dealer had this many extra sales at exactly the expected price.
DEALER_PRIOR_SALES = 6


def get_price_model_table(warehouse: Warehouse) -> VersionedTable:
    return VersionedTable(
        warehouse.layer("gold"), "unit_price_model", PRICE_MODEL_SCHEMA
    )


def fit_price_model(sales: DataFrame) -> DataFrame:
    """Fit the model on sales that have a price. Return an empty model if there are none."""
    priced_sales = sales.filter(has_price()).withColumn(
        "steps", F.floor(F.ln(revenue_per_unit()) * STEPS_PER_LOG_UNIT + 0.5)
    )
    levels = materialize(_fit_price_levels(priced_sales))
    model_levels = _select_effects(levels, "model", "model_id")
    residuals = (
        lookup(
            priced_sales.select("model_id", "dealer_id", "date_id", "steps"),
            model_levels,
            ["model_id"],
        )
        .withColumn("residual", F.expr("steps - model_effect"))
        .filter(F.abs("residual") <= math.log(OUTLIER_FACTOR) * STEPS_PER_LOG_UNIT)
    )
    terms = union_all([levels, _fit_dealer_effects(residuals), _fit_drift(residuals)])
    return (
        terms.withColumn("effect", F.col("effect") / STEPS_PER_LOG_UNIT)
        .dropna()
        .select(*PRICE_MODEL_SCHEMA)
    )


def predict_prices(sales: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_price`` to the sales without using their measures. Return no rows if the model is empty."""
    # Materialize the levels separately from the many dealer effects, so Spark knows they form a small table.
    levels = materialize(model.filter("term != 'dealer'"))
    global_effects = dict(
        levels.filter("term IN ('all', 'drift')").select("term", "effect").collect()
    )
    if "all" not in global_effects:
        return sales.withColumn("predicted_price", F.lit(None).cast("double")).limit(0)

    members = {"dealer": F.col("dealer_id")} | _price_level_columns()
    with_effects = lookup_each(
        sales.withColumns(
            {f"{term}_member": member for term, member in members.items()}
        ),
        {
            f"{term}_member": _select_effects(
                model if term == "dealer" else levels, term, f"{term}_member"
            )
            for term in members
        },
    )
    level = F.coalesce(
        *(f"{term}_effect" for term in _price_level_columns()),
        F.lit(global_effects["all"]),
    )
    log_price = (
        level
        + F.coalesce("dealer_effect", F.lit(0.0))
        + global_effects.get("drift", 0.0)
    )
    return with_effects.select(
        *sales.columns, F.exp(log_price).alias("predicted_price")
    )


def _price_level_columns() -> dict[str, Column]:
    """Return the lookup keys for a sale's price level, in fallback order."""
    return {
        "model": F.col("model_id"),
        "make": F.lower(F.trim("product_name")),
        "category": F.lower(model_category()),
    }


def _fit_price_levels(priced_sales: DataFrame) -> DataFrame:
    """Compute the median log price per model, make and category, and overall, from histograms of the price steps."""
    members = _price_level_columns() | {"all": F.lit("")}
    labels = [
        F.struct(F.lit(term).alias("term"), member.alias("member"))
        for term, member in members.items()
    ]
    counts = priced_sales.groupBy("model_id", "product_name", "steps").count()
    unpivoted = counts.select(F.inline(F.array(*labels)), "steps", "count").filter(
        "member IS NOT NULL"
    )
    histograms = unpivoted.groupBy("term", "member", "steps").agg(
        F.sum("count").alias("sales")
    )
    return histograms.groupBy("term", "member").agg(
        F.expr("percentile(steps, 0.5, sales) AS effect")
    )


def _select_effects(model: DataFrame, term: str, member_col: str) -> DataFrame:
    """Select one term of the model as the columns ``<member_col>`` and ``<term>_effect``."""
    return model.filter(F.col("term") == term).selectExpr(
        f"member AS {member_col}", f"effect AS {term}_effect"
    )


def _fit_dealer_effects(residuals: DataFrame) -> DataFrame:
    effects = residuals.groupBy("dealer_id").agg(
        F.expr(f"sum(residual) / (count(*) + {DEALER_PRIOR_SALES}) AS effect")
    )
    return effects.selectExpr("'dealer' AS term", "dealer_id AS member", "effect")


def _fit_drift(residuals: DataFrame) -> DataFrame:
    """Compute the recency-weighted mean residual. Unparseable date ids get the weight of the median day."""
    by_day = residuals.groupBy(parse_booking_day().alias("day"))
    daily_totals = materialize(
        by_day.agg(F.sum("residual").alias("residual"), F.count("*").alias("sales"))
    )
    median_day, current_day = daily_totals.selectExpr(
        f"percentile(day, array(0.5, {CURRENT_DAY_QUANTILE}), sales)"
    ).first()[0] or (0, 0)
    weight = F.pow(
        0.5,
        F.greatest(current_day - F.coalesce("day", F.lit(median_day)), F.lit(0))
        / DRIFT_HALF_LIFE_DAYS,
    )
    # Sum as decimals so the result does not depend on row order.
    residual_sum, weight_sum = (
        F.sum((weight * F.col(name)).cast("decimal(38, 12)"))
        for name in ("residual", "sales")
    )
    effect = F.try_divide(residual_sum.cast("double"), weight_sum.cast("double"))
    return daily_totals.agg(
        F.lit("drift").alias("term"), F.lit("").alias("member"), effect.alias("effect")
    )
