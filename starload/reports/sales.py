"""Business reports on sales rows from the source table, bronze or silver."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.sales import has_price, month_index, revenue_per_unit
from starload.functions.text import hash_prefixed_keys
from starload.operators.joins import lookup
from starload.operators.median import compute_group_medians
from starload.operators.silver import filter_valid_sale_dates, to_silver
from starload.schema import ID_COLUMNS

ROLLING_DAYS = 90
OUTLIER_FACTOR = 3


def yearly_branch_units(sales: DataFrame) -> DataFrame:
    """Sum units sold per year and branch name, ordered by year and then by units descending."""
    totals = sales.groupBy("sale_year", "branch_name").agg(
        F.sum("units_sold").alias("total_units")
    )
    return totals.orderBy(
        F.asc_nulls_first("sale_year"), F.desc_nulls_last("total_units")
    )


def category_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per model category, with month-over-month and year-over-year growth."""
    monthly = (
        filter_valid_sale_dates(to_silver(sales))
        .groupBy("model_category", F.trunc("sale_date", "month").alias("month_start"))
        .agg(_sum_or_zero("revenue"), _sum_or_zero("units_sold"))
    )
    month_window = Window.partitionBy("model_category").orderBy(
        month_index("month_start")
    )
    ytd_window = Window.partitionBy("model_category", F.year("month_start")).orderBy(
        "month_start"
    )

    def growth_rate(months: int) -> Column:
        prior_revenue = F.sum("revenue").over(
            month_window.rangeBetween(-months, -months)
        )
        return F.when(prior_revenue > 0, F.col("revenue") / prior_revenue - 1)

    with_growth = monthly.withColumns(
        {"month_growth": growth_rate(1), "year_growth": growth_rate(12)}
    )
    ytd_revenue = F.sum("revenue").over(ytd_window).alias("ytd_revenue")
    return with_growth.select(
        *monthly.columns, ytd_revenue, "month_growth", "year_growth"
    )


def rolling_dealer_revenue(sales: DataFrame) -> DataFrame:
    """Compute each dealer's daily revenue and rolling 90-day revenue.

    Sales are pre-aggregated by day, so even the largest dealer's window partition has at most one row per date.
    """
    daily = (
        filter_valid_sale_dates(sales.filter(F.isnotnull("dealer_id")))
        .groupBy("dealer_id", "sale_date")
        .agg(_sum_or_zero("revenue"))
    )
    dealer_window = Window.partitionBy(*hash_prefixed_keys("dealer_id")).orderBy("day")

    def rolling_total(agg_expr: Column) -> Column:
        """Subtract two running totals, which update incrementally; a sliding frame would be recomputed for every row."""
        cumulative, expired = (
            agg_expr.over(
                dealer_window.rangeBetween(Window.unboundedPreceding, -offset)
            )
            for offset in (0, ROLLING_DAYS)
        )
        return cumulative - F.coalesce(expired, F.lit(0))

    return daily.withColumn("day", F.unix_date("sale_date")).select(
        *daily.columns,
        rolling_total(F.sum("revenue")).alias("revenue_90d"),
        rolling_total(F.count("*")).cast("int").alias("active_days_90d"),
        (F.col("day") - F.lag("day").over(dealer_window)).alias("days_since_previous"),
    )


def price_outliers(sales: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return sales whose revenue per unit is more than ``factor`` times above or below their model's exact median."""
    priced_sales = sales.filter(has_price() & F.isnotnull("model_id")).select(
        *ID_COLUMNS,
        "revenue",
        "units_sold",
        revenue_per_unit().alias("revenue_per_unit"),
    )
    medians = compute_group_medians(
        priced_sales, ["model_id"], "revenue_per_unit"
    ).withColumnRenamed("median", "model_median")
    price = F.col("revenue_per_unit")
    median = F.col("model_median")
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        lookup(priced_sales, medians, ["model_id"])
        .withColumn("direction", direction)
        .filter(F.isnotnull("direction"))
    )


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)
