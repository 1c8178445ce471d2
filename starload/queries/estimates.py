"""Approximate reports. The tests check their error bounds against exact results."""

from pyspark.sql import DataFrame, SparkSession

from starload.plans.sketches import sketch_new_loads
from starload.queries.inputs import read_sales, sandbox_scope, create_sandbox_warehouse
from starload.reports import estimates


@sandbox_scope()
def approx_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load and cumulative distinct counts of members and fact grains from stored per-load sketches."""
    return estimates.estimate_member_growth(
        sketch_new_loads(
            create_sandbox_warehouse(spark, data_dir), read_sales(spark, data_dir)
        )
    )


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper quantiles of revenue per unit by model category and year."""
    return estimates.price_bands(read_sales(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot branch, dealer, model and date ids: all with at least 1% of sales, and none with less than 0.5%."""
    return estimates.hot_members(read_sales(spark, data_dir))
