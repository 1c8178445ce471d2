"""Running totals as stateful streaming aggregations. Each micro-batch upserts the totals that changed.

Stored totals are overwritten rather than incremented, so replaying a batch after a failure is idempotent.
There is no event-time watermark: a late row updates its year or week, however old.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.sales import sum_measures
from starload.operators.silver import filter_valid_sale_dates, to_silver
from starload.scratch import materialize
from starload.sources.partitioned import BucketedTable
from starload.sources.warehouse import Warehouse
from starload.streaming.batches import drain


def stream_yearly_branch_units(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Aggregate units and row counts by year and branch name, and return the stored totals."""
    keys = ["sale_year", "branch_name"]
    totals_df = sales.groupBy(*keys).agg(
        F.sum("units_sold").alias("total_units"), F.count("*").alias("row_count")
    )
    return _stream_totals_to_table(warehouse, "yearly_branch_units", totals_df, keys)


def stream_weekly_category_totals(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Aggregate row counts, revenue and units by model category and week (from Monday), and return the stored totals."""
    keys = ["model_category", "week_start"]
    weekly_df = filter_valid_sale_dates(to_silver(sales)).withColumn(
        "week_start", F.trunc("sale_date", "week")
    )
    totals_df = weekly_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), *sum_measures()
    )
    return _stream_totals_to_table(warehouse, "weekly_category_totals", totals_df, keys)


def _stream_totals_to_table(
    warehouse: Warehouse, name: str, totals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    table = BucketedTable(
        warehouse.layer("gold"),
        name,
        dict(totals_df.dtypes),
        keys,
        warehouse.layout.buckets,
    )
    drain(
        warehouse,
        name,
        totals_df,
        lambda updates_df, _: table.upsert(materialize(updates_df, warehouse.spark)),
    )
    return table.read()
