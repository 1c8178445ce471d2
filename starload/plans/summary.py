"""Incremental maintenance of the monthly dealer summary, one load at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.sales import sum_measures
from starload.plans.replay import load_numbers
from starload.sources.partitioned import BucketedTable
from starload.sources.tables import SlicedFolder
from starload.sources.warehouse import Warehouse

MONTH_SCHEMA = {"sale_year": "int", "sale_month": "int"}
GRAIN_SCHEMA = {"dealer_id": "string"} | MONTH_SCHEMA
SUMMARY_SCHEMA = GRAIN_SCHEMA | {
    "row_count": "bigint",
    "revenue": "bigint",
    "units_sold": "bigint",
    "first_load": "int",
    "last_load": "int",
}
LEDGER_SCHEMA = {"load_no": "int", "added_to_version": "bigint"}


def get_dealer_summary_table(warehouse: Warehouse) -> BucketedTable:
    """Return the summary table, bucketed by month so that a load reads and writes only the buckets it affects."""
    return BucketedTable(
        warehouse.layer("gold"),
        "dealer_months",
        SUMMARY_SCHEMA,
        list(MONTH_SCHEMA),
        warehouse.layout.buckets,
    )


def get_applied_loads(warehouse: Warehouse) -> DataFrame:
    """Return the load numbers already applied to the stored summary."""
    ledger_entries = _get_ledger(warehouse).read()
    return ledger_entries.filter(
        F.col("added_to_version") < get_dealer_summary_table(warehouse).version()
    ).select("load_no")


def refresh_summary(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Apply each load in ``sales`` that has not been applied yet and return the stored summary."""
    for load_no in load_numbers(sales):
        apply_load(warehouse, load_no, sales.filter(F.col("load_no") == load_no))
    return get_dealer_summary_table(warehouse).read()


def apply_load(warehouse: Warehouse, load_no: int, sales: DataFrame) -> bool:
    """Merge one load into the summary, adding late-arriving rows to their sale month. Return False if already applied.

    The ledger entry is written first and records the summary version that the load is added to. It takes effect
    only once a later version exists, so a failure between the two writes neither loses nor double-counts the load.
    """
    if not get_applied_loads(warehouse).filter(F.col("load_no") == load_no).isEmpty():
        return False
    summary_table = get_dealer_summary_table(warehouse)
    version = summary_table.version()
    ledger_entry = warehouse.spark.sql(
        "SELECT int(?) AS load_no, bigint(?) AS added_to_version",
        args=[load_no, version],
    )
    _get_ledger(warehouse).replace_slice(f"v{version}", ledger_entry)

    increment = sales.withColumns(
        {
            "row_count": F.lit(1),
            "first_load": F.lit(load_no),
            "last_load": F.lit(load_no),
        }
    )
    summary_table.rewrite(
        summary_table.buckets_of(sales),
        lambda existing: _aggregate_to_grain(
            existing.unionByName(increment.select(*SUMMARY_SCHEMA))
        ),
    )
    return True


def _aggregate_to_grain(df: DataFrame) -> DataFrame:
    return df.groupBy(*GRAIN_SCHEMA).agg(
        F.sum("row_count").alias("row_count"),
        *sum_measures(),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )


def _get_ledger(warehouse: Warehouse) -> SlicedFolder:
    return SlicedFolder(
        warehouse.layer("control"), "dealer_months_loads", LEDGER_SCHEMA
    )
