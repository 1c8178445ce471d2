"""Build silver from bronze, in full or per slice, and query the result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.silver import cleanse, to_silver
from starload.operators.sizing import use_small_partitions
from starload.schema import SALE_SCHEMA, SILVER_SCHEMA
from starload.sources.tables import VersionedTable
from starload.sources.warehouse import Warehouse

CLEANSED_SCHEMA = SALE_SCHEMA | {"copies": "bigint", "first_load": "int"}


def rebuild_silver(warehouse: Warehouse, bronze: DataFrame | None = None) -> DataFrame:
    """Overwrite silver with all bronze rows plus derived columns, and return the stored table.

    Silver keeps bronze's slice partitioning, so individual slices can still be refreshed afterwards.
    If ``bronze`` is given, it is used instead of the warehouse's bronze table and written as a single slice.
    """
    if bronze is None:
        warehouse.silver.overwrite(to_silver(warehouse.bronze.read()))
    else:
        warehouse.silver.replace_all("all", to_silver(bronze.select(*SALE_SCHEMA)))
    warehouse.silver.register()
    return warehouse.silver.read().select(*SILVER_SCHEMA)


def refresh_slice(warehouse: Warehouse, name: str, bronze_rows: DataFrame) -> DataFrame:
    """Overwrite one silver slice, leaving the others untouched, and return the stored slice."""
    silver_slice = warehouse.silver.replace_slice(name, to_silver(bronze_rows))
    warehouse.silver.register([name])
    return silver_slice


def rebuild_cleansed_silver(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Overwrite the cleansed silver table with standardised, deduplicated sales, and return the stored table."""
    with use_small_partitions(sales):
        return VersionedTable(
            warehouse.layer("silver"), "cleansed_sales", CLEANSED_SCHEMA
        ).publish(cleanse(sales))


def query_silver_files(warehouse: Warehouse) -> DataFrame:
    """Query the silver Parquet files by path with SQL, as a session without the warehouse's catalog would."""
    path = warehouse.silver.path.replace("`", "``")
    return warehouse.spark.sql(
        f"SELECT {', '.join(SILVER_SCHEMA)} FROM parquet.`{path}`"
    )


def preview_silver(warehouse: Warehouse, rows: int = 5) -> DataFrame:
    """Return a sample of silver rows for display, with ``units_sold`` cast to string."""
    sample = warehouse.silver.read().select(*SILVER_SCHEMA).limit(rows)
    return sample.withColumn("units_sold", F.col("units_sold").cast("string"))
