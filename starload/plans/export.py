"""Export the star schema as denormalized flat files for reporting tools."""

from pyspark.sql import DataFrame

from starload.operators.facts import denormalize_facts
from starload.schema import FLAT_SALE_SCHEMA
from starload.sources.files import read_csv, write_csv
from starload.sources.warehouse import Warehouse


def export_flat_sales(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``export/sales`` with one CSV record per fact row, and return the data read back from the files."""
    export_path = f"{warehouse.root}/export/sales"
    write_csv(
        denormalize_facts(warehouse.fact.read(), warehouse.read_dimensions()),
        export_path,
        mode="overwrite",
    )
    return read_csv(warehouse.spark, export_path, FLAT_SALE_SCHEMA)
