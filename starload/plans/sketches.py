"""Persist per-load cardinality sketches of dimension members, so growth can be estimated without rescanning old loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.replay import load_numbers
from starload.reports.estimates import member_sketches
from starload.sources.tables import VersionedTable
from starload.sources.warehouse import Warehouse

SKETCH_SCHEMA = {"load_no": "int", "subject": "string", "sketch": "binary"}


def sketch_new_loads(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Compute sketches for loads that have none yet, and return the stored sketches for all loads."""
    table = VersionedTable(warehouse.layer("control"), "member_sketches", SKETCH_SCHEMA)
    existing_sketches = table.read()
    new_sales = sales.filter(~F.col("load_no").isin(load_numbers(existing_sketches)))
    return table.publish(existing_sketches.unionByName(member_sketches(new_sales)))
