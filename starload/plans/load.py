"""End-to-end pipeline entry points that run the individual jobs in order.

Every step downstream of the source table is idempotent. To recover from a failure, rerun the
same entry point.
"""

from pyspark.sql import DataFrame

from starload.operators.facts import get_date_keys
from starload.plans.bronze import Slice, copy_to_bronze, own_source, write_slice
from starload.plans.dimensions import load_dimensions
from starload.plans.facts import merge_fact_totals, rebuild_fact
from starload.plans.ingest import load_lines
from starload.plans.silver import rebuild_silver, refresh_slice
from starload.reports.gold_health import layer_totals
from starload.sources.warehouse import Warehouse
from starload.sources.watermarked import WatermarkedSource


def load_increment(
    warehouse: Warehouse, source: WatermarkedSource | None = None, *, merge: bool = True
) -> Slice:
    """Run an initial or incremental load of the new slice into bronze, silver, the dimensions and the fact table.

    With ``merge``, the slice is aggregated to the fact grain and upserted, so the cost scales with the slice.
    Otherwise the fact table keeps one row per sale and is rebuilt from all of silver.

    The watermark is committed last. A failure at any step leaves it unchanged, so the next run
    reprocesses the slice instead of leaving it only in bronze.
    """
    source = source or own_source(warehouse)
    warehouse.create_schemas()
    new_slice = write_slice(warehouse, source)
    if not new_slice.is_empty:
        load_slice(warehouse, new_slice.name, new_slice.rows, merge=merge)
        source.store_watermark(new_slice.bound)
    return new_slice


def load_slice(
    warehouse: Warehouse, name: str, bronze_rows: DataFrame, *, merge: bool = True
) -> None:
    """Load one stored bronze slice into silver, the dimensions and the fact table."""
    silver = refresh_slice(warehouse, name, bronze_rows)
    load_dimensions(warehouse, silver)
    if merge:
        merge_fact_totals(warehouse, silver)
    else:
        rebuild_fact(warehouse, warehouse.silver.read())


def load_files_to_gold(warehouse: Warehouse, lines: DataFrame) -> None:
    """Run every stage: append delivered lines to the source table, copy them to bronze, and rebuild silver and gold."""
    load_lines(warehouse, lines)
    copy_to_bronze(warehouse)
    rebuild_from_bronze(warehouse)


def rebuild_from_bronze(warehouse: Warehouse, bronze: DataFrame | None = None) -> None:
    """Rebuild silver and gold from all of bronze. This also initializes an empty warehouse."""
    warehouse.create_schemas()
    rebuild_from_silver(warehouse, rebuild_silver(warehouse, bronze))


def rebuild_from_silver(warehouse: Warehouse, silver: DataFrame) -> None:
    """Upsert the four dimensions and, only if all succeed, overwrite the fact table. Existing members keep their keys."""
    load_dimensions(warehouse, silver)
    rebuild_fact(warehouse, silver)


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return row counts, revenue and units per date id for bronze, silver and the fact table, and whether they match."""
    bronze = warehouse.bronze.read()
    dimensions = warehouse.read_dimensions()
    facts = warehouse.fact.read_dates(get_date_keys(bronze, dimensions))
    return layer_totals(bronze, warehouse.silver.read(), facts, dimensions)
