"""Roll back a bad slice from every layer, even after later loads have been applied on top of it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.facts import (
    lookup_surrogate_keys,
    lookup_dimension_attributes,
    has_late_arriving_member,
)
from starload.operators.joins import lookup, sparse_lookup
from starload.operators.silver import to_silver
from starload.plans.dimensions import refresh_members
from starload.plans.facts import exchange_grains, aggregate_facts_for_grains
from starload.schema import FACT_KEYS, FLAT_SALE_SCHEMA, ID_COLUMNS, SALE_SCHEMA
from starload.scratch import materialize
from starload.sources.tables import SlicedFolder
from starload.sources.warehouse import Warehouse


def withdrawn_sales(warehouse: Warehouse) -> SlicedFolder:
    """Return the quarantine table that holds each rolled-back slice under its original bronze slice name."""
    return SlicedFolder(warehouse.layer("bronze"), "withdrawn_sales", SALE_SCHEMA)


def roll_back_slice(warehouse: Warehouse, slice_name: str) -> bool:
    """Quarantine a bronze slice and roll it back in silver and gold. Return False if it is missing or empty.

    Affected dimension members take their names from the remaining sales and keep their surrogate keys. Each affected
    grain is re-aggregated from the remaining sales into one fact row, or deleted if none remain. The bronze slice is
    cleared last, so an interrupted run is safe to retry. The source table and its watermark are not modified.
    """
    if (
        slice_name not in warehouse.bronze.slices()
        or warehouse.bronze.read_slice(slice_name).isEmpty()
    ):
        return False
    rolled_back_sales = to_silver(
        withdrawn_sales(warehouse).replace_slice(
            slice_name, warehouse.bronze.read_slice(slice_name)
        )
    )
    warehouse.silver.empty_slices([slice_name])
    warehouse.silver.register([slice_name])
    dimensions = refresh_members(warehouse, rolled_back_sales, warehouse.silver.read())

    affected_ids = materialize(rolled_back_sales.select(*ID_COLUMNS).distinct())
    affected_grains = materialize(
        lookup_surrogate_keys(affected_ids, dimensions).select(*FACT_KEYS)
    )
    exchange_grains(
        warehouse,
        affected_grains,
        aggregate_facts_for_grains(warehouse, warehouse.silver.read(), affected_ids),
    )
    warehouse.bronze.empty_slices([slice_name])
    return True


def get_facts_with_rollback_counts(warehouse: Warehouse) -> DataFrame:
    """Return the denormalized facts with ``withdrawn_rows``, the number of rolled-back rows at each fact's grain."""
    facts = warehouse.fact.read()
    dimensions = warehouse.read_dimensions()
    rolled_back_keys = lookup_surrogate_keys(
        withdrawn_sales(warehouse).read().select(*ID_COLUMNS), dimensions
    ).filter(~has_late_arriving_member())
    rollback_counts = materialize(
        rolled_back_keys.groupBy(*FACT_KEYS).agg(F.count("*").alias("withdrawn_rows"))
    )
    # Most rolled-back grains no longer have a fact row. Join the few that do before dimension attributes widen the rows.
    matched_counts = materialize(
        sparse_lookup(
            facts.select(*FACT_KEYS), rollback_counts, FACT_KEYS, "inner"
        ).distinct()
    )
    facts_with_counts = lookup(
        facts, matched_counts, FACT_KEYS, nulls_match=True
    ).fillna({"withdrawn_rows": 0})
    return lookup_dimension_attributes(facts_with_counts, dimensions).select(
        *FLAT_SALE_SCHEMA, "withdrawn_rows"
    )
