"""Jobs that write the fact table.

The jobs return the full stored fact table with an audit column. A merge reads and writes only the affected date partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.dimensions import find_duplicate_keys
from starload.operators.facts import (
    aggregate_to_grain,
    get_date_keys,
    compute_grain_totals,
    has_all_keys,
    find_unmergeable_sales,
    remap_keys,
    replace_grains,
    to_facts,
    to_keyed_sales,
    upsert_grains,
    fill_unknown_keys,
)
from starload.operators.joins import sparse_lookup, union_all
from starload.parallel import for_each_in_parallel, run_in_parallel
from starload.plans.dimensions import add_unknown_members
from starload.plans.reserved_keys import removed_keys
from starload.schema import DIMENSIONS, FACT_SCHEMA, FACT_KEYS, ID_COLUMNS, Dimension
from starload.scratch import materialize
from starload.sources.tables import SlicedFolder
from starload.sources.warehouse import Warehouse

QUARANTINED_FACT_SCHEMA = (
    dict.fromkeys(ID_COLUMNS, "string") | FACT_SCHEMA | {"reason": "string"}
)


def held_back_sales(warehouse: Warehouse) -> SlicedFolder:
    """Return the table of sales quarantined by ``merge_fact``, with the reason, keys and, if a key is missing, the ids."""
    return SlicedFolder(
        warehouse.layer("gold"), "held_back_sales", QUARANTINED_FACT_SCHEMA
    )


def rebuild_fact(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Overwrite the fact table with one row per silver row. Null or unmatched ids get a null surrogate key."""
    return warehouse.fact.publish(to_facts(silver, warehouse.dimensions_by_name()))


def rebuild_fact_with_unknown_members(
    warehouse: Warehouse, silver: DataFrame
) -> DataFrame:
    """Rebuild the fact table with null keys mapped to unknown members, so inner joins to the dimensions drop no sales."""
    add_unknown_members(warehouse)
    return warehouse.fact.publish(
        fill_unknown_keys(to_facts(silver, warehouse.read_dimensions()))
    )


def merge_fact(warehouse: Warehouse, silver: DataFrame, name: str = "all") -> DataFrame:
    """Upsert individual silver rows into the fact table on the four surrogate keys.

    Sales with a missing key or a duplicate key combination cannot be matched to a single fact row. They are
    quarantined in the slice ``name``, which should identify the part of silver being merged.
    """
    keyed_sales = materialize(to_keyed_sales(silver, warehouse.read_dimensions()))
    resolved_sales = keyed_sales.filter(has_all_keys())
    unique_grains = compute_grain_totals(resolved_sales).filter("incoming_rows = 1")
    _, merged = run_in_parallel(
        warehouse.spark,
        lambda: held_back_sales(warehouse).replace_slice(
            name, find_unmergeable_sales(keyed_sales).select(*QUARANTINED_FACT_SCHEMA)
        ),
        lambda: warehouse.fact.revise(
            resolved_sales, lambda existing: upsert_grains(existing, unique_grains)
        ),
    )
    return merged.fillna({"outcome": "kept"})


def merge_fact_totals(
    warehouse: Warehouse, silver: DataFrame, changed: DataFrame | None = None
) -> DataFrame:
    """Aggregate silver to the fact grain and replace the existing rows with matching keys. Nothing is quarantined.

    Pass a small set of materialized id combinations as ``changed`` to avoid shuffling the other sales and facts.
    """
    if changed is not None:
        return _merge_small_batch(
            warehouse, aggregate_facts_for_grains(warehouse, silver, changed)
        ).fillna({"outcome": "kept"})
    dimensions = warehouse.read_dimensions()
    totals = compute_grain_totals(to_facts(silver, dimensions))
    date_keys = get_date_keys(silver, dimensions)
    return warehouse.fact.revise(
        date_keys, lambda existing: replace_grains(existing, totals)
    ).fillna({"outcome": "kept"})


def aggregate_facts_for_grains(
    warehouse: Warehouse, silver: DataFrame, grain_ids: DataFrame
) -> DataFrame:
    """Materialize one aggregated fact row per id combination with sales. ``grain_ids`` must be small and materialized."""
    sales = sparse_lookup(
        silver.select(*ID_COLUMNS, "revenue", "units_sold"),
        grain_ids,
        ID_COLUMNS,
        "left_semi",
    )
    return materialize(
        aggregate_to_grain(
            to_facts(materialize(sales), warehouse.read_dimensions())
        ).select(*FACT_SCHEMA)
    )


def exchange_grains(warehouse: Warehouse, grains: DataFrame, facts: DataFrame) -> None:
    """Replace the existing rows for a small set of ``grains`` with ``facts``, without shuffling the other rows."""
    warehouse.fact.revise(
        grains,
        lambda existing: sparse_lookup(
            existing, grains, FACT_KEYS, "left_anti"
        ).unionByName(facts),
    )


def collapse_fact(warehouse: Warehouse) -> DataFrame:
    """Rewrite the fact table with one row per grain, preserving total revenue and units."""
    return warehouse.fact.publish(aggregate_to_grain(warehouse.fact.read()))


def repair_dimensions(warehouse: Warehouse) -> DataFrame:
    """Remove duplicate and null-id dimension members, and remap their facts to the surviving keys.

    The key map is written first, then the fact table is rewritten, and the members are deleted last. A failure
    at any step leaves no fact referencing a removed member, and a rerun completes the repair.
    """
    dimensions = warehouse.read_dimensions()
    duplicate_keys = [
        find_duplicate_keys(df, d).withColumn("dimension", F.lit(d.name))
        for d, df in dimensions.items()
    ]
    key_map = materialize(union_all(duplicate_keys))
    key_map_table = removed_keys(warehouse)
    key_map_table.publish(key_map_table.read().unionByName(key_map).distinct())

    facts = warehouse.fact.publish(remap_keys(warehouse.fact.read(), key_map))

    def remove_members(dimension: Dimension) -> None:
        keys_to_remove = key_map.filter(F.col("dimension") == dimension.name).select(
            F.col("removed_key").alias(dimension.key)
        )
        warehouse.dimension(dimension).publish(
            dimensions[dimension].join(keys_to_remove, dimension.key, "left_anti")
        )

    for_each_in_parallel(warehouse.spark, remove_members, DIMENSIONS)
    return facts


def _merge_small_batch(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    grains = facts.select(*FACT_KEYS)

    def merge(existing: DataFrame) -> DataFrame:
        matched, unmatched = (
            sparse_lookup(existing, grains, FACT_KEYS, how)
            for how in ("left_semi", "left_anti")
        )
        return union_all(
            [
                replace_grains(materialize(matched), compute_grain_totals(facts)),
                unmatched,
            ]
        )

    return warehouse.fact.revise(grains, merge)
