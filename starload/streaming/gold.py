"""Streaming loads into the gold star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.sales import revenue_per_unit
from starload.operators.facts import (
    add_stored_totals,
    lookup_surrogate_keys,
    has_late_arriving_member,
    get_date_keys,
    compute_grain_totals,
    replace_grains,
    to_facts,
    to_keyed_sales,
)
from starload.operators.joins import lookup
from starload.operators.silver import to_silver
from starload.parallel import for_each_in_parallel
from starload.plans.dimensions import resolve_latest_members, upsert_dimension
from starload.schema import (
    DIMENSIONS,
    FACT_SCHEMA,
    FACT_KEYS,
    FLAT_SALE_SCHEMA,
    ID_COLUMNS,
    Dimension,
)
from starload.scratch import materialize
from starload.sources.tables import SLICE_COLUMN, SlicedFolder
from starload.sources.warehouse import Warehouse
from starload.streaming.batches import drain

WAITING = dict.fromkeys(ID_COLUMNS, "string") | FACT_SCHEMA
_JOURNAL = dict.fromkeys([*FACT_KEYS, "revenue", "units_sold"], "bigint")


def streamed_facts(warehouse: Warehouse) -> SlicedFolder:
    """Return the append-only fact table written by ``stream_facts``, with one row per sale."""
    return SlicedFolder(warehouse.layer("gold"), "streamed_facts", FACT_SCHEMA)


def waiting_sales(warehouse: Warehouse) -> SlicedFolder:
    """Return the table of pending sales, with their natural keys, that await a late-arriving dimension member."""
    return SlicedFolder(warehouse.layer("gold"), "waiting_sales", WAITING)


def stream_dimension(
    warehouse: Warehouse, dimension: Dimension, sales: DataFrame
) -> None:
    """Upsert streamed sales into one dimension. A late row never overwrites a name set by a newer streamed row."""

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        _upsert_latest_members(warehouse, dimension, batch_df)

    required_columns = dict.fromkeys([*dimension.member_columns, "date_id"])
    drain(
        warehouse,
        dimension.table,
        to_silver(sales).select(*required_columns),
        upsert_batch,
    )


def stream_facts(warehouse: Warehouse, sales: DataFrame) -> None:
    """Join each micro-batch to the current dimensions and append the facts, storing unmatched sales as pending."""
    fact_table = streamed_facts(warehouse)

    def append_batch(batch_df: DataFrame, name: str) -> None:
        keyed_df = materialize(
            to_keyed_sales(batch_df, warehouse.read_dimensions()), warehouse.spark
        )
        facts_df = keyed_df.withColumn("revenue_per_unit", revenue_per_unit())
        # A replayed batch overwrites all of its previous output, including pending sales released since then.
        fact_table.empty_slices(fact_table.slices(f"released-{name}-"))
        fact_table.replace_slice(
            name, facts_df.filter(~has_late_arriving_member()).select(*FACT_SCHEMA)
        )
        waiting_sales(warehouse).replace_slice(
            name, facts_df.filter(has_late_arriving_member()).select(*WAITING)
        )

    drain(
        warehouse,
        "facts",
        sales.select(*ID_COLUMNS, "revenue", "units_sold"),
        append_batch,
    )


def release_waiting_sales(warehouse: Warehouse) -> None:
    """Move pending sales whose dimension members all exist to the streamed fact table; the rest stay pending.

    The facts are written first, to a slice named after the pending slice and its row count. That name changes
    only once the pending slice has shrunk, so a crash between the writes creates no duplicates. One row per
    slice is collected to the driver.
    """
    pending_table = waiting_sales(warehouse)
    keyed_df = materialize(
        lookup_surrogate_keys(
            pending_table.read().drop(*FACT_KEYS), warehouse.read_dimensions()
        )
    )
    slice_counts_df = keyed_df.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("parked"),
        F.count_if(has_late_arriving_member()).alias("staying"),
    )
    changed_slices_df = materialize(slice_counts_df.filter("staying < parked"))
    affected_df = lookup(keyed_df, changed_slices_df, [SLICE_COLUMN], "inner")

    released_slice = F.concat_ws("-", F.lit("released"), SLICE_COLUMN, "parked").alias(
        SLICE_COLUMN
    )
    streamed_facts(warehouse).rewrite_slices(
        affected_df.filter(~has_late_arriving_member()).select(
            *FACT_SCHEMA, released_slice
        )
    )
    pending_table.rewrite_slices(
        affected_df.filter(has_late_arriving_member()).select(*WAITING, SLICE_COLUMN)
    )
    pending_table.empty_slices(
        row[SLICE_COLUMN] for row in changed_slices_df.filter("staying = 0").collect()
    )


def stream_gold(warehouse: Warehouse, sales: DataFrame) -> None:
    """Run the full gold load for each micro-batch. No watermark is used, so late rows are never dropped."""

    def load_batch(batch_df: DataFrame, name: str) -> None:
        load_gold_batch(warehouse, materialize(batch_df, warehouse.spark), name)

    drain(
        warehouse,
        "gold",
        to_silver(sales).select(*FLAT_SALE_SCHEMA).drop("revenue_per_unit"),
        load_batch,
    )


def load_gold_batch(warehouse: Warehouse, silver: DataFrame, name: str) -> None:
    """Upsert the four dimensions, then add the batch to the fact table's totals per grain.

    Incrementing totals is not idempotent, but overwriting them is. The new totals are therefore written to a
    journal first, and a replayed batch reads them from there instead of being counted twice.
    """
    dimension_dfs = for_each_in_parallel(
        warehouse.spark,
        lambda dim: _upsert_latest_members(warehouse, dim, silver),
        DIMENSIONS,
    )
    dimensions = dict(zip(DIMENSIONS, dimension_dfs, strict=True))
    journal = SlicedFolder(warehouse.layer("control"), "fact_journal", _JOURNAL)

    def merge_batch(facts_df: DataFrame) -> DataFrame:
        if not journal.has_slice(name):
            journal.replace_all(
                name, add_stored_totals(facts_df, to_facts(silver, dimensions))
            )
        return replace_grains(facts_df, compute_grain_totals(journal.read_slice(name)))

    warehouse.fact.revise(get_date_keys(silver, dimensions), merge_batch)


def _upsert_latest_members(
    warehouse: Warehouse, dimension: Dimension, silver: DataFrame
) -> DataFrame:
    """Upsert the latest dimension members from a batch and return the stored dimension."""
    return upsert_dimension(
        warehouse, dimension, resolve_latest_members(warehouse, dimension, silver)
    )
