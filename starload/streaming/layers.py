"""Streaming loads into the source table and silver. Each micro-batch overwrites one slice, so replays are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.filesystem import escape_glob
from starload.functions.constants import null_safe_isin
from starload.operators.joins import collect_distinct_if_small
from starload.operators.sizing import use_small_partitions
from starload.plans.ingest import read_delivered_lines, load_lines
from starload.plans.load_numbers import next_load_no
from starload.plans.silver import refresh_slice
from starload.schema import SALE_SCHEMA
from starload.scratch import materialize
from starload.sources.tables import SLICE_COLUMN, SlicedFolder
from starload.sources.warehouse import Warehouse
from starload.streaming.batches import drain


def distinct_sales(warehouse: Warehouse) -> SlicedFolder:
    """Return the output table of ``stream_distinct_sales``."""
    return SlicedFolder(warehouse.layer("silver"), "distinct_sales", SALE_SCHEMA)


def stream_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append streamed lines to the source table as a single load, and quarantine invalid lines."""
    load_no = next_load_no(warehouse)
    drain(
        warehouse,
        "lines",
        lines,
        lambda batch_df, slice_name: load_lines(
            warehouse, batch_df, slice_name, load_no
        ),
    )


def stream_files(warehouse: Warehouse, paths_df: DataFrame) -> None:
    """Load the text files from ``read_path_stream``, one load per micro-batch. Only the paths are collected."""

    def load_batch(batch_df: DataFrame, slice_name: str) -> None:
        if files := [escape_glob(row["path"]) for row in batch_df.collect()]:
            load_lines(
                warehouse, read_delivered_lines(warehouse.spark, files), slice_name
            )

    drain(warehouse, "files", paths_df, load_batch)


def stream_silver(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Append streamed bronze rows to silver with their derived columns."""
    drain(
        warehouse,
        "silver",
        bronze,
        lambda batch_df, slice_name: refresh_slice(warehouse, slice_name, batch_df),
    )


def stream_distinct_sales(warehouse: Warehouse, sales: DataFrame) -> None:
    """Deduplicate streamed sales, appending only the first occurrence of each.

    Duplicates can arrive arbitrarily late, so ``dropDuplicates`` would keep unbounded state on the
    executors. Instead, each micro-batch is deduplicated against the slices already written to the output.
    """
    output_table = distinct_sales(warehouse)

    def append_batch(batch_df: DataFrame, slice_name: str) -> None:
        new_df = batch_df.distinct()
        if set(output_table.slices()) - {slice_name}:
            existing_df = (
                output_table.read()
                .filter(F.col(SLICE_COLUMN) != slice_name)
                .drop(SLICE_COLUMN)
            )
            with use_small_partitions(batch_df):
                new_df = _exclude_existing_sales(
                    materialize(new_df, warehouse.spark), existing_df
                )
        with use_small_partitions(new_df):
            output_table.replace_slice(slice_name, new_df)

    # A streaming query splits its input files using the config in effect when it starts.
    with use_small_partitions(sales):
        drain(warehouse, "distinct_sales", sales.select(*SALE_SCHEMA), append_batch)


def _exclude_existing_sales(sales: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop sales already stored. Duplicates share a date id, so only those dates are read unless there are too many."""
    if dates := collect_distinct_if_small(sales.select("date_id")):
        existing_df = existing_df.filter(
            null_safe_isin("date_id", {date_id for (date_id,) in dates})
        )
    return sales.subtract(existing_df)
