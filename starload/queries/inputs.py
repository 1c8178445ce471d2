"""Read the input tables in a data directory and create sandbox warehouses from them."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starload.operators.silver import to_silver
from starload.schema import (
    CONTROL_SCHEMA,
    CONTROL_TABLE,
    DIMENSIONS,
    FACT_SCHEMA,
    FACT_TABLE,
    LINES_SCHEMA,
    SOURCE_SCHEMA,
    SOURCE_TABLE,
    WHOLE_FILES_SCHEMA,
    Dimension,
    to_ddl,
)
from starload.scratch import new_scratch_path
from starload.sources.partitioned import PartitionLayout
from starload.sources.warehouse import LAYERS, Warehouse
from starload.sources.watermarked import get_watermark
from starload.streaming.batches import read_parquet_stream

FEED_LINES_TABLE = "feed_lines"
UPLOAD_FILES_TABLE = "upload_files"
DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)

TABLE_SCHEMAS = {
    SOURCE_TABLE: SOURCE_SCHEMA,
    FEED_LINES_TABLE: LINES_SCHEMA,
    UPLOAD_FILES_TABLE: WHOLE_FILES_SCHEMA,
    CONTROL_TABLE: CONTROL_SCHEMA,
    FACT_TABLE: FACT_SCHEMA,
} | {dimension.table: dimension.schema for dimension in DIMENSIONS}

_sandbox_warehouses: ContextVar[list[Warehouse]] = ContextVar("copies_of_trial")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
        _get_table_path(data_dir, table)
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet_stream(
        spark, _get_table_path(data_dir, table), TABLE_SCHEMAS[table]
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SOURCE_TABLE)


def read_sales_as_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source table and transform it to the silver schema."""
    return to_silver(read_sales(spark, data_dir))


def read_dimensions(spark: SparkSession, data_dir: str) -> dict[Dimension, DataFrame]:
    return {
        dimension: read_table(spark, data_dir, dimension.table)
        for dimension in DIMENSIONS
    }


def read_watermark(spark: SparkSession, data_dir: str) -> str:
    return get_watermark(read_table(spark, data_dir, CONTROL_TABLE))


@contextmanager
def sandbox_scope() -> Iterator[None]:
    """Track the sandbox warehouses created in a block or decorated function and drop their catalog schemas on exit."""
    warehouses = []
    token = _sandbox_warehouses.set(warehouses)
    try:
        yield
    finally:
        _sandbox_warehouses.reset(token)
        for warehouse in warehouses:
            for layer in LAYERS:
                warehouse.layer(layer).drop()


def create_sandbox_warehouse(
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    layout: PartitionLayout = PartitionLayout(),
) -> Warehouse:
    """Create a warehouse seeded with only the given tables from ``data_dir``. Must be called inside a ``sandbox_scope``."""
    seed_table_paths = {table: _get_table_path(data_dir, table) for table in tables}
    warehouse = Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        f"copy_{uuid.uuid4().hex[:12]}",
        seed_table_paths,
        layout,
    )
    _sandbox_warehouses.get().append(warehouse)
    return warehouse


def _get_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"
