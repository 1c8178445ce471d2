"""The warehouse tables shared by all jobs, stored under a single root directory."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starload.filesystem import list_name_suffixes, qualify_path
from starload.parallel import for_each_in_parallel
from starload.schema import (
    CONTROL_SCHEMA,
    CONTROL_TABLE,
    DIMENSIONS,
    FACT_SCHEMA,
    FACT_TABLE,
    ORIGIN_SCHEMA,
    SALE_SCHEMA,
    SILVER_SCHEMA,
    SOURCE_SCHEMA,
    SOURCE_TABLE,
    Dimension,
)
from starload.sources.catalog import Layer
from starload.sources.compacted import CompactedFolder
from starload.sources.partitioned import (
    BucketedTable,
    FactTable,
    PartitionLayout,
    PartitionedTable,
)
from starload.sources.tables import SlicedFolder, VersionedTable
from starload.sources.watermarked import get_watermark

LAYERS = ("source", "control", "bronze", "silver", "gold")


class Warehouse:
    """A warehouse at ``root``, whose catalog schemas are ``<name>_gold``, ``<name>_silver`` and so on.

    All state that a job needs to resume is persisted in the tables rather than held in this object.
    ``inherit`` maps source, control, dimension and fact table names to existing Parquet data to use as
    their initial contents. ``layout`` controls how the fact and dimension tables are partitioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "sales",
        inherit: Mapping[str, str] | None = None,
        layout: PartitionLayout = PartitionLayout(),
    ):
        inherited = {
            table: qualify_path(spark, path) for table, path in (inherit or {}).items()
        }
        unknown_tables = inherited.keys() - {
            SOURCE_TABLE,
            CONTROL_TABLE,
            FACT_TABLE,
            *(d.table for d in DIMENSIONS),
        }
        if unknown_tables:
            raise ValueError(
                f"No such table to inherit: {', '.join(sorted(unknown_tables))}"
            )
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"A warehouse name holds only lower-case letters, digits and '_': {name!r}"
            )

        self.spark = spark
        self.root = qualify_path(spark, root)
        self.name = name
        self.layout = layout
        self._inherited = inherited
        self._layers = {
            layer: Layer(spark, f"{name}_{layer}", f"{self.root}/{layer}")
            for layer in LAYERS
        }

        self.source = SlicedFolder(
            self.layer("source"),
            SOURCE_TABLE,
            SOURCE_SCHEMA | ORIGIN_SCHEMA,
            inherited.get(SOURCE_TABLE),
        )
        self.control = VersionedTable(
            self.layer("control"),
            CONTROL_TABLE,
            CONTROL_SCHEMA,
            inherited.get(CONTROL_TABLE),
        )
        self.bronze = CompactedFolder(self.layer("bronze"), "sales", SALE_SCHEMA)
        self.silver = SlicedFolder(self.layer("silver"), "sales", SILVER_SCHEMA)
        self.fact = FactTable(
            self.layer("gold"),
            FACT_TABLE,
            FACT_SCHEMA,
            layout.block_days,
            inherited.get(FACT_TABLE),
        )

    def layer(self, layer: str) -> Layer:
        return self._layers[layer]

    def create_schemas(self) -> None:
        """Create the silver and gold schemas if they do not exist."""
        self.layer("silver").create()
        self.layer("gold").create()

    def watermark(self) -> str:
        """Return the date id up to which the warehouse's own source table has been ingested."""
        return get_watermark(self.control.read())

    def dimension(self, dimension: Dimension) -> BucketedTable:
        gold = self.layer("gold")
        inherited = self._inherited.get(dimension.table)
        num_buckets = self.layout.buckets if dimension.grows else 1
        return BucketedTable(
            gold,
            dimension.table,
            dimension.schema,
            [dimension.id],
            num_buckets,
            inherited,
        )

    def read_dimensions(self) -> dict[Dimension, DataFrame]:
        """Read a snapshot of each of the four dimensions, unaffected by later writes."""
        return {dimension: self.dimension(dimension).read() for dimension in DIMENSIONS}

    def dimensions_by_name(self) -> dict[Dimension, DataFrame]:
        """Read the four dimensions via the catalog. Use the results before the dimensions are next written."""
        dimension_dfs = for_each_in_parallel(
            self.spark, BucketedTable.read_by_name, map(self.dimension, DIMENSIONS)
        )
        return dict(zip(DIMENSIONS, dimension_dfs, strict=True))

    def register_tables(self) -> None:
        """Register the silver, star schema and control tables in this session's catalog, if they exist."""
        self.create_schemas()
        if self.silver.slices():
            self.silver.register()
        self.control.read()
        for table in (self.fact, *map(self.dimension, DIMENSIONS)):
            table.register()

    def superseded_folders(self) -> list[str]:
        """Return superseded versions, partitions and compacted bronze files. No job reads or deletes them."""
        return self.bronze.superseded_paths() + [
            path
            for layer in self._layers.values()
            for table in list_name_suffixes(self.spark, layer.path, "")
            for path in PartitionedTable(
                layer, table, {}, column="", partition_sql=""
            ).superseded_folders()
        ]
