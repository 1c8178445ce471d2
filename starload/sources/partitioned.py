"""Versioned, partitioned tables in which an update rewrites only the affected partitions.

An update writes its partitions to a new version directory, with a manifest of the earlier versions that hold the rest.
Files visible to readers are never overwritten and an update takes effect only on commit, so an interrupted write
needs no recovery. After the commit, the catalog's partition locations are updated to the new directories.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.filesystem import escape_glob, list_name_suffixes, read_text, write_text
from starload.operators.joins import replace_by_key, union_all
from starload.schema import DATE, Schema, to_ddl
from starload.scratch import materialize
from starload.sources.catalog import Layer
from starload.sources.tables import VersionedTable, create_empty_df

Transform = Callable[[DataFrame], DataFrame]

# Each task writes one file per date block. Up to this many blocks, that is cheaper than an extra shuffle.
MOST_UNGROUPED_BLOCKS = 16

_NOTE = "_version.json"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning settings: date key blocks for the fact table, hash buckets for growing dimensions and aggregates.

    Finer partitioning makes small updates cheaper but fragments small tables. A new layout applies on the next write.
    """

    block_days: int = 366
    buckets: int = 4

    def __post_init__(self):
        if min(self.block_days, self.buckets) < 1:
            raise ValueError(f"block_days and buckets must be at least 1: {self}")


@dataclass(frozen=True)
class _VersionManifest:
    """Metadata for a table version. ``kept`` maps each partition it did not write to the version that holds it."""

    number: int
    columns: Schema
    cut_by: str | None = None
    kept: dict[str, int] = field(default_factory=dict)


class PartitionedTable(VersionedTable):
    """A table partitioned by ``partition_sql``. ``column`` is named after that expression to tell layouts apart."""

    def __init__(
        self,
        layer: Layer,
        name: str,
        schema: Schema,
        column: str,
        partition_sql: str,
        inherited: str | None = None,
    ):
        super().__init__(layer, name, schema, inherited)
        self.column = column
        self._partition_sql = partition_sql

    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return F.expr(f"bigint({self._partition_sql}) AS {self.column}")

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, pruned to the given partitions where possible. Later writes are not visible."""
        manifest = self._version(self.version())
        if manifest.cut_by is None:
            location = (
                self._version_path(manifest.number)
                if manifest.number
                else self.inherited
            )
            return self._scan_folders(
                [location] if location else [], manifest.columns
            ).select(*manifest.columns)
        paths = self._folders(manifest)
        if partitions is not None and manifest.cut_by == self.column:
            paths = {
                value: path for value, path in paths.items() if int(value) in partitions
            }
        return self._scan_folders(paths.values(), manifest.columns)

    def read_by_name(self) -> DataFrame:
        """Read via the catalog, as of execution time. Spark needs the partition filter to estimate the table size."""
        if not self.exists():
            return self.read()
        manifest = self.register()
        df = self.spark.table(self.name)
        return (
            df.filter(F.isnotnull(manifest.cut_by)) if manifest.cut_by else df
        ).select(*manifest.columns)

    def publish(self, rows: DataFrame) -> DataFrame:
        """Create or replace the whole table and return it as stored."""
        return self._write(rows, kept={})

    def rewrite(self, partitions: Collection[int], transform: Transform) -> DataFrame:
        """Rewrite the given partitions by applying ``transform``, and return the whole table as stored.

        ``transform`` may add or remove rows in these partitions, but must pass through rows from any others.
        """
        manifest = self._version(self.version())
        partition_versions = (
            self._holders(manifest) if manifest.cut_by == self.column else {}
        )
        retained = {
            value: version
            for value, version in partition_versions.items()
            if int(value) not in partitions
        }
        rebalance = self._regroups(partitions, cut_anew=manifest.cut_by != self.column)
        return self._write(transform(self.read(partitions)), retained, rebalance)

    def register(self) -> _VersionManifest:
        """Sync the catalog to the current version. The table location is updated last, so it marks a completed sync."""
        manifest = self._version(self.version())
        location = self._location()
        if location and self.layer.location_of(self.table) != location:
            self.layer.forget(self.table)
            self._show(manifest, location)
        return manifest

    def superseded_folders(self) -> list[str]:
        """Return old version directories, or just their stale partitions if they still hold live ones."""
        manifest = self._version(self.version())
        in_use = set(self._folders(manifest).values())
        superseded = []
        for version_dir in super().superseded_folders():
            paths = {
                self._folder(version_dir, manifest, value)
                for value in self._values_in(version_dir, manifest)
            }
            superseded += sorted(paths - in_use) if paths & in_use else [version_dir]
        return superseded

    def _regroups(self, partitions: Collection[int], cut_anew: bool) -> bool:
        """Return whether to shuffle by the partition column before rewriting these partitions."""
        return True

    def _write(
        self, rows: DataFrame, kept: dict[str, int], rebalance: bool = True
    ) -> DataFrame:
        """Write a new version. Rebalancing limits the files per partition and splits skewed partitions across tasks."""
        if self.version():
            self.register()
        manifest = _VersionManifest(
            self._next_version(), self._table_columns(rows), self.column, kept
        )
        location = self._version_path(manifest.number)
        write_text(self.spark, f"{location}/{_NOTE}", json.dumps(vars(manifest)))
        with_partition_df = rows.select("*", self.partition())
        output_df = (
            with_partition_df.hint("rebalance", self.column)
            if rebalance
            else with_partition_df
        )
        self._writer(output_df).partitionBy(self.column).mode("append").parquet(
            location
        )
        paths = self._show(manifest, location)

        written_df = self._scan_folders(
            (paths[value] for value in paths.keys() - kept), dict(rows.dtypes)
        )
        return (
            union_all(
                [written_df, self._scan_folders(map(paths.get, kept), manifest.columns)]
            )
            if kept
            else written_df
        )

    def _show(self, manifest: _VersionManifest, location: str) -> dict[str, str]:
        """Update the catalog from its registered version to this one, and return this version's partition paths."""
        paths = self._folders(manifest)
        if manifest.cut_by is None:
            self.layer.register(self.table, location, manifest.columns)
            return paths
        old_location = self.layer.create_partitioned(
            self.table, self.path, manifest.columns, {manifest.cut_by: "bigint"}
        )
        old_version = old_location.removeprefix(f"{self.path}/v")
        old_paths = (
            self._folders(self._version(int(old_version)))
            if old_version.isdigit()
            else {}
        )
        self.layer.move_partitions(self.table, manifest.cut_by, old_paths, paths)
        self.layer.move(self.table, location)
        return paths

    def _table_columns(self, rows: DataFrame) -> Schema:
        return dict(rows.dtypes)

    def _version(self, number: int) -> _VersionManifest:
        if not number:
            return _VersionManifest(0, self.schema)
        if manifest_json := read_text(
            self.spark, f"{self._version_path(number)}/{_NOTE}"
        ):
            return _VersionManifest(**json.loads(manifest_json))
        return _VersionManifest(
            number,
            self._table_columns(self.spark.read.parquet(self._version_path(number))),
        )

    def _holders(self, manifest: _VersionManifest) -> dict[str, int]:
        written_partitions = self._values_in(
            self._version_path(manifest.number), manifest
        )
        return manifest.kept | dict.fromkeys(written_partitions, manifest.number)

    def _folders(self, manifest: _VersionManifest) -> dict[str, str]:
        partition_versions = self._holders(manifest).items()
        return {
            value: self._folder(self._version_path(version), manifest, value)
            for value, version in partition_versions
        }

    def _values_in(self, location: str, manifest: _VersionManifest) -> list[str]:
        return (
            list_name_suffixes(self.spark, location, f"{manifest.cut_by}=")
            if manifest.cut_by
            else []
        )

    @staticmethod
    def _folder(location: str, manifest: _VersionManifest, value: str) -> str:
        return f"{location}/{manifest.cut_by}={value}"

    def _scan_folders(self, paths: Iterable[str], schema: Schema) -> DataFrame:
        patterns = [
            path if path == self.inherited else escape_glob(path)
            for path in sorted(paths)
        ]
        return (
            self.spark.read.schema(to_ddl(schema)).parquet(*patterns)
            if patterns
            else create_empty_df(self.spark, schema)
        )


class BucketedTable(PartitionedTable):
    """A table hash-partitioned into buckets by its ``keys``."""

    def __init__(
        self,
        layer: Layer,
        name: str,
        schema: Schema,
        keys: Sequence[str],
        buckets: int,
        inherited: str | None = None,
    ):
        bucket_sql = f"pmod(xxhash64({', '.join(keys)}), {buckets})"
        super().__init__(
            layer, name, schema, f"bucket_of_{buckets}", bucket_sql, inherited
        )
        self.keys = list(keys)

    def buckets_of(self, rows: DataFrame) -> set[int]:
        return {
            bucket for (bucket,) in rows.select(self.partition()).distinct().collect()
        }

    def replace(self, rows: DataFrame) -> None:
        """Delete and insert by key. ``rows`` is evaluated several times, so materialize it first."""
        if buckets := self.buckets_of(rows):
            self.rewrite(
                buckets,
                lambda existing_df: replace_by_key(
                    existing_df, rows.select(*self.schema), self.keys
                ),
            )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows with unique keys. Unlike ``replace``, this rewrites only buckets with new or changed rows."""
        if self.exists():
            self.replace(
                materialize(
                    rows.subtract(
                        self.read(self.buckets_of(rows)).select(*rows.columns)
                    )
                )
            )
        else:
            self.publish(rows)


class FactTable(PartitionedTable):
    """A fact table partitioned into date key blocks. Keys are assigned in date order, so routine loads hit the last few.

    A write may include audit columns describing what it did to each row. They appear in the returned DataFrame,
    as null for rows the write did not process, but are not part of the table schema.
    """

    def __init__(
        self,
        layer: Layer,
        name: str,
        schema: Schema,
        block_days: int,
        inherited: str | None = None,
    ):
        block_sql = f"coalesce({DATE.key} DIV {block_days}, -1)"
        super().__init__(
            layer, name, schema, f"date_block_{block_days}", block_sql, inherited
        )

    def revise(self, date_keys: DataFrame, transform: Transform) -> DataFrame:
        """Rewrite the rows for the given dates by applying ``transform``, and return the whole fact table as stored.

        ``transform`` may add or remove rows for these dates. It also receives rows for dates in between, which it
        must pass through. One row per affected block is collected to the driver.
        """
        blocks, in_range = self._reach(date_keys)
        return self.rewrite(
            blocks,
            lambda df: union_all(
                [transform(df.filter(in_range)), df.filter(~in_range)]
            ),
        )

    def read_dates(self, date_keys: DataFrame) -> DataFrame:
        """Read a superset of the rows for the given dates, pruning all other blocks."""
        blocks, in_range = self._reach(date_keys)
        return self.read(blocks).filter(in_range)

    def _reach(self, date_keys: DataFrame) -> tuple[set[int], Column]:
        """Return the blocks containing the dates, and a predicate covering their min-to-max key range."""
        key = F.col(DATE.key)
        block_stats = (
            date_keys.groupBy(self.partition())
            .agg(F.min(key), F.max(key), F.bool_or(key.isNull()))
            .collect()
        )
        bounds = [
            bound
            for _, *key_range, _ in block_stats
            for bound in key_range
            if bound is not None
        ]
        in_range = key.between(min(bounds, default=0), max(bounds, default=-1))
        return {block for block, *_ in block_stats}, F.coalesce(
            in_range, F.lit(any(has_null for *_, has_null in block_stats))
        )

    def _regroups(self, partitions: Collection[int], cut_anew: bool) -> bool:
        existing_blocks = (
            self.read()
            .select(self.partition())
            .distinct()
            .take(MOST_UNGROUPED_BLOCKS + 1)
            if cut_anew
            else []
        )
        return (
            len({*partitions, *(block for (block,) in existing_blocks)})
            > MOST_UNGROUPED_BLOCKS
        )

    def _table_columns(self, rows: DataFrame) -> Schema:
        return self.schema
