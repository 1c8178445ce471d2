"""Parquet storage layouts for the warehouse, each designed so that a failed write is safe to retry.

* ``SlicedFolder`` for incrementally loaded data: a write overwrites only its own named partition (slice).
* ``VersionedTable`` for mutable data: a write goes to a new directory and takes effect on commit.

A table may *inherit* external Parquet data. It then starts with the declared columns of that data,
without copying it, and never writes to that location. Each table supports only one writer at a time.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from starload.filesystem import (
    COMMIT_MARKER_OPTION,
    is_committed,
    is_folder,
    list_name_suffixes,
)
from starload.operators.sizing import use_small_partitions
from starload.schema import Schema, to_ddl
from starload.session import PARQUET_OPTIONS
from starload.sources.catalog import Layer

SLICE_COLUMN = "slice"
INHERITED_COLUMN = "inherited"

FILE_METADATA_SCHEMA = {"file_path": "string", "bytes": "bigint"}
FILE_METADATA_EXPRS = ("_metadata.file_path", "_metadata.file_size AS bytes")


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema. The optimizer eliminates joins and unions with it."""
    select_list = ", ".join(
        f"CAST(NULL AS {data_type}) AS {column}" for column, data_type in schema.items()
    )
    return spark.sql(f"SELECT {select_list}").limit(0)


class _ParquetStore:
    def __init__(
        self, layer: Layer, name: str, schema: Schema, inherited: str | None = None
    ):
        self.spark = layer.spark
        self.layer = layer
        self.table = name
        self.name = f"{layer.name}.{name}"
        self.path = f"{layer.path}/{name}"
        self.schema = dict(schema)
        self.inherited = inherited

    def _scan(self, path: str, schema: Schema) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(path)

    @staticmethod
    def _writer(df: DataFrame) -> DataFrameWriter:
        """Return a writer that emits a commit marker regardless of cluster defaults, since commits depend on it."""
        return df.write.options(**PARQUET_OPTIONS).option(COMMIT_MARKER_OPTION, True)


class SlicedFolder(_ParquetStore):
    """A table with one partition directory per slice. Reads expose the slice name as the ``slice`` column."""

    def read(self, extra: Schema | None = None) -> DataFrame:
        """Read all slices, including any ``extra`` columns that writers store beyond the declared schema."""
        data_schema = {**self.schema, **(extra or {})}
        read_schema = data_schema | {SLICE_COLUMN: "string"}
        df = (
            self._scan(self.path, read_schema)
            if is_folder(self.spark, self.path)
            else create_empty_df(self.spark, read_schema)
        )
        if self.inherits():
            return (
                self._scan(self.inherited, data_schema)
                .withColumn(SLICE_COLUMN, F.lit(INHERITED_COLUMN))
                .unionByName(df)
            )
        return df

    def read_with_files(self) -> DataFrame:
        """Read the non-inherited rows, each with its source file's ``file_path`` and size in ``bytes``."""
        read_schema = self.schema | {SLICE_COLUMN: "string"}
        if not is_folder(self.spark, self.path):
            return create_empty_df(self.spark, read_schema | FILE_METADATA_SCHEMA)
        return self._scan(self.path, read_schema).selectExpr("*", *FILE_METADATA_EXPRS)

    def read_slice(self, name: str, extra: Schema | None = None) -> DataFrame:
        path = self.inherited if name == INHERITED_COLUMN else self._slice_path(name)
        return self._scan(path, {**self.schema, **(extra or {})})

    def inherits(self) -> bool:
        """Return whether inherited data is still read. Only a full overwrite commits the table root, ending that."""
        return bool(self.inherited) and not is_committed(self.spark, self.path)

    def slices(self, prefix: str = "") -> list[str]:
        """List the slice names that start with ``prefix``, committed or not."""
        return [
            prefix + suffix
            for suffix in list_name_suffixes(
                self.spark, self.path, f"{SLICE_COLUMN}={prefix}"
            )
        ]

    def last_number(self, prefix: str) -> int:
        """Return the highest ``n`` among slices named ``<prefix>-<n>``, committed or not, or 0 if there are none."""
        suffixes = (
            name.removeprefix(f"{prefix}-") for name in self.slices(f"{prefix}-")
        )
        return max((int(suffix) for suffix in suffixes if suffix.isdigit()), default=0)

    def next_name(self, prefix: str) -> str:
        """Return the next ``<prefix>-<n>`` slice name, reusing the last one if it was never committed."""
        last = self.last_number(prefix)
        is_uncommitted = last > 0 and not self.has_slice(f"{prefix}-{last}")
        return f"{prefix}-{last if is_uncommitted else last + 1}"

    def has_slice(self, name: str) -> bool:
        """Return whether ``replace_slice`` has committed this slice."""
        return is_committed(self.spark, self._slice_path(name))

    def replace_slice(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a slice and return it as stored."""
        path = self._slice_path(name)
        self._writer(df).mode("overwrite").parquet(path)
        return self._scan(path, dict(df.dtypes))

    def replace_all(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the whole table, including inherited rows, with a single slice and return it as stored."""
        if self.inherited or self.slices():
            self._write_sliced(
                create_empty_df(self.spark, self.schema | {SLICE_COLUMN: "string"}),
                "static",
            )
        return self.replace_slice(name, df)

    def empty_slices(self, names: Iterable[str]) -> None:
        """Truncate the named slices."""
        for name in names:
            self.replace_slice(name, create_empty_df(self.spark, self.schema))

    def rewrite_slices(self, df: DataFrame) -> None:
        """Dynamically overwrite the slices present in ``df``, in one job. ``df`` may read from those slices."""
        self._write_sliced(df, "dynamic")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite all slices, including inherited rows. ``df`` must have a ``slice`` column."""
        self._write_sliced(df, "static")
        if not self.slices():
            self.truncate()

    def truncate(self) -> None:
        """Remove all rows, leaving one empty file so that other readers can still infer the schema."""
        self.replace_all("empty", create_empty_df(self.spark, self.schema))

    def register(self, slices: Iterable[str] | None = None) -> None:
        """Register the table in the catalog with the given slices (default: all) as partitions. No others are listed."""
        self.layer.create_partitioned(
            self.table, self.path, self.schema, {SLICE_COLUMN: "string"}
        )
        paths = {
            name: self._slice_path(name)
            for name in (self.slices() if slices is None else slices)
        }
        self.layer.move_partitions(self.table, SLICE_COLUMN, {}, paths)

    def _write_sliced(self, df: DataFrame, overwrite_mode: str) -> None:
        """Write partitioned by slice, using small input partitions because each task sorts all its rows first."""
        writer = self._writer(df).option("partitionOverwriteMode", overwrite_mode)
        with use_small_partitions(df):
            writer.partitionBy(SLICE_COLUMN).mode("overwrite").parquet(self.path)

    def _slice_path(self, name: str) -> str:
        if not name.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"A slice name holds only letters, digits, '-' and '_': {name!r}"
            )
        return f"{self.path}/{SLICE_COLUMN}={name}"


class VersionedTable(_ParquetStore):
    """A catalog table that stores each version in its own directory: ``v1``, ``v2`` and so on.

    A new version can be derived from the previous one, readers never see a partial write, and a DataFrame
    that was read earlier keeps its snapshot.
    """

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        versions = sorted(self._started_versions(), reverse=True)
        return next(
            (
                version
                for version in versions
                if is_committed(self.spark, self._version_path(version))
            ),
            0,
        )

    def exists(self) -> bool:
        return self._location() is not None

    def read(self) -> DataFrame:
        """Read the current version via the catalog. Return an empty DataFrame if the table does not exist."""
        location = self._location()
        if location is None:
            return create_empty_df(self.spark, self.schema)
        if self.layer.location_of(self.table) != location:
            self.layer.forget(self.table)
            self.layer.register(self.table, location, self._columns_at(location))
        return self.spark.table(self.name)

    def publish(self, rows: DataFrame) -> DataFrame:
        """Create or replace the table using the schema of ``rows``, and return it as stored."""
        location = self._version_path(self._next_version())
        self._writer(rows).parquet(location)
        self.layer.register(self.table, location, dict(rows.dtypes))
        return self.spark.table(self.name)

    def superseded_folders(self) -> list[str]:
        """Return the directories of all versions before the current one, including failed writes."""
        current_version = self.version()
        return [
            self._version_path(version)
            for version in sorted(self._started_versions())
            if version < current_version
        ]

    def _columns_at(self, location: str) -> Schema:
        return (
            self.schema
            if location == self.inherited
            else dict(self.spark.read.parquet(location).dtypes)
        )

    def _location(self) -> str | None:
        version = self.version()
        return self._version_path(version) if version else self.inherited

    def _next_version(self) -> int:
        return max(self._started_versions(), default=0) + 1

    def _started_versions(self) -> list[int]:
        return [
            int(suffix)
            for suffix in list_name_suffixes(self.spark, self.path, "v")
            if suffix.isdigit()
        ]

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v{version}"
