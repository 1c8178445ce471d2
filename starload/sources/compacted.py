"""A slice-partitioned table that supports compacting small files into larger ones, sorted by date id.

Compacted files are stored in versioned directories under ``_compacted`` and keep each row's slice as a column. A
compacted slice gets a marker file in its own directory, which readers then skip. Overwriting the slice removes the
marker, so the new rows supersede the compacted ones. Compaction overwrites nothing and takes effect only on commit.
"""

import json
from dataclasses import dataclass
from itertools import accumulate, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.filesystem import (
    COMMIT_MARKER,
    COMMIT_MARKER_OPTION,
    escape_glob,
    is_committed,
    is_file,
    list_name_suffixes,
    read_text,
    write_text,
)
from starload.operators.joins import union_all
from starload.operators.sizing import estimate_required_partitions
from starload.schema import Schema, to_ddl
from starload.sources.tables import (
    FILE_METADATA_SCHEMA,
    FILE_METADATA_EXPRS,
    SLICE_COLUMN,
    SlicedFolder,
    create_empty_df,
)

TARGET_ROWS = 5_000_000

_LISTING = "_files.json"
# Non-null string sort key that preserves date id order, with nulls first.
_DAY = "coalesce(concat('+', date_id), '')"
_TOTALS = (
    "count(*) AS row_count",
    "coalesce(sum(CAST(revenue AS decimal(38, 0))), 0) AS revenue",
)


@dataclass(frozen=True, order=True)
class _CompactedFile:
    first_day: str
    last_day: str
    name: str
    row_count: int
    slices: list[str]


class CompactedFolder(SlicedFolder):
    """A sales table whose slices can be read, replaced and truncated individually, before and after ``compact``."""

    def read(self, extra: Schema | None = None) -> DataFrame:
        return (
            self._current_rows(extra).drop(*FILE_METADATA_SCHEMA)
            if self._version()
            else super().read(extra)
        )

    def read_with_files(self) -> DataFrame:
        return self._current_rows() if self._version() else super().read_with_files()

    def read_slice(self, name: str, extra: Schema | None = None) -> DataFrame:
        if not self._version():
            return super().read_slice(name, extra)
        files = [file for file in self._files() if name in file.slices]
        df = self._rows(files, [name] if name in self._loose_slices() else [], extra)
        return df.filter(F.col(SLICE_COLUMN) == name).drop(
            SLICE_COLUMN, *FILE_METADATA_SCHEMA
        )

    def slices(self, prefix: str = "") -> list[str]:
        compacted = {
            name
            for file in self._files()
            for name in file.slices
            if name.startswith(prefix)
        }
        return sorted(compacted.union(super().slices(prefix)))

    def has_slice(self, name: str) -> bool:
        return super().has_slice(name) or (
            name in self.slices() and name not in self._loose_slices()
        )

    def compact(self, target_rows: int = TARGET_ROWS) -> bool:
        """Compact the slices written since the last compaction. Return False without writing if there are none.

        The resulting files are ordered by date id, nulls first. Each holds at most ``target_rows`` rows, and the file
        count is at most twice the minimum needed. Existing files are rewritten only from the earliest changed date
        onward, so the cost of a routine run scales with the new slices. Row count and revenue are reconciled before
        the commit. Superseded files stay on disk for in-flight readers; see ``superseded_paths``.
        """
        if target_rows < 1:
            raise ValueError("target_rows must be at least 1.")
        uncompacted = self._loose_slices()
        files = self._files()
        if not uncompacted:
            return False
        retained = self._lasting(files, uncompacted, target_rows)
        version = max(self._started_versions(), default=0) + 1
        written = self._write_verified(
            self._rows(files[len(retained) :], uncompacted).drop(*FILE_METADATA_SCHEMA),
            version,
            target_rows,
        )

        write_text(
            self.spark,
            self._merged_path(f"v{version}/{_LISTING}"),
            json.dumps([*map(vars, retained + written)]),
        )
        for name in super().slices():
            write_text(self.spark, self._mark_path(name, version), "")
        write_text(self.spark, self._merged_path(f"v{version}/{COMMIT_MARKER}"), "")
        return True

    def superseded_paths(self) -> list[str]:
        """Return the slice directories and files superseded by compaction or orphaned by an interrupted one."""
        compacted_slices = sorted(
            set(super().slices()).difference(self._loose_slices())
        )
        current_version = self._version()
        in_use = {file.name for file in self._files()}
        old_files = [
            f"v{version}/part{suffix}"
            for version in self._started_versions()
            if version < current_version
            for suffix in list_name_suffixes(
                self.spark, self._merged_path(f"v{version}"), "part"
            )
        ]
        return [
            *map(self._slice_path, compacted_slices),
            *(self._merged_path(name) for name in old_files if name not in in_use),
        ]

    def _lasting(
        self, files: list[_CompactedFile], uncompacted: list[str], target_rows: int
    ) -> list[_CompactedFile]:
        """Return the longest prefix of files unaffected by uncompacted slices and at least half full on average."""
        if not files:
            return []
        (min_new_day,) = self._rows([], uncompacted).selectExpr(f"min({_DAY})").first()

        def is_unaffected(file: _CompactedFile) -> bool:
            return (min_new_day is None or file.last_day <= min_new_day) and set(
                file.slices
            ).isdisjoint(uncompacted)

        running_totals = accumulate(
            (file.row_count for file in takewhile(is_unaffected, files)), initial=0
        )
        return files[
            : max(
                num_files
                for num_files, num_rows in enumerate(running_totals)
                if 2 * num_rows >= num_files * target_rows
            )
        ]

    def _write_verified(
        self, rows: DataFrame, version: int, target_rows: int
    ) -> list[_CompactedFile]:
        """Write and verify rows without committing, and return file stats. Row ids spread skewed dates across tasks."""
        output_dir, (row_count, revenue) = (
            self._merged_path(f"v{version}"),
            rows.selectExpr(*_TOTALS).first(),
        )
        num_partitions = min(
            max(row_count // target_rows, 1), estimate_required_partitions(rows)
        )
        partitioned_df = rows.withColumn(
            "_row", F.monotonically_increasing_id()
        ).repartitionByRange(num_partitions, "date_id", "_row")
        writer = self._writer(
            partitioned_df.drop("_row").sortWithinPartitions("date_id")
        )
        writer.option(COMMIT_MARKER_OPTION, False).option(
            "maxRecordsPerFile", target_rows
        ).parquet(output_dir)

        written_df = self._scan(escape_glob(output_dir), dict(rows.dtypes))
        stats_exprs = (
            f"min({_DAY}) AS first_day",
            f"max({_DAY}) AS last_day",
            f"collect_set({SLICE_COLUMN}) AS slices",
        )
        by_file = written_df.groupBy(
            F.expr(f"concat('v{version}/', _metadata.file_name) AS name")
        )
        files = by_file.agg(*map(F.expr, _TOTALS + stats_exprs)).collect()
        if (
            sum(file.row_count for file in files),
            sum(file.revenue for file in files),
        ) != (row_count, revenue):
            raise RuntimeError(
                f"The files in {output_dir} differ from their source, and were not put in its place."
            )
        return sorted(
            _CompactedFile(
                file.first_day, file.last_day, file.name, file.row_count, file.slices
            )
            for file in files
        )

    def _current_rows(self, extra: Schema | None = None) -> DataFrame:
        return self._rows(self._files(), self._loose_slices(), extra)

    def _rows(
        self,
        files: list[_CompactedFile],
        uncompacted: list[str],
        extra: Schema | None = None,
    ) -> DataFrame:
        """Union the uncompacted slices with all other slices in the compacted files, including file metadata."""
        read_schema = self.schema | (extra or {}) | {SLICE_COLUMN: "string"}

        def scan(paths: list[str], **options: str) -> DataFrame:
            if not paths:
                return create_empty_df(self.spark, read_schema | FILE_METADATA_SCHEMA)
            reader = self.spark.read.schema(to_ddl(read_schema)).options(**options)
            return reader.parquet(*map(escape_glob, paths)).selectExpr(
                "*", *FILE_METADATA_EXPRS
            )

        compacted_df = scan([self._merged_path(file.name) for file in files]).filter(
            ~F.col(SLICE_COLUMN).isin(uncompacted)
        )
        return union_all(
            [
                compacted_df,
                scan([*map(self._slice_path, uncompacted)], basePath=self.path),
            ]
        )

    def _loose_slices(self) -> list[str]:
        """Return the uncompacted slices, which are still read from their own directories."""
        version = self._version()
        return [
            name
            for name in super().slices()
            if not is_file(self.spark, self._mark_path(name, version))
        ]

    def _files(self) -> list[_CompactedFile]:
        manifest_json = read_text(
            self.spark, self._merged_path(f"v{self._version()}/{_LISTING}")
        )
        return [_CompactedFile(**entry) for entry in json.loads(manifest_json or "[]")]

    def _version(self) -> int:
        versions = sorted(self._started_versions(), reverse=True)
        return next(
            (
                version
                for version in versions
                if is_committed(self.spark, self._merged_path(f"v{version}"))
            ),
            0,
        )

    def _started_versions(self) -> list[int]:
        return [
            int(suffix)
            for suffix in list_name_suffixes(self.spark, self._merged_path(""), "v")
            if suffix.isdigit()
        ]

    def _merged_path(self, name: str) -> str:
        return f"{self.path}/_compacted/{name}"

    def _mark_path(self, name: str, version: int) -> str:
        return f"{self._slice_path(name)}/_merged_into_v{version}"
