"""Register Parquet directories as external tables so that the warehouse can be queried with plain SQL."""

import threading
from collections.abc import Mapping
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import SparkSession

from starload.schema import Schema, to_ddl

_COMMENT_PREFIX = "Warehouse layer at "


class _CatalogEntry(NamedTuple):
    location: str
    columns: str


class Layer:
    """A catalog schema and the directory that holds its tables.

    Table metadata is cached, so reading a registered table needs no metastore call.
    An instance can be shared by concurrent jobs.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self.path = path
        self._created = False
        self._entries: dict[str, _CatalogEntry] = {}
        self._lock = threading.Lock()

    def create(self) -> None:
        """Create the schema if it does not exist. Raise if it was created for another path, to avoid taking over its tables."""
        if self._created:
            return
        comment = f"{_COMMENT_PREFIX}{self.path}"
        # Dropping a schema deletes its location, so the location must not be the directory that holds the tables.
        location = _quote_sql_string(f"{self.path}/_managed")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name} COMMENT {_quote_sql_string(comment)} LOCATION {location}"
        )
        existing_comment = self.spark.catalog.getDatabase(self.name).description or ""
        if existing_comment.startswith(_COMMENT_PREFIX) and existing_comment != comment:
            raise ValueError(
                f"The schema {self.name} is taken ({existing_comment}); give the warehouse another name."
            )
        self._created = True

    def drop(self) -> None:
        """Drop the schema and its tables from the catalog, if this instance has used it. Data files are not deleted."""
        with self._lock:
            if self._created:
                self.spark.sql(f"DROP SCHEMA {self.name} CASCADE")
            self._created = False
            self._entries.clear()

    def location_of(self, table: str) -> str | None:
        """Return the table's location, or ``None`` if the table is not registered."""
        with self._lock:
            entry = self._entry(table)
        return entry.location if entry else None

    def register(self, table: str, location: str, schema: Schema) -> None:
        """Create or update an external table over all Parquet files currently under ``location``.

        If the columns are unchanged, the location is updated in a single catalog operation, so the table stays available.
        """
        with self._lock:
            self.create()
            self._replace(table, _CatalogEntry(location, to_ddl(schema)))

    def create_partitioned(
        self, table: str, location: str, schema: Schema, partition_schema: Schema
    ) -> str:
        """Create an empty partitioned external table unless it exists with the same columns, and return its location."""
        with self._lock:
            self.create()
            old_entry = self._entry(table)
            new_entry = _CatalogEntry(location, to_ddl({**schema, **partition_schema}))
            if not old_entry or old_entry.columns != new_entry.columns:
                self._create(
                    table, new_entry, f"PARTITIONED BY ({', '.join(partition_schema)})"
                )
            return self._entries[table].location

    def move_partitions(
        self,
        table: str,
        partition_column: str,
        old_locations: Mapping[str, str],
        new_locations: Mapping[str, str],
    ) -> None:
        """Add, relocate and drop partitions to match ``new_locations``, keyed by partition value. Safe to retry if interrupted."""
        alter_table = f"ALTER TABLE {self.name}.{table}"
        partition_specs = {
            value: f"PARTITION ({partition_column} = {_quote_sql_string(value)})"
            for value in {*old_locations, *new_locations}
        }
        if added := [
            f"{partition_specs[value]} LOCATION {_quote_sql_string(new_locations[value])}"
            for value in new_locations.keys() - old_locations.keys()
        ]:
            self.spark.sql(f"{alter_table} ADD IF NOT EXISTS {' '.join(added)}")
        for value in old_locations.keys() & new_locations.keys():
            if old_locations[value] != new_locations[value]:
                self.spark.sql(
                    f"{alter_table} {partition_specs[value]} SET LOCATION {_quote_sql_string(new_locations[value])}"
                )
        if removed := [
            partition_specs[value]
            for value in old_locations.keys() - new_locations.keys()
        ]:
            self.spark.sql(f"{alter_table} DROP IF EXISTS {', '.join(removed)}")

    def move(self, table: str, location: str) -> None:
        """Change the location of an existing table."""
        with self._lock:
            self._replace(table, self._entry(table)._replace(location=location))

    def forget(self, table: str) -> None:
        """Invalidate the table's cached metadata, since another job may have changed its location."""
        with self._lock:
            self._entries.pop(table, None)

    def _replace(self, table: str, new_entry: _CatalogEntry) -> None:
        qualified_name = f"{self.name}.{table}"
        old_entry = self._entry(table)
        if old_entry == new_entry:
            self.spark.catalog.refreshTable(qualified_name)
        elif old_entry and old_entry.columns == new_entry.columns:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_quote_sql_string(new_entry.location)}"
            )
        else:
            self._create(table, new_entry, "OPTIONS (recursiveFileLookup 'true')")
        self._entries[table] = new_entry

    def _create(self, table: str, new_entry: _CatalogEntry, clause: str) -> None:
        qualified_name = f"{self.name}.{table}"
        if self._entries.pop(table, None):
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({new_entry.columns}) USING parquet {clause} LOCATION {_quote_sql_string(new_entry.location)}"
        )
        self._entries[table] = new_entry

    def _entry(self, table: str) -> _CatalogEntry | None:
        qualified_name = f"{self.name}.{table}"
        if table not in self._entries and self.spark.catalog.tableExists(
            qualified_name
        ):
            describe_rows = [
                row[:2]
                for row in self.spark.sql(
                    f"DESCRIBE TABLE EXTENDED {qualified_name}"
                ).collect()
            ]
            columns = dict(takewhile(all, describe_rows))
            metadata = dict(describe_rows)
            if metadata.get("Type") != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} exists and is not an external table; give the warehouse another name."
                )
            self._entries[table] = _CatalogEntry(metadata["Location"], to_ddl(columns))
        return self._entries.get(table)


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
