"""Reserved surrogate keys, which are absent from the dimensions but must not be assigned to new members."""

from pyspark.sql import functions as F

from starload.schema import Dimension
from starload.sources.tables import SlicedFolder, VersionedTable
from starload.sources.warehouse import Warehouse

KEY_MAP_SCHEMA = {
    "dimension": "string",
    "removed_key": "bigint",
    "surviving_key": "bigint",
}

# Keys at or above this value are sentinels such as "unknown". Key generation never reaches them and cannot resume from them.
MIN_SENTINEL_KEY = 2**63 - 2**48


def removed_keys(warehouse: Warehouse) -> VersionedTable:
    """Return the table that maps each key removed by a dimension repair to its surviving key."""
    return VersionedTable(warehouse.layer("gold"), "removed_keys", KEY_MAP_SCHEMA)


def get_max_reserved_key(warehouse: Warehouse, dimension: Dimension) -> int:
    """Return the maximum reserved key, or 0 if none. New keys must exceed it even if the dimension's maximum is lower."""
    return max(
        _get_max_inherited_key(warehouse, dimension),
        _get_max_removed_key(warehouse, dimension),
        0,
    )


def _get_max_inherited_key(warehouse: Warehouse, dimension: Dimension) -> int:
    """Return the maximum non-sentinel key in an inherited fact table, scanning it once and caching the result.

    The table may contain orphaned foreign keys. Reusing one would attribute its sales to the new member.
    """
    cache = SlicedFolder(
        warehouse.layer("control"), "inherited_keys", {"greatest_key": "bigint"}
    )
    if not cache.has_slice(dimension.name):
        if not warehouse.fact.inherited:
            return 0
        facts = warehouse.fact.read().filter(F.col(dimension.key) < MIN_SENTINEL_KEY)
        cache.replace_slice(
            dimension.name, facts.agg(F.max(dimension.key).alias("greatest_key"))
        )
    return cache.read_slice(dimension.name).first()[0] or 0


def _get_max_removed_key(warehouse: Warehouse, dimension: Dimension) -> int:
    """Return the maximum removed key. Earlier exports may still use removed keys, so their mappings must stay valid."""
    key_map = removed_keys(warehouse)
    if not key_map.exists():
        return 0
    return (
        key_map.read()
        .filter(F.col("dimension") == dimension.name)
        .agg(F.max("removed_key"))
        .first()[0]
        or 0
    )
