"""Change data feed of all dimension inserts and updates, for keeping downstream replicas in sync."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.dimensions import (
    find_changed_members,
    match_members,
    member_label_columns,
    member_value,
    assign_surrogate_keys,
)
from starload.operators.joins import union_all
from starload.parallel import for_each_in_parallel
from starload.plans.dimensions import (
    get_last_assigned_key,
    resolve_latest_members,
    write_changes,
)
from starload.plans.replay import load_numbers
from starload.schema import DIMENSIONS, Dimension
from starload.scratch import materialize
from starload.sources.tables import SlicedFolder
from starload.sources.warehouse import Warehouse

CHANGE = {
    "load_no": "int",
    "dimension": "string",
    "member_id": "string",
    "member_key": "bigint",
    "change_type": "string",
    "old_value": "string",
    "new_value": "string",
}


def get_change_feed(warehouse: Warehouse) -> SlicedFolder:
    """Return the change feed: one row per load and changed dimension row, in one slice per dimension and load."""
    return SlicedFolder(warehouse.layer("gold"), "dimension_changes", CHANGE)


def upsert_loads(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Upsert silver rows one load at a time, in ``load_no`` order, and return the stored change feed."""
    for load_no in load_numbers(silver):
        upsert_load(warehouse, load_no, silver.filter(F.col("load_no") == load_no))
    return get_change_feed(warehouse).read().select(*CHANGE)


def upsert_load(warehouse: Warehouse, load_no: int, silver: DataFrame) -> None:
    """Upsert one load into the four dimensions and record its changes. Late-arriving rows never restore an old name.

    The feed is written first and then applied to the dimension, so an interrupted run loses no entries. Replaying
    a load is a no-op, unless it is the latest load and its changes have not yet been applied to the dimension.
    """
    feed = get_change_feed(warehouse)

    def upsert(dimension: Dimension) -> None:
        slice_name = f"{dimension.name}-{load_no}"
        is_new_load = not feed.has_slice(slice_name)
        if is_new_load:
            entries = _entries(
                warehouse,
                dimension,
                resolve_latest_members(warehouse, dimension, silver),
            )
            feed.replace_slice(
                slice_name,
                entries.withColumn("load_no", F.lit(load_no)).select(*CHANGE),
            )
        if is_new_load or load_no == feed.last_number(dimension.name):
            _apply_changes(warehouse, dimension, feed.read_slice(slice_name))

    for_each_in_parallel(warehouse.spark, upsert, DIMENSIONS)


def _entries(
    warehouse: Warehouse, dimension: Dimension, members: DataFrame
) -> DataFrame:
    stored = warehouse.dimension(dimension).read()
    changes = materialize(find_changed_members(stored, members, dimension))
    id_columns = [
        *member_label_columns(dimension),
        F.col(dimension.key).alias("member_key"),
    ]
    value = member_value(dimension)

    new_members = assign_surrogate_keys(
        changes.filter("is_new"),
        dimension,
        get_last_assigned_key(warehouse, dimension, stored),
    )
    inserts = new_members.select(
        *id_columns, F.lit("insert").alias("change_type"), value.alias("new_value")
    )
    matched = match_members(stored, changes.filter("NOT is_new"), dimension).filter(
        "incoming IS NOT NULL"
    )
    incoming_value = (
        F.col("incoming")[dimension.attribute] if dimension.attribute else value
    )
    updates = matched.select(
        *id_columns, value.alias("old_value"), incoming_value.alias("new_value")
    )
    return union_all(
        [
            inserts,
            updates.filter("NOT old_value <=> new_value").withColumn(
                "change_type", F.lit("update")
            ),
        ]
    )


def _apply_changes(
    warehouse: Warehouse, dimension: Dimension, entries: DataFrame
) -> None:
    """Apply the feed entries that are not yet reflected in the dimension."""
    table = warehouse.dimension(dimension)
    column_mapping = dict(
        zip(["member_key", "member_id", "new_value"], dimension.schema, strict=False)
    )
    keyed_members = entries.withColumnsRenamed(column_mapping).select(*dimension.schema)
    members = keyed_members.drop(dimension.key).distinct()
    pending = materialize(
        find_changed_members(
            table.read(table.buckets_of(keyed_members)), members, dimension
        )
    )
    write_changes(
        table,
        dimension,
        pending,
        lambda new_members: keyed_members.join(new_members, dimension.id, "left_semi"),
    )
