"""Upsert and enrich the stored dimension tables."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.dimensions import (
    find_changed_members,
    greatest_key,
    get_latest_names,
    find_new_members,
    update_members,
    extract_members,
    assign_surrogate_keys,
    with_unknown_member,
)
from starload.operators.enrichment import (
    build_name_history,
    with_calendar,
    with_product,
)
from starload.operators.joins import lookup, union_all
from starload.operators.sizing import fits_broadcast
from starload.parallel import for_each_in_parallel, run_in_parallel
from starload.plans.reserved_keys import get_max_reserved_key
from starload.schema import DATE, DIMENSIONS, MODEL, UNKNOWN_KEY, Dimension
from starload.scratch import materialize
from starload.sources.partitioned import BucketedTable, Transform
from starload.sources.tables import VersionedTable
from starload.sources.warehouse import Warehouse


def upsert_dimension(
    warehouse: Warehouse, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Upsert ``members`` (one row per id) into an SCD Type 1 dimension and return the stored dimension.

    Existing ids take the incoming attribute, even if it is null. New ids get the next surrogate keys, and no rows
    are deleted. Only buckets with changes are rewritten. A missing table is treated as empty and created.
    """
    spark = warehouse.spark
    table = warehouse.dimension(dimension)
    if not table.exists():
        keyed_members = assign_surrogate_keys(
            members, dimension, after=get_max_reserved_key(warehouse, dimension)
        )
        return table.publish(keyed_members.select(*dimension.schema))
    stored = table.read()
    changes, last_key = run_in_parallel(
        spark,
        lambda: materialize(find_changed_members(stored, members, dimension), spark),
        lambda: get_last_assigned_key(warehouse, dimension, stored),
    )
    return write_changes(
        table,
        dimension,
        changes,
        lambda new_members: assign_surrogate_keys(new_members, dimension, last_key),
    )


def get_last_assigned_key(
    warehouse: Warehouse, dimension: Dimension, stored: DataFrame
) -> int:
    """Return the highest stored or reserved surrogate key. New members are numbered after it."""
    return max(
        greatest_key(stored, dimension), get_max_reserved_key(warehouse, dimension)
    )


def write_changes(
    table: BucketedTable,
    dimension: Dimension,
    changes: DataFrame,
    assign_keys: Transform,
) -> DataFrame:
    """Apply materialized ``find_changed_members`` output to the affected buckets and return the stored dimension."""
    bucket_changes = changes.select(table.partition(), "is_new").distinct().collect()
    has_updates = not all(row["is_new"] for row in bucket_changes)
    inserts = (
        [assign_keys(changes.filter("is_new").drop("is_new"))]
        if any(row["is_new"] for row in bucket_changes)
        else []
    )

    def merge_changes(stored: DataFrame) -> DataFrame:
        existing = (
            update_members(stored, changes.filter("NOT is_new"), dimension)
            if has_updates
            else stored
        )
        return union_all([existing, *inserts])

    return (
        table.rewrite({bucket for bucket, _ in bucket_changes}, merge_changes)
        if bucket_changes
        else table.read()
    )


def upsert_dimensions(
    warehouse: Warehouse,
    get_members: Callable[[Dimension], DataFrame],
    dimensions: Iterable[Dimension] = DIMENSIONS,
) -> dict[Dimension, DataFrame]:
    """Upsert the dimensions in parallel and return the stored tables once all have succeeded."""
    dimensions = list(dimensions)
    stored = for_each_in_parallel(
        warehouse.spark,
        lambda d: upsert_dimension(warehouse, d, get_members(d)),
        dimensions,
    )
    return dict(zip(dimensions, stored, strict=True))


def load_dimensions(
    warehouse: Warehouse,
    silver: DataFrame,
    dimensions: Iterable[Dimension] = DIMENSIONS,
) -> dict[Dimension, DataFrame]:
    """Upsert the members extracted from silver rows and return the stored dimensions."""
    return upsert_dimensions(
        warehouse, lambda dimension: extract_members(silver, dimension), dimensions
    )


def add_missing_members(
    warehouse: Warehouse, silver: DataFrame
) -> dict[Dimension, DataFrame]:
    """Insert-only version of ``load_dimensions``, for rows that may be older than the stored members."""
    stored = warehouse.read_dimensions()
    return upsert_dimensions(
        warehouse, lambda d: find_new_members(stored[d], extract_members(silver, d), d)
    )


def refresh_members(
    warehouse: Warehouse, affected_rows: DataFrame, silver: DataFrame
) -> dict[Dimension, DataFrame]:
    """Upsert only the members in the materialized ``affected_rows``, resolving attributes from all of ``silver``."""

    def get_affected_members(dimension: Dimension) -> DataFrame:
        ids = materialize(affected_rows.select(dimension.id).distinct())
        if not fits_broadcast(ids):
            # Aggregate before joining, so the shuffle carries one row per member and name instead of one per sale.
            return extract_members(silver, dimension).join(ids, dimension.id)
        member_sales = lookup(
            silver.select(DATE.id, *dimension.member_columns),
            ids,
            [dimension.id],
            "left_semi",
        )
        return extract_members(member_sales, dimension)

    return upsert_dimensions(
        warehouse,
        lambda d: (
            get_affected_members(d)
            if d.renamable
            else extract_members(affected_rows, d)
        ),
    )


def resolve_latest_members(
    warehouse: Warehouse, dimension: Dimension, silver: DataFrame
) -> DataFrame:
    """Return a batch's members with their latest names across all batches so far, regardless of arrival order.

    The latest names and their dates are persisted in a state table. Replaying a batch is a no-op.
    """
    if not dimension.renamable:
        return extract_members(silver, dimension)
    schema = dict.fromkeys([dimension.id, DATE.id, dimension.attribute], "string")
    table_name = f"latest_{dimension.attribute}"
    buckets = warehouse.layout.buckets
    state_table = BucketedTable(
        warehouse.layer("silver"), table_name, schema, [dimension.id], buckets
    )
    latest_names = materialize(get_latest_names(silver, dimension), warehouse.spark)
    if state_table.exists():
        stored_names = state_table.read(state_table.buckets_of(latest_names)).join(
            latest_names, dimension.id, "left_semi"
        )
        latest_names = materialize(
            get_latest_names(stored_names.unionByName(latest_names), dimension)
        )
    state_table.upsert(latest_names)
    return latest_names.select(*dimension.member_columns)


def add_unknown_members(warehouse: Warehouse) -> None:
    """Add the unknown member to every dimension that lacks it, so facts with unmatched ids can reference it."""

    def add_if_missing(dimension: Dimension) -> None:
        table = warehouse.dimension(dimension)
        stored = table.read()
        if stored.filter(F.col(dimension.key) == UNKNOWN_KEY).isEmpty():
            table.publish(with_unknown_member(stored, dimension))

    for_each_in_parallel(warehouse.spark, add_if_missing, DIMENSIONS)


def add_calendar(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Add or refresh the calendar attributes of the date dimension, and return the stored table."""
    table = warehouse.dimension(DATE)
    return table.publish(with_calendar(table.read(), sales))


def add_product_names(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Add or refresh the product name in the model dimension, and return the stored table."""
    table = warehouse.dimension(MODEL)
    return table.publish(with_product(table.read(), sales))


def rebuild_name_history(
    warehouse: Warehouse, dimension: Dimension, sales: DataFrame
) -> DataFrame:
    """Rebuild the history of names that the SCD Type 1 dimension overwrites, and return the stored table."""
    history = build_name_history(sales, dimension)
    table = VersionedTable(
        warehouse.layer("gold"), f"{dimension.attribute}_history", dict(history.dtypes)
    )
    return table.publish(history)
