"""SCD Type 2 star schema: each sale references the branch and dealer names in effect on its booking date.

In addition to the four surrogate keys, the fact table has a branch version key and a dealer version key. Each load
records the dates on which each member name was observed. These dates are reread only for members with late-arriving
rows, and only facts on dates whose version changed are remapped.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.dimensions import get_canonical_keys, prefilter_dimension
from starload.operators.facts import Dimensions, lookup_surrogate_keys
from starload.operators.joins import lookup_as_of, lookup_each, sparse_lookup, union_all
from starload.operators.ranking import with_row_numbers
from starload.operators.sizing import estimate_required_partitions
from starload.parallel import for_each_in_parallel
from starload.plans.dimensions import add_missing_members
from starload.plans.replay import load_numbers
from starload.schema import (
    BRANCH,
    DATE,
    DEALER,
    FACT_KEYS,
    ID_COLUMNS,
    MODEL,
    Dimension,
)
from starload.scratch import materialize
from starload.sources.partitioned import BucketedTable, FactTable
from starload.sources.tables import SLICE_COLUMN, SlicedFolder
from starload.sources.warehouse import Warehouse

VERSION_KEYS = {
    dimension: f"{dimension.name}_version_key" for dimension in (BRANCH, DEALER)
}
_BIGINT_COLUMNS = ("revenue", "units_sold", *FACT_KEYS, *VERSION_KEYS.values())
HISTORY_FACT_SCHEMA = dict.fromkeys(_BIGINT_COLUMNS, "bigint") | {"load_no": "int"}

# Date arrays compress better than their exploded rows by roughly this factor.
_DAY_LIST_GROWTH = 4


class _VersionUpdate(NamedTuple):
    """A load's names and dates (``seen``), and the earlier dates whose version changed (``moves``, or ``None``)."""

    seen: DataFrame
    moves: DataFrame | None


def get_history_fact_table(warehouse: Warehouse) -> FactTable:
    """Return the history fact table, which has one row per sale."""
    return FactTable(
        warehouse.layer("gold"),
        "factsales_history",
        HISTORY_FACT_SCHEMA,
        warehouse.layout.block_days,
    )


def get_member_versions_table(
    warehouse: Warehouse, dimension: Dimension
) -> BucketedTable:
    """Return the table of member name versions, each valid for the date id range ``[valid_from, valid_to)``.

    A version keeps its key as long as its member id and ``valid_from`` are unchanged.
    """
    string_columns = dict.fromkeys(
        [*dimension.member_columns, "valid_from", "valid_to"], "string"
    )
    table_name = f"{dimension.table}_versions"
    schema = {VERSION_KEYS[dimension]: "bigint"} | string_columns
    return BucketedTable(
        warehouse.layer("gold"),
        table_name,
        schema,
        [dimension.id],
        warehouse.layout.buckets,
    )


def load_history(warehouse: Warehouse, silver: DataFrame) -> None:
    """Apply the silver rows one load at a time, in ``load_no`` order."""
    for load_no in load_numbers(silver):
        apply_load(warehouse, load_no, silver.filter(F.col("load_no") == load_no))


def apply_load(warehouse: Warehouse, load_no: int, silver: DataFrame) -> None:
    """Apply one load to the version tables and then the fact table, replacing any rows with the same ``load_no``.

    The observed dates are written last, so a retry can still detect which facts need remapping.
    """
    spark = warehouse.spark
    dimensions = add_missing_members(warehouse, silver)
    results = for_each_in_parallel(
        spark,
        lambda d: _update_versions(warehouse, d, silver, dimensions),
        VERSION_KEYS,
    )
    updates = dict(zip(VERSION_KEYS, results, strict=True))
    remappings = {
        dimension: update.moves
        for dimension, update in updates.items()
        if update.moves is not None
    }

    sales = lookup_surrogate_keys(
        silver.select(*ID_COLUMNS, "revenue", "units_sold"),
        {d: dimensions[d] for d in (MODEL, DATE)},
    )
    timelines = {
        d.id: _build_key_timeline(warehouse, d, dimensions[d], silver)
        for d in (DEALER, BRANCH)
    }
    new_facts = lookup_as_of(sales, timelines, DATE.id).withColumn(
        "load_no", F.lit(load_no)
    )

    def remap_and_append(existing: DataFrame) -> DataFrame:
        facts = existing.filter(F.col("load_no") != load_no)
        for dimension, remapping in remappings.items():
            version_key = VERSION_KEYS[dimension]
            join_keys = [dimension.key, DATE.key]
            joined = sparse_lookup(
                facts,
                remapping.select(*join_keys, F.col(version_key).alias("now")),
                join_keys,
            )
            facts = joined.withColumn(version_key, F.coalesce("now", version_key)).drop(
                "now"
            )
        return facts.unionByName(new_facts.select(*HISTORY_FACT_SCHEMA))

    date_keys = union_all(df.select(DATE.key) for df in [sales, *remappings.values()])
    get_history_fact_table(warehouse).revise(date_keys, remap_and_append)

    def write_name_dates(dimension: Dimension) -> None:
        table = _get_name_dates_table(warehouse, dimension)
        table.replace_slice(table.next_name("run"), updates[dimension].seen)

    for_each_in_parallel(spark, write_name_dates, updates)


def get_point_in_time_sales(warehouse: Warehouse) -> DataFrame:
    """Return each sale in the history fact table with its ids, the names as of its date and their validity periods."""
    members = {
        d: df.select(d.key, d.id) for d, df in warehouse.read_dimensions().items()
    }
    facts = get_history_fact_table(warehouse).read()
    lookup_tables = {}
    dimension_columns = []
    for dimension, version_key in VERSION_KEYS.items():
        validity_columns = {
            column: f"{dimension.name}_{column}"
            for column in ("valid_from", "valid_to")
        }
        versions = (
            get_member_versions_table(warehouse, dimension)
            .read()
            .withColumnsRenamed(validity_columns)
        )
        # Versions include the member id, so one join suffices: to the version, or to the member if the sale has none.
        join_key = F.coalesce(F.col(version_key) * 2, F.col(dimension.key) * 2 + 1)
        lookup_tables[dimension] = (
            union_all([versions, members[dimension]])
            .withColumn(dimension.key, join_key)
            .drop(version_key)
        )
        facts = facts.withColumn(dimension.key, join_key)
        dimension_columns += [*dimension.member_columns, *validity_columns.values()]
    sales = lookup_each(
        facts,
        {
            d.key: lookup_tables.get(d, members[d])
            for d in (DEALER, BRANCH, MODEL, DATE)
        },
    )
    return sales.select(*dimension_columns, MODEL.id, DATE.id, "revenue", "units_sold")


def _get_name_dates_table(warehouse: Warehouse, dimension: Dimension) -> SlicedFolder:
    """Return the table of sale date ids and their maximum per run, member and name, including null names."""
    schema = dict.fromkeys(dimension.member_columns, "string") | {
        "days": "array<string>",
        "last_day": "string",
    }
    return SlicedFolder(
        warehouse.layer("silver"), f"{dimension.attribute}_days", schema
    )


def _build_key_timeline(
    warehouse: Warehouse, dimension: Dimension, members: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build the as-of lookup: an undated row with each member's key, plus a row with both keys at each version start."""
    member_keys = get_canonical_keys(
        prefilter_dimension(
            members.select(dimension.id, dimension.key), sales, dimension
        ),
        dimension,
    )
    versions = prefilter_dimension(
        get_member_versions_table(warehouse, dimension).read(), sales, dimension
    )
    version_starts = versions.select(
        dimension.id, F.col("valid_from").alias(DATE.id), VERSION_KEYS[dimension]
    )
    return union_all([member_keys, version_starts.join(member_keys, dimension.id)])


def _update_versions(
    warehouse: Warehouse, dimension: Dimension, sales: DataFrame, dimensions: Dimensions
) -> _VersionUpdate:
    """Update the stored versions of the members referenced by ``sales``.

    Existing versions suffice for rows after the last stored date. Late-arriving rows need the member's full date history.
    """
    version_key = VERSION_KEYS[dimension]
    version_columns = [dimension.id, "valid_from"]
    table = get_member_versions_table(warehouse, dimension)
    history = _get_name_dates_table(warehouse, dimension).read().drop(SLICE_COLUMN)
    by_name = sales.dropna(subset=[dimension.id, DATE.id]).groupBy(
        *dimension.member_columns
    )
    date_arrays = by_name.agg(F.sort_array(F.collect_set(DATE.id)).alias("days"))
    name_dates = materialize(date_arrays.withColumn("last_day", F.array_max("days")))
    if not (buckets := table.buckets_of(name_dates)):
        return _VersionUpdate(name_dates, None)

    existing_versions = table.read(buckets).select(
        *dimension.member_columns, F.array("valid_from").alias("days"), version_key
    )
    observations = [name_dates.withColumn("earlier", F.lit(False)), existing_versions]
    if max_date_row := history.select("last_day").orderBy(F.desc("last_day")).first():
        late_members = materialize(
            name_dates.filter(F.array_min("days") <= max_date_row[0])
            .select(dimension.id)
            .distinct()
        )
        observations.append(
            history.join(late_members, dimension.id, "left_semi").withColumn(
                "earlier", F.lit(True)
            )
        )
    change_dates = materialize(
        _find_version_change_dates(union_all(observations).drop("last_day"), dimension)
    )

    versions = change_dates.filter("starts").select(*table.schema)
    max_key = table.read().agg(F.max(version_key)).first()[0] or 0
    new_versions = with_row_numbers(
        versions.filter(F.isnull(version_key)),
        version_columns,
        version_key,
        after=max_key,
    )
    versions = versions.filter(F.isnotnull(version_key)).unionByName(new_versions)
    table.rewrite(buckets, lambda _: versions)

    remapped_dates = change_dates.filter("moved").select(*version_columns, DATE.id)
    if remapped_dates.isEmpty():
        return _VersionUpdate(name_dates, None)
    keyed_dates = lookup_surrogate_keys(
        materialize(remapped_dates), {d: dimensions[d] for d in (dimension, DATE)}
    )
    return _VersionUpdate(
        name_dates,
        materialize(
            keyed_dates.join(versions, version_columns).select(
                dimension.key, DATE.key, version_key
            )
        ),
    )


def _find_version_change_dates(
    name_dates: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the dates that begin a version (``starts``) and the ``earlier`` dates whose ``valid_from`` changed (``moved``).

    The date arrays are shuffled once, before being exploded. Each member's window has at most one row per date.
    """
    version_key = VERSION_KEYS[dimension]
    name_column = dimension.attribute
    by_member = name_dates.repartition(
        estimate_required_partitions(name_dates, _DAY_LIST_GROWTH), dimension.id
    )
    daily_names = (
        by_member.withColumn(DATE.id, F.explode("days"))
        .groupBy(dimension.id, DATE.id)
        .agg(
            F.max(name_column).alias(name_column),
            F.max(F.when(F.col("earlier"), F.col(name_column))).alias("earlier_name"),
            F.bool_or("earlier").alias("earlier"),
            F.max(version_key).alias(version_key),
        )
    )
    member_window = Window.partitionBy(dimension.id).orderBy(DATE.id)

    def last_non_null(value: Column, frame_end: int) -> Column:
        return F.last(value, ignorenulls=True).over(
            member_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def version_start_date(name: Column) -> Column:
        return F.when(
            name.isNotNull() & ~name.eqNullSafe(last_non_null(name, -1)), F.col(DATE.id)
        )

    with_starts = daily_names.withColumns(
        {
            "start": version_start_date(F.col(name_column)),
            "earlier_start": version_start_date(F.col("earlier_name")),
        }
    )
    with_valid_from = with_starts.withColumns(
        {
            "valid_from": last_non_null(F.col("start"), 0),
            "earlier_from": last_non_null(F.col("earlier_start"), 0),
        }
    )
    flags = {
        "starts": F.isnotnull("start"),
        "moved": F.expr("earlier AND NOT valid_from <=> earlier_from"),
    }
    changes = with_valid_from.withColumns(flags).filter("starts OR moved")
    valid_to = F.lead("start").over(
        Window.partitionBy(dimension.id, "starts").orderBy(DATE.id)
    )
    return changes.select(
        *dimension.member_columns,
        version_key,
        DATE.id,
        "valid_from",
        valid_to.alias("valid_to"),
        *flags,
    )
