"""Dimension operators: resolve member attributes, assign surrogate keys and upsert members."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.sales import parse_booking_day, format_date_id
from starload.operators.joins import lookup, union_all
from starload.operators.ranking import with_row_numbers
from starload.operators.sizing import fits_broadcast
from starload.schema import DIMENSIONS, UNKNOWN_KEY, Dimension


def preaggregate_latest(sales: DataFrame, *columns: str) -> DataFrame:
    """Pre-aggregate sales to a few rows per combination of ``columns``, one of which has its maximum ``date_id``.

    ``rows`` counts the sales behind each row. Spark needs a sort aggregate for a string maximum, but can use a hash
    aggregate for a numeric one. Well-formed date ids are therefore compared as numbers; every other id keeps a row.
    """
    with_day = sales.withColumn("day", parse_booking_day())
    aggregated = with_day.groupBy(
        *columns, F.expr("IF(day IS NULL, date_id, NULL) AS irregular")
    ).agg(F.max("day").alias("day"), F.count("*").alias("rows"))
    return aggregated.select(
        *columns,
        F.coalesce("irregular", format_date_id(F.col("day"))).alias("date_id"),
        "rows",
    )


def get_latest_names(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the ``date_id`` and name from the latest sale of each non-null id.

    Ties go to the greatest name, with nulls lowest. The result keeps the input column names, so it can be
    unioned with later sales and aggregated again.
    """
    latest = F.max(F.struct("date_id", dimension.attribute)).alias("newest")
    names = preaggregate_latest(
        sales.filter(F.isnotnull(dimension.id)), *dimension.member_columns
    )
    return names.groupBy(dimension.id).agg(latest).select(dimension.id, "newest.*")


def extract_members(silver: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per non-null id in silver, with the attribute that an SCD Type 1 load would store."""
    if dimension.renamable:
        return get_latest_names(silver, dimension).select(*dimension.member_columns)
    return (
        silver.select(*dimension.member_columns)
        .filter(F.isnotnull(dimension.id))
        .distinct()
    )


def prefilter_dimension(
    stored: DataFrame, incoming: DataFrame, dimension: Dimension
) -> DataFrame:
    """Filter the stored rows to the ids in ``incoming``, to avoid shuffling a large dimension for a small batch.

    The filter is skipped when it would not help, so the result may contain other ids too.
    """
    ids = incoming.select(dimension.id).distinct()
    if fits_broadcast(stored) or not fits_broadcast(ids):
        return stored
    return stored.join(ids, dimension.id, "left_semi")


def find_new_members(
    stored: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members whose id is not in the stored dimension."""
    return (
        _flag_existing_members(stored, members, dimension)
        .filter("known IS NULL")
        .drop("known")
    )


def match_members(
    stored: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Left-join members to the stored rows by id, as an ``incoming`` struct that is null for unmatched rows."""
    incoming = members.select(
        dimension.id, F.struct(*dimension.member_columns).alias("incoming")
    )
    return lookup(stored, incoming, [dimension.id])


def greatest_key(stored: DataFrame, dimension: Dimension) -> int:
    """Return the maximum surrogate key in use, or 0 for an empty dimension."""
    max_key_row = stored.select(dimension.key).orderBy(F.desc(dimension.key)).first()
    return max_key_row[0] if max_key_row else 0


def assign_surrogate_keys(
    members: DataFrame, dimension: Dimension, after: int
) -> DataFrame:
    """Assign consecutive surrogate keys in id order. The assignment is deterministic for a given set of members."""
    return with_row_numbers(members, [dimension.id], dimension.key, after)


def find_changed_members(
    stored: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members to upsert: new ones (``is_new``) and those whose attribute differs from a stored row."""
    attribute = dimension.attribute or "string(NULL)"
    stored_stats = F.expr(
        f"struct(min({attribute}) AS least, max({attribute}) AS greatest, some({attribute} IS NULL) AS has_null) AS held"
    )
    stored_by_id = (
        prefilter_dimension(stored, members, dimension)
        .groupBy(dimension.id)
        .agg(stored_stats)
    )
    is_changed = f"NOT held <=> struct({attribute} AS least, {attribute} AS greatest, {attribute} IS NULL AS has_null)"
    changed_members = members.join(stored_by_id, dimension.id, "left").filter(
        is_changed
    )
    return changed_members.selectExpr(
        *dimension.member_columns, "held IS NULL AS is_new"
    )


def update_members(
    stored: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Overwrite the attribute of matched stored rows, even with null. Keys and other columns are unchanged."""
    new_value = F.expr(
        f"IF(incoming IS NULL, {dimension.attribute}, incoming.{dimension.attribute})"
    )
    return (
        match_members(stored, members, dimension)
        .withColumn(dimension.attribute, new_value)
        .drop("incoming")
    )


def describe_upsert(
    before: DataFrame, after: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the post-upsert rows with their ``stored_key`` (null for new members) and ``outcome``."""
    previous = before.select(
        dimension.key,
        F.col(dimension.key).alias("stored_key"),
        member_value(dimension).alias("stored_value"),
    )
    outcome = (
        F.when(F.col("stored_key").isNull(), "inserted")
        .when(member_value(dimension).eqNullSafe(F.col("stored_value")), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, dimension.key, "left").select(
        *dimension.member_columns, dimension.key, "stored_key", outcome.alias("outcome")
    )


def with_unknown_member(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Append the unknown member: a row with the unknown key and nulls in all other columns."""
    return union_all(
        [stored, stored.sparkSession.sql(f"SELECT {UNKNOWN_KEY}L AS {dimension.key}")]
    )


def get_canonical_keys(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one surrogate key per non-null id, taking the smallest if the id is duplicated."""
    rows_with_id = stored.filter(F.isnotnull(dimension.id))
    return rows_with_id.groupBy(dimension.id).agg(
        F.min(dimension.key).alias(dimension.key)
    )


def find_duplicate_keys(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each duplicate row's ``removed_key`` to its ``surviving_key``. Rows with a null id map to null."""
    canonical_keys = get_canonical_keys(stored, dimension).withColumnRenamed(
        dimension.key, "surviving_key"
    )
    return (
        lookup(
            stored.select(dimension.id, F.col(dimension.key).alias("removed_key")),
            canonical_keys,
            [dimension.id],
        )
        .filter("removed_key IS DISTINCT FROM surviving_key")
        .select("removed_key", "surviving_key")
    )


def member_value(dimension: Dimension) -> Column:
    """Return the dimension's attribute column, or a null string if it has none."""
    return (
        F.col(dimension.attribute)
        if dimension.attribute
        else F.lit(None).cast("string")
    )


def member_label_columns(dimension: Dimension) -> list[Column]:
    """Return the ``dimension`` and ``member_id`` columns, which identify a member across dimensions."""
    return [
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.id).alias("member_id"),
    ]


def unpivot_members(
    silver: DataFrame,
    *passthrough_cols: str,
    dimensions: Iterable[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Unpivot to one row per sale and dimension, so all dimensions can be processed in a single pass.

    Each row has ``dimension``, ``member_id``, ``member_value`` and the passthrough columns.
    """
    member_structs = [
        F.struct(*member_label_columns(d), member_value(d).alias("member_value"))
        for d in dimensions
    ]
    return silver.select(F.inline(F.array(*member_structs)), *passthrough_cols)


def _flag_existing_members(
    stored: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add a ``known`` flag that is null for new ids.

    Uses a left join because Spark would push an anti-join below the aggregate, onto the skewed sales.
    """
    existing_ids = prefilter_dimension(
        stored.selectExpr(dimension.id, "true AS known"), members, dimension
    ).distinct()
    return members.join(existing_ids, dimension.id, "left")
