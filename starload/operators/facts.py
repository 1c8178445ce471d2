"""Fact operators: map between natural ids and surrogate keys, and merge on the grain (the four dimension keys)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.sales import revenue_per_unit, sum_measures
from starload.operators.dimensions import get_canonical_keys, prefilter_dimension
from starload.operators.joins import lookup, lookup_each, merge_join, union_all
from starload.operators.sizing import estimate_size_bytes
from starload.schema import (
    DATE,
    DIMENSIONS,
    FACT_SCHEMA,
    FACT_KEYS,
    FLAT_SALE_SCHEMA,
    ID_COLUMNS,
    MEASURES_SCHEMA,
    UNKNOWN_KEY,
    Dimension,
)
from starload.scratch import materialize

Dimensions = Mapping[Dimension, DataFrame]

# Null-safe join key: a struct of the four keys, preceded by their hash, which is faster to sort by.
_GRAIN = {
    "grain_hash": f"hash({', '.join(FACT_KEYS)})",
    "grain": f"struct({', '.join(FACT_KEYS)})",
}


def lookup_surrogate_keys(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add each given dimension's surrogate key, null for a null or unknown id. No rows are dropped or duplicated."""
    # Join small dimensions first, so the shuffles for the large ones carry surrogate keys instead of the longer ids.
    sorted_dimensions = sorted(
        dimensions, key=lambda dimension: estimate_size_bytes(dimensions[dimension])
    )
    key_lookups = {
        d.id: get_canonical_keys(
            prefilter_dimension(dimensions[d].select(d.id, d.key), sales, d), d
        )
        for d in sorted_dimensions
    }
    return lookup_each(sales, key_lookups)


def get_date_keys(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the date surrogate keys that these sales map to."""
    return lookup_surrogate_keys(
        sales.select(DATE.id).distinct(), {DATE: dimensions[DATE]}
    ).select(DATE.key)


def lookup_dimension_attributes(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the id and attribute for each surrogate key, or nulls if the key is null or orphaned."""
    return lookup_each(
        facts, {d.key: stored.select(*d.schema) for d, stored in dimensions.items()}
    )


def to_facts(silver: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build one fact per silver row.

    Recomputing ``revenue_per_unit`` is cheaper than reading it and carrying it through the joins.
    """
    keyed_sales = lookup_surrogate_keys(
        silver.select(*ID_COLUMNS, "revenue", "units_sold"), dimensions
    )
    return keyed_sales.withColumn("revenue_per_unit", revenue_per_unit()).select(
        *FACT_SCHEMA
    )


def to_keyed_sales(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each sale's revenue, units and keys. Only sales with a missing key keep their ids, for a later lookup."""
    keyed_sales = lookup_surrogate_keys(
        sales.select(*ID_COLUMNS, "revenue", "units_sold"), dimensions
    )
    has_missing_key = ~has_all_keys()
    return keyed_sales.withColumns(
        {column: F.when(has_missing_key, F.col(column)) for column in ID_COLUMNS}
    )


def denormalize_facts(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Replace each fact's surrogate keys with the dimension ids and attributes."""
    return lookup_dimension_attributes(facts, dimensions).select(*FLAT_SALE_SCHEMA)


def has_all_keys() -> Column:
    return F.expr(" AND ".join(f"{key} IS NOT NULL" for key in FACT_KEYS))


def has_late_arriving_member() -> Column:
    """Return a predicate that is true for keyed sales with an id that is not yet in its dimension."""
    return F.expr(
        " OR ".join(f"({d.id} IS NOT NULL AND {d.key} IS NULL)" for d in DIMENSIONS)
    )


def fill_unknown_keys(facts: DataFrame) -> DataFrame:
    """Replace null keys with the unknown member's key, and count them in ``unknown_keys``."""
    null_key_count = F.expr(" + ".join(f"int({key} IS NULL)" for key in FACT_KEYS))
    return facts.withColumn("unknown_keys", null_key_count).fillna(
        UNKNOWN_KEY, subset=list(FACT_KEYS)
    )


def aggregate_to_grain(facts: DataFrame) -> DataFrame:
    """Aggregate to one fact per grain, with summed measures, ``revenue_per_unit`` and a ``merged_rows`` count."""
    totals = facts.groupBy(*FACT_KEYS).agg(
        *sum_measures(), F.count("*").alias("merged_rows")
    )
    return totals.withColumn("revenue_per_unit", revenue_per_unit()).select(
        *FACT_SCHEMA, "merged_rows"
    )


def compute_grain_totals(facts: DataFrame) -> DataFrame:
    """Sum ``revenue`` and ``units_sold`` and count ``incoming_rows`` per grain, for use as a merge source."""
    by_grain = _select_with_grain(facts, "revenue", "units_sold").groupBy(*_GRAIN)
    return by_grain.agg(*sum_measures(), F.count("*").alias("incoming_rows"))


def upsert_grains(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Upsert the output of ``compute_grain_totals``: update every matching stored row and insert new grains."""
    return _merge_totals(stored, totals, keep="stored IS NOT NULL OR NOT known")


def replace_grains(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Replace all stored rows of each incoming grain with its ``compute_grain_totals`` row. Null keys match too."""
    return _merge_totals(stored, totals, keep="incoming IS NULL OR `leading`")


def add_stored_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the keys of each grain in ``incoming``, with measures summed over its stored and incoming rows."""
    by_grain = _union_stored_and_incoming(stored, incoming).groupBy(*FACT_KEYS)
    return (
        by_grain.agg(*sum_measures(), F.bool_or("is_incoming").alias("touched"))
        .filter("touched")
        .drop("touched")
    )


def reconcile_grains(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return one fact per grain in ``expected`` with its summed measures, dropping all other grains.

    The ``outcome`` is ``kept`` if the grain has exactly one stored row and it already matches the sums, otherwise
    ``corrected`` or ``inserted``. Both sides share one aggregation, so partial aggregation shrinks large grains early.
    """
    filters = {"": "is_incoming", "stored_": "NOT is_incoming"}
    aggregates = {
        "rows": "count(*)",
        "revenue": "sum(revenue)",
        "units_sold": "sum(units_sold)",
    }
    totals = (
        _union_stored_and_incoming(stored, expected)
        .groupBy(*FACT_KEYS)
        .agg(
            F.max("revenue_per_unit").alias("stored_ratio"),
            *(
                F.expr(
                    f"{aggregates[name]} FILTER (WHERE {filters[prefix]}) {prefix}{name}"
                )
                for prefix in filters
                for name in aggregates
            ),
        )
    )
    is_unchanged = F.expr(
        "stored_rows = 1 AND revenue <=> stored_revenue AND units_sold <=> stored_units_sold"
    )
    ratio = F.when(is_unchanged, F.col("stored_ratio")).otherwise(revenue_per_unit())
    outcome = (
        F.when(is_unchanged, "kept")
        .when(F.col("stored_rows") > 0, "corrected")
        .otherwise("inserted")
    )
    return (
        totals.filter("rows > 0")
        .withColumn("revenue_per_unit", ratio)
        .select(*FACT_SCHEMA, outcome.alias("outcome"))
    )


def find_unmergeable_sales(keyed_sales: DataFrame) -> DataFrame:
    """Return the sales that cannot be merged row by row, with the ``reason``: a missing key or a duplicate grain."""
    grain_counts = keyed_sales.filter(has_all_keys()).groupBy(*FACT_KEYS).count()
    duplicate_grains = materialize(grain_counts.filter("count > 1").select(*FACT_KEYS))
    unresolved = keyed_sales.filter(~has_all_keys()).withColumn(
        "reason", F.lit("unresolved_key")
    )
    duplicates = lookup(
        keyed_sales, duplicate_grains, FACT_KEYS, "left_semi"
    ).withColumn("reason", F.lit("repeated_grain"))
    return unresolved.unionByName(duplicates).withColumn(
        "revenue_per_unit", revenue_per_unit()
    )


def remap_keys(facts: DataFrame, key_map: DataFrame) -> DataFrame:
    """Replace each ``removed_key`` of a ``dimension`` with its ``surviving_key``, counting them in ``changed_keys``."""
    key_lookups = {
        d.key: key_map.filter(f"dimension = '{d.name}'").selectExpr(
            f"removed_key AS {d.key}", f"struct(surviving_key) AS move_{d.key}"
        )
        for d in DIMENSIONS
    }
    return lookup_each(facts, key_lookups).selectExpr(
        *MEASURES_SCHEMA,
        *(
            f"IF(move_{key} IS NULL, {key}, move_{key}.surviving_key) AS {key}"
            for key in FACT_KEYS
        ),
        " + ".join(f"int(move_{key} IS NOT NULL)" for key in FACT_KEYS)
        + " AS changed_keys",
    )


def _select_with_grain(facts: DataFrame, *columns: str) -> DataFrame:
    return facts.selectExpr(
        *(f"{expr} AS {name}" for name, expr in _GRAIN.items()), *columns
    )


def _union_stored_and_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    flagged_incoming = incoming.select(
        *FACT_KEYS, "revenue", "units_sold", F.lit(True).alias("is_incoming")
    )
    return union_all(
        [
            flagged_incoming,
            stored.select(*FACT_SCHEMA, F.lit(False).alias("is_incoming")),
        ]
    )


def _merge_totals(stored: DataFrame, totals: DataFrame, keep: str) -> DataFrame:
    """Outer-join the stored facts with the totals on the grain and filter by the ``keep`` predicate.

    Each resulting fact has an ``outcome`` of ``kept``, ``matched`` or ``inserted``.
    """
    incoming = F.struct(
        "revenue", "units_sold", revenue_per_unit().alias("revenue_per_unit")
    ).alias("incoming")
    stored_side = _select_with_grain(
        stored, f"struct({', '.join(MEASURES_SCHEMA)}) AS stored"
    )
    return (
        merge_join(stored_side, totals.select(*_GRAIN, incoming), list(_GRAIN))
        .filter(keep)
        .selectExpr(
            *(
                f"IF(incoming IS NULL, stored.{measure}, incoming.{measure}) AS {measure}"
                for measure in MEASURES_SCHEMA
            ),
            "grain.*",
            "CASE WHEN incoming IS NULL THEN 'kept' WHEN known THEN 'matched' ELSE 'inserted' END AS outcome",
        )
    )
