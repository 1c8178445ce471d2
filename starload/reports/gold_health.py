"""Data quality checks for the gold layer: previews of a load and audits of previous loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.dimensions import (
    greatest_key,
    preaggregate_latest,
    get_canonical_keys,
    match_members,
    member_label_columns,
    member_value,
    find_new_members,
    extract_members,
    unpivot_members,
    assign_surrogate_keys,
)
from starload.operators.facts import (
    Dimensions,
    lookup_surrogate_keys,
    lookup_dimension_attributes,
    has_late_arriving_member,
)
from starload.operators.joins import lookup, lookup_each, union_all
from starload.operators.sizing import use_small_partitions
from starload.parallel import for_each_in_parallel
from starload.reports.star import count_facts_per_key, union_dimension_members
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

_METRIC_EXPRS = {"rows": "1", "revenue": "revenue", "units": "units_sold"}


def member_pairs(silver: DataFrame) -> DataFrame:
    """Return the distinct (id, attribute) pairs in silver for each dimension, including nulls."""
    return unpivot_members(silver).distinct()


def name_conflicts(silver: DataFrame) -> DataFrame:
    """Return the branches and dealers with multiple names, along with the name an SCD Type 1 load keeps."""
    member_rows = unpivot_members(
        silver, "date_id", dimensions=(BRANCH, DEALER)
    ).filter(F.isnotnull("member_id"))
    group_keys = ["dimension", "member_id", "member_value"]
    name_stats = (
        preaggregate_latest(member_rows, *group_keys)
        .groupBy(*group_keys)
        .agg(F.max("date_id").alias("last_used"), F.sum("rows").alias("rows"))
    )
    latest_name = F.max(F.struct("last_used", "member_value", "rows"))
    members = name_stats.groupBy("dimension", "member_id").agg(
        F.count("member_value").alias("name_count"),
        F.sum("rows").alias("row_count"),
        latest_name["member_value"].alias("kept_name"),
        latest_name["rows"].alias("kept_rows"),
    )
    return members.filter("name_count > 1")


def upsert_preview(silver: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Preview each member's upsert outcome: ``insert``, ``update``, ``keep`` or ``absent`` (not in silver, so unchanged)."""

    def preview_dimension(dimension: Dimension) -> DataFrame:
        existing = dimensions[dimension]
        incoming = materialize(extract_members(silver, dimension))
        old_value = member_value(dimension)
        new_value = (
            F.col("incoming")[dimension.attribute] if dimension.attribute else old_value
        )
        is_unchanged = new_value.eqNullSafe(old_value)
        outcome = (
            F.when(F.isnull("incoming"), "absent")
            .when(is_unchanged, "keep")
            .otherwise("update")
        )
        existing_outcomes = match_members(existing, incoming, dimension).select(
            *member_label_columns(dimension),
            F.col(dimension.key).alias("stored_key"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
            outcome.alias("outcome"),
        )
        inserts = find_new_members(existing, incoming, dimension).select(
            *member_label_columns(dimension),
            member_value(dimension).alias("new_value"),
            F.lit("insert").alias("outcome"),
        )
        return union_all([existing_outcomes, inserts])

    return union_all(
        for_each_in_parallel(silver.sparkSession, preview_dimension, dimensions)
    )


def next_keys(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Assign consecutive surrogate keys to each dimension's new ids, in id order, starting after its maximum key."""

    def assign_new_keys(dimension: Dimension) -> DataFrame:
        existing = dimensions[dimension]
        new_members = find_new_members(
            existing, sales.select(dimension.id).dropna().distinct(), dimension
        )
        keyed_members = assign_surrogate_keys(
            new_members, dimension, after=greatest_key(existing, dimension)
        )
        return keyed_members.select(
            *member_label_columns(dimension), F.col(dimension.key).alias("member_key")
        )

    return union_all(
        for_each_in_parallel(sales.sparkSession, assign_new_keys, dimensions)
    )


def grain_violations(sales: DataFrame) -> DataFrame:
    """Find duplicate combinations of the four natural keys; ``versions`` counts their distinct sets of measures.

    Duplicates are rare, so candidates are found by hash first and only those rows are compared in full.
    """
    hashed = sales.select(
        *ID_COLUMNS,
        "revenue",
        "units_sold",
        "load_no",
        F.xxhash64(*ID_COLUMNS).alias("grain_hash"),
    )
    duplicate_hashes = materialize(
        hashed.groupBy("grain_hash").count().filter("count > 1").drop("count")
    )
    candidates = lookup(hashed, duplicate_hashes, ["grain_hash"], "left_semi")
    versions = candidates.groupBy(*ID_COLUMNS, "revenue", "units_sold").agg(
        F.count("*").alias("rows"),
        F.min("load_no").alias("first_load"),
        F.max("load_no").alias("last_load"),
    )
    grain_stats = versions.groupBy(*ID_COLUMNS).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("versions"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
        F.sum(F.col("revenue") * F.col("rows")).alias("revenue"),
    )
    return grain_stats.filter("row_count > 1")


def star_integrity(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Audit each dimension for null or duplicate ids, unused members, and facts with null or orphaned foreign keys."""
    members = union_dimension_members(dimensions)
    id_counts = members.groupBy("dimension", "member_id").agg(
        F.count("*").alias("rows"), F.max("member_key").alias("max_key")
    )
    key_usage = members.select(
        "dimension", "member_key", F.lit(True).alias("stored")
    ).join(count_facts_per_key(facts), ["dimension", "member_key"], "full")
    dimension_names = F.lit([dimension.name for dimension in dimensions])
    all_dimensions = facts.sparkSession.range(1).select(
        F.explode(dimension_names).alias("dimension")
    )

    def sum_where(value_expr: str, condition: str) -> Column:
        return F.expr(f"coalesce(sum({value_expr}) FILTER (WHERE {condition}), 0)")

    audit = (
        union_all([id_counts, key_usage, all_dimensions])
        .groupBy("dimension")
        .agg(
            sum_where("rows", "true").alias("member_rows"),
            sum_where("rows", "member_id IS NULL").alias("null_id_rows"),
            sum_where("1", "member_id IS NOT NULL AND rows > 1").alias("repeated_ids"),
            F.max("max_key").alias("max_key"),
            sum_where("1", "stored AND fact_rows IS NULL").alias("unused_members"),
            sum_where("fact_rows", "member_key IS NULL").alias("null_key_facts"),
            sum_where("fact_rows", "member_key IS NOT NULL AND stored IS NULL").alias(
                "orphan_facts"
            ),
        )
    )
    return audit.withColumn(
        "passed",
        F.expr("null_id_rows + repeated_ids + null_key_facts + orphan_facts = 0"),
    )


def layer_totals(
    bronze: DataFrame, silver: DataFrame, facts: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Reconcile rows, revenue and units across layers per date id in bronze or silver, flagging matches as ``balanced``.

    Layers are compared per grain key, so errors that cancel out within a day are still detected. Silver must match
    bronze's row counts and sums. The fact table must match bronze's sums, in either one row or one row per sale,
    and reference existing members. Facts with other grain keys predate bronze and are excluded.
    """
    sale_ids = bronze.select(*ID_COLUMNS).unionByName(silver.select(*ID_COLUMNS))
    aggregate_layers = (
        _aggregate_layers_by_keys
        if _has_missing_members(sale_ids, dimensions)
        else _aggregate_layers_by_ids
    )
    grain_totals = aggregate_layers(bronze, silver, facts, dimensions)
    metric_columns = [
        f"{layer}_{metric}"
        for metric in _METRIC_EXPRS
        for layer in ("bronze", "silver", "fact")
    ]

    def sums_match_bronze(layer: str) -> Column:
        return F.expr(
            f"{layer}_revenue = bronze_revenue AND {layer}_units = bronze_units"
        )

    silver_matches = sums_match_bronze("silver") & F.expr("silver_rows = bronze_rows")
    fact_matches = sums_match_bronze("fact") & F.expr(
        "fact_rows IN (least(bronze_rows, 1), bronze_rows) AND NOT waiting"
    )
    daily_totals = (
        grain_totals.fillna(0, metric_columns)
        .groupBy(DATE.id)
        .agg(
            *(F.sum(column).alias(column) for column in metric_columns),
            F.count_if(~silver_matches).alias("wrong_silver_grains"),
            F.count_if(~fact_matches).alias("wrong_fact_grains"),
        )
    )
    with use_small_partitions(grain_totals):
        return materialize(
            daily_totals.withColumn(
                "balanced", F.expr("wrong_silver_grains + wrong_fact_grains = 0")
            )
        )


def diff_source_and_fact(
    sales: DataFrame, facts: DataFrame, dimensions: Dimensions, watermark: str
) -> DataFrame:
    """Return the grain keys up to the watermark that are ``missing``, ``extra`` or ``changed`` in the fact table.

    An incremental load only picks up source rows above the watermark. This finds late inserts, updates and deletes
    at or below it.
    """
    is_loaded = F.col("date_id") <= watermark
    # Join the date dimension first so that facts past the watermark are filtered out before the large joins.
    ordered_dimensions = {
        dimension: dimensions[dimension] for dimension in (DATE, BRANCH, DEALER, MODEL)
    }
    enriched_facts = lookup_dimension_attributes(
        facts.select(*FACT_KEYS, "revenue", "units_sold"), ordered_dimensions
    )
    totals = _aggregate_by_side(
        ID_COLUMNS,
        source=sales.filter(is_loaded),
        gold=enriched_facts.filter(is_loaded),
    )
    metric_columns = totals.columns[len(ID_COLUMNS) :]
    outcome = (
        F.when(F.col("gold_rows") == 0, "missing")
        .when(F.col("source_rows") == 0, "extra")
        .when(
            F.expr("source_revenue != gold_revenue OR source_units != gold_units"),
            "changed",
        )
    )
    return totals.select(*ID_COLUMNS, outcome.alias("outcome"), *metric_columns).filter(
        F.isnotnull("outcome")
    )


def _has_missing_members(sales: DataFrame, dimensions: Dimensions) -> bool:
    """Return whether any non-null id in ``sales`` is missing from its dimension."""
    distinct_ids = {d: sales.select(d.id).dropna().distinct() for d in dimensions}
    return (
        union_all(
            find_new_members(existing, distinct_ids[d], d).toDF("id")
            for d, existing in dimensions.items()
        ).count()
        > 0
    )


def _aggregate_layers_by_ids(
    bronze: DataFrame, silver: DataFrame, facts: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Compute each layer's totals by natural key in a single aggregation. Every id must map to a surrogate key."""
    key_lookups = {
        d.key: materialize(get_canonical_keys(dimensions[d], d))
        for d in (DEALER, BRANCH, MODEL, DATE)
    }
    enriched_facts = lookup_each(
        facts.select(*FACT_KEYS, "revenue", "units_sold"), key_lookups
    )
    valid_facts = enriched_facts.filter(
        " AND ".join(f"({d.key} IS NULL OR {d.id} IS NOT NULL)" for d in dimensions)
    )
    totals = _aggregate_by_side(
        ID_COLUMNS, bronze=bronze, silver=silver, fact=valid_facts
    )
    return totals.filter("bronze_rows + silver_rows > 0").withColumn(
        "waiting", F.lit(False)
    )


def _aggregate_layers_by_keys(
    bronze: DataFrame, silver: DataFrame, facts: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Compute each layer's totals, joining facts by surrogate key and flagging late-arriving members as ``waiting``.

    Several flagged rows can match the same null-key facts.
    """
    sales_totals = _aggregate_by_side(ID_COLUMNS, bronze=bronze, silver=silver)
    fact_totals = materialize(_aggregate_by_side(FACT_KEYS, fact=facts))
    grain_totals = lookup(
        materialize(lookup_surrogate_keys(materialize(sales_totals), dimensions)),
        fact_totals,
        FACT_KEYS,
        nulls_match=True,
    )
    return grain_totals.withColumn("waiting", has_late_arriving_member())


def _aggregate_by_side(keys: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Sum ``_METRIC_EXPRS`` by ``keys`` for each named DataFrame, defaulting to 0 where it has no values."""
    combined = union_all(
        df.selectExpr(
            *keys,
            *(f"{expr} AS {side}_{metric}" for metric, expr in _METRIC_EXPRS.items()),
        )
        for side, df in sides.items()
    )
    metric_columns = [f"{side}_{metric}" for metric in _METRIC_EXPRS for side in sides]
    return combined.groupBy(*keys).agg(
        *(
            F.coalesce(F.sum(column), F.lit(0)).alias(column)
            for column in metric_columns
        )
    )
