"""Business reports on the star schema.

Facts are pre-aggregated by key before being joined to a large dimension, so a dealer or branch
with a large share of the sales does not skew the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.sales import revenue_per_unit, sum_measures
from starload.operators.dimensions import member_label_columns, member_value
from starload.operators.facts import Dimensions, lookup_dimension_attributes
from starload.operators.joins import union_all
from starload.operators.ranking import with_running_sums
from starload.schema import BRANCH, DEALER, DIMENSIONS, MODEL
from starload.scratch import materialize

TOP_DEALERS = 10


def branch_totals(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Aggregate fact count, units and revenue per branch name, excluding facts with no matching branch."""
    totals_by_key = _aggregate_totals(_with_fact_count(facts), BRANCH.key).join(
        branches, BRANCH.key
    )
    return _aggregate_totals(totals_by_key, "branch_name").select(
        "branch_name",
        "fact_rows",
        F.col("units_sold").alias("total_units"),
        F.col("revenue").alias("total_revenue"),
    )


def compute_dealer_category_totals(
    facts: DataFrame, models: DataFrame, dealers: DataFrame
) -> DataFrame:
    """Aggregate fact count, revenue and units per dealer and model category."""
    return _aggregate_totals(
        _aggregate_by_category_and_dealer_key(facts, models, dealers),
        "dealer_id",
        "model_category",
        "dealer_name",
    )


def category_dealer_cube(
    facts: DataFrame, models: DataFrame, dealers: DataFrame
) -> DataFrame:
    """Compute a cube of totals over category and dealer, with ``total_level`` identifying the grouping set."""
    level_names = F.lit(["category_dealer", "category", "dealer", "all"])
    cube = _aggregate_by_category_and_dealer_key(facts, models, dealers).cube(
        "model_category", "dealer_id"
    )
    totals = cube.agg(
        F.get(level_names, F.grouping_id().cast("int")).alias("total_level"),
        F.sum("fact_rows").alias("fact_rows"),
        *sum_measures(),
    )
    return totals.filter("fact_rows > 0").select(
        "total_level",
        "model_category",
        "dealer_id",
        "fact_rows",
        "revenue",
        "units_sold",
        revenue_per_unit().alias("revenue_per_unit"),
    )


def top_dealers(
    facts: DataFrame, models: DataFrame, dealers: DataFrame, top_n: int = TOP_DEALERS
) -> DataFrame:
    """Return the ``top_n`` dealers by revenue in each category, with their share of the category's revenue."""
    totals_by_key = _aggregate_by_category_and_dealer_key(
        facts.filter(F.isnotnull("revenue")), models, dealers
    )
    valid_totals = totals_by_key.dropna(subset=["model_category", "dealer_id"])
    dealer_revenue = materialize(
        valid_totals.groupBy("model_category", "dealer_id").agg(
            F.sum("revenue").alias("revenue")
        )
    )

    # Spark applies the row_number limit before the shuffle, so no single task has to process an entire large category.
    rank_window = Window.partitionBy("model_category").orderBy(
        F.desc("revenue"), "dealer_id"
    )
    top_ranked = dealer_revenue.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    category_totals = dealer_revenue.groupBy("model_category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    dealer_names = dealers.groupBy("dealer_id").agg(
        F.min_by("dealer_name", DEALER.key).alias("dealer_name")
    )
    return (
        top_ranked.join(category_totals, "model_category")
        .join(dealer_names, "dealer_id")
        .withColumn("revenue_share", F.try_divide("revenue", "category_revenue"))
        .select(
            "model_category",
            "place",
            "dealer_id",
            "dealer_name",
            "revenue",
            "revenue_share",
        )
    )


def branch_pareto(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Rank all branches by revenue, with the running total and cumulative share of total revenue."""
    revenue_by_key = facts.groupBy(BRANCH.key).agg(F.sum("revenue").alias("revenue"))
    branch_revenue = (
        revenue_by_key.join(branches.filter(F.isnotnull("branch_id")), BRANCH.key)
        .groupBy("branch_id")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    )
    measures = {"branches": F.lit(1), "revenue": F.col("revenue")}
    return with_running_sums(
        branch_revenue, [F.desc("revenue"), "branch_id"], measures
    ).select(
        "branch_id",
        "revenue",
        F.col("running_branches").alias("place"),
        "running_revenue",
        F.try_divide("running_revenue", "total_revenue").alias("running_share"),
    )


def union_dimension_members(dimensions: Dimensions) -> DataFrame:
    """Union all dimension tables into ``dimension``, ``member_id``, ``member_value`` and ``member_key`` columns."""
    return union_all(
        df.select(
            *member_label_columns(d),
            member_value(d).alias("member_value"),
            F.col(d.key).alias("member_key"),
        )
        for d, df in dimensions.items()
    )


def count_facts_per_key(facts: DataFrame) -> DataFrame:
    """Count ``fact_rows`` per ``dimension`` and ``member_key`` in a single pass, including null keys."""
    key_structs = [
        F.struct(F.lit(d.name).alias("dimension"), F.col(d.key).alias("member_key"))
        for d in DIMENSIONS
    ]
    unpivoted = facts.select(F.inline(F.array(*key_structs)))
    return unpivoted.groupBy("dimension", "member_key").agg(
        F.count("*").alias("fact_rows")
    )


def count_facts_per_member(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return ``union_dimension_members`` with the number of ``fact_rows`` that reference each member."""
    member_usage = union_dimension_members(dimensions).join(
        count_facts_per_key(facts), ["dimension", "member_key"], "left"
    )
    return member_usage.fillna(0, subset=["fact_rows"])


def compare_member_keys(
    before: Dimensions, after: Dimensions, facts: DataFrame
) -> DataFrame:
    """Return each member after a load with its ``fact_rows`` and pre-load ``stored_key`` (null for new members)."""
    previous_keys = union_dimension_members(before).select(
        "dimension", "member_key", F.col("member_key").alias("stored_key")
    )
    members = count_facts_per_member(facts, after).join(
        previous_keys, ["dimension", "member_key"], "left"
    )
    return members.select(
        "dimension", "member_id", "stored_key", "member_key", "fact_rows"
    )


def _aggregate_by_category_and_dealer_key(
    facts: DataFrame, models: DataFrame, dealers: DataFrame
) -> DataFrame:
    enriched_facts = lookup_dimension_attributes(
        facts.select(MODEL.key, DEALER.key, "revenue", "units_sold"), {MODEL: models}
    )
    return _aggregate_totals(
        _with_fact_count(enriched_facts), "model_category", DEALER.key
    ).join(dealers, DEALER.key, "left")


def _with_fact_count(facts: DataFrame) -> DataFrame:
    return facts.withColumn("fact_rows", F.lit(1))


def _aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("fact_rows").alias("fact_rows"), *sum_measures())
