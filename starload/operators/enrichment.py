"""Enrich the base dimensions with additional attributes derived from sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.joins import lookup
from starload.operators.silver import filter_valid_sale_dates
from starload.schema import Dimension


def with_calendar(dates: DataFrame, sales: DataFrame) -> DataFrame:
    """Add calendar attributes to the date dimension.

    One booking day can have several manually entered sale dates. ``calendar_date`` is the most frequent
    valid one, and ``date_count`` is the number of distinct valid dates.
    """
    date_counts = sales.groupBy(
        "date_id", "sale_year", "sale_month", "sale_day"
    ).count()
    calendar_date = F.col("winner")
    return (
        lookup(
            dates,
            _majority_vote(
                filter_valid_sale_dates(date_counts), "date_id", "sale_date"
            ),
            ["date_id"],
        )
        .withColumns(
            {
                "calendar_date": calendar_date,
                "date_count": F.coalesce("choices", F.lit(0)),
                "calendar_year": F.year(calendar_date),
                "calendar_quarter": F.quarter(calendar_date),
                "calendar_month": F.month(calendar_date),
                "iso_weekday": F.weekday(calendar_date) + 1,
            }
        )
        .drop(*_MAJORITY_COLUMNS)
    )


def with_product(models: DataFrame, sales: DataFrame) -> DataFrame:
    """Add each model's most frequent ``product_name``, with row counts for that name and for all other names."""
    name_counts = (
        sales.filter(F.col("product_name").isNotNull())
        .groupBy("model_id", "product_name")
        .count()
    )
    return (
        lookup(
            models,
            _majority_vote(name_counts, "model_id", "product_name"),
            ["model_id"],
        )
        .withColumns(
            {
                "product_name": F.col("winner"),
                "name_rows": F.coalesce("votes_for", F.lit(0)),
                "other_rows": F.coalesce("votes_against", F.lit(0)),
            }
        )
        .drop(*_MAJORITY_COLUMNS)
    )


def build_name_history(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Build each member's SCD Type 2 name history, as numbered versions valid over ``[valid_from, valid_to)``.

    Sales are first aggregated to one name per member and day, so window partitions hold at most one row per date id.
    """
    name = F.col(dimension.attribute)
    daily_names = (
        sales.dropna(subset=[dimension.id, "date_id", dimension.attribute])
        .groupBy(dimension.id, F.col("date_id").alias("valid_from"))
        .agg(F.max(name).alias(dimension.attribute))
    )
    member_window = Window.partitionBy(dimension.id).orderBy("valid_from")
    changes = daily_names.withColumn(
        "renamed", ~name.eqNullSafe(F.lag(name).over(member_window))
    ).filter("renamed")
    return changes.select(
        dimension.id,
        F.row_number().over(member_window).alias("version_no"),
        name,
        "valid_from",
        F.lead("valid_from").over(member_window).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


_MAJORITY_COLUMNS = ("winner", "votes_for", "votes_against", "choices")


def _majority_vote(counts: DataFrame, member_col: str, value_col: str) -> DataFrame:
    """Return the value with the highest ``count`` per member. Ties go to the smallest value."""
    return counts.groupBy(member_col).agg(
        F.min(F.struct(-F.col("count"), value_col))[value_col].alias("winner"),
        F.max("count").alias("votes_for"),
        (F.sum("count") - F.max("count")).alias("votes_against"),
        F.count("*").alias("choices"),
    )
