"""Bronze-to-silver transformations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.sales import model_category, revenue_per_unit, sale_date
from starload.functions.text import ascii_upper, null_if_empty
from starload.schema import SALE_SCHEMA, TEXT_COLUMNS

# Model ids are mixed case, so only these ids can be normalized to upper case.
UPPER_CASE_IDS = ("branch_id", "dealer_id", "date_id")


def to_silver(sales: DataFrame) -> DataFrame:
    """Add ``model_category`` and ``revenue_per_unit``, preserving all rows and other columns."""
    return sales.withColumns(
        {"model_category": model_category(), "revenue_per_unit": revenue_per_unit()}
    )


def filter_valid_sale_dates(sales: DataFrame) -> DataFrame:
    """Add ``sale_date`` and keep only the sales that have a valid date."""
    return sales.withColumn("sale_date", sale_date()).filter(
        F.col("sale_date").isNotNull()
    )


def cleanse(sales: DataFrame) -> DataFrame:
    """Trim text, convert empty strings to null and upper-case ids, then deduplicate the sales.

    ``copies`` is the number of input rows for each sale, and ``first_load`` is the earliest load that contained it.
    """
    trimmed = sales.withColumns(
        {column: null_if_empty(F.trim(column)) for column in TEXT_COLUMNS}
    )
    normalized = trimmed.withColumns(
        {column: ascii_upper(F.col(column)) for column in UPPER_CASE_IDS}
    )
    return normalized.groupBy(*SALE_SCHEMA).agg(
        F.count("*").alias("copies"), F.min("load_no").alias("first_load")
    )
