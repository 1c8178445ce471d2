"""Queries for price modeling, demand forecasting, dealer segmentation and entity resolution."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.sales import has_price
from starload.models.dealer_identity import find_identity_groups, propose_merges
from starload.models.demand import forecast_units
from starload.models.price_index import price_index
from starload.models.segments import segment_dealers
from starload.models.unit_price import (
    fit_price_model,
    predict_prices,
    get_price_model_table,
)
from starload.queries.inputs import (
    read_sales,
    read_table,
    read_watermark,
    read_sales_as_silver,
    sandbox_scope,
    create_sandbox_warehouse,
)
from starload.schema import DEALER, ID_COLUMNS

FORECAST_CUTOFF = datetime.date(2024, 7, 1)


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly index of revenue per unit, adjusted for changes in the model mix."""
    return price_index(read_sales(spark, data_dir))


@sandbox_scope()
def unit_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price model on priced sales up to the watermark and return predictions for those above it."""
    priced_sales = read_sales_as_silver(spark, data_dir).filter(has_price())
    is_pending = F.col("date_id") > read_watermark(spark, data_dir)
    model = get_price_model_table(create_sandbox_warehouse(spark, data_dir)).publish(
        fit_price_model(priced_sales.filter(~is_pending))
    )
    pending_sales = priced_sales.filter(is_pending).select(
        *ID_COLUMNS, "revenue_per_unit", "product_name"
    )
    return predict_prices(pending_sales, model).drop("product_name")


def category_units_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual units per model category for the six months starting at ``cutoff``."""
    return forecast_units(read_sales(spark, data_dir), cutoff)


def dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dealer to one of five segments based on its sales volume, model variety and price level."""
    return segment_dealers(read_sales(spark, data_dir))


def dealer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each dealer ID, where IDs are linked by a shared name."""
    return find_identity_groups(
        read_sales(spark, data_dir), read_table(spark, data_dir, DEALER.table)
    )


DEALER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE names AS (
    SELECT DISTINCT dealer_id, nullif(
        translate(trim(dealer_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS name
    FROM (SELECT dealer_id, dealer_name FROM source_cars UNION ALL SELECT dealer_id, dealer_name FROM dim_dealer)
    WHERE dealer_id <> ''),
reached(dealer_id, other) AS (
    SELECT dealer_id, dealer_id FROM names
    UNION
    SELECT r.dealer_id, b.dealer_id FROM reached r JOIN names a ON a.dealer_id = r.other JOIN names b USING (name))
SELECT dealer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY dealer_id
"""


def dealer_fuzzy_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dealer IDs that are likely mistyped or renumbered duplicates, each with its proposed merge target."""
    return propose_merges(
        read_sales(spark, data_dir), read_table(spark, data_dir, DEALER.table)
    )
