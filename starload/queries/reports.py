"""Business reports over the source sales and the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from starload.queries.inputs import read_sales, read_table
from starload.queries.sql_parts import (
    DATED_CTE,
    ID_COLUMNS_SQL,
    REVENUE_PER_UNIT_SQL,
    SILVER_CTE,
    MEASURE_SUMS_SQL,
)
from starload.reports import sales, star
from starload.schema import BRANCH, DEALER, FACT_TABLE, MODEL, Dimension


def units_by_year_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per year and branch name, sorted by units descending within each year."""
    return sales.yearly_branch_units(read_sales(spark, data_dir))


UNITS_BY_YEAR_BRANCH_SQL = """
SELECT sale_year, branch_name, sum(units_sold)::BIGINT AS total_units FROM source_cars
GROUP BY sale_year, branch_name ORDER BY sale_year NULLS FIRST, total_units DESC NULLS LAST
"""


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per model category with YTD totals and month-over-month and year-over-year growth."""
    return sales.category_growth(read_sales(spark, data_dir))


MONTHLY_CATEGORY_GROWTH_SQL = f"""
WITH {DATED_CTE},
months AS (
    SELECT model_category, date_trunc('month', sale_date)::DATE AS month_start,
        coalesce(sum(revenue), 0)::BIGINT AS revenue, coalesce(sum(units_sold), 0)::BIGINT AS units_sold
    FROM dated GROUP BY 1, 2)
SELECT m.*,
    (sum(m.revenue) OVER (PARTITION BY m.model_category, year(m.month_start) ORDER BY m.month_start))::BIGINT
        AS ytd_revenue,
    m.revenue / p.revenue - 1 AS month_growth, m.revenue / y.revenue - 1 AS year_growth
FROM months m
LEFT JOIN months p ON p.model_category IS NOT DISTINCT FROM m.model_category AND p.revenue > 0
    AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.model_category IS NOT DISTINCT FROM m.model_category AND y.revenue > 0
    AND y.month_start = m.month_start - INTERVAL 1 YEAR
"""


def dealer_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's daily revenue, trailing 90-day total and days since its previous sale."""
    return sales.rolling_dealer_revenue(read_sales(spark, data_dir))


DEALER_ROLLING_REVENUE_SQL = f"""
WITH {DATED_CTE},
days AS (
    SELECT dealer_id, sale_date, coalesce(sum(revenue), 0)::BIGINT AS revenue FROM dated
    WHERE dealer_id IS NOT NULL GROUP BY dealer_id, sale_date)
SELECT *, (sum(revenue) OVER recent)::BIGINT AS revenue_90d, (count(*) OVER recent)::INT AS active_days_90d,
    (sale_date - lag(sale_date) OVER (PARTITION BY dealer_id ORDER BY sale_date))::INT AS days_since_previous
FROM days
WINDOW recent AS (PARTITION BY dealer_id ORDER BY sale_date RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
"""


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose revenue per unit is over three times, or under a third of, their model's median."""
    return sales.price_outliers(read_sales(spark, data_dir))


UNIT_PRICE_OUTLIERS_SQL = f"""
WITH {SILVER_CTE},
priced AS (
    SELECT {ID_COLUMNS_SQL}, revenue, units_sold, revenue_per_unit,
        median(revenue_per_unit) OVER (PARTITION BY model_id) AS model_median
    FROM silver WHERE model_id IS NOT NULL AND revenue > 0 AND units_sold > 0)
SELECT *, CASE WHEN revenue_per_unit > model_median THEN 'high' ELSE 'low' END AS direction
FROM priced WHERE revenue_per_unit > 3 * model_median OR revenue_per_unit < model_median / 3
"""


def gold_units_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact count, units and revenue per branch name from the stored star schema."""
    return star.branch_totals(*_read_star_tables(spark, data_dir, BRANCH))


GOLD_UNITS_BY_BRANCH_SQL = """
SELECT branch_name, count(*) AS fact_rows, sum(units_sold)::BIGINT AS total_units, sum(revenue)::BIGINT AS total_revenue
FROM factsales JOIN dim_branch USING (dim_branch_key) GROUP BY branch_name
"""


def gold_category_dealer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts by model category and dealer, with subtotals for each and a grand total."""
    return star.category_dealer_cube(*_read_star_tables(spark, data_dir, MODEL, DEALER))


GOLD_CATEGORY_DEALER_CUBE_SQL = f"""
WITH sales AS (FROM factsales LEFT JOIN dim_model USING (dim_model_key) LEFT JOIN dim_dealer USING (dim_dealer_key)),
levels AS (
    SELECT 'category_dealer' AS total_level, model_category, dealer_id, revenue, units_sold FROM sales
    UNION ALL SELECT 'category', model_category, NULL, revenue, units_sold FROM sales
    UNION ALL SELECT 'dealer', NULL, dealer_id, revenue, units_sold FROM sales
    UNION ALL SELECT 'all', NULL, NULL, revenue, units_sold FROM sales),
totals AS (SELECT total_level, model_category, dealer_id, count(*) AS fact_rows, {MEASURE_SUMS_SQL} FROM levels GROUP BY 1, 2, 3)
SELECT *, {REVENUE_PER_UNIT_SQL} AS revenue_per_unit FROM totals
"""


def gold_top_dealers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten dealers by revenue in each model category of the star schema."""
    return star.top_dealers(*_read_star_tables(spark, data_dir, MODEL, DEALER))


GOLD_TOP_DEALERS_BY_CATEGORY_SQL = """
WITH revenues AS (
    SELECT model_category, dealer_id, sum(revenue)::BIGINT AS revenue
    FROM factsales JOIN dim_model USING (dim_model_key) JOIN dim_dealer USING (dim_dealer_key)
    WHERE revenue IS NOT NULL AND model_category IS NOT NULL AND dealer_id IS NOT NULL GROUP BY 1, 2),
names AS (FROM dim_dealer QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY dim_dealer_key) = 1)
SELECT model_category, (row_number() OVER (PARTITION BY model_category ORDER BY revenue DESC, dealer_id))::INT AS place,
    dealer_id, dealer_name, revenue,
    revenue / nullif(sum(revenue) OVER (PARTITION BY model_category), 0) AS revenue_share
FROM revenues JOIN names USING (dealer_id) QUALIFY place <= 10
"""


def gold_branch_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all branches by revenue, with a cumulative share that shows how concentrated sales are."""
    return star.branch_pareto(*_read_star_tables(spark, data_dir, BRANCH))


GOLD_BRANCH_REVENUE_PARETO_SQL = """
WITH revenues AS (
    SELECT branch_id, coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM factsales JOIN dim_branch USING (dim_branch_key) WHERE branch_id IS NOT NULL GROUP BY branch_id)
SELECT *, row_number() OVER ranking AS place, (sum(revenue) OVER ranking)::BIGINT AS running_revenue,
    running_revenue / nullif(sum(revenue) OVER (), 0) AS running_share
FROM revenues WINDOW ranking AS (ORDER BY revenue DESC, branch_id)
"""


def _read_star_tables(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, table)
        for table in (FACT_TABLE, *(d.table for d in dimensions))
    ]
