"""Backfill late-arriving sales that were skipped because their date is null or at or below the watermark.

Sales have no primary key, so a missed row is indistinguishable from identical rows already loaded. Instead,
every date id with fewer rows in bronze than in the source is reloaded in full.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.sales import model_category
from starload.operators.joins import lookup, union_all
from starload.operators.silver import to_silver
from starload.operators.sizing import use_small_partitions
from starload.plans.dimensions import refresh_members
from starload.plans.facts import merge_fact_totals, rebuild_fact
from starload.schema import ID_COLUMNS, MODEL, SALE_SCHEMA
from starload.scratch import materialize
from starload.sources.tables import SLICE_COLUMN, SlicedFolder
from starload.sources.warehouse import Warehouse


def backfill_bronze(
    warehouse: Warehouse, sales: DataFrame, watermark: str
) -> DataFrame:
    """Backfill bronze only. Return the reloaded date ids with ``rows_before``, ``rows_after`` and ``revenue_added``.

    Sales above the watermark are left to the incremental load, which would otherwise duplicate them.
    """
    gaps = _find_gaps(warehouse.bronze, sales, watermark)
    if not gaps.isEmpty():
        _replace_dates(warehouse.bronze, gaps, _filter_by_dates(sales, gaps))
    return _verify_backfill(warehouse.bronze, gaps)


def load_late_rows(
    warehouse: Warehouse, sales: DataFrame, watermark: str, *, merge: bool = True
) -> DataFrame:
    """Like ``backfill_bronze``, but also update silver and gold. ``merge`` works as in ``load_increment``.

    Bronze is backfilled last, so the gaps remain detectable and a failed run is safe to retry.
    """
    gaps = _find_gaps(warehouse.bronze, sales, watermark)
    if not gaps.isEmpty():
        silver = _replace_dates(
            warehouse.silver, gaps, to_silver(_filter_by_dates(sales, gaps))
        )
        warehouse.silver.register()
        changed_grains = _find_changed_grains(
            _filter_by_dates(warehouse.bronze.read(), gaps), silver
        )
        late_members = changed_grains.filter("added_rows > 0").select(
            *ID_COLUMNS, model_category().alias(MODEL.attribute)
        )
        # Resolve member names from all of silver so that a late-arriving sale cannot restore a stale name.
        refresh_members(warehouse, late_members, warehouse.silver.read())
        if merge:
            merge_fact_totals(warehouse, silver, changed_grains.select(*ID_COLUMNS))
        else:
            rebuild_fact(warehouse, warehouse.silver.read())
        _replace_dates(warehouse.bronze, gaps, silver.select(*SALE_SCHEMA))
    return _verify_backfill(warehouse.bronze, gaps)


def _find_gaps(bronze: SlicedFolder, sales: DataFrame, watermark: str) -> DataFrame:
    expected_sales = sales.filter(F.isnull("date_id") | (F.col("date_id") <= watermark))
    return materialize(
        _aggregate_by_date(before=bronze.read(), source=expected_sales).filter(
            "rows_before < rows_source"
        )
    )


def _find_changed_grains(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the id combinations whose sales differ in row count or measures, with the net ``added_rows`` for each."""
    compare_columns = [*ID_COLUMNS, "revenue", "units_sold"]
    signed_rows = union_all(
        df.select(*compare_columns, F.lit(sign).alias("sign"))
        for df, sign in ((before, -1), (after, 1))
    )
    differences = (
        signed_rows.groupBy(*compare_columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )
    with use_small_partitions(signed_rows):
        return materialize(
            differences.groupBy(*ID_COLUMNS).agg(F.sum("surplus").alias("added_rows"))
        )


def _verify_backfill(bronze: SlicedFolder, gaps: DataFrame) -> DataFrame:
    totals_after = _aggregate_by_date(after=bronze.read()).withColumnRenamed(
        "date_id", "stored_date_id"
    )
    comparison = materialize(
        gaps.join(totals_after, F.expr("date_id <=> stored_date_id"), "left")
    )
    if not comparison.filter("rows_after IS DISTINCT FROM rows_source").isEmpty():
        raise RuntimeError(
            "Bronze still differs from the source; did the source change during the backfill?"
        )
    return comparison.selectExpr(
        "date_id",
        "rows_before",
        "rows_after",
        "revenue_after - revenue_before AS revenue_added",
    )


def _aggregate_by_date(**tables: DataFrame) -> DataFrame:
    """Return ``rows_<label>`` and ``revenue_<label>`` per date id for each labeled table, defaulting to 0."""
    tagged = union_all(
        df.selectExpr("date_id", "revenue", f"'{label}' AS side")
        for label, df in tables.items()
    )
    aggregations = []
    for label in tables:
        aggregations.append(F.expr(f"count_if(side = '{label}') AS rows_{label}"))
        aggregations.append(
            F.expr(
                f"coalesce(sum(revenue) FILTER (WHERE side = '{label}'), 0) AS revenue_{label}"
            )
        )
    return tagged.groupBy("date_id").agg(*aggregations)


def _filter_by_dates(sales: DataFrame, dates: DataFrame) -> DataFrame:
    return lookup(
        sales.select(*SALE_SCHEMA),
        dates.select("date_id"),
        ["date_id"],
        "left_semi",
        nulls_match=True,
    )


def _replace_dates(table: SlicedFolder, dates: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace the table's rows for ``dates`` with ``rows``, and return the newly stored rows.

    Old rows are deleted first, so a failure leaves a gap for the next run to fill rather than duplicates.
    Only slices containing one of the dates are rewritten; one row per affected slice is collected to the driver.
    """
    existing = table.read()
    removed_dates = dates.selectExpr("date_id AS removed_id", "true AS removed")
    slice_dates = (
        existing.select(SLICE_COLUMN, "date_id")
        .distinct()
        .join(removed_dates, F.expr("date_id <=> removed_id"), "left")
    )
    counts = slice_dates.groupBy(SLICE_COLUMN).agg(
        F.count("removed").alias("removed_days"), F.count("*").alias("days")
    )
    affected_slices = counts.filter("removed_days > 0").collect()

    slices_to_rewrite = [
        row[SLICE_COLUMN]
        for row in affected_slices
        if row["removed_days"] < row["days"]
    ]
    if slices_to_rewrite:
        slice_rows = existing.filter(F.col(SLICE_COLUMN).isin(slices_to_rewrite))
        table.rewrite_slices(
            lookup(
                slice_rows,
                dates.select("date_id"),
                ["date_id"],
                "left_anti",
                nulls_match=True,
            )
        )
    table.empty_slices(
        row[SLICE_COLUMN]
        for row in affected_slices
        if row["removed_days"] == row["days"]
    )
    return table.replace_slice(f"backfill-{table.last_number('backfill') + 1}", rows)
