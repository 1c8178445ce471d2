"""Registry of maintenance jobs, reports and streams, mapping each name to its description and input tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starload.models.dealer_identity import find_identity_groups, propose_merges
from starload.models.price_index import price_index
from starload.models.segments import segment_dealers
from starload.models.unit_price import (
    fit_price_model,
    predict_prices,
    get_price_model_table,
)
from starload.operators.silver import to_silver
from starload.plans import bronze, dimensions, facts, ingest, late_rows, load, silver
from starload.plans.change_feed import upsert_loads
from starload.plans.export import export_flat_sales
from starload.plans.history import load_history, get_point_in_time_sales
from starload.plans.sketches import sketch_new_loads
from starload.plans.summary import refresh_summary
from starload.reports import estimates, gold_health, sales, source_health, star
from starload.schema import (
    BRANCH,
    DEALER,
    DIMENSIONS,
    LINES_SCHEMA,
    MODEL,
    SALE_SCHEMA,
    Schema,
)
from starload.sources.warehouse import Warehouse
from starload.streaming import gold, layers, totals
from starload.streaming.batches import read_parquet_stream


@dataclass(frozen=True)
class Job:
    """A runnable job. ``run`` takes the warehouse as its first argument and returns the job's result, if any."""

    purpose: str
    run: Callable[..., object]


LINE_LOAD_MODES = {
    "skip-bad-lines": Job(
        "quarantine each line that cannot be read", ingest.load_lines
    ),
    "null-bad-numbers": Job(
        "keep a line whose only fault is a number, with null for it",
        ingest.load_lines_leniently,
    ),
    "skip-bad-files": Job(
        "load each file whole or not at all", ingest.load_clean_files
    ),
    "all-or-none": Job(
        "fail, and load nothing, if any line cannot be read",
        ingest.load_lines_atomically,
    ),
    "skip-known-files": Job(
        "also skip files whose content was loaded before, under any name",
        ingest.load_new_files,
    ),
}


def _make_stream_job(
    purpose: str,
    job: Callable[[Warehouse, DataFrame], object],
    schema: Schema = SALE_SCHEMA,
) -> Job:
    return Job(
        purpose,
        lambda warehouse, folder: job(
            warehouse, read_parquet_stream(warehouse.spark, folder, schema)
        ),
    )


STREAMS = {
    "lines": _make_stream_job(
        "load delivered lines into the source table", layers.stream_lines, LINES_SCHEMA
    ),
    "silver": _make_stream_job("append sales to silver", layers.stream_silver),
    "distinct-sales": _make_stream_job(
        "pass each sale on once, however late it is repeated",
        layers.stream_distinct_sales,
    ),
    "branches": _make_stream_job(
        "keep the branch dimension current",
        lambda w, df: gold.stream_dimension(w, BRANCH, df),
    ),
    "facts": _make_stream_job(
        "turn sales into facts, parking those whose members are missing",
        gold.stream_facts,
    ),
    "gold": _make_stream_job(
        "keep all four dimensions and the fact current", gold.stream_gold
    ),
    "yearly-branch-units": _make_stream_job(
        "keep the units per year and branch current", totals.stream_yearly_branch_units
    ),
    "weekly-category-totals": _make_stream_job(
        "keep weekly totals per category current", totals.stream_weekly_category_totals
    ),
}

MAINTENANCE_JOBS = {
    "backfill-bronze": Job(
        "copy the dates with missed rows to bronze again",
        lambda w: late_rows.backfill_bronze(w, w.source.read(), w.watermark()),
    ),
    "list-bronze-files": Job(
        "store the size, rows and date range of each bronze file", bronze.take_inventory
    ),
    "compact-bronze": Job(
        "merge the small files of bronze into few, ordered by date id",
        bronze.compact_bronze,
    ),
    "cleanse-silver": Job(
        "store each sale once, with its text standardised",
        lambda w: silver.rebuild_cleansed_silver(w, w.source.read()),
    ),
    "add-calendar": Job(
        "add year, quarter, month and weekday to the date dimension",
        lambda w: dimensions.add_calendar(w, w.silver.read()),
    ),
    "add-product-names": Job(
        "add each model's make to the model dimension",
        lambda w: dimensions.add_product_names(w, w.silver.read()),
    ),
    "branch-name-history": Job(
        "store the earlier names of each branch, with the dates they held",
        lambda w: dimensions.rebuild_name_history(w, BRANCH, w.silver.read()),
    ),
    "dimension-change-feed": Job(
        "upsert the dimensions load by load, and store every insert and overwrite",
        lambda w: upsert_loads(w, to_silver(w.source.read())),
    ),
    "history-star": Job(
        "load the star in which each sale keeps the names of its booking day",
        lambda w: load_history(w, to_silver(w.source.read())),
    ),
    "repair-dimensions": Job(
        "remove doubled and id-less members, and repoint their facts",
        facts.repair_dimensions,
    ),
    "merge-fact-rows": Job(
        "upsert silver row by row, holding back what has no unique grain",
        lambda w: facts.merge_fact(w, w.silver.read()),
    ),
    "collapse-fact": Job(
        "rewrite the fact with one row per grain", facts.collapse_fact
    ),
    "use-unknown-members": Job(
        "rebuild the fact with an unknown member in place of null keys",
        lambda w: facts.rebuild_fact_with_unknown_members(w, w.silver.read()),
    ),
    "release-waiting-sales": Job(
        "release the parked sales whose members have arrived",
        gold.release_waiting_sales,
    ),
    "refresh-summary": Job(
        "add new loads to the monthly dealer summary",
        lambda w: refresh_summary(w, w.source.read()),
    ),
    "sketch-members": Job(
        "sketch new loads, and estimate how the dimensions grow",
        lambda w: estimates.estimate_member_growth(
            sketch_new_loads(w, w.source.read())
        ),
    ),
    "train-price-model": Job(
        "learn and store the price to expect for a sale",
        lambda w: get_price_model_table(w).publish(fit_price_model(w.silver.read())),
    ),
    "export": Job("write the star as flat comma-separated files", export_flat_sales),
}

_SOURCE_CHECKS = {
    "late-rows": Job(
        "the rows that a copy after every load misses",
        lambda w: source_health.late_rows(w.source.read()),
    ),
    "date-id-widths": Job(
        "the widths of each load's date ids, which must all be the same",
        lambda w: source_health.date_id_widths(w.source.read()),
    ),
    "daily-volumes": Job(
        "booking days with no, too few, too many or repeated rows",
        lambda w: source_health.daily_volumes(w.source.read()),
    ),
    "column-profile": Job(
        "nulls, blanks, distinct values and range of each column per load",
        lambda w: source_health.column_profile(w.source.read()),
    ),
    "grain-violations": Job(
        "combinations of the four ids that several sales share",
        lambda w: gold_health.grain_violations(w.source.read()),
    ),
}

_GOLD_CHECKS = {
    "silver-preview": Job("five silver rows", silver.preview_silver),
    "member-pairs": Job(
        "the distinct ids and attributes that silver offers to each dimension",
        lambda w: gold_health.member_pairs(silver.query_silver_files(w)),
    ),
    "next-keys": Job(
        "the ids that the dimensions lack, numbered after their greatest keys",
        lambda w: gold_health.next_keys(w.source.read(), w.read_dimensions()),
    ),
    "name-conflicts": Job(
        "branches and dealers with several names, and the name that is kept",
        lambda w: gold_health.name_conflicts(w.silver.read()),
    ),
    "upsert-preview": Job(
        "a dry run of the four dimension upserts",
        lambda w: gold_health.upsert_preview(w.silver.read(), w.read_dimensions()),
    ),
    "star-integrity": Job(
        "null and repeated ids, unused members and keys that lead nowhere",
        lambda w: gold_health.star_integrity(w.fact.read(), w.read_dimensions()),
    ),
    "layer-totals": Job(
        "per date id, whether silver and the fact still agree with bronze",
        load.reconcile,
    ),
    "source-differences": Job(
        "where the fact disagrees with the source below the watermark",
        lambda w: gold_health.diff_source_and_fact(
            w.source.read(), w.fact.read(), w.read_dimensions(), w.watermark()
        ),
    ),
}

_SALES_REPORTS = {
    "yearly-branch-units": Job(
        "units per year and branch, best branches first",
        lambda w: sales.yearly_branch_units(w.silver.read()),
    ),
    "category-growth": Job(
        "monthly revenue per category, with year-to-date totals and growth",
        lambda w: sales.category_growth(w.silver.read()),
    ),
    "rolling-dealer-revenue": Job(
        "each dealer's daily revenue and its trailing 90 days",
        lambda w: sales.rolling_dealer_revenue(w.silver.read()),
    ),
    "price-outliers": Job(
        "sales far from their model's median price",
        lambda w: sales.price_outliers(w.silver.read()),
    ),
    "expected-prices": Job(
        "each sale with the price that the stored model expects",
        lambda w: predict_prices(w.silver.read(), get_price_model_table(w).read()),
    ),
    "price-bands": Job(
        "price percentiles per category and year",
        lambda w: estimates.price_bands(w.silver.read()),
    ),
    "price-index": Job(
        "a monthly price index, free of changes in model mix",
        lambda w: price_index(w.silver.read()),
    ),
    "hot-members": Job(
        "members with a large share of all sales",
        lambda w: estimates.hot_members(w.silver.read()),
    ),
    "branch-totals": Job(
        "facts, units and revenue per branch name",
        lambda w: star.branch_totals(w.fact.read(), w.dimension(BRANCH).read()),
    ),
    "branch-pareto": Job(
        "all branches ranked by revenue, with a running share",
        lambda w: star.branch_pareto(w.fact.read(), w.dimension(BRANCH).read()),
    ),
    "top-dealers": Job(
        "the ten best dealers of each category",
        lambda w: star.top_dealers(
            w.fact.read(), w.dimension(MODEL).read(), w.dimension(DEALER).read()
        ),
    ),
    "category-dealer-cube": Job(
        "totals by category and dealer, with subtotals",
        lambda w: star.category_dealer_cube(
            w.fact.read(), w.dimension(MODEL).read(), w.dimension(DEALER).read()
        ),
    ),
    "dealer-segments": Job(
        "five segments by volume, range and price",
        lambda w: segment_dealers(w.silver.read()),
    ),
    "dealer-groups": Job(
        "dealer ids that chains of shared names connect",
        lambda w: find_identity_groups(w.silver.read(), w.dimension(DEALER).read()),
    ),
    "dealer-merge-proposals": Job(
        "dealer ids that are most likely mistyped or renumbered forms of another",
        lambda w: propose_merges(w.silver.read(), w.dimension(DEALER).read()),
    ),
}

REPORTS = _SOURCE_CHECKS | _GOLD_CHECKS | _SALES_REPORTS

TABLES = {
    "source": Job("the typed sales as delivered", lambda w: w.source.read()),
    "quarantine": Job(
        "the records that could not be loaded", lambda w: ingest.quarantine(w).read()
    ),
    "watermarks": Job("the control table", lambda w: w.control.read()),
    "bronze": Job("the copied slices", lambda w: w.bronze.read()),
    "silver": Job("bronze with its derived columns", lambda w: w.silver.read()),
    "fact": Job("measures and keys", lambda w: w.fact.read()),
    "history": Job(
        "each sale with the names of its booking day", get_point_in_time_sales
    ),
} | {
    d.table: Job(f"the {d.name} dimension", lambda w, d=d: w.dimension(d).read())
    for d in DIMENSIONS
}
