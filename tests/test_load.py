"""End-to-end load tests: incremental slices, crash recovery, task retries and late-arriving rows."""

import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starload.plans import dimensions, late_rows, load, summary
from starload.schema import BRANCH, DATE, DEALER, ID_COLUMNS
from starload.sources.partitioned import PartitionedTable
from starload.sources.tables import SlicedFolder
from starload.sources.watermarked import TableSource
from tests.helpers import (
    SimulatedCrash,
    list_data_files,
    gold_rows,
    collect_dimension_members,
    reopen_warehouse,
    collect_row_counts,
    make_sale,
    sales,
    silver,
    source,
    simulate_crash,
)

FIRST_BATCH = [
    make_sale(date_id="DT00002", revenue=1),
    make_sale(date_id="DT00003", revenue=2, branch_name="Newer"),
]
SECOND_BATCH = [
    make_sale(date_id="DT00004", revenue=4, branch_id="B0"),
    make_sale(date_id="DT00004", revenue=8, branch_id="B0"),
]
LATE_BATCH = [
    make_sale(date_id="DT00002", revenue=16),
    make_sale(date_id="DT00001", revenue=32),
    make_sale(date_id=None, revenue=64),
]


def assert_reconciled(warehouse, revenue: int) -> None:
    assert tuple(
        load.reconcile(warehouse)
        .agg(F.sum("fact_revenue"), F.every("balanced"))
        .first()
    ) == (revenue, True)


def test_incremental_loads_match_full_load_and_keep_surrogate_keys_stable(partitioned):
    rng = random.Random(5)
    rows = [
        make_sale(
            branch_id=rng.choice([None, *(f"B{i}" for i in range(30))]),
            dealer_id=rng.choice(["D1", "D1", "D2", ""]),
            dealer_name=rng.choice("ABC"),
            date_id=f"DT{rng.randint(1, 9):05}",
            revenue=rng.randint(-5, 100),
        )
        for _ in range(120)
    ]
    previous_keys = set()
    for cutoff in ("DT00002", "DT00005", "DT00009"):
        load.load_increment(
            reopen_warehouse(partitioned),
            source(partitioned, *(row for row in rows if row["date_id"] <= cutoff)),
        )
        keys = {
            (dimension, member_id, key)
            for dimension, member_id, _, key in collect_dimension_members(partitioned)
        }
        assert keys > previous_keys
        previous_keys = keys

    rows_by_date = sorted(rows, key=lambda row: (row["date_id"], row["dealer_name"]))
    latest_names = {row["dealer_id"]: row["dealer_name"] for row in rows_by_date}
    totals = Counter()
    for row in rows:
        totals[
            *(row[column] for column in ID_COLUMNS), latest_names[row["dealer_id"]]
        ] += row["revenue"]
    assert gold_rows(partitioned, *ID_COLUMNS, "dealer_name", "revenue") == {
        (*key, total): 1 for key, total in totals.items()
    }


def test_load_recovers_from_crash_after_each_step(partitioned):
    load.load_increment(partitioned, source(partitioned, *FIRST_BATCH))
    sales_source = source(partitioned, *FIRST_BATCH, SECOND_BATCH[0])
    for step in (
        "write_slice",
        "refresh_slice",
        "load_dimensions",
        "merge_fact_totals",
    ):
        with simulate_crash(load, step, after=True):
            load.load_increment(reopen_warehouse(partitioned), sales_source)
        assert sales_source.watermark() == "DT00003"

    sales_source = source(partitioned, *FIRST_BATCH, *SECOND_BATCH)
    load.load_increment(reopen_warehouse(partitioned), sales_source)
    assert gold_rows(partitioned, "branch_id", "revenue") == {
        ("B1", 1): 1,
        ("B1", 2): 1,
        ("B0", 12): 1,
    }
    assert_reconciled(partitioned, revenue=15)

    files_before = list_data_files(partitioned.root)
    assert load.load_increment(partitioned, sales_source).is_empty
    assert list_data_files(partitioned.root) == files_before


def test_fact_is_not_written_if_dimension_upsert_fails(warehouse, monkeypatch):
    original_upsert = dimensions.upsert_dimension

    def fail_dealer_upsert(target, dimension, members):
        if dimension == DEALER:
            raise SimulatedCrash
        return original_upsert(target, dimension, members)

    monkeypatch.setattr(dimensions, "upsert_dimension", fail_dealer_upsert)
    with pytest.raises(SimulatedCrash):
        load.load_increment(warehouse, source(warehouse, *FIRST_BATCH))
    assert {dimension for dimension, *_ in collect_dimension_members(warehouse)} == {
        "branch",
        "model",
        "date",
    }
    assert not warehouse.fact.exists()


def test_task_retries_do_not_duplicate_rows(spark, warehouse):
    @F.udf("bigint")
    def fail_first_attempt(revenue):
        if revenue in (2, 8) and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return revenue

    flaky_df = sales(spark, *FIRST_BATCH, *SECOND_BATCH).withColumn(
        "revenue", fail_first_attempt("revenue")
    )
    load.load_increment(
        warehouse, TableSource(flaky_df, warehouse.control), merge=False
    )
    assert gold_rows(warehouse, "revenue") == {1: 1, 2: 1, 4: 1, 8: 1}

    warehouse.fact.publish(warehouse.fact.read().filter("revenue != 4"))
    balanced_by_date = dict(
        load.reconcile(warehouse).select("date_id", "balanced").collect()
    )
    assert balanced_by_date == {"DT00002": True, "DT00003": True, "DT00004": False}


def test_reconcile_ignores_older_facts_and_detects_missing_rows_that_net_to_zero(
    spark, warehouse
):
    load.rebuild_from_silver(
        warehouse,
        silver(spark, make_sale(branch_id="Archived"), make_sale(date_id="DT00000")),
    )
    purchase = make_sale(dealer_id="D2")
    refund = make_sale(dealer_id="D2", revenue=-100, units_sold=-1)
    loaded_slice = load.load_increment(
        warehouse, source(warehouse, make_sale(), purchase, refund)
    )
    assert_reconciled(warehouse, revenue=100)

    warehouse.silver.replace_slice(loaded_slice.name, silver(spark, make_sale()))
    warehouse.fact.publish(warehouse.fact.read().filter("revenue != 0"))
    reconciliation_df = load.reconcile(warehouse)
    assert collect_row_counts(
        reconciliation_df, "wrong_silver_grains", "wrong_fact_grains", "balanced"
    ) == {(1, 1, False): 1}


def test_surrogate_keys_are_preserved_after_restart_with_new_sales(spark, warehouse):
    dimensions.load_dimensions(warehouse, silver(spark, *FIRST_BATCH), [BRANCH, DATE])
    members_before = collect_dimension_members(warehouse)
    load.rebuild_from_silver(
        reopen_warehouse(warehouse),
        silver(spark, *FIRST_BATCH, *SECOND_BATCH, *LATE_BATCH),
    )
    assert len(members_before) == 3 and members_before < collect_dimension_members(
        warehouse
    )


def test_late_rows_update_only_affected_dimension_members(spark, warehouse):
    unrelated_sale = make_sale(date_id="DT00002", branch_id="B5")
    watermark = load.load_increment(
        warehouse, source(warehouse, *FIRST_BATCH, unrelated_sale)
    ).bound
    dimensions.load_dimensions(
        warehouse, silver(spark, unrelated_sale | {"branch_name": "Set by hand"})
    )
    late_rows.load_late_rows(
        warehouse, sales(spark, *FIRST_BATCH, unrelated_sale, *LATE_BATCH), watermark
    )
    assert collect_row_counts(warehouse.dimension(BRANCH).read(), "branch_name") == {
        "Newer": 1,
        "Set by hand": 1,
    }


def test_late_rows_load_exactly_once_without_restoring_stale_names(spark, partitioned):
    watermark = load.load_increment(
        partitioned, source(partitioned, *FIRST_BATCH)
    ).bound
    all_sales_df = sales(spark, *FIRST_BATCH, *LATE_BATCH, *SECOND_BATCH)
    for target, step in [
        (SlicedFolder, "rewrite_slices"),
        (late_rows, "merge_fact_totals"),
    ]:
        with simulate_crash(target, step, after=True):
            late_rows.load_late_rows(partitioned, all_sales_df, watermark)

    backfill_df = late_rows.load_late_rows(
        reopen_warehouse(partitioned), all_sales_df, watermark
    )
    assert collect_row_counts(backfill_df) == {
        ("DT00002", 1, 2, 16): 1,
        ("DT00001", 0, 1, 32): 1,
        (None, 0, 1, 64): 1,
    }
    assert gold_rows(partitioned, "branch_name", "revenue") == {
        ("Newer", total): 1 for total in (17, 2, 32, 64)
    }
    assert_reconciled(partitioned, revenue=115)
    assert late_rows.load_late_rows(partitioned, all_sales_df, watermark).count() == 0


@pytest.mark.parametrize("summary_written", [False, True])
def test_summary_applies_each_load_exactly_once(spark, warehouse, summary_written):
    summary.refresh_summary(warehouse, sales(spark, make_sale()))
    history_df = sales(spark, make_sale(), make_sale(load_no=2, revenue=5))
    with simulate_crash(PartitionedTable, "rewrite", after=summary_written):
        summary.refresh_summary(warehouse, history_df)

    assert collect_row_counts(
        summary.refresh_summary(reopen_warehouse(warehouse), history_df)
    ) == {("D1", 2024, 1, 2, 105, 2, 1, 2): 1}
    assert not summary.apply_load(warehouse, 2, history_df)
    assert collect_row_counts(summary.get_applied_loads(warehouse)) == {1: 1, 2: 1}
