"""Tests for fact table merges, corrections and repairs."""

import re

import pytest
from pyspark.sql import functions as F

from starload.operators.facts import compute_grain_totals, replace_grains, upsert_grains
from starload.plans import facts
from starload.plans.corrections import apply_corrections
from starload.plans.dimensions import load_dimensions
from starload.reports.gold_health import star_integrity
from starload.schema import BRANCH, DATE, DEALER, FACT_SCHEMA, MODEL
from starload.sources import partitioned as storage
from starload.sources.catalog import Layer
from starload.sources.partitioned import FactTable
from tests.helpers import (
    collect_dimension_members,
    get_executed_plan,
    reopen_warehouse,
    collect_row_counts,
    make_sale,
    sales,
    silver,
    simulate_crash,
    table,
)

MEMBERS = {
    BRANCH: [
        (1, "B1", "North"),
        (2, "B1", "Twin"),
        (3, "B2", "South"),
        (4, None, "Lost"),
    ],
    DEALER: [(1, "D1", "Alder Cars")],
    MODEL: [(1, "Ax-M1", "Ax")],
    DATE: [(1, "DT00001"), (2, "DT00002"), (3, "DT00003"), (9, "DT00009")],
}


def write_star_schema(warehouse, *fact_specs):
    """Write the dimension tables and one single-unit fact row per ``(revenue, branch key, date key)`` tuple."""
    for dimension, rows in MEMBERS.items():
        warehouse.dimension(dimension).publish(
            table(warehouse.spark, dimension.schema, rows)
        )
    if fact_specs:
        rows = [
            (revenue, 1, None, 1, branch_key, 1, date_key)
            for revenue, branch_key, date_key in fact_specs
        ]
        warehouse.fact.publish(table(warehouse.spark, FACT_SCHEMA, rows))
    return warehouse


def collect_stored_facts(warehouse):
    return collect_row_counts(warehouse.fact.read(), "revenue", BRANCH.key, DATE.key)


@pytest.fixture(params=["warehouse", "partitioned"])
def any_layout(request):
    return request.getfixturevalue(request.param)


def test_merge_fact_quarantines_unmergeable_rows_and_is_idempotent(spark, any_layout):
    warehouse = write_star_schema(
        any_layout, (1, 1, 1), (2, 1, 1), (3, 3, 2), (4, 1, 3), (5, 1, 9)
    )
    incoming_df = silver(
        spark,
        make_sale(revenue=None),
        make_sale(revenue=20, date_id="DT00002"),
        *[make_sale(revenue=30, date_id="DT00002", branch_id="B2")] * 2,
        make_sale(revenue=40, branch_id="B7"),
    )
    for _ in range(2):
        facts.merge_fact(warehouse, incoming_df)
        assert collect_stored_facts(warehouse) == {
            (None, 1, 1): 2,
            (20, 1, 2): 1,
            (3, 3, 2): 1,
            (4, 1, 3): 1,
            (5, 1, 9): 1,
        }
    unmergeable_counts = collect_row_counts(
        facts.held_back_sales(warehouse).read(),
        "revenue",
        "branch_id",
        BRANCH.key,
        "reason",
    )
    assert unmergeable_counts == {
        (30, None, 3, "repeated_grain"): 2,
        (40, "B7", None, "unresolved_key"): 1,
    }


def test_merge_fact_totals_matches_null_keys_and_is_idempotent(spark, any_layout):
    warehouse = write_star_schema(
        any_layout,
        (1, 1, 1),
        (2, 1, 1),
        (3, None, None),
        (4, 3, 1),
        (4, 3, 1),
        (5, 1, 9),
    )
    incoming_df = silver(
        spark,
        make_sale(revenue=10),
        make_sale(revenue=10),
        make_sale(revenue=30, branch_id=None, date_id=None),
    )
    for _ in range(2):
        facts.merge_fact_totals(warehouse, incoming_df)
        assert collect_stored_facts(warehouse) == {
            (20, 1, 1): 1,
            (30, None, None): 1,
            (4, 3, 1): 2,
            (5, 1, 9): 1,
        }


@pytest.mark.parametrize("merge", [facts.merge_fact, facts.merge_fact_totals])
def test_merge_creates_fact_table_if_missing(spark, warehouse, merge):
    assert collect_row_counts(
        merge(write_star_schema(warehouse), silver(spark, make_sale())), "outcome"
    ) == {"inserted": 1}
    assert collect_row_counts(spark.table(warehouse.fact.name), *FACT_SCHEMA) == {
        (100, 1, 100.0, 1, 1, 1, 1): 1
    }


def test_collapse_fact_preserves_totals_and_is_idempotent(warehouse):
    write_star_schema(warehouse, (1, None, 1), (2, None, 1), (None, 1, 1))
    for _ in range(2):
        collapsed_df = facts.collapse_fact(warehouse)
        assert collect_row_counts(
            collapsed_df, "revenue", "units_sold", "revenue_per_unit"
        ) == {(3, 2, 1.5): 1, (None, 1, None): 1}


@pytest.mark.parametrize("merge", [facts.merge_fact, facts.merge_fact_totals])
def test_merge_returns_all_facts_with_per_merge_outcomes(spark, any_layout, merge):
    warehouse = write_star_schema(any_layout, (1, 1, 1), (5, 1, 9))
    first_merge_df = merge(
        warehouse,
        silver(spark, make_sale(revenue=10), make_sale(revenue=20, date_id="DT00002")),
    )
    second_merge_df = merge(
        warehouse, silver(spark, make_sale(revenue=50, date_id="DT00009"))
    )
    assert collect_row_counts(first_merge_df, "revenue", "outcome") == {
        (10, "matched"): 1,
        (20, "inserted"): 1,
        (5, "kept"): 1,
    }
    assert collect_row_counts(second_merge_df, "revenue", "outcome") == {
        (10, "kept"): 1,
        (20, "kept"): 1,
        (50, "matched"): 1,
    }


def test_subsequent_jobs_lose_no_facts_after_merge_crashes_at_any_step(
    spark, partitioned
):
    write_star_schema(partitioned, (1, 1, 2), (2, 3, 3), (4, 1, 9))
    crash_points = [
        (storage, "write_text"),
        (Layer, "create_partitioned"),
        (Layer, "move_partitions"),
        (Layer, "move"),
    ]
    incoming_df = silver(spark, make_sale(revenue=8, date_id="DT00002"))
    for (target, step), job in zip(
        crash_points, [facts.collapse_fact, facts.repair_dimensions] * 2, strict=True
    ):
        warehouse = reopen_warehouse(partitioned)
        with simulate_crash(target, step, after=True):
            facts.merge_fact_totals(warehouse, incoming_df)
        job(reopen_warehouse(partitioned))
        expected_revenue = 1 if step == "write_text" else 8
        assert collect_stored_facts(warehouse) == {
            (expected_revenue, 1, 2): 1,
            (2, 3, 3): 1,
            (4, 1, 9): 1,
        }
        assert collect_row_counts(spark.table(warehouse.fact.name), "revenue") == {
            expected_revenue: 1,
            2: 1,
            4: 1,
        }


@pytest.mark.parametrize(
    ("merge", "hot_rows"), [(upsert_grains, 2000), (replace_grains, 1)]
)
def test_merge_shuffles_each_side_once_and_splits_skewed_grain(
    spark, many_tasks, merge, hot_rows
):
    def make_facts(range_df, branch_key_expr):
        return range_df.selectExpr(
            "id", "1L", "1D", "1L", branch_key_expr, "bigint(NULL)", "1L"
        ).toDF(*FACT_SCHEMA)

    totals_df = compute_grain_totals(make_facts(spark.range(-1, 2), "id"))
    assert (
        len(
            re.findall(
                "Exchange",
                get_executed_plan(
                    merge(make_facts(spark.range(6000), "id"), totals_df)
                ),
            )
        )
        == 2
    )

    merged_df = merge(make_facts(spark.range(6000), "IF(id % 3 = 0, 0, id)"), totals_df)
    assert collect_row_counts(merged_df, "outcome") == {
        "inserted": 1,
        "matched": hot_rows + 1,
        "kept": 3999,
    }
    assert max(collect_row_counts(merged_df, F.spark_partition_id()).values()) < 1500


def test_corrections_apply_updates_and_deletes_but_preserve_names_and_archived_dates(
    spark, partitioned
):
    warehouse = write_star_schema(
        partitioned, (7, 1, 1), (90, 2, 2), (50, 3, 2), (70, 1, 3), (9, 1, 9)
    )
    members = collect_dimension_members(warehouse)
    updated_sale = make_sale(date_id="DT00002", branch_name="Former")
    source_df = sales(
        spark,
        updated_sale,
        make_sale(date_id="DT00002", branch_id="B7", revenue=5),
        make_sale(date_id="DT00009"),
    )

    corrected_df = apply_corrections(
        warehouse, source_df, since="DT00002", watermark="DT00003"
    )
    outcomes = [(7, "kept"), (100, "inserted"), (5, "inserted"), (9, "kept")]
    assert collect_row_counts(corrected_df, "revenue", "outcome") == dict.fromkeys(
        outcomes, 1
    )
    assert collect_dimension_members(warehouse) == {
        **members,
        ("branch", "B7", "North", 5): 1,
    }

    expected = collect_row_counts(warehouse.fact.read())
    assert collect_row_counts(
        apply_corrections(warehouse, source_df, "DT00002", "DT00003"), "outcome"
    ) == {"kept": 4}
    facts.merge_fact(warehouse, silver(spark, updated_sale))
    assert collect_row_counts(warehouse.fact.read()) == expected


def test_rebuild_with_unknown_members_leaves_no_null_or_orphaned_keys(spark, warehouse):
    unmatched_sale = make_sale(
        branch_id=None, dealer_id="D7", model_id="", date_id=None
    )
    facts.rebuild_fact_with_unknown_members(
        write_star_schema(warehouse, (5, 1, 9)),
        silver(spark, make_sale(), unmatched_sale),
    )
    assert collect_stored_facts(warehouse) == {(100, 1, 1): 1, (100, -1, -1): 1}
    audit_df = star_integrity(warehouse.fact.read(), warehouse.read_dimensions())
    assert collect_row_counts(audit_df, "null_key_facts", "orphan_facts") == {(0, 0): 4}


@pytest.mark.parametrize("fact_written", [False, True])
def test_interrupted_repair_leaves_no_orphans_and_completes_on_retry(
    warehouse, fact_written
):
    write_star_schema(warehouse, (1, 1, 1), (2, 2, 1), (4, 4, 1))
    with simulate_crash(FactTable, "publish", after=fact_written):
        facts.repair_dimensions(warehouse)
    assert collect_row_counts(
        star_integrity(warehouse.fact.read(), warehouse.read_dimensions()),
        "orphan_facts",
    ) == {0: 4}

    facts.repair_dimensions(reopen_warehouse(warehouse))
    assert collect_stored_facts(warehouse) == {
        (1, 1, 1): 1,
        (2, 1, 1): 1,
        (4, None, 1): 1,
    }
    assert collect_row_counts(warehouse.dimension(BRANCH).read(), BRANCH.key) == {
        1: 1,
        3: 1,
    }
    assert collect_row_counts(facts.removed_keys(warehouse).read()) == {
        ("branch", 2, 1): 1,
        ("branch", 4, None): 1,
    }

    branch_df = load_dimensions(
        warehouse, silver(warehouse.spark, make_sale(branch_id="B7")), [BRANCH]
    )[BRANCH]
    assert collect_row_counts(branch_df, BRANCH.key) == {1: 1, 3: 1, 5: 1}
