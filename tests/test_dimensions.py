"""Tests for SCD Type 1 upserts: surrogate keys are stable, the latest name wins, and no rows are deleted."""

import re

import pytest

from starload.operators.dimensions import find_new_members, extract_members
from starload.operators.facts import lookup_surrogate_keys
from starload.plans.dimensions import (
    add_calendar,
    add_product_names,
    add_unknown_members,
    load_dimensions,
    rebuild_name_history,
)
from starload.queries.inputs import read_table, read_sales_as_silver
from starload.schema import (
    BRANCH,
    DATE,
    DIMENSIONS,
    FACT_SCHEMA,
    FACT_TABLE,
    MODEL,
    UNKNOWN_KEY,
)
from starload.sources.warehouse import Warehouse
from tests.helpers import (
    list_data_files,
    collect_dimension_members,
    get_executed_plan,
    collect_row_counts,
    make_sale,
    sales,
    override_conf,
    silver,
    table,
)


def upsert_branches(warehouse, *rows) -> list[tuple]:
    branch_df = load_dimensions(warehouse, silver(warehouse.spark, *rows), [BRANCH])[
        BRANCH
    ]
    return sorted(map(tuple, branch_df.collect()))


def test_initial_load_assigns_keys_in_id_order_and_is_idempotent(warehouse, many_tasks):
    rows = [
        make_sale(branch_id=branch_id)
        for branch_id in ("B2", "", None, "b1", "B2", "B10")
    ]
    initial_members = upsert_branches(warehouse, *rows)
    assert initial_members == [
        (1, "", "North"),
        (2, "B10", "North"),
        (3, "B2", "North"),
        (4, "b1", "North"),
    ]
    assert upsert_branches(warehouse, *reversed(rows)) == initial_members


def test_upsert_updates_matches_inserts_new_members_and_preserves_others(
    spark, warehouse
):
    existing_rows = [
        (3, "B1", "Old"),
        (4, "B1", "Twin"),
        (5, "B2", "Old"),
        (6, "B3", "Gone"),
        (2**40, None, "Lost"),
    ]
    warehouse.dimension(BRANCH).publish(table(spark, BRANCH.schema, existing_rows))
    incoming_rows = [
        make_sale(branch_id="B1"),
        make_sale(branch_id="B2", branch_name=None),
        make_sale(branch_id="B0"),
        make_sale(branch_id=None),
    ]
    assert upsert_branches(warehouse, *incoming_rows) == [
        (3, "B1", "North"),
        (4, "B1", "North"),
        (5, "B2", None),
        (6, "B3", "Gone"),
        (2**40, None, "Lost"),
        (2**40 + 1, "B0", "North"),
    ]


def test_upsert_rewrites_only_changed_buckets(partitioned):
    rows = [make_sale(branch_id=f"B{i}") for i in range(200)]
    path = partitioned.dimension(BRANCH).path
    initial_members = upsert_branches(partitioned, *rows)
    files = list_data_files(path)
    assert upsert_branches(partitioned, *rows) == initial_members
    assert list_data_files(path) == files and len(files) == partitioned.layout.buckets

    assert upsert_branches(
        partitioned, *rows, make_sale(branch_id="B0", branch_name="Z")
    ) == [(1, "B0", "Z"), *initial_members[1:]]
    assert len(list_data_files(path) - files) == 1


def test_new_member_does_not_reuse_orphaned_fact_key(spark, warehouse, tmp_path):
    orphans = [(100, 1, 100.0, 1, branch_key, 1, 1) for branch_key in (2, 2**63 - 1)]
    table(spark, FACT_SCHEMA, orphans).write.parquet(str(tmp_path / "old_fact"))
    seeded_warehouse = Warehouse(
        spark, warehouse.root, warehouse.name, {FACT_TABLE: str(tmp_path / "old_fact")}
    )
    seeded_warehouse.dimension(BRANCH).publish(
        table(spark, BRANCH.schema, [(1, "B1", "North")])
    )

    upsert_branches(seeded_warehouse, make_sale())
    assert upsert_branches(warehouse, make_sale(branch_id="B2")) == [
        (1, "B1", "North"),
        (3, "B2", "North"),
    ]


def test_small_batch_prefilters_large_dimension_with_broadcast_semi_join(
    spark, warehouse
):
    large_dimension_df = spark.range(1, 50_001).selectExpr(
        f"id AS {BRANCH.key}", "'B' || id AS branch_id", "'Old' AS branch_name"
    )
    warehouse.dimension(BRANCH).publish(large_dimension_df)
    batch_df = silver(
        spark,
        make_sale(branch_id="B7"),
        make_sale(branch_id="New"),
        make_sale(branch_id=None),
    )
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        dimension_dfs = load_dimensions(warehouse, batch_df, [BRANCH])
        keyed_df = lookup_surrogate_keys(batch_df, dimension_dfs)
        assert re.search(r"BroadcastHashJoin .*LeftSemi", get_executed_plan(keyed_df))
        assert collect_row_counts(keyed_df, BRANCH.key) == {7: 1, 50_001: 1, None: 1}
    assert collect_row_counts(dimension_dfs[BRANCH].groupBy("branch_name").count()) == {
        ("Old", 49_999): 1,
        ("North", 2): 1,
    }


@pytest.mark.parametrize(
    "dimension", [BRANCH, DATE], ids=lambda dimension: dimension.name
)
def test_find_new_members_aggregates_before_every_shuffle(
    spark, small_dir, no_broadcast, dimension
):
    members_df = extract_members(read_sales_as_silver(spark, small_dir), dimension)
    plan = get_executed_plan(
        find_new_members(
            read_table(spark, small_dir, dimension.table), members_df, dimension
        )
    )
    pre_shuffle_operators = re.findall(r"Exchange .*\n\W*(\w+)", plan)
    assert pre_shuffle_operators and all(
        operator.endswith("Aggregate") for operator in pre_shuffle_operators
    )


def test_member_name_comes_from_latest_sale_with_ties_broken_by_max_name(warehouse):
    dated_names = [
        (None, "Z"),
        ("DT00001", "Y"),
        ("DT00002", None),
        ("DT00002", "A"),
        ("DT00002", "B"),
    ]
    rows = [
        make_sale(date_id=date_id, branch_name=name) for date_id, name in dated_names
    ]
    assert upsert_branches(warehouse, *rows) == [(1, "B1", "B")]


def test_unknown_member_is_added_once_and_new_keys_stay_positive(warehouse):
    for _ in range(2):
        add_unknown_members(warehouse)
    assert collect_dimension_members(warehouse) == {
        (dimension.name, None, None, UNKNOWN_KEY): 1 for dimension in DIMENSIONS
    }
    assert upsert_branches(warehouse, make_sale()) == [
        (UNKNOWN_KEY, None, None),
        (1, "B1", "North"),
    ]


def test_added_columns_survive_later_upserts_and_can_be_refreshed(spark, warehouse):
    first_sale = make_sale()
    later_sale = make_sale(
        model_id="Bo-M2", product_name="Bolt", date_id="DT00002", sale_day=7
    )
    load_dimensions(warehouse, silver(spark, first_sale), [MODEL, DATE])
    add_product_names(warehouse, sales(spark, first_sale))
    add_calendar(warehouse, sales(spark, first_sale))

    models_df = load_dimensions(
        warehouse, silver(spark, first_sale, later_sale), [MODEL, DATE]
    )[MODEL]
    assert collect_row_counts(models_df, MODEL.key, "product_name") == {
        (1, "Axel"): 1,
        (2, None): 1,
    }
    all_sales_df = sales(spark, first_sale, later_sale)
    assert collect_row_counts(
        add_product_names(warehouse, all_sales_df), MODEL.key, "product_name"
    ) == {(1, "Axel"): 1, (2, "Bolt"): 1}
    assert collect_row_counts(
        add_calendar(warehouse, all_sales_df), DATE.key, "iso_weekday"
    ) == {(1, 1): 1, (2, 7): 1}


def test_reverting_to_previous_name_creates_new_version(spark, warehouse):
    rows = [
        make_sale(date_id=f"DT{day}", branch_name=name)
        for day, name in enumerate(["A", "A", "B", None, "A"])
    ]
    assert sorted(
        map(
            tuple,
            rebuild_name_history(warehouse, BRANCH, sales(spark, *rows)).collect(),
        )
    ) == [
        ("B1", 1, "A", "DT0", "DT2", False),
        ("B1", 2, "B", "DT2", "DT4", False),
        ("B1", 3, "A", "DT4", None, True),
    ]
