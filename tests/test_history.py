"""Tests for the change feed, SCD Type 2 history and load rollback, including crash recovery and idempotency."""

from starload.operators.silver import to_silver
from starload.plans import change_feed, history, load, withdrawal
from starload.schema import BRANCH
from starload.sources.partitioned import FactTable
from tests.helpers import (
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
from tests.usage import generate_sales, measure_usage


def test_change_feed_is_complete_after_crash_and_ignores_replayed_loads(
    spark, warehouse
):
    first_load_df = silver(spark, make_sale(date_id="DT00002"))
    second_load_df = silver(
        spark,
        make_sale(date_id="DT00003", branch_name="Newer"),
        make_sale(dealer_name="Late and old"),
    )
    change_feed.upsert_load(warehouse, 1, first_load_df)
    with simulate_crash(change_feed, "write_changes"):
        change_feed.upsert_load(warehouse, 2, second_load_df)
    change_feed.upsert_load(reopen_warehouse(warehouse), 2, second_load_df)

    changes_df = change_feed.get_change_feed(warehouse).read().filter("load_no = 2")
    assert collect_row_counts(
        changes_df, "member_id", "member_key", "old_value", "new_value"
    ) == {
        ("B1", 1, "North", "Newer"): 1,
        ("DT00001", 2, None, None): 1,
        ("DT00003", 3, None, None): 1,
    }
    assert {("branch", "B1", "Newer", 1), ("date", "DT00003", None, 3)} < set(
        collect_dimension_members(warehouse)
    )

    files = list_data_files(warehouse.root)
    for load_no, load_df in ((1, first_load_df), (2, second_load_df)):
        change_feed.upsert_load(warehouse, load_no, load_df)
    assert list_data_files(warehouse.root) == files


def test_late_arriving_name_splits_version_and_rekeys_existing_facts_after_crash(
    spark, partitioned
):
    initial_rows = [
        make_sale(revenue=1),
        make_sale(date_id="DT00005", branch_name=None, revenue=5),
        make_sale(date_id="DT00007", revenue=7),
    ]
    history.apply_load(partitioned, 1, silver(spark, *initial_rows))
    late_arriving_df = silver(
        spark, make_sale(date_id="DT00003", branch_name="Interim", revenue=3)
    )
    with simulate_crash(FactTable, "revise", after=True):
        history.apply_load(partitioned, 2, late_arriving_df)
    history.apply_load(reopen_warehouse(partitioned), 2, late_arriving_df)

    assert collect_row_counts(
        history.get_point_in_time_sales(partitioned),
        "revenue",
        "branch_name",
        "branch_valid_to",
    ) == {
        (1, "North", "DT00003"): 1,
        (3, "Interim", "DT00007"): 1,
        (5, "Interim", "DT00007"): 1,
        (7, "North", None): 1,
    }
    versions_df = history.get_member_versions_table(partitioned, BRANCH).read()
    version_keys = dict(
        versions_df.select("valid_from", "branch_version_key").collect()
    )
    assert version_keys == {"DT00001": 1, "DT00003": 2, "DT00007": 3}


def test_late_arriving_name_rekeys_facts_without_shuffling_fact_table(spark, warehouse):
    history.apply_load(warehouse, 1, to_silver(generate_sales(spark, 10_000)))
    with measure_usage(spark) as usage:
        history.apply_load(warehouse, 2, silver(spark, make_sale(date_id="DT00000")))

    assert usage.shuffled_rows < 1_000
    point_in_time_df = history.get_point_in_time_sales(warehouse)
    assert collect_row_counts(point_in_time_df, "branch_valid_from") == {
        "DT00000": 501,
        "DT00001": 9_500,
    }


def test_rollback_retried_after_crash_restores_names_and_preserves_keys(partitioned):
    bad_rows = [
        make_sale(date_id="DT00002", branch_name="Wrong"),
        make_sale(date_id="DT00002", branch_id="B9"),
    ]
    rows = [
        make_sale(),
        *bad_rows,
        make_sale(date_id="DT00003", branch_id="B2", revenue=3),
    ]
    slice_names = [
        load.load_increment(partitioned, source(partitioned, *rows[:count])).name
        for count in (1, 3, 4)
    ]
    keys = {
        (member_id, key)
        for _, member_id, _, key in collect_dimension_members(partitioned)
    }
    with simulate_crash(FactTable, "revise", after=True):
        withdrawal.roll_back_slice(partitioned, slice_names[1])
    assert withdrawal.roll_back_slice(reopen_warehouse(partitioned), slice_names[1])

    assert gold_rows(partitioned, "branch_name", "revenue") == {
        ("North", 100): 1,
        ("North", 3): 1,
    }
    assert {
        (member_id, key)
        for _, member_id, _, key in collect_dimension_members(partitioned)
    } == keys
    assert withdrawal.withdrawn_sales(partitioned).read().count() == 2
    assert collect_row_counts(load.reconcile(partitioned), "balanced") == {True: 2}
    assert not withdrawal.roll_back_slice(
        partitioned, slice_names[1]
    ) and not withdrawal.roll_back_slice(partitioned, "absent")


def test_rollback_counts_do_not_materialize_denormalized_facts(spark, warehouse):
    load.load_slice(warehouse, "all", generate_sales(spark, 10_000))
    withdrawal.withdrawn_sales(warehouse).replace_slice(
        "bad", sales(spark, make_sale(), make_sale(), make_sale(branch_id="Gone"))
    )
    with measure_usage(spark) as usage:
        assert collect_row_counts(
            withdrawal.get_facts_with_rollback_counts(warehouse), "withdrawn_rows"
        ) == {0: 9_999, 2: 1}
    assert usage.shuffled_rows + usage.written_rows < 1_000
