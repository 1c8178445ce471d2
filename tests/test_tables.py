"""Tests for table storage: overwrite semantics, write atomicity and catalog synchronization."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starload.schema import BRANCH, FACT_SCHEMA
from starload.sources.catalog import Layer
from starload.sources.partitioned import BucketedTable, PartitionLayout
from starload.sources.tables import SlicedFolder, VersionedTable
from starload.sources.warehouse import Warehouse
from tests.helpers import (
    list_data_files,
    get_executed_plan,
    reopen_warehouse,
    collect_row_counts,
    simulate_crash,
    table,
)

ID_SCHEMA = {"id": "bigint"}


@pytest.fixture
def folder(warehouse):
    return SlicedFolder(warehouse.layer("silver"), "numbers", ID_SCHEMA)


@pytest.fixture
def versioned(warehouse):
    return VersionedTable(warehouse.layer("gold"), "numbers", ID_SCHEMA)


@pytest.fixture
def elsewhere(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "elsewhere"))
    return str(tmp_path / "elsewhere")


def make_failing_df(spark):
    return spark.range(100).selectExpr(
        "IF(id = 99, raise_error('disk full'), id) AS id"
    )


def facts(spark, *revenues_and_dates):
    return table(
        spark,
        FACT_SCHEMA,
        [
            (revenue, 1, 1.0, 1, 1, 1, date_key)
            for revenue, date_key in revenues_and_dates
        ],
    )


def test_missing_table_reads_as_empty(folder, versioned):
    assert not versioned.exists()
    assert (versioned.read().dtypes, versioned.read().count()) == (
        [("id", "bigint")],
        0,
    )
    assert (folder.read().columns, folder.read().count()) == (["id", "slice"], 0)


def test_replace_slice_overwrites_only_target_slice(spark, folder):
    folder.replace_slice("a", spark.range(2))
    files_before = list_data_files(folder.path)
    folder.replace_slice("b", spark.range(5))
    folder.replace_slice("b", spark.range(7, 8))
    assert collect_row_counts(folder.read()) == {(0, "a"): 1, (1, "a"): 1, (7, "b"): 1}
    assert files_before < list_data_files(folder.path)


def test_replace_slice_rejects_path_traversal(spark, folder):
    with pytest.raises(ValueError, match="slice name"):
        folder.replace_slice("../other", spark.range(1))


def test_failed_slice_write_is_not_visible(spark, folder):
    with pytest.raises(Exception, match="disk full"):
        folder.replace_slice("a", make_failing_df(spark))
    assert not folder.has_slice("a")
    assert folder.read().count() == 0


def test_truncate_preserves_schema(spark, folder):
    folder.replace_slice("a", spark.range(2))
    folder.truncate()
    truncated_df = spark.read.parquet(folder.path)
    assert (truncated_df.columns, truncated_df.count()) == (["id", "slice"], 0)


def test_inherited_data_is_read_only(spark, warehouse, elsewhere):
    files_before = list_data_files(elsewhere)
    folder = SlicedFolder(warehouse.layer("silver"), "numbers", ID_SCHEMA, elsewhere)
    versioned = VersionedTable(warehouse.layer("gold"), "numbers", ID_SCHEMA, elsewhere)

    folder.replace_slice("a", spark.range(5, 6))
    assert collect_row_counts(folder.read(), "id") == {0: 1, 1: 1, 5: 1}
    folder.truncate()
    assert folder.read().count() == 0
    assert collect_row_counts(
        versioned.publish(versioned.read().selectExpr("id + 10 AS id"))
    ) == {10: 1, 11: 1}
    assert list_data_files(elsewhere) == files_before


def test_readers_have_snapshot_isolation(spark, versioned):
    snapshot_df = versioned.publish(spark.range(1))
    versioned.publish(snapshot_df.selectExpr("id + 1 AS id", "'new' AS added"))
    assert collect_row_counts(snapshot_df) == {0: 1}
    assert collect_row_counts(spark.table(versioned.name)) == {(1, "new"): 1}


def test_failed_publish_leaves_table_unchanged(spark, warehouse, versioned):
    versioned.publish(spark.range(1))
    with pytest.raises(Exception, match="disk full"):
        versioned.publish(make_failing_df(spark))
    assert collect_row_counts(versioned.read()) == {0: 1}
    assert warehouse.superseded_folders() == []

    assert collect_row_counts(versioned.publish(spark.range(5, 6))) == {5: 1}
    assert [Path(path).name for path in warehouse.superseded_folders()] == ["v1", "v2"]


def test_catalog_syncs_with_storage(spark, warehouse):
    dim_branch = warehouse.dimension(BRANCH)
    dim_branch.publish(table(spark, BRANCH.schema, [(1, "B1", "Old")]))
    reopen_warehouse(warehouse).dimension(BRANCH).publish(
        table(spark, BRANCH.schema, [(1, "B1", "New")])
    )
    assert collect_row_counts(dim_branch.read(), "branch_name") == {"New": 1}

    spark.sql(f"DROP TABLE {dim_branch.name}")
    reopen_warehouse(warehouse).register_tables()
    assert collect_row_counts(spark.table(dim_branch.name), "branch_name") == {"New": 1}


def test_publish_does_not_overwrite_managed_table_with_same_name(
    spark, warehouse, versioned
):
    warehouse.create_schemas()
    spark.range(3).withColumnRenamed("id", "other").write.saveAsTable(versioned.name)
    with pytest.raises(ValueError, match="not an external table"):
        versioned.publish(spark.range(1))
    assert spark.table(versioned.name).count() == 3


def test_publish_rejects_catalog_name_owned_by_another_warehouse(
    spark, tmp_path, warehouse
):
    warehouse.fact.publish(facts(spark, (10, 1)))
    with pytest.raises(ValueError, match="is taken"):
        Warehouse(spark, str(tmp_path / "trial"), warehouse.name).fact.publish(
            facts(spark, (99, 1))
        )
    assert collect_row_counts(warehouse.fact.read(), "revenue") == {10: 1}


def test_root_path_supports_spaces_and_quotes(spark, tmp_path, warehouse):
    quoted_warehouse = Warehouse(spark, str(tmp_path / "it's a root"), warehouse.name)
    for name in ("Old", "New"):
        published_df = quoted_warehouse.dimension(BRANCH).publish(
            table(spark, BRANCH.schema, [(1, "B1", name)])
        )
        assert collect_row_counts(published_df, "branch_name") == {name: 1}
    assert collect_row_counts(
        reopen_warehouse(quoted_warehouse).dimension(BRANCH).read(), "branch_name"
    ) == {"New": 1}


def test_rejects_invalid_warehouse_settings(spark, tmp_path):
    with pytest.raises(ValueError, match="warehouse name"):
        Warehouse(spark, str(tmp_path), "a; DROP")
    with pytest.raises(ValueError, match="No such table"):
        Warehouse(spark, str(tmp_path), inherit={"dim_colour": str(tmp_path)})
    with pytest.raises(ValueError, match="block_days"):
        PartitionLayout(block_days=0)


def test_small_fact_table_is_written_to_few_files(spark, warehouse):
    warehouse.fact.publish(
        facts(spark, *((10, date_key) for date_key in range(1, 700))).repartition(8)
    )
    assert len(list_data_files(warehouse.fact.path)) == 2


def test_revise_updates_only_affected_dates_and_partitions(spark, partitioned):
    fact = partitioned.fact
    fact.publish(facts(spark, (10, 1), (20, 2), (30, 3), (40, None)))
    files_before = list_data_files(fact.path)

    new_df = facts(spark, (5, 3), (6, 9), (7, None))
    fact.revise(
        new_df,
        lambda existing_df: existing_df.withColumn(
            "revenue", -F.col("revenue")
        ).unionByName(new_df),
    )

    expected = [(10, 1), (20, 2), (-30, 3), (5, 3), (6, 9), (-40, None), (7, None)]
    assert collect_row_counts(
        spark.table(fact.name), "revenue", "dim_date_key"
    ) == dict.fromkeys(expected, 1)
    assert spark.table(fact.name).columns == [*FACT_SCHEMA, "date_block_2"]
    assert files_before < list_data_files(fact.path)
    assert {file.parent.name for file in list_data_files(fact.path) - files_before} == {
        f"date_block_2={n}" for n in (-1, 1, 4)
    }


def test_revise_can_empty_partition_and_supersedes_only_unreferenced_folders(
    spark, partitioned
):
    fact = partitioned.fact
    fact.publish(facts(spark, (10, 2), (20, 4)))
    assert collect_row_counts(
        fact.revise(facts(spark, (0, 2)), lambda existing_df: existing_df.limit(0)),
        "revenue",
    ) == {20: 1}
    assert (
        collect_row_counts(spark.table(fact.name), "revenue")
        == collect_row_counts(fact.read(), "revenue")
        == {20: 1}
    )
    assert partitioned.superseded_folders() == [f"{fact.path}/v1/date_block_2=1"]


def test_catalog_table_supports_partition_pruning(spark, partitioned):
    partitioned.fact.publish(facts(spark, (10, 2), (20, 4)))
    new_df = facts(spark, (30, 5))
    partitioned.fact.revise(new_df, new_df.unionByName)
    pruned_df = spark.sql(
        f"SELECT revenue FROM {partitioned.fact.name} WHERE date_block_2 = 2"
    )
    assert collect_row_counts(pruned_df) == {20: 1, 30: 1}
    assert re.search(
        r"PartitionFilters: \[[^]]*date_block_2", get_executed_plan(pruned_df)
    )
    assert {Path(file).parent.name for file in pruned_df.inputFiles()} == {
        "date_block_2=2"
    }


@pytest.mark.parametrize("step", ["move_partitions", "move"])
def test_stale_partition_locations_are_repaired_after_crash(spark, partitioned, step):
    partitioned.fact.publish(facts(spark, (10, 2)))
    new_df = facts(spark, (20, 3), (30, 9))
    with simulate_crash(Layer, step):
        partitioned.fact.revise(new_df, new_df.unionByName)
    next_df = facts(spark, (40, 9))
    reopen_warehouse(partitioned).fact.revise(next_df, next_df.unionByName)
    assert collect_row_counts(spark.table(partitioned.fact.name), "revenue") == {
        10: 1,
        20: 1,
        30: 1,
        40: 1,
    }


def test_upsert_rewrites_only_changed_buckets(spark, warehouse):
    totals = BucketedTable(
        warehouse.layer("gold"),
        "totals",
        {"id": "bigint", "units": "bigint"},
        ["id"],
        16,
    )
    rows = [(None, 1), *((i, 1) for i in range(100))]
    totals.upsert(table(spark, totals.schema, rows))
    files_before = list_data_files(totals.path)
    totals.upsert(table(spark, totals.schema, rows))
    assert list_data_files(totals.path) == files_before

    rows[0] = (None, 2)
    totals.upsert(table(spark, totals.schema, rows))
    assert len(list_data_files(totals.path) - files_before) == 1
    assert collect_row_counts(totals.read()) == dict.fromkeys(rows, 1)


def test_dropping_schema_preserves_data_files(spark, warehouse):
    warehouse.fact.publish(facts(spark, (10, 1)))
    warehouse.layer("gold").drop()
    assert collect_row_counts(
        reopen_warehouse(warehouse).fact.read_by_name(), "revenue"
    ) == {10: 1}


def test_revise_repartitions_fact_when_block_days_changes(spark, partitioned):
    partitioned.fact.publish(facts(spark, (10, 1), (20, 4)))
    reconfigured = Warehouse(
        spark, partitioned.root, partitioned.name, layout=PartitionLayout(block_days=8)
    )
    new_df = facts(spark, (30, 5))
    reconfigured.fact.revise(new_df, new_df.unionByName)
    assert collect_row_counts(reconfigured.fact.read(), "revenue") == {
        10: 1,
        20: 1,
        30: 1,
    }
    assert {
        file.parent.name for file in list_data_files(f"{reconfigured.fact.path}/v2")
    } == {"date_block_8=0"}
