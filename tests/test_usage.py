"""Check that full-table jobs limit shuffle volume and keep each task's input within the size limit."""

import pytest

from starload.operators import sizing
from starload.operators.silver import to_silver
from starload.plans import load
from starload.plans.dimensions import refresh_members
from starload.plans.late_rows import load_late_rows
from starload.plans.silver import rebuild_cleansed_silver
from starload.reports.source_health import daily_volumes
from starload.schema import BRANCH, SALE_SCHEMA
from starload.sources.tables import SLICE_COLUMN
from starload.streaming.batches import read_parquet_stream
from starload.streaming.layers import distinct_sales, stream_distinct_sales
from tests.helpers import collect_row_counts, make_sale, sales, override_conf, silver
from tests.usage import generate_sales, measure_usage

ROW_COUNT = 10_000


@pytest.fixture
def sales_folder(spark, tmp_path, monkeypatch):
    """Write ten files that Spark would read in one task, and cap task input at a quarter of their total size."""
    path = str(tmp_path / "sales")
    generate_sales(spark, ROW_COUNT, load_no="1").write.option(
        "maxRecordsPerFile", ROW_COUNT // 10
    ).parquet(path)
    monkeypatch.setattr(
        sizing,
        "HELD_BYTES_PER_TASK",
        sizing.estimate_input_bytes(spark.read.parquet(path)) // 4,
        raising=False,
    )
    with override_conf(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        yield path


def test_reconcile_shuffles_each_layer_once(spark, warehouse):
    load.load_slice(
        warehouse,
        "all",
        warehouse.bronze.replace_slice(
            "all", generate_sales(spark, ROW_COUNT).select(*SALE_SCHEMA)
        ),
    )
    with measure_usage(spark) as usage:
        assert collect_row_counts(
            load.reconcile(warehouse), "fact_rows", "balanced"
        ) == {(200, True): 50}
    assert usage.shuffled_rows + usage.written_rows < 3.5 * ROW_COUNT


def test_refresh_members_does_not_shuffle_sales(spark, warehouse, no_broadcast):
    sales_df = to_silver(
        generate_sales(spark, ROW_COUNT, branch_name="IF(id < 9000, 'Old', 'New')")
    )
    with measure_usage(spark) as usage:
        dimensions = refresh_members(warehouse, silver(spark, make_sale()), sales_df)
    assert collect_row_counts(dimensions[BRANCH], "branch_id", "branch_name") == {
        ("B1", "New"): 1
    }
    assert usage.shuffled_rows < ROW_COUNT / 10


def test_loads_late_and_corrected_sales_without_shuffling_fact_table(spark, warehouse):
    load.load_slice(
        warehouse,
        "all",
        warehouse.bronze.replace_slice(
            "all", generate_sales(spark, ROW_COUNT).select(*SALE_SCHEMA)
        ),
    )
    late_df = sales(
        spark,
        make_sale(revenue=-1),
        make_sale(date_id="DT00050", branch_id="New", revenue=-2),
    )
    corrected_df = generate_sales(
        spark, ROW_COUNT, revenue="IF(id = 5, -5, id)"
    ).unionByName(late_df)
    with measure_usage(spark) as usage:
        load_late_rows(warehouse, corrected_df, watermark="DT00050")
    fact_df = warehouse.fact.read()
    assert (
        fact_df.count(),
        collect_row_counts(fact_df.filter("revenue <= 0"), "revenue"),
    ) == (ROW_COUNT + 1, {0: 2, -2: 1, -5: 1})
    assert usage.shuffled_rows < ROW_COUNT / 2


def test_cleansing_limits_task_input_size(spark, warehouse, sales_folder):
    original_conf = spark.conf.getAll
    with measure_usage(spark) as usage:
        cleansed_df = rebuild_cleansed_silver(
            warehouse, spark.read.parquet(sales_folder)
        )
    assert 0 < usage.most_rows_read_by_a_task <= ROW_COUNT / 4
    assert collect_row_counts(cleansed_df, "copies") == {1: ROW_COUNT}
    assert spark.conf.getAll == original_conf


def test_daily_volumes_limits_task_input_size(spark, sales_folder):
    with measure_usage(spark) as usage:
        assert collect_row_counts(
            daily_volumes(spark.read.parquet(sales_folder)),
            "row_count",
            "repeated_rows",
        ) == {(200, 0): 50}
    assert 0 < usage.most_rows_read_by_a_task <= ROW_COUNT / 4


def test_writing_slices_limits_task_input_size(spark, warehouse, sales_folder):
    with measure_usage(spark) as usage:
        warehouse.bronze.overwrite(
            spark.read.parquet(sales_folder).withColumnRenamed("load_no", SLICE_COLUMN)
        )
    assert 0 < usage.most_rows_read_by_a_task <= ROW_COUNT / 4
    assert collect_row_counts(warehouse.bronze.read(), SLICE_COLUMN) == {"1": ROW_COUNT}


def test_streaming_deduplication_limits_task_input_size(spark, warehouse, sales_folder):
    with measure_usage(spark) as usage:
        stream_distinct_sales(
            warehouse, read_parquet_stream(spark, sales_folder, SALE_SCHEMA)
        )
    assert 0 < usage.most_rows_read_by_a_task <= ROW_COUNT / 4
    assert distinct_sales(warehouse).read().count() == ROW_COUNT
