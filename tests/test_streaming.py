"""Multi-batch streaming tests. Micro-batches are replayed to simulate a crash just before the checkpoint commit."""

import itertools
import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starload.plans.dimensions import load_dimensions
from starload.plans.ingest import quarantine
from starload.schema import BRANCH, LINES_SCHEMA, SALE_SCHEMA, SOURCE_SCHEMA
from starload.sources.partitioned import FactTable
from starload.sources.tables import SlicedFolder
from starload.streaming import gold, layers, totals
from starload.streaming.batches import read_parquet_stream, read_path_stream, drain
from tests.helpers import (
    HEADER,
    SimulatedCrash,
    make_arrow_table,
    list_data_files,
    gold_rows,
    line,
    numbered,
    reopen_warehouse,
    collect_row_counts,
    make_sale,
    sales,
    silver,
    simulate_crash,
)

NEWER_SALES = [
    make_sale(date_id="DT00005", branch_name="New"),
    make_sale(date_id="DT00005", branch_name="New"),
]
OLDER_SALES = [
    make_sale(branch_name="Old", sale_day=7),
    NEWER_SALES[0],
    make_sale(branch_id="B0", date_id=None, sale_day=8),
]


class StreamHarness:
    """Write rows to an input directory and run a streaming job that consumes them."""

    def __init__(self, warehouse, base_dir: Path, job, schema=SOURCE_SCHEMA):
        self.warehouse = warehouse
        self.folder = base_dir / "inbox"
        self.job = job
        self.schema = schema
        self.folder.mkdir()
        self._numbers = itertools.count()

    def put(self, rows) -> None:
        pq.write_table(
            make_arrow_table(self.schema, rows),
            self.folder / f"{next(self._numbers)}.parquet",
        )

    def run(self):
        stream = read_parquet_stream(
            self.warehouse.spark, str(self.folder), self.schema, files_per_batch=1
        )
        return self.job(reopen_warehouse(self.warehouse), stream)

    def run_until_commit(self) -> None:
        """Write the next micro-batch in full, then crash before it is committed to the checkpoint."""

        def drain_and_crash(warehouse, name, stream, write_batch):
            def write_and_crash(batch_df, batch_name):
                write_batch(batch_df, batch_name)
                raise SimulatedCrash("stopped by the test")

            drain(warehouse, name, stream, write_and_crash)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            for module in (gold, layers, totals):
                patch.setattr(module, "drain", drain_and_crash)
            self.run()

    def deliver(self, *batches):
        for rows in batches:
            self.put(rows)
            self.run_until_commit()
            result = self.run()
        return result


def test_processes_one_file_per_batch_and_restart_without_input_is_noop(
    warehouse, tmp_path
):
    harness = StreamHarness(warehouse, tmp_path, layers.stream_silver)
    harness.put(NEWER_SALES)
    harness.deliver(OLDER_SALES)
    assert sorted(collect_row_counts(warehouse.silver.read(), "slice").values()) == [
        2,
        3,
    ]

    files_before = list_data_files(warehouse.root)
    harness.run()
    assert list_data_files(warehouse.root) == files_before


def test_lines_are_loaded_or_quarantined_exactly_once(warehouse, tmp_path):
    lines = numbered({"monday": [HEADER, line(), "made-up bad line", line()]})
    StreamHarness(warehouse, tmp_path, layers.stream_lines, LINES_SCHEMA).deliver(
        lines[2:], lines[:2]
    )
    assert collect_row_counts(warehouse.source.read(), "position") == {2: 1, 4: 1}
    assert collect_row_counts(quarantine(warehouse).read(), "position") == {3: 1}


def test_files_are_ingested_exactly_once_regardless_of_name_and_age(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i, file_name in enumerate(["new.csv", "last year [copy] {1}.csv"], start=1):
        (input_dir / file_name).write_text(f"{HEADER}\n{line(revenue=i)}\n")
        os.utime(input_dir / file_name, (time.time() - i * 365 * 86_400,) * 2)
        layers.stream_files(warehouse, read_path_stream(spark, str(input_dir)))
    assert collect_row_counts(warehouse.source.read(), "revenue", "load_no") == {
        (1, 1): 1,
        (2, 2): 1,
    }


def test_streams_bronze_slices_to_silver(spark, warehouse):
    for slice_name, rows in {"first": NEWER_SALES, "second": OLDER_SALES}.items():
        warehouse.bronze.replace_slice(slice_name, sales(spark, *rows))
        layers.stream_silver(
            warehouse, read_parquet_stream(spark, warehouse.bronze.path, SALE_SCHEMA)
        )
    assert collect_row_counts(spark.read.parquet(warehouse.silver.path), "slice") == {
        "silver-0": 2,
        "silver-1": 3,
    }


def test_deduplicates_across_batches_and_restarts(warehouse, tmp_path):
    StreamHarness(warehouse, tmp_path, layers.stream_distinct_sales).deliver(
        NEWER_SALES + OLDER_SALES[2:], OLDER_SALES
    )
    deduplicated_df = layers.distinct_sales(warehouse).read()
    assert collect_row_counts(deduplicated_df, "date_id") == {
        "DT00005": 1,
        "DT00001": 1,
        None: 1,
    }


def test_late_batch_does_not_restore_stale_name(warehouse, tmp_path):
    StreamHarness(
        warehouse,
        tmp_path,
        lambda target, stream: gold.stream_dimension(target, BRANCH, stream),
    ).deliver(NEWER_SALES, OLDER_SALES)
    assert collect_row_counts(warehouse.dimension(BRANCH).read()) == {
        (1, "B1", "New"): 1,
        (2, "B0", "North"): 1,
    }


def test_gold_stream_applies_each_batch_exactly_once(partitioned, tmp_path):
    harness = StreamHarness(partitioned, tmp_path, gold.stream_gold)
    harness.put(NEWER_SALES)
    with simulate_crash(FactTable, "_write"):
        harness.run()
    harness.run()
    harness.deliver(OLDER_SALES)
    assert gold_rows(
        partitioned, "branch_name", "date_id", "revenue", "units_sold"
    ) == {
        ("New", "DT00005", 300, 3): 1,
        ("New", "DT00001", 100, 1): 1,
        ("North", None, 100, 1): 1,
    }


def test_later_batches_update_yearly_totals(warehouse, tmp_path):
    totals_df = StreamHarness(
        warehouse, tmp_path, totals.stream_yearly_branch_units
    ).deliver(OLDER_SALES, NEWER_SALES)
    assert collect_row_counts(totals_df, "branch_name", "total_units") == {
        ("New", 3): 1,
        ("Old", 1): 1,
        ("North", 1): 1,
    }


def test_late_rows_update_their_event_time_week(warehouse, tmp_path):
    totals_df = StreamHarness(
        warehouse, tmp_path, totals.stream_weekly_category_totals
    ).deliver(OLDER_SALES, NEWER_SALES)
    assert collect_row_counts(
        totals_df.selectExpr("string(week_start)", "row_count")
    ) == {("2024-01-01", 4): 1, ("2024-01-08", 1): 1}


def test_pending_sales_are_released_as_late_dimension_members_arrive(
    spark, warehouse, tmp_path
):
    def collect_revenues(get_table):
        return sorted(
            collect_row_counts(get_table(warehouse).read(), "revenue").elements()
        )

    load_dimensions(warehouse, silver(spark, make_sale()))
    harness = StreamHarness(warehouse, tmp_path, gold.stream_facts)
    harness.put(
        [
            make_sale(branch_id=None, revenue=0),
            *(make_sale(branch_id=f"B{n}", revenue=n) for n in (1, 2, 3)),
        ]
    )
    harness.run_until_commit()
    assert (
        collect_revenues(gold.streamed_facts),
        collect_revenues(gold.waiting_sales),
    ) == ([0, 1], [2, 3])

    load_dimensions(warehouse, silver(spark, make_sale(branch_id="B2")), [BRANCH])
    with simulate_crash(SlicedFolder, "rewrite_slices", after=True):
        gold.release_waiting_sales(warehouse)
    for step in (lambda: gold.release_waiting_sales(warehouse), harness.run):
        step()
        assert (
            collect_revenues(gold.streamed_facts),
            collect_revenues(gold.waiting_sales),
        ) == ([0, 1, 2], [3])

    load_dimensions(warehouse, silver(spark, make_sale(branch_id="B3")), [BRANCH])
    gold.release_waiting_sales(warehouse)
    assert (
        collect_revenues(gold.streamed_facts),
        collect_revenues(gold.waiting_sales),
    ) == ([0, 1, 2, 3], [])
