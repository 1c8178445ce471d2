import math
import shutil
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from starload.plans.late_rows import backfill_bronze
from starload.schema import SALE_SCHEMA
from starload.sources import compacted
from starload.sources.warehouse import Warehouse
from tests.helpers import SimulatedCrash, collect_row_counts, make_sale, sales

TARGET_ROWS_PER_FILE = 4
EDGE_CASE_DATE_IDS = [
    None,
    None,
    "",
    "DT00002",
    "dt00001",
    "DT00001",
    "DT00001",
    "é",
    "😀",
]


def add_slice(warehouse, name, date_ids):
    sales_df = sales(
        warehouse.spark,
        *(make_sale(date_id=date_id, revenue=2**62) for date_id in date_ids),
    )
    warehouse.bronze.replace_slice(name, sales_df.select(*SALE_SCHEMA).repartition(3))


def get_date_ids_by_file(bronze):
    """Validate file sizes, count and ordering, then return each file's sorted (is_not_null, date_id) keys."""
    keys_by_file = {}
    for row in bronze.read_with_files().collect():
        keys_by_file.setdefault(row["file_path"], []).append(
            (row["date_id"] is not None, row["date_id"] or "")
        )
    row_counts = [len(keys) for keys in keys_by_file.values()]
    assert max(row_counts) <= TARGET_ROWS_PER_FILE and len(
        keys_by_file
    ) <= 2 * math.ceil(sum(row_counts) / TARGET_ROWS_PER_FILE)
    key_ranges = sorted((min(keys), max(keys)) for keys in keys_by_file.values())
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(key_ranges))
    return {path: sorted(keys) for path, keys in keys_by_file.items()}


def test_compaction_clusters_edge_case_and_skewed_dates_and_is_idempotent(
    warehouse, tmp_path
):
    add_slice(warehouse, "a", EDGE_CASE_DATE_IDS)
    add_slice(warehouse, "b", [*EDGE_CASE_DATE_IDS, *["DT00002"] * 11])
    rows_before = collect_row_counts(warehouse.bronze.read())
    assert warehouse.bronze.compact(TARGET_ROWS_PER_FILE)
    assert collect_row_counts(warehouse.bronze.read()) == rows_before
    files = get_date_ids_by_file(warehouse.bronze)
    paths_on_disk = set(tmp_path.rglob("*"))
    assert not warehouse.bronze.compact(TARGET_ROWS_PER_FILE)
    assert (get_date_ids_by_file(warehouse.bronze), set(tmp_path.rglob("*"))) == (
        files,
        paths_on_disk,
    )


def test_rewrites_only_files_from_earliest_new_date_onward(warehouse):
    add_slice(warehouse, "first", [f"DT{day:05}" for day in range(8)])
    warehouse.bronze.compact(TARGET_ROWS_PER_FILE)
    initial_files = get_date_ids_by_file(warehouse.bronze).keys()
    for day in range(10, 16):
        add_slice(warehouse, f"day-{day}", [f"DT{day:05}"])
        warehouse.bronze.compact(TARGET_ROWS_PER_FILE)
        assert initial_files < get_date_ids_by_file(warehouse.bronze).keys()
    add_slice(warehouse, "late", [None])
    warehouse.bronze.compact(TARGET_ROWS_PER_FILE)
    assert initial_files.isdisjoint(get_date_ids_by_file(warehouse.bronze))
    assert warehouse.bronze.read().count() == 15


@pytest.mark.parametrize("last_step", ["_files.json", "b/_merged_into_v2", "_SUCCESS"])
def test_crash_at_any_step_does_not_lose_or_duplicate_rows(
    warehouse, monkeypatch, last_step
):
    add_slice(warehouse, "a", EDGE_CASE_DATE_IDS)
    warehouse.bronze.compact(TARGET_ROWS_PER_FILE)
    add_slice(warehouse, "b", EDGE_CASE_DATE_IDS)
    rows_before = collect_row_counts(warehouse.bronze.read())
    original_write_text = compacted.write_text

    def write_text_or_crash(spark, path, text):
        if path.endswith(last_step):
            raise SimulatedCrash
        original_write_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(compacted, "write_text", write_text_or_crash)
        warehouse.bronze.compact(TARGET_ROWS_PER_FILE)
    assert collect_row_counts(warehouse.bronze.read()) == rows_before
    assert warehouse.bronze.compact(TARGET_ROWS_PER_FILE)
    assert collect_row_counts(warehouse.bronze.read()) == rows_before


def test_compaction_is_not_committed_when_rows_are_missing(warehouse, monkeypatch):
    add_slice(warehouse, "a", EDGE_CASE_DATE_IDS)
    original_writer = warehouse.bronze._writer
    monkeypatch.setattr(
        warehouse.bronze,
        "_writer",
        lambda df: original_writer(df.filter("date_id IS NOT NULL")),
    )
    with pytest.raises(RuntimeError, match="differ"):
        warehouse.bronze.compact(TARGET_ROWS_PER_FILE)
    assert warehouse.bronze.read().count() == len(EDGE_CASE_DATE_IDS)


def test_compacted_slices_support_read_replace_backfill_and_truncate(spark, warehouse):
    bronze = warehouse.bronze
    for name, date_ids in {
        "a": ["DT00001", "DT00002"],
        "b": ["DT00003"],
        "c": ["DT00004"],
    }.items():
        add_slice(warehouse, name, date_ids)
    bronze.compact(TARGET_ROWS_PER_FILE)
    assert collect_row_counts(bronze.read_slice("b"), "date_id") == {"DT00003": 1}

    add_slice(warehouse, "b", ["DT00005"])
    bronze.empty_slices(["c"])
    backfill_bronze(warehouse, sales(spark, make_sale(), make_sale()), "DT00009")
    expected = Counter(
        [("a", "DT00002"), ("b", "DT00005"), *[("backfill-1", "DT00001")] * 2]
    )
    assert collect_row_counts(bronze.read(), "slice", "date_id") == expected
    assert collect_row_counts(bronze.read_slice("b"), "date_id") == {"DT00005": 1}
    bronze.compact(TARGET_ROWS_PER_FILE)
    assert collect_row_counts(bronze.read(), "slice", "date_id") == expected
    bronze.truncate()
    assert bronze.read().isEmpty()


def test_bronze_is_complete_without_superseded_paths(spark, warehouse, tmp_path):
    for name in ("a", "backfill-1"):
        add_slice(warehouse, name, EDGE_CASE_DATE_IDS)
        warehouse.bronze.compact(TARGET_ROWS_PER_FILE)
    superseded_paths = {
        Path(path.removeprefix("file:")) for path in warehouse.superseded_folders()
    }

    def ignore_superseded(directory, names):
        return [name for name in names if Path(directory, name) in superseded_paths]

    shutil.copytree(tmp_path / "warehouse", tmp_path / "tidy", ignore=ignore_superseded)
    vacuumed_bronze = Warehouse(spark, str(tmp_path / "tidy")).bronze
    assert collect_row_counts(vacuumed_bronze.read()) == collect_row_counts(
        warehouse.bronze.read()
    )
    assert len(list((tmp_path / "tidy").rglob("*.parquet"))) == len(
        get_date_ids_by_file(vacuumed_bronze)
    )
    assert vacuumed_bronze.last_number("backfill") == 1
