import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starload.llm import queries
from starload.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.helpers import get_executed_plan, collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)


def assert_slots_are_contiguous(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in sharded_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def moves(spark, old_weights, new_weights) -> dict[tuple[int, int], float]:
    shard_columns = [
        rendezvous_shard(F.col("id"), weights) for weights in (old_weights, new_weights)
    ]
    return {
        (old, new): row_count / 50_000
        for old, new, row_count in spark.range(50_000)
        .groupBy(*shard_columns)
        .count()
        .collect()
    }


def test_shards_full_table_without_python_udfs(spark, many_tasks, medium_dir):
    sharded_df = queries.document_shards(spark, medium_dir)
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = Counter(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text in rows
    )
    assert (
        collect_row_counts(sharded_df, "doc_id", "size", "text_crc32", "law")
        == expected
    )
    assert set(collect_row_counts(sharded_df, "shard")) == set(range(40))
    assert set(
        collect_row_counts(sharded_df.where("shard != grown_shard"), "grown_shard")
    ) == {40}
    assert_slots_are_contiguous(sharded_df)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(sharded_df))


def test_distribution_follows_weights_and_rows_move_only_to_new_shard(spark):
    expected = {(0, 0): 1 / 8, (1, 1): 3 / 8, (0, 2): 1 / 8, (1, 2): 3 / 8}
    assert moves(spark, [1, 3], [1, 3, 4]) == pytest.approx(expected, abs=0.01)


def test_removing_shard_reassigns_only_its_rows(spark):
    expected = {(0, 0): 1 / 3, (2, 2): 1 / 3, (1, 0): 1 / 6, (1, 2): 1 / 6}
    assert moves(spark, [1, 1, 1], [1, 0, 1]) == pytest.approx(expected, abs=0.01)


def test_handles_edge_case_rows_hot_key_and_conflicting_columns(spark, many_tasks):
    rows = [*EDGE_CASE_ROWS, *[(7, "again")] * 300]
    docs_df = with_conflicting_columns(documents(spark, rows))
    sharded_df = assign_shards(docs_df, "doc_id", [1, 1, 1])
    assert sharded_df.columns == docs_df.columns
    assert collect_row_counts(sharded_df, "doc_id", "text") == Counter(rows)
    assert len(collect_row_counts(sharded_df, "doc_id", "shard")) == len(
        {doc_id for doc_id, _ in rows}
    )
    assert_slots_are_contiguous(sharded_df)


def test_shard_files_are_sorted_by_slot(spark, many_tasks, tmp_path):
    write_shards(
        assign_shards(spark.range(500), "id", [1, 2]), str(tmp_path / "shards")
    )
    files_by_shard = [
        sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        for shard in (0, 1)
    ]
    slots_by_shard = [
        [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
        for files in files_by_shard
    ]
    assert [slots == list(range(len(slots))) for slots in slots_by_shard] == [
        True,
        True,
    ] and sum(map(len, slots_by_shard)) == 500


def test_empty_table_produces_no_rows(spark):
    assert assign_shards(documents(spark, []), "doc_id", [1]).count() == 0


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        rendezvous_shard(F.col("id"), weights)
