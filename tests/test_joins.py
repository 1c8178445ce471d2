"""Tests that lookups return the same rows as a plain join and distribute hot keys across partitions."""

import re

import pytest
from pyspark.sql import functions as F

from starload.operators import joins, sizing
from starload.operators.joins import (
    collect_distinct_if_small,
    lookup,
    lookup_as_of,
    lookup_each,
    replace_by_key,
    sparse_lookup,
)
from tests.helpers import get_executed_plan, collect_row_counts, table
from tests.usage import measure_usage

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "string"}
ROW_COUNT = 6_000


@pytest.fixture
def skewed(spark):
    """Return a single-partition DataFrame where a third of the rows are identical and another third have a null key."""
    return spark.range(0, ROW_COUNT, 1, 1).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key",
        "IF(id % 3 = 0, 0, id) AS payload",
    )


@pytest.fixture
def partners(spark):
    return table(
        spark,
        KEY_VALUE_SCHEMA,
        [
            (7, "hot"),
            (None, "none"),
            (-1, "unused"),
            *((k, "cold") for k in range(8, 3000)),
        ],
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(
    no_broadcast, skewed, partners, how, nulls_match
):
    condition = F.expr("key <=> other" if nulls_match else "key = other")
    expected_df = skewed.join(
        partners.withColumnRenamed("key", "other"), condition, how
    ).drop("other")
    assert collect_row_counts(
        lookup(skewed, partners, ["key"], how, nulls_match=nulls_match)
    ) == collect_row_counts(expected_df)


@pytest.mark.parametrize("shuffled_before", [False, True])
def test_hot_keys_and_duplicate_rows_are_distributed_across_partitions(
    no_broadcast, many_tasks, skewed, partners, shuffled_before
):
    df = skewed.repartition("key") if shuffled_before else skewed
    joined_df = lookup_each(
        df, {"key": partners, "payload": partners.toDF("payload", "other_value")}
    )
    rows_per_partition = collect_row_counts(joined_df, F.spark_partition_id())
    assert joined_df.columns == ["key", "payload", "value", "other_value"]
    assert rows_per_partition.total() == ROW_COUNT
    assert max(rows_per_partition.values()) < ROW_COUNT / 4


def test_partition_assignment_of_shuffled_rows_is_independent_of_input_order(
    spark, no_broadcast, many_tasks, partners
):
    def collect_partition_assignments(range_df):
        df = range_df.selectExpr(
            "7 + id % 2 AS key", "id DIV 6 AS payload"
        ).repartition(2, "payload")
        return collect_row_counts(
            lookup(df, partners, ["key"]), "key", "payload", F.spark_partition_id()
        )

    assert collect_partition_assignments(
        spark.range(1, 601)
    ) == collect_partition_assignments(spark.range(600, 0, -1))


@pytest.mark.parametrize(
    ("fill", "join"),
    [(0.001, "BroadcastHash"), (0.9, "ShuffledHash"), (1.1, "SortMerge")],
)
def test_join_strategy_depends_on_lookup_table_size(spark, skewed, fill, join):
    bytes_per_key = 8
    num_rows = int(
        fill
        * sizing.MOST_HASHED_BYTES_PER_TASK
        * sizing.get_shuffle_partitions(skewed)
        / bytes_per_key
    )
    plan = get_executed_plan(
        lookup(skewed, spark.range(num_rows).withColumnRenamed("id", "key"), ["key"])
    )
    assert re.findall(r"(\w+)Join", plan) == [join]


def test_as_of_lookup_returns_effective_version_and_distributes_hot_keys(
    spark, many_tasks
):
    df = spark.range(0, ROW_COUNT, 1, 1).selectExpr(
        "IF(id % 2 = 0, 7L, NULL) AS key", "nullif(id % 5, 0) AS day"
    )
    versions_df = table(
        spark,
        KEY_VALUE_SCHEMA | {"day": "bigint"},
        [(7, "first", 2), (7, None, 4), (None, "none", 1)],
    )
    joined_df = lookup_as_of(df, {"key": versions_df}, "day")
    effective_values = {(7, 2): "first", (7, 3): "first"}
    expected = [
        (key, day, effective_values.get((key, day)))
        for key in (7, None)
        for day in (None, 1, 2, 3, 4)
    ]
    assert collect_row_counts(joined_df) == dict.fromkeys(expected, ROW_COUNT // 10)
    assert (
        max(collect_row_counts(joined_df, F.spark_partition_id(), "value").values())
        < ROW_COUNT / 4
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_matches_plain_join_and_shuffles_few_rows(
    spark, no_broadcast, how
):
    df = spark.range(ROW_COUNT).selectExpr("nullif(id DIV 2, 0) AS key")
    lookup_df = table(
        spark,
        KEY_VALUE_SCHEMA,
        [
            (None, "none"),
            (-1, "unused"),
            *((key, "some") for key in range(1, 3000, 50)),
        ],
    )
    with measure_usage(spark) as usage:
        actual = collect_row_counts(sparse_lookup(df, lookup_df, ["key"], how))
    expected_df = df.join(
        lookup_df.withColumnRenamed("key", "other"), F.expr("key <=> other"), how
    ).drop("other")
    assert actual == collect_row_counts(expected_df)
    assert usage.shuffled_rows < ROW_COUNT / 4


def test_salted_lookup_rejects_full_join_and_mismatched_key_types(
    no_broadcast, skewed, partners
):
    with pytest.raises(ValueError, match="full join"):
        lookup(skewed, partners, ["key"], "full")
    with pytest.raises(ValueError, match="same types"):
        lookup(skewed, partners.selectExpr("int(key) AS key"), ["key"])


def test_replace_by_key_matches_null_keys(spark):
    existing_df = table(
        spark, KEY_VALUE_SCHEMA, [(1, "old"), (2, "old"), (None, "old")]
    )
    replacements_df = table(
        spark, KEY_VALUE_SCHEMA, [(2, None), (3, "new"), (None, "new")]
    )
    expected = [(1, "old"), (2, None), (3, "new"), (None, "new")]
    assert collect_row_counts(
        replace_by_key(existing_df, replacements_df, ["key"])
    ) == dict.fromkeys(expected, 1)


def test_distinct_values_are_collected_only_within_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MOST_LISTED_VALUES", 3)
    assert sorted(collect_distinct_if_small(spark.range(9).selectExpr("id % 3"))) == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_distinct_if_small(spark.range(4)) is None


@pytest.mark.parametrize(
    ("rows", "shuffled"), [(10, False), (10**6, True), (10**12, False)]
)
def test_only_medium_sized_inputs_are_repartitioned(spark, rows, shuffled):
    assert (
        "Exchange"
        in get_executed_plan(sizing.repartition_if_small(spark.range(rows), "id"))
    ) == shuffled
