"""Check distributed row numbers, running sums, medians and connected components against single-node references."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from starload.operators.components import find_component_roots, group_by_shared_tokens
from starload.operators.median import compute_group_medians
from starload.operators.ranking import with_row_numbers, with_running_sums
from tests.helpers import (
    get_executed_plan,
    find_connected_components,
    collect_row_counts,
    table,
)


@pytest.mark.parametrize("count", [0, 1, 3, 2_000])
def test_row_numbers_are_contiguous_across_range_partitions(spark, many_tasks, count):
    names = [
        f"id{number}" for number in random.Random(count).sample(range(10**6), count)
    ]
    numbered_df = with_row_numbers(
        table(spark, {"name": "string"}, zip(names)), ["name"], "number", after=2**40
    )
    assert sorted(map(tuple, numbered_df.collect())) == list(
        zip(sorted(names), itertools.count(2**40 + 1))
    )
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_running_sums_accumulate_across_range_partitions(spark, many_tasks):
    rng = random.Random(2)
    amounts = [rng.choice([None, 0, -5, 3, 2**40]) for _ in range(1_000)]
    amounts_df = table(spark, {"place": "int", "amount": "bigint"}, enumerate(amounts))
    result_df = with_running_sums(amounts_df, ["place"], {"amount": F.col("amount")})

    running_sums = list(itertools.accumulate(amount or 0 for amount in amounts))
    expected = {
        (index, running_sum, running_sums[-1]): 1
        for index, running_sum in enumerate(running_sums)
    }
    assert (
        collect_row_counts(result_df, "place", "running_amount", "total_amount")
        == expected
    )
    assert "SinglePartition" not in get_executed_plan(result_df)


@pytest.mark.parametrize("cells", [4, 100_000], ids=["many passes", "one pass"])
def test_medians_are_exact(spark, cells):
    rng = random.Random(3)
    groups = {
        "single": [4.0],
        "pair": [1.0, 2.5],
        "copies": [7.0] * 900 + [1.0, 9.0],
        "two camps": [1.0] * 500 + [1e15] * 500,
        "close": [1 + step * 2**-52 for step in range(301)],
        "spread": [rng.lognormvariate(0, 5) for _ in range(3_000)],
        None: [-3.0, 0.0, 8.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = compute_group_medians(
        table(spark, {"name": "string", "price": "double"}, rows),
        ["name"],
        "price",
        cells,
    )
    assert collect_row_counts(medians_df) == {
        (name, statistics.median(values)): 1 for name, values in groups.items()
    }


def test_finds_connected_components_of_paths_stars_cycles_and_random_edges(spark):
    rng = random.Random(4)
    edges = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(rng.sample(range(100, 200), 100)),
        *((299, leaf) for leaf in range(200, 299)),
        *[(300, 301), (301, 302), (302, 300), (301, 300), (303, 303)],
        *((rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)),
    ]
    roots_df = find_component_roots(
        table(spark, {"a": "int", "b": "int"}, edges), "a", "b"
    )
    assert collect_row_counts(roots_df) == {
        (node, root): 1
        for node, root in find_connected_components(edges).items()
        if node != root
    }


def test_members_sharing_high_frequency_token_form_one_group(spark, no_broadcast):
    tokens_df = spark.range(90_000).selectExpr(
        "id AS member", "IF(id % 3 = 1, 'common', NULL) AS token"
    )
    groups_df = group_by_shared_tokens(tokens_df, "member", "token")
    assert collect_row_counts(
        groups_df.groupBy(F.expr("group_id = IF(member % 3 = 1, 1, member)")).count()
    ) == {(True, 90_000): 1}
