"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

from starload.plans.sketches import sketch_new_loads
from starload.queries.estimates import (
    approx_hot_keys,
    approx_member_counts,
    approx_unit_price_quantiles,
)
from starload.reports.estimates import QUANTILES, hot_members, estimate_member_growth
from starload.schema import DIMENSIONS, ID_COLUMNS
from tests.helpers import (
    get_priced_sales,
    collect_row_counts,
    make_sale,
    sales,
    source_rows,
)

KEY_COLUMNS_BY_SUBJECT = {
    dimension.name: [dimension.id] for dimension in DIMENSIONS
} | {"grain": ID_COLUMNS}


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_member_counts_are_within_five_percent(spark, any_dir):
    members = defaultdict(set)
    for row in source_rows(any_dir):
        for subject, columns in KEY_COLUMNS_BY_SUBJECT.items():
            member = tuple(row[column] for column in columns)
            members[row["load_no"], subject].update([] if None in member else [member])

    estimates = approx_member_counts(spark, any_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(members)
    for load_no, subject, load_count, cumulative_count in estimates:
        member_sets = (
            member_set
            for (load, name), member_set in members.items()
            if name == subject and load <= load_no
        )
        assert is_close(load_count, len(members[load_no, subject]))
        assert is_close(cumulative_count, len(set().union(*member_sets)))


def test_member_counts_above_sketch_size_ignore_duplicates(
    spark, warehouse, partitioned
):
    unique_ids_df = spark.range(200_000).selectExpr(
        *(f"string(id) AS {column}" for column in ID_COLUMNS), "int(id % 2) AS load_no"
    )
    baseline = collect_row_counts(
        estimate_member_growth(sketch_new_loads(warehouse, unique_ids_df))
    )
    assert all(
        is_close(cumulative_count, 100_000 * (load_no + 1))
        for load_no, _, _, cumulative_count in baseline
    )
    assert (
        collect_row_counts(
            estimate_member_growth(
                sketch_new_loads(
                    partitioned, unique_ids_df.union(unique_ids_df).repartition(5)
                )
            )
        )
        == baseline
    )


def test_member_growth_uses_stored_sketches_from_earlier_loads(spark, warehouse):
    sketch_new_loads(
        warehouse, sales(spark, make_sale(branch_id="B1"), make_sale(branch_id="B2"))
    )
    second_load_df = sales(
        spark,
        make_sale(branch_id="B2", load_no=2),
        make_sale(branch_id="B3", load_no=2),
    )
    growth_df = estimate_member_growth(
        sketch_new_loads(warehouse, second_load_df)
    ).filter("subject = 'branch'")
    assert collect_row_counts(growth_df, "load_no", "in_load", "so_far") == {
        (1, 2, 2): 1,
        (2, 2, 3): 1,
    }


def test_load_with_only_null_ids_has_no_members(spark, warehouse):
    null_ids_df = sales(spark, make_sale(**dict.fromkeys(ID_COLUMNS)))
    assert collect_row_counts(
        estimate_member_growth(sketch_new_loads(warehouse, null_ids_df)),
        "in_load",
        "so_far",
    ) == {(0, 0): len(KEY_COLUMNS_BY_SUBJECT)}
    assert hot_members(null_ids_df).count() == 0


def test_price_quantiles_are_within_one_percent_rank_error(spark, any_dir):
    prices = defaultdict(list)
    for row in get_priced_sales(source_rows(any_dir)):
        prices[
            row["model_id"] and row["model_id"].partition("-")[0], row["sale_year"]
        ].append(row["price"])

    estimates = approx_unit_price_quantiles(spark, any_dir).collect()
    assert Counter(estimate[:3] for estimate in estimates) == {
        (*group, len(group_prices)): 1 for group, group_prices in prices.items()
    }
    for estimate in estimates:
        sorted_prices = sorted(prices[estimate[:2]])
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * len(sorted_prices)), 1)
            max_rank = math.ceil((quantile + 0.01) * len(sorted_prices))
            assert (
                sorted_prices[min_rank - 1]
                <= estimate[name]
                <= sorted_prices[max_rank - 1]
            )


def test_hot_keys_include_all_at_least_one_percent_and_none_below_half_percent(
    spark, any_dir
):
    rows = source_rows(any_dir)
    exact_counts = Counter(
        (d.name, row[d.id]) for row in rows for d in DIMENSIONS if row[d.id] is not None
    )
    estimated_counts = {
        row[:2]: row["estimated_rows"]
        for row in approx_hot_keys(spark, any_dir).collect()
    }
    assert estimated_counts.keys() >= {
        member for member, count in exact_counts.items() if count >= 0.01 * len(rows)
    }
    for member, estimate in estimated_counts.items():
        assert exact_counts[member] >= 0.005 * len(rows)
        assert abs(estimate - exact_counts[member]) <= 0.005 * len(rows)


def test_hot_key_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    id_exprs = [
        f"IF(id % 100 = 0, 'hot', string(id)) AS {column}" for column in ID_COLUMNS
    ]
    hot_keys = hot_members(
        spark.range(0, 300_000, 1, 6).selectExpr(*id_exprs)
    ).collect()
    assert [row["member_id"] for row in hot_keys] == ["hot"] * 4
    assert all(abs(row["estimated_rows"] - 3_000) <= 1_500 for row in hot_keys)
