"""Validate the models against reference implementations and holdout data."""

import datetime
import itertools
import math
import random
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starload.models.dealer_identity import find_identity_groups, propose_merges
from starload.models.demand import forecast_units
from starload.models.price_index import price_index
from starload.models.segments import segment_dealers
from starload.models.unit_price import fit_price_model, predict_prices
from starload.queries import models
from starload.queries.inputs import read_sales, read_watermark
from starload.schema import DEALER
from starload.scratch import materialize
from tests.helpers import (
    get_priced_sales,
    find_connected_components,
    collect_row_counts,
    make_sale,
    sales,
    source_rows,
    table,
)


def get_month_start(row: dict) -> datetime.date | None:
    try:
        date = datetime.date(row["sale_year"], row["sale_month"], row["sale_day"])
    except (TypeError, ValueError):
        return None
    return date.replace(day=1) if 1900 <= date.year <= 2100 else None


def one_hot_encode(values: list) -> np.ndarray:
    return np.array(values, dtype=object)[:, None] == np.array(
        sorted(set(values)), dtype=object
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_price_index_matches_least_squares_fit(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rows = [
        row
        for row in get_priced_sales(source_rows(data_dir))
        if row["model_id"] is not None and get_month_start(row)
    ]
    month_counts = Counter(map(get_month_start, rows))
    design_matrix = np.hstack(
        [
            one_hot_encode([get_month_start(row) for row in rows]),
            one_hot_encode([row["model_id"] for row in rows]),
        ]
    )
    month_effects = np.linalg.lstsq(
        design_matrix.astype(float), np.log([row["price"] for row in rows])
    )[0][: len(month_counts)]

    index = sorted(models.monthly_price_index(spark, data_dir).collect())
    assert [row[:2] for row in index] == sorted(month_counts.items())
    assert [row["price_index"] for row in index] == pytest.approx(
        100 * np.exp(month_effects - month_effects[0]), rel=1e-9
    )


def test_price_index_links_months_by_shared_models_and_ignores_product_mix(spark):
    prices = [
        ("A", 1, 100),
        ("A", 2, 110),
        *[("B", 2, 5_000)] * 9,
        ("B", 3, 10_000),
        ("C", 4, 70),
        ("C", 5, 80),
    ]
    rows = [
        make_sale(model_id=model, sale_month=month, revenue=price)
        for model, month, price in prices
    ]
    index = [
        row["price_index"] for row in sorted(price_index(sales(spark, *rows)).collect())
    ]
    assert index == pytest.approx([100, 110, 220, None, None])


def test_price_model_halves_error_of_median_baseline(spark, medium_dir):
    watermark = read_watermark(spark, medium_dir)
    dated_rows = [
        row
        for row in get_priced_sales(source_rows(medium_dir))
        if row["date_id"] is not None
    ]
    baseline_price = statistics.median(
        row["price"] for row in dated_rows if row["date_id"] <= watermark
    )
    holdout_prices = [row["price"] for row in dated_rows if row["date_id"] > watermark]

    predictions = (
        models.unit_price_model(spark, medium_dir)
        .select("revenue_per_unit", "predicted_price")
        .collect()
    )
    assert sorted(price for price, _ in predictions) == sorted(holdout_prices)
    median_error = statistics.median(
        abs(prediction / price - 1) for price, prediction in predictions
    )
    assert (
        median_error
        <= statistics.median(
            abs(baseline_price / price - 1) for price in holdout_prices
        )
        / 2
    )


def test_predicted_prices_are_positive_finite_and_deterministic_on_edge_cases(
    spark, odd_dir
):
    predictions = collect_row_counts(models.unit_price_model(spark, odd_dir))
    assert predictions.total() == sum(
        (row["date_id"] or "") > "DT00003"
        for row in get_priced_sales(source_rows(odd_dir))
    )
    assert all(0 < price < math.inf for *_, price in predictions)
    assert collect_row_counts(models.unit_price_model(spark, odd_dir)) == predictions


def test_price_prediction_falls_back_from_model_to_make_to_category_to_global(
    spark, no_broadcast
):
    training_rows = [
        *(make_sale(revenue=price) for price in (100, 100, 100_000)),
        *[make_sale(model_id="Bo-M1", product_name="Bolt", revenue=500)] * 3,
        make_sale(model_id="Ce-M1", product_name=None, revenue=900),
    ]
    test_cases = [
        ("Ax-M1", "Bolt"),
        ("New-M9", "bolt "),
        ("Ce-M9", "Unseen"),
        (None, None),
    ]
    test_df = sales(
        spark,
        *(
            make_sale(model_id=model_id, product_name=make, dealer_id=None)
            for model_id, make in test_cases
        ),
    )
    price_model = materialize(fit_price_model(sales(spark, *training_rows)))
    predictions = dict(
        predict_prices(test_df, price_model)
        .select("model_id", "predicted_price")
        .collect()
    )
    assert predictions == pytest.approx(
        {"Ax-M1": 100, "New-M9": 500, "Ce-M9": 900, None: 500}, rel=0.001
    )


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_forecast_beats_naive_last_month_baseline(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    units = Counter()
    for row in source_rows(data_dir):
        if row["model_id"] is not None and get_month_start(row):
            units[row["model_id"].partition("-")[0], get_month_start(row)] += (
                row["units_sold"] or 0
            )
    training_categories = {
        category for category, month in units if month < models.FORECAST_CUTOFF
    }
    expected_keys = [
        (category, datetime.date(2024, month, 1))
        for category in training_categories
        for month in range(7, 13)
    ]

    forecast = models.category_units_forecast(spark, data_dir).collect()
    assert sorted(row[:3] for row in forecast) == sorted(
        (*key, units[key]) for key in expected_keys
    )
    assert all(0 <= row["forecast_units"] < math.inf for row in forecast)
    baseline_error = sum(
        abs(units[key[0], datetime.date(2024, 6, 1)] - units[key])
        for key in expected_keys
    )
    assert (
        sum(abs(row["forecast_units"] - row["actual_units"]) for row in forecast)
        < baseline_error
    )


def test_forecast_handles_history_ending_long_before_cutoff(spark):
    constant_sales = [
        make_sale(sale_year=year, sale_month=month, units_sold=10)
        for year in (2018, 2019)
        for month in range(1, 13)
    ]
    forecast_df = forecast_units(sales(spark, *constant_sales), models.FORECAST_CUTOFF)
    assert list(
        collect_row_counts(forecast_df, "forecast_units").elements()
    ) == pytest.approx([10] * 6)


def test_price_drift_uses_all_days_and_is_robust_to_malformed_date_ids(spark):
    def fit_drift(*extra_rows) -> float:
        history = [
            make_sale(date_id=f"DT{day:05}", revenue=110 if day > 200 else 100)
            for day in range(1, 301)
        ] * 10
        return (
            fit_price_model(sales(spark, *history, *extra_rows))
            .filter("term = 'drift'")
            .first()["effect"]
        )

    baseline_drift = fit_drift()
    assert 0.07 < baseline_drift < math.log(1.1)
    assert fit_drift(make_sale(date_id="DT00100", revenue=50)) < baseline_drift
    assert fit_drift(
        *(make_sale(date_id=f"DT9{i}") for i in range(60))
    ) == pytest.approx(baseline_drift, rel=0.02)


def test_forecast_is_robust_to_single_outlier(spark, medium_dir):
    def sum_forecast_units(df):
        return (
            forecast_units(df, models.FORECAST_CUTOFF)
            .agg(F.sum("forecast_units"))
            .first()[0]
        )

    sales_df = read_sales(spark, medium_dir)
    best_seller = sales_df.agg(F.mode("model_id")).first()[0]
    outlier_df = sales(
        spark,
        make_sale(model_id=best_seller, units_sold=10**6, sale_year=2023, sale_month=9),
    )
    assert sum_forecast_units(sales_df.unionByName(outlier_df)) == pytest.approx(
        sum_forecast_units(sales_df), rel=0.1
    )


def test_forecast_does_not_leak_data_after_cutoff(spark, odd_dir):
    sales_df = read_sales(spark, odd_dir)
    cutoff = datetime.date(2024, 1, 1)
    inflated_df = sales_df.withColumn(
        "units_sold", F.expr("IF(sale_year >= 2024, 1000, units_sold)")
    )
    columns = ("model_category", "month_start", "forecast_units")
    forecast = collect_row_counts(forecast_units(sales_df, cutoff), *columns)
    assert forecast == collect_row_counts(forecast_units(inflated_df, cutoff), *columns)
    assert forecast and all(0 <= units < math.inf for *_, units in forecast)
    with pytest.raises(ValueError, match="first day"):
        forecast_units(sales_df, datetime.date(2024, 1, 2))


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_segments_are_compact(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    sales_by_dealer = defaultdict(list)
    for row in get_priced_sales(source_rows(data_dir)):
        if row["dealer_id"] is not None:
            sales_by_dealer[row["dealer_id"]].append(
                (row["model_id"], math.log(row["price"]))
            )

    dealers = models.dealer_segments(spark, data_dir).collect()
    assert sorted(dealer["dealer_id"] for dealer in dealers) == sorted(sales_by_dealer)
    for dealer in dealers:
        model_ids, log_prices = zip(*sales_by_dealer[dealer["dealer_id"]], strict=True)
        assert dealer[1:4] == pytest.approx(
            (len(model_ids), len(set(model_ids) - {None}), np.mean(log_prices))
        )

    features = np.array(
        [
            (math.log(row_count), math.log(1 + model_count), log_price)
            for _, row_count, model_count, log_price, _ in dealers
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([dealer["segment"] for dealer in dealers])
    assert set(segments) == set(range(5))
    distances = np.stack(
        [
            ((features - features[segments == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.95
    assert np.choose(segments, distances).sum() <= (features**2).sum() / 2


def test_segments_are_independent_of_input_partitioning(spark, small_dir):
    sales_df = read_sales(spark, small_dir)
    repartitioned_df = sales_df.repartition(7, "revenue")
    assert collect_row_counts(
        segment_dealers(sales_df), "dealer_id", "segment"
    ) == collect_row_counts(segment_dealers(repartitioned_df), "dealer_id", "segment")


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_segment_count_matches_number_of_distinct_dealer_profiles(spark, kinds):
    prices = [100] * 200 + [100 + offset for offset in range(kinds)]
    rows = [
        make_sale(dealer_id=f"D{i}", revenue=price) for i, price in enumerate(prices)
    ]
    assert collect_row_counts(
        segment_dealers(sales(spark, *rows)), "segment"
    ).keys() == set(range(kinds))


@pytest.mark.parametrize(
    "query",
    [
        models.monthly_price_index,
        models.unit_price_model,
        models.category_units_forecast,
        models.dealer_segments,
        models.dealer_fuzzy_merge,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_identity_groups_link_renamed_dealers_through_existing_dimension(spark):
    id_name_pairs = [
        ("D3", "Alder"),
        ("D2", " ALDER"),
        ("D2", "Birch"),
        ("D4", " "),
        ("D5", ""),
        ("", "Alder"),
    ]
    sales_df = sales(
        spark,
        *(
            make_sale(dealer_id=dealer_id, dealer_name=name)
            for dealer_id, name in id_name_pairs
        ),
    )
    groups_df = find_identity_groups(
        sales_df, table(spark, DEALER.schema, [(1, "D1", "birch")])
    )
    expected = [
        ("D1", "D1", 3),
        ("D2", "D1", 3),
        ("D3", "D1", 3),
        ("D4", "D4", 1),
        ("D5", "D5", 1),
    ]
    assert collect_row_counts(groups_df) == dict.fromkeys(expected, 1)


def test_merge_proposals_require_same_id_or_similar_id_and_name(spark):
    # The misspellings are synthetic test data.
    id_name_pairs = [
        *[("DLR00123", "Alder Motors")] * 3,
        ("dlr00123 ", None),
        ("DLR00132", "Aldre Motors"),
        ("DLR0123", "ÄLDER, MOTORS"),
        ("TMP00124", "Alder Motor"),
        ("DLR00124", "Birch Garage"),
        ("DLR98765", "Alder Motors"),
        ("", "Alder Motors"),
    ]
    sales_df = sales(
        spark,
        *(
            make_sale(dealer_id=dealer_id, dealer_name=name)
            for dealer_id, name in id_name_pairs
        ),
    )
    dim_dealer_df = table(
        spark,
        DEALER.schema,
        [(8, "DLR00123", "Alder"), (9, "DLR00123", None), (2, "DLR0123", None)],
    )
    proposals = collect_row_counts(
        propose_merges(sales_df, dim_dealer_df),
        "dealer_id",
        DEALER.key,
        "merge_into_key",
        "evidence",
    )
    assert proposals == {
        ("dlr00123 ", None, 8, "same_id"): 1,
        ("DLR00132", None, 8, "similar_id_and_name"): 1,
        ("TMP00124", None, 8, "similar_id_and_name"): 1,
        ("DLR0123", 2, 8, "similar_id_and_name"): 1,
    }


def normalize_text(text: str | None) -> str:
    decomposed = unicodedata.normalize(
        "NFD", (text or "").upper().lower().replace("ø", "o")
    )
    return "".join(filter(str.isalnum, decomposed))


def is_within_one_edit(left: str, right: str) -> bool:
    def get_deletion_variants(text):
        return {
            text,
            *(text[:i] + text[i + 1 :] for i in range(len(text)) if len(text) >= 6),
        }

    return bool(
        left and right and get_deletion_variants(left) & get_deletion_variants(right)
    )


def are_numbers_adjacent(left: str, right: str) -> bool:
    numbers = [
        int(suffix) for text in (left, right) for suffix in re.findall("[0-9]+$", text)
    ]
    return len(numbers) == 2 and abs(numbers[0] - numbers[1]) <= 1


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_merge_proposals_match_brute_force_pairwise_comparison(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    sale_rows = source_rows(data_dir)
    rows = sale_rows + pq.read_table(f"{data_dir}/dim_dealer.parquet").to_pylist()
    id_name_pairs = {(row["dealer_id"], row["dealer_name"]) for row in rows}
    normalized = [
        (dealer, normalize_text(dealer), normalize_text(name))
        for dealer, name in id_name_pairs
        if normalize_text(dealer)
    ]
    edges = [
        (left, right)
        for (left, left_id, left_name), (
            right,
            right_id,
            right_name,
        ) in itertools.combinations(normalized, 2)
        if left_id == right_id
        or abs(len(left_name) - len(right_name)) <= 1
        and (
            is_within_one_edit(left_id, right_id)
            or are_numbers_adjacent(left_id, right_id)
        )
        and is_within_one_edit(left_name, right_name)
    ]
    roots = find_connected_components(edges)
    sale_counts = Counter(row["dealer_id"] for row in sale_rows)
    by_ascending_priority = sorted(
        roots, key=lambda dealer: (-sale_counts[dealer], dealer), reverse=True
    )
    survivors = {roots[dealer]: dealer for dealer in by_ascending_priority}

    days_by_dealer = defaultdict(list)
    for row in sale_rows:
        days_by_dealer[row["dealer_id"]] += map(
            int, re.findall(r"\ADT([0-9]{5})\Z", row["date_id"] or "")
        )

    def is_concurrently_active(dealer: str, survivor: str) -> bool:
        dealer_days = days_by_dealer[dealer]
        survivor_days = days_by_dealer[survivor] or days_by_dealer[dealer]
        is_rare = sale_counts[dealer] < max(5, sale_counts[survivor] / 20)
        if (
            is_rare
            or not dealer_days
            or normalize_text(dealer) == normalize_text(survivor)
        ):
            return False
        return 2 * (
            min(max(dealer_days), max(survivor_days))
            - max(min(dealer_days), min(survivor_days))
        ) > max(dealer_days) - min(dealer_days)

    merges = [
        (dealer, survivors[root])
        for dealer, root in roots.items()
        if dealer != survivors[root]
    ]
    expected = {merge: 1 for merge in merges if not is_concurrently_active(*merge)}
    assert (
        collect_row_counts(
            models.dealer_fuzzy_merge(spark, data_dir), "dealer_id", "merge_into_id"
        )
        == expected
    )


def test_merge_proposals_have_high_precision_and_recall_on_injected_duplicates(spark):
    rng = random.Random(3)
    surnames = [
        "".join(rng.choices("an bel cor dra el fin gor lun mar os".split(), k=4))
        for _ in range(900)
    ]
    suffixes = ["Motors", "Cars", "Trading"]
    dealers = {
        f"DLR{i:07}": f"{rng.choice(surnames)} {rng.choice(suffixes)}"
        for i in range(3000)
    }

    def inject_typo(text: str) -> str:
        position = rng.randrange(len(text))
        return (
            text[:position]
            + rng.choice(["X", "X" + text[position]])
            + text[position + 1 :]
        )

    def make_dealer_sales(
        dealer: str, name: str, count: int, days=range(1000)
    ) -> list[dict]:
        return [
            make_sale(dealer_id=dealer, dealer_name=name, date_id=f"DT{day:05}")
            for day in rng.sample(days, count)
        ]

    duplicates = {inject_typo(dealer): dealer for dealer in list(dealers)[::15]}
    renumbered = {
        dealer.replace("DLR", "NEW"): dealer for dealer in list(dealers)[7::60]
    }
    rows = [
        row
        for dealer, name in dealers.items()
        for row in make_dealer_sales(dealer, name, rng.randint(7, 12))
    ]
    rows += [
        row
        for typo, dealer in duplicates.items()
        for row in make_dealer_sales(typo, inject_typo(dealers[dealer]), 1)
    ]
    rows += [
        row
        for new_id, dealer in renumbered.items()
        for row in make_dealer_sales(new_id, dealers[dealer], 6, range(990, 1500))
    ]
    duplicates |= renumbered
    proposals = propose_merges(
        sales(spark, *rows), table(spark, DEALER.schema, [])
    ).collect()

    survivors = {row["dealer_id"]: row["merge_into_id"] for row in proposals}
    recall = statistics.fmean(
        survivors.get(duplicate) == survivors.get(dealer, dealer)
        for duplicate, dealer in duplicates.items()
    )
    precision = statistics.fmean(
        duplicates.get(dealer) == target for dealer, target in survivors.items()
    )
    assert recall >= 0.95 and precision >= 0.9
    id_name_pairs = {(row["dealer_id"], row["dealer_name"]) for row in rows}
    for row in proposals:
        assert {
            (row["dealer_id"], row["linking_name"]),
            (row["linked_id"], row["linked_name"]),
        } <= id_name_pairs
        assert is_within_one_edit(
            normalize_text(row["linking_name"]), normalize_text(row["linked_name"])
        )
