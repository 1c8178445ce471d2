import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starload.llm import queries
from starload.llm.neighbours import (
    Coder,
    MultiIndex,
    build_index,
    find_nearest_neighbours,
)
from tests.llm.corpus import read_table_rows, with_conflicting_columns


def make_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )


def compute_recall(neighbours_df, vectors, k=20):
    """Return recall@k, also asserting that every query has k distinct, sorted neighbours with exact scores."""
    vectors = vectors.astype(float)
    neighbours_by_query = defaultdict(list)
    hits = 0
    for query_id, rank, vec_id, score in sorted(neighbours_df.collect()):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) and vec_id != query_id
        assert score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], rel=1e-12, abs=1e-12
        )
    assert sorted(neighbours_by_query) == list(range(0, len(vectors), 20))
    for query_id, neighbours in neighbours_by_query.items():
        assert len(set(neighbours)) == k and neighbours == sorted(neighbours)
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -math.inf
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(np.argsort(-scores, kind="stable")[:k].tolist())
        )
    return hits / k / len(neighbours_by_query)


@pytest.mark.parametrize("rows", [1, 300, 40_000])
def test_probing_finds_all_codes_within_hamming_radius(rows):
    rng = np.random.default_rng(rows)
    bit_flips = rng.random((rows, 64)) < rng.random((rows, 1))
    query = np.uint64(0xF00DFACE12345678)
    index = MultiIndex(np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ query)
    expand_radius = index.around(query)
    for radius in range(65):
        assert np.array_equal(
            index.around(query)(radius), np.flatnonzero(bit_flips.sum(axis=1) <= radius)
        )
        assert np.array_equal(
            expand_radius(radius), np.flatnonzero(bit_flips.sum(axis=1) == radius)
        )


def test_learned_rotation_has_lower_quantization_error_than_random_rotation():
    rng = np.random.default_rng(0)
    sample = rng.standard_normal((30, 64))[rng.integers(30, size=900)] + rng.normal(
        0, 0.2, (900, 64)
    )
    coder = Coder.fit(sample)
    random_rotation = np.linalg.qr(rng.standard_normal((64, 64))).Q
    centred = sample - coder.mean
    assert (
        np.abs(centred @ coder.projection).sum()
        > 1.1 * np.abs(centred @ random_rotation).sum()
    )


def test_recall_on_full_table(spark, medium_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_table_rows(medium_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert (
        compute_recall(queries.approximate_neighbours(spark, medium_dir), vectors)
        >= 0.95
    )


@pytest.mark.parametrize("dimensions", [8, 64, 150])
def test_recall_across_shards_of_clustered_vectors_with_varying_norms(
    spark, dimensions
):
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_normal((12, dimensions)) + 1
    vectors = centroids[rng.integers(12, size=3000)] + rng.normal(
        0, 0.6, (3000, dimensions)
    )
    vectors = (vectors * rng.lognormal(0, 0.3, (3000, 1))).astype(np.float32)
    embeddings_df = make_embeddings_df(spark, vectors)
    index = build_index(embeddings_df, sample_rows=500)
    neighbours_df = find_nearest_neighbours(
        index,
        embeddings_df.filter("vec_id % 20 = 0"),
        20,
        shard_rows=1000,
        block_rows=60,
    )
    assert compute_recall(neighbours_df, vectors) >= 0.95


def test_full_recall_is_exact_and_breaks_ties_among_duplicates_by_smallest_id(spark):
    vectors = np.random.default_rng(1).standard_normal((900, 64)).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, vectors)
    neighbours_df = find_nearest_neighbours(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id % 20 = 0"),
        20,
        recall=1,
        shard_rows=200,
    )
    assert compute_recall(neighbours_df, vectors) == 1


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, -1.0]),
        (3, [0.0, 9.0]),
        (None, [5.0, 5.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*rows, *enumerate(invalid_vectors, 10)], "vec_id long, embedding array<float>"
    )
    embeddings_df = with_conflicting_columns(embeddings_df)
    neighbours = sorted(
        map(
            tuple,
            find_nearest_neighbours(
                build_index(embeddings_df), embeddings_df, 20
            ).collect(),
        )
    )
    assert neighbours == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (2, 1, 3, 4),
        (2, 2, 1, 2),
        (3, 1, 2, 4),
        (3, 2, 1, 2),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_table_has_no_neighbours(spark, rows):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert (
        find_nearest_neighbours(build_index(embeddings_df), embeddings_df, 20).count()
        == 0
    )
