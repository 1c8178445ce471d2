from collections import Counter
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest

from starload.llm import line_dedup, near_duplicates
from starload.llm.arrays import flatten_bytes, mix_bits
from starload.llm.banding import Banding, _partition_band_keys, find_candidate_buckets


def make_random_matrix(num_rows, num_columns):
    return mix_bits(np.arange(1, num_rows * num_columns + 1, dtype=np.uint64)).reshape(
        num_rows, num_columns
    )


def collect_bucket_members(spark, items, signatures, banding):
    band_keys_df = spark.createDataFrame(
        pa.table({"item": items, "keys": banding.keys(signatures)})
    )
    members_by_bucket = {}
    for bucket, item in find_candidate_buckets(
        band_keys_df, itemgetter("keys"), banding
    ).collect():
        members_by_bucket.setdefault(bucket, set()).add(item)
    return {frozenset(members) for members in members_by_bucket.values()}


@pytest.mark.parametrize(
    ("module", "sign", "similarity", "union"),
    [
        (line_dedup, line_dedup.min_hash, 0.8, 5),
        (line_dedup, line_dedup.min_hash, 0.8, 100),
        (near_duplicates, near_duplicates.super_min_hash, 0.85, 100),
    ],
)
def test_banding_with_fingerprint_filter_meets_false_negative_bound(
    module, sign, similarity, union
):
    num_pairs = 20_000
    banding = Banding.catching(similarity, module.BAND_ROWS, module.MISS_CHANCE)
    hashes = make_random_matrix(num_pairs, union)
    band_keys = []
    for size in (union, round(union * similarity)):
        signatures = sign(
            hashes[:, :size].ravel(), np.full(num_pairs, size), banding.signature_length
        )
        band_keys.append(
            flatten_bytes(banding.keys(signatures))[0]
            .view(np.uint64)
            .reshape(num_pairs, -1)
        )
    differences = band_keys[0] ^ band_keys[1]
    false_negatives = differences[:, :-1].all(axis=1) | (
        np.bitwise_count(differences[:, -1]) > banding.tolerance
    )
    assert false_negatives.sum() <= 2 * module.MISS_CHANCE * num_pairs + 1


def test_exact_match_threshold_uses_one_band_and_zero_tolerance():
    assert Banding.catching(1, 6, 1e-5) == Banding(bands=1, rows=6, tolerance=0)


def test_fingerprint_filter_drops_false_positives_and_keeps_duplicates_for_any_item_id(
    spark,
):
    banding = Banding.catching(0.8, 6, 5e-4)
    items = np.array([-3, 2**16 - 1, 2**16, 2**33, 2**62, *range(100, 160)])
    signatures = make_random_matrix(len(items), banding.signature_length)
    signatures[[2, 4]] = signatures[0]
    signatures[3, :: banding.bands] = signatures[1, :: banding.bands]
    signatures[5:] = signatures[5]
    duplicate_groups = {frozenset([-3, 2**16, 2**62]), frozenset(range(100, 160))}
    assert collect_bucket_members(spark, items, signatures, banding) == duplicate_groups
    unfiltered_banding = Banding(banding.bands, banding.rows)
    assert collect_bucket_members(
        spark, items, signatures, unfiltered_banding
    ) == duplicate_groups | {frozenset([2**16 - 1, 2**33])}


def test_skewed_bucket_is_spread_across_partitions():
    keys = Banding(bands=1, rows=2).keys(np.ones((5000, 2), np.uint64))
    (batch,) = _partition_band_keys(
        iter([pa.record_batch({"item": np.arange(5000)})]), lambda _: keys, parts=50
    )
    partition_sizes = Counter()
    for row in batch.to_pylist():
        partition_sizes[row["part"]] += len(row["fingerprints"]) // 8
    assert partition_sizes.total() == 5000 and max(partition_sizes.values()) < 150
