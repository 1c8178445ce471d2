import random
from collections import Counter

import numpy as np
import pytest

from starload.llm import queries
from starload.llm.arrays import GOLDEN_GAMMA, mix_bits
from starload.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    super_min_hash,
)
from starload.llm.runtime import stored
from starload.llm.union_find import resolve_roots
from tests.helpers import find_connected_components, collect_row_counts, override_conf
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    extract_ascii_words,
    documents,
    replace_random_words,
    least_linked,
    generate_text,
    build_shingle_set,
    read_table_rows,
    with_conflicting_columns,
)


def hash_word_shingles(text):
    return {
        hash(shingle)
        for shingle in build_shingle_set(
            extract_ascii_words(text, r"[^\x20\x09-\x0D]+")
        )
    }


def brute_force_near_duplicates(rows, threshold):
    shingle_sets = {doc_id: hash_word_shingles(text) for doc_id, text in rows}
    roots = least_linked(shingle_sets, threshold)
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def compute_reference_signature(elements, length):
    signature = [2**64 - 1] * length
    for element in elements.tolist():
        permutation = list(range(length))
        for rank in range(length):
            random_bits = int(
                mix_bits(
                    np.array([(element + (rank + 1) * GOLDEN_GAMMA) % 2**64], np.uint64)
                )[0]
            )
            swap_index = rank + ((random_bits >> 32) * (length - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], (rank << 32) + random_bits % 2**32
            )
    return signature


def test_super_min_hash_early_termination_matches_reference_signature():
    sizes = np.array([1, 0, 3, 40, 300])
    elements = mix_bits(np.arange(1, sizes.sum() + 1, dtype=np.uint64))
    expected = [
        compute_reference_signature(part, 24)
        for part in np.split(elements, np.cumsum(sizes)[:-1])
    ]
    assert super_min_hash(elements, sizes, 24).tolist() == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_min_hash():
    num_pairs, length = 2000, 128
    hashes = mix_bits(np.arange(1, num_pairs * 40 + 1, dtype=np.uint64)).reshape(
        num_pairs, 40
    )
    left, right = (
        super_min_hash(side.ravel(), np.full(num_pairs, 30), length)
        for side in (hashes[:, :30], hashes[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / length


def test_full_table_matches_brute_force(spark, medium_dir):
    expected = brute_force_near_duplicates(
        read_table_rows(medium_dir, "documents", "doc_id", "text"), "0.85"
    )
    assert collect_row_counts(queries.near_duplicates(spark, medium_dir)) == expected


def test_large_group_near_threshold_matches_brute_force_across_tiles(
    spark, no_broadcast
):
    base_text, texts = generate_text(0, 200), [generate_text(1, 200)]
    for step in range(40):
        texts.append(replace_random_words(texts[-1], 1000 + step, 3))
    texts += [replace_random_words(base_text, seed, seed % 7) for seed in range(250)]
    texts += [
        replace_random_words(text, 2000 + index, 1)
        for index, text in enumerate(texts[-60:])
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        groups_df = find_near_duplicate_groups(
            documents(spark, rows), threshold=0.85, block_bytes=30_000
        )
    assert collect_row_counts(groups_df) == brute_force_near_duplicates(rows, "0.85")


def test_groups_pair_at_threshold_but_not_pair_below(spark):
    at_threshold = generate_text(1, 24).split()
    below_threshold = generate_text(2, 23).split()
    rows = list(
        enumerate(
            " ".join(words)
            for words in (
                at_threshold,
                at_threshold[:-3],
                below_threshold,
                below_threshold[:-3],
            )
        )
    )
    groups_df = find_near_duplicate_groups(documents(spark, rows), threshold=0.85)
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*EDGE_CASE_ROWS, (9, "oNE"), (10, ""), (11, generate_text(3, 30).upper())]
    docs_df = with_conflicting_columns(documents(spark, rows))
    duplicate_roots = {(9, "oNE"): -5, (None, generate_text(3, 30)): 11}
    expected = [
        (
            row[0],
            len(hash_word_shingles(row[1])),
            duplicate_roots.get(row, row[0]),
            row not in duplicate_roots,
        )
        for row in rows
    ]
    assert collect_row_counts(find_near_duplicate_groups(docs_df)) == Counter(expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        set(rows) - set(duplicate_roots)
    )


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_union_find_merges_components_across_tasks(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    roots_df = resolve_roots(
        stored(spark.createDataFrame(edges, "node long, root long")), links_per_task=30
    )
    assert dict(roots_df.collect()) == {
        node: root
        for node, root in find_connected_components(edges).items()
        if node != root
    }
