import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from starload.llm import queries
from starload.llm.decontamination import (
    SuffixArray,
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from tests.helpers import get_executed_plan, collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    extract_ascii_words,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(rows, items, window=10):
    """Yield each document's id, word count, matched word count and matching benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = extract_ascii_words(text, WORD_PATTERN)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in rows:
        words = extract_ascii_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), frozenset(matched_ids)


def hash_item_ids(item_ids) -> str:
    return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()


def summary(contamination_df):
    rows = contamination_df.select(
        "doc_id", "n_words", "n_hit", "matches.item_id"
    ).collect()
    return Counter((*fields, frozenset(item_ids)) for *fields, item_ids in rows)


def test_suffixes_are_sorted():
    text = np.append(np.random.default_rng(0).integers(1, 3, 400), [1] * 100 + [0])
    assert SuffixArray(text, len(text)).order.tolist() == sorted(
        range(500), key=lambda start: text[start:].tolist()
    )


def test_full_table_matches_brute_force_without_shuffle(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    items = read_table_rows(medium_dir, "benchmark", "item_id", "text")
    expected = Counter(
        (doc_id, n_words, n_hit, len(item_ids), hash_item_ids(item_ids), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids in brute_force_contamination(rows, items)
    )
    result_df = queries.benchmark_overlap(spark, medium_dir).drop("longest_match")
    assert collect_row_counts(result_df) == expected and any(
        row[-1] for row in expected
    )
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("block_bytes", [2**20, 200])
def test_repetitive_texts_match_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(0)

    def generate_rows(count, letters, max_words):
        return [
            (n, " ".join(rng.choices(letters, k=rng.randint(3, max_words))))
            for n in range(count)
        ]

    rows = generate_rows(150, "aaAbbc", 60)
    items = generate_rows(30, "aab", 20)
    contamination_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        window=6,
        block_bytes=block_bytes,
    )
    assert summary(contamination_df) == Counter(
        brute_force_contamination(rows, items, window=6)
    )


def test_finds_longest_match_for_benchmark_item(spark):
    item_words = generate_text(1, 40).split()
    rows = [
        (1, "one two " + " ".join(item_words[5:17])),
        (
            2,
            "one, two, three: "
            + "\n".join(item_words[3:33]).upper()
            + " end "
            + " ".join(item_words[:10]),
        ),
        (3, " ".join(item_words[:9])),
        (4, " ".join(item_words[9:18])),
    ]
    contamination_df = find_contamination(
        documents(spark, rows, partitions=1),
        benchmark(spark, [(7, " ".join(item_words))]),
    )
    expected = {
        "item_id": 7,
        "length": 30,
        "doc_id": 2,
        "start": 3,
        "item_start": 3,
        "n_matches": 3,
    }
    assert [
        row.asDict() for row in find_longest_matches(contamination_df).collect()
    ] == [expected]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    items = [
        (1, generate_text(1, 12)),
        (1, generate_text(1, 12)),
        (1, "ONE!"),
        (None, generate_text(399, 300)),
        (2, None),
        (3, "?"),
        (4, "äö"),
    ]
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    benchmark_df = with_conflicting_columns(benchmark(spark, items))
    expected = list(brute_force_contamination(EDGE_CASE_ROWS, items))
    assert summary(find_contamination(docs_df, benchmark_df)) == Counter(expected)

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_row_counts(clean_df, "doc_id") == Counter(
        doc_id for doc_id, _, n_hit, _ in expected if not n_hit
    )


def test_handles_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    contamination_df = find_contamination(
        documents(spark, [(1, "a")]), benchmark(spark, [])
    )
    assert summary(contamination_df) == {(1, 1, 0, frozenset()): 1}
