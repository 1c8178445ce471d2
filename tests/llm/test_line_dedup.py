from collections import Counter

import numpy as np
import pytest

from starload.llm import queries
from starload.llm.arrays import mix_bits
from starload.llm.banding import Banding
from starload.llm.line_dedup import BAND_ROWS, MISS_CHANCE, dedup_lines, min_hash
from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    least_linked,
    generate_text,
    build_shingle_set,
    read_table_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_lines", "n_removed", "text")


def brute_force_line_dedup(rows):
    lines = {
        (doc_id, line_no): line
        for doc_id, text in rows
        for line_no, line in enumerate(text.split("\n"))
    }
    shingle_sets = {
        line_key: set(map(hash, build_shingle_set(line)))
        for line_key, line in lines.items()
        if line.strip()
    }
    duplicate_keys = {
        line_key
        for line_key, root in least_linked(shingle_sets, "0.8").items()
        if line_key != root
    }
    result = Counter()
    for doc_id, text in rows:
        doc_lines = text.split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(doc_lines)
            if (doc_id, line_no) not in duplicate_keys
        ]
        result[
            doc_id,
            len(doc_lines),
            len(doc_lines) - len(retained_lines),
            "\n".join(retained_lines),
        ] += 1
    return result


def test_full_table_matches_brute_force(spark, small_dir):
    expected = brute_force_line_dedup(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert collect_row_counts(queries.deduplicated_lines(spark, small_dir)) == expected


def test_deduplicates_transitive_matches_and_frequent_footer(spark, no_broadcast):
    base_text = generate_text(0, 100)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id + 1, 12)}\n\n{base_text[5 * doc_id :][:80]}\nPrinted from the archive as page {doc_id}",
        )
        for doc_id in range(90)
    ]
    result = collect_row_counts(dedup_lines(documents(spark, rows)), *RESULT_COLUMNS)
    assert result == brute_force_line_dedup(rows)
    assert sum(n_removed for _, _, n_removed, _ in result) == 2 * 89


def test_removes_line_at_threshold_and_keeps_line_below(spark):
    rows = [(1, "abcdefghi\nabcdefgh\nABCDEFGH\nABCDEFG\nok\nok\nOK")]
    assert collect_row_counts(dedup_lines(documents(spark, rows)), "text") == {
        "abcdefghi\nABCDEFGH\nABCDEFG\nok\nOK": 1
    }


def test_banding_meets_false_negative_bound_at_threshold():
    num_pairs = 40_000
    banding = Banding.catching(0.8, BAND_ROWS, MISS_CHANCE)
    hashes = mix_bits(np.arange(1, num_pairs * 50 + 1, dtype=np.uint64)).reshape(
        num_pairs, 50
    )
    signatures = [
        min_hash(
            hashes[:, n : n + 45].ravel(),
            np.full(num_pairs, 45),
            banding.signature_length,
        )
        for n in (0, 5)
    ]
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(0.8, abs=0.003)
    left, right = (
        np.frombuffer(b"".join(banding.keys(side).to_pylist()), np.uint64)
        for side in signatures
    )
    assert (left != right).reshape(num_pairs, -1).all(axis=1).mean() < 2 * MISS_CHANCE


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9, generate_text(3, 30))])
    )
    result_df = dedup_lines(docs_df)
    unchanged_rows = [
        (doc_id, 0 if text is None else text.count("\n") + 1, 0, text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_row_counts(result_df, *RESULT_COLUMNS) == Counter(
        [*unchanged_rows, (9, 1, 1, "")]
    )
    assert result_df.columns == docs_df.columns


def test_empty_table_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_handles_invalid_utf8(spark):
    # Deliberately invalid UTF-8: a lone lead byte and a lone continuation byte.
    docs_df = spark.sql(
        "SELECT id AS doc_id, CAST(X'6162C30A80636465666768' AS STRING) AS text FROM range(2)"
    )
    assert collect_row_counts(dedup_lines(docs_df), "doc_id", "n_removed") == {
        (0, 0): 1,
        (1, 2): 1,
    }
