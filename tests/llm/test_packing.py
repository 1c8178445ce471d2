import random
import zlib
from collections import Counter

import numpy as np
import pytest

from starload.llm import queries
from starload.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack_pieces,
)
from starload.llm.queries import PACKING_TOKENIZER
from starload.llm.tokens import get_tokenizer_path
from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_reference_tokenizer,
    read_table_rows,
    with_conflicting_columns,
)


def brute_force_bin_fills(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        if candidate_bins := [
            index for index, fill in enumerate(fills) if fill + length <= capacity
        ]:
            fills[max(candidate_bins, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def assert_is_best_fit(packed_df, capacity):
    fills = Counter()
    pieces = packed_df.select("sequence_id", "offset", "length").collect()
    for sequence_id, offset, length in sorted(pieces):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert sorted(fills) == list(range(len(fills)))
    assert sorted(fills.values()) == brute_force_bin_fills(
        [piece["length"] for piece in pieces], capacity
    )


def expected_pieces(rows, capacity):
    for (doc_id, _), token_ids in zip(
        rows,
        encode_with_reference_tokenizer(PACKING_TOKENIZER, [text for _, text in rows]),
    ):
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def test_splits_and_packs_full_table(spark, medium_dir):
    packed_df = queries.best_fit_packing(spark, medium_dir)
    pieces = expected_pieces(
        read_table_rows(medium_dir, "documents", "doc_id", "text"), 1024
    )
    assert collect_row_counts(packed_df.drop("sequence_id", "offset")) == Counter(
        (*rest, zlib.crc32(token_bytes)) for *rest, token_bytes in pieces
    )
    assert_is_best_fit(packed_df, 1024)


@pytest.mark.parametrize("capacity", [1, 10, 64, 100])
def test_distributed_packing_matches_sequential_best_fit(spark, many_tasks, capacity):
    rng = random.Random(capacity)
    lengths = [rng.randint(1, capacity) for _ in range(600)] + [
        max(capacity // 5, 1)
    ] * 300
    pieces_df = spark.createDataFrame(
        [(7, 0, length) for length in lengths], "doc_id long, piece int, length long"
    )
    assert_is_best_fit(pack_pieces(pieces_df, capacity), capacity)


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    plan = list(
        best_fit_decreasing(
            {length: rng.randrange(10**9) for length in range(1, 1025)}, 1024
        )
    )
    assert len(plan) < 20_000


def test_assembles_sequences_with_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    packed_df = pack_pieces(
        split_into_pieces(docs_df, get_tokenizer_path(PACKING_TOKENIZER), 512, 2), 512
    )
    expected = list(expected_pieces(EDGE_CASE_ROWS, 512))
    assert collect_row_counts(packed_df.drop("sequence_id", "offset")) == Counter(
        expected
    )
    assert_is_best_fit(packed_df, 512)

    unpacked = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        parts = np.split(
            np.frombuffer(sequence["ids"], "<u4"), np.cumsum(sequence["lengths"])[:-1]
        )
        unpacked.update(zip(sequence["doc_ids"], (part.tobytes() for part in parts)))
    assert unpacked == Counter((piece[0], piece[-1]) for piece in expected)


def test_document_at_exact_capacity_is_not_split(spark):
    docs_df = documents(spark, [(1, " a" * 7), (2, " a" * 8), (3, " a" * 15)])
    pieces_df = split_into_pieces(
        docs_df, get_tokenizer_path(PACKING_TOKENIZER), 8, 2
    ).select("doc_id", "piece", "length")
    assert sorted(map(tuple, pieces_df.collect())) == [
        (1, 0, 8),
        (2, 0, 1),
        (2, 1, 8),
        (3, 0, 8),
        (3, 1, 8),
    ]


def test_empty_table_produces_no_pieces(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                documents(spark, []), get_tokenizer_path(PACKING_TOKENIZER), 8, 2
            ),
            8,
        ).count()
        == 0
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
