import zlib
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest

from starload.llm import queries
from starload.llm.queries import FILE_TOKENIZER
from starload.llm.token_files import TokenFile, read_token_documents, write_token_files
from starload.llm.tokens import get_tokenizer_path
from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def write(docs_df, output_dir, sequence_length=64):
    manifest_df = write_token_files(
        docs_df, str(output_dir), get_tokenizer_path(FILE_TOKENIZER), 2, sequence_length
    )
    return manifest_df.orderBy("first_token").collect()


def test_full_table_round_trips_in_doc_id_order(spark, many_tasks, medium_dir):
    doc_ids, texts = zip(
        *sorted(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    )
    token_ids = encode_with_reference_tokenizer(FILE_TOKENIZER, texts)
    checksums = (zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids)
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert collect_row_counts(
        queries.token_file_round_trip(spark, medium_dir)
    ) == Counter(expected)


def test_edge_case_rows_and_multi_batch_document_round_trip(
    spark, many_tasks, tmp_path
):
    output_dir, (word_tokens,) = (
        tmp_path / "with space",
        encode_with_reference_tokenizer(FILE_TOKENIZER, ["a"]),
    )
    write(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_ROWS, (7, "a " * 2_500_000)])
        ),
        output_dir,
    )
    actual = read_token_documents(spark, str(output_dir)).orderBy("start").collect()
    expected = [
        *zip(
            [row[0] for row in EDGE_CASE_ROWS],
            encode_with_reference_tokenizer(
                FILE_TOKENIZER, [row[1] for row in EDGE_CASE_ROWS]
            ),
        )
    ]
    expected.append((7, word_tokens[:1] * 2_500_000 + [2]))
    expected_counts = Counter(
        (doc_id, np.array(token_ids, "<u4").tobytes()) for doc_id, token_ids in expected
    )
    assert Counter((row["doc_id"], row["ids"]) for row in actual) == expected_counts
    assert [row["doc_id"] for row in actual] == [
        None,
        None,
        -5,
        1,
        1,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        2**62,
    ]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(row["n_tokens"] for row in actual[:-1]),
    ]


def test_sequences_support_zero_copy_random_access(spark, many_tasks, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(200)]
    entries = write(documents(spark, rows), tmp_path)
    tokens = []
    sequence_count = 0
    assert len(entries) > 1
    for entry in entries:
        assert entry["first_sequence"] == sequence_count
        token_file, allocated_bytes = TokenFile(entry), pa.total_allocated_bytes()
        reversed_sequences = [
            token_file[index] for index in reversed(range(len(token_file)))
        ]
        assert pa.total_allocated_bytes() <= allocated_bytes
        for sequence in reversed(reversed_sequences):
            token_ids = sequence["input_ids"].to_numpy(zero_copy_only=True)
            assert (token_ids.dtype, len(token_ids)) == (np.uint16, 64)
            tokens += token_ids[sequence["attention_mask"].to_pylist()].tolist()
        sequence_count += len(token_file)
        with pytest.raises(IndexError):
            token_file[len(token_file)]
    assert tokens == list(
        chain.from_iterable(
            encode_with_reference_tokenizer(FILE_TOKENIZER, [text for _, text in rows])
        )
    )


def test_ignores_file_from_failed_task_attempt(spark, tmp_path):
    write(documents(spark, [(1, "one"), (2, "two")]), tmp_path)
    (written_path,) = tmp_path.glob("*.arrows")
    assert pa.ipc.open_stream(written_path.read_bytes()).read_all()[
        "doc_ids"
    ].to_pylist() == [[1, 2]]
    # Deliberately truncated to simulate a partial write from a lost executor.
    (tmp_path / "tokens-000000-lost.arrows").write_bytes(
        written_path.read_bytes()[:-50]
    )
    assert collect_row_counts(read_token_documents(spark, str(tmp_path)), "doc_id") == {
        1: 1,
        2: 1,
    }


def test_empty_table_produces_no_token_files(spark, tmp_path):
    assert write(documents(spark, []), tmp_path) == []
    assert read_token_documents(spark, str(tmp_path)).count() == 0
