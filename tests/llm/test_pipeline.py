import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starload.llm.runtime import stored
from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "All rights are reserved by the authors of this page, 2023"
LEAKED_TEXT = generate_text(50, 30)


def write_input_tables(spark, tmp_path, rows, lang="en") -> str:
    metadata_columns = {
        "lang": F.lit(lang).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    documents(spark, rows).withColumns(metadata_columns).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    documents(spark, [(0, LEAKED_TEXT)]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_filters_expected_documents_and_preserves_schema(spark, tmp_path):
    words = generate_text(20, 200).split()
    rewrapped_text = "\n".join(
        " ".join(words[start : start + 20]) for start in range(0, 200, 20)
    )
    injected_rows = [
        (20, " ".join(words)),
        (21, rewrapped_text),
        (22, f"{generate_text(22, 40)}\n{FOOTER}"),
        (23, f"{generate_text(23, 40)}\n{FOOTER[:-1]}4"),
        (24, generate_text(22, 40)),
        (25, f"{generate_text(25, 40)} {LEAKED_TEXT}"),
        (26, "123 456"),
    ]
    input_dir = write_input_tables(spark, tmp_path, [*EDGE_CASE_ROWS, *injected_rows])
    input_df = docs_df = with_conflicting_columns(
        spark.read.parquet(f"{input_dir}/documents.parquet")
    )
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stored(stage(spark, docs_df, input_dir))
        assert filtered_df.dtypes == input_df.dtypes
        removed_by_stage[name], docs_df = (
            collect_row_counts(docs_df, "doc_id")
            - collect_row_counts(filtered_df, "doc_id"),
            filtered_df,
        )
    assert removed_by_stage == {
        "language_id": {2: 1, 3: 1, 4: 1, None: 1, 26: 1},
        "line_dedup": {24: 1},
        "near_dedup": {1: 1, 21: 1},
        "decontamination": {25: 1},
    }
    assert collect_row_counts(docs_df.filter("doc_id = 23"), "text", "n_chars") == {
        (generate_text(23, 40), len(generate_text(23, 40))): 1
    }

    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, input_dir)
    token_ids = encode_with_reference_tokenizer(
        corpus_pipeline.PACKING_TOKENIZER,
        collect_row_counts(docs_df, "text").elements(),
    )
    assert packed_df.agg(F.sum("length")).first()[0] == sum(map(len, token_ids))


def test_pipeline_retains_most_documents(spark, small_dir):
    piece_counts = collect_row_counts(corpus_pipeline.run(spark, small_dir), "doc_id")
    assert (
        0.8
        < len(piece_counts)
        / spark.read.parquet(f"{small_dir}/documents.parquet").count()
        < 1
    )


@pytest.mark.parametrize("rows", [[], [(1, "no language is named")]])
def test_output_is_empty_without_language_labels(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, rows, lang=None)
        ).count()
        == 0
    )
