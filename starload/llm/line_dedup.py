"""Corpus-wide exact and near-duplicate line removal using MinHash over character shingles."""

import math
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import (
    to_code_points,
    mix_bits,
    counts_to_offsets,
    shingle_hashes,
    iter_text_slices,
)
from starload.llm.banding import Banding, find_candidate_buckets
from starload.llm.runtime import (
    document_key,
    ship_library,
    stored,
    materialize_result,
    temp_column_name,
    expand_struct,
)
from starload.llm.verification import SimilarityConfig, verify_candidates
from starload.operators.joins import lookup, union_all

BAND_ROWS = 6
MISS_CHANCE = 5e-4
BLOCK_BYTES = 2**19

# Each signature value takes one pass over the shingles, so keep slices small enough to fit in the CPU cache.
SIGNING_BYTES = 2**18

_ORDERS = tuple(product((np.minimum, np.maximum), (np.uint32, np.int32)))


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 5,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Deduplicate similar lines across the corpus. Rewrites ``text`` and adds ``n_lines`` and ``n_removed``.

    Texts are split on line feeds. Two lines match if the Jaccard similarity of their ``shingle_chars``-character
    shingle sets is at least ``threshold``; a shorter line is a single shingle. There are no false positives. A pair
    exactly at the threshold is missed with probability below ``MISS_CHANCE``, and exact duplicates are never missed.
    Each connected component keeps its first line, ordered by ``doc_id`` (nulls first) and then line number.
    Blank lines are always kept.

    A null text remains null and has zero lines; a document with all lines removed is kept with an empty text. Lines
    are not truncated. Rows with the same ID and text count as one document and get the same result; rows that share
    only an ID are ordered by text hash. Empty input produces empty output.

    Chance collisions between unrelated lines become more frequent as the corpus grows. Increasing ``band_rows``
    reduces them at the cost of longer signatures, without changing the false negative bound.
    """
    ship_library(docs.sparkSession)
    banding = Banding.catching(threshold, band_rows, MISS_CHANCE)
    retained_df = materialize_result(
        docs.sparkSession,
        lambda: _find_retained_lines(docs, threshold, shingle_chars, banding),
    )

    key_col, retained_col, lines_col, output_indices_col = (
        temp_column_name() for _ in range(4)
    )
    joined_df = docs.withColumn(key_col, document_key()).join(
        retained_df.toDF(key_col, retained_col), key_col, "left"
    )
    blank_indices = F.array_compact(
        F.transform(lines_col, lambda line, index: F.when(~has_content(line), index))
    )
    is_unchanged = F.array_size(retained_col) == F.array_size(lines_col)
    annotated_df = joined_df.withColumn(lines_col, F.split("text", "\n")).withColumn(
        output_indices_col,
        F.when(is_unchanged, F.col(retained_col)).otherwise(
            F.concat(blank_indices, F.coalesce(retained_col, F.array()))
        ),
    )
    deduped_text = F.array_join(
        F.transform(
            F.sort_array(output_indices_col), lambda index: F.get(lines_col, index)
        ),
        "\n",
    )
    result = F.struct(
        F.when(is_unchanged, F.col("text")).otherwise(deduped_text).alias("text"),
        F.coalesce(F.array_size(lines_col), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(lines_col) - F.array_size(output_indices_col), F.lit(0))
        .cast("long")
        .alias("n_removed"),
    )
    # The single-row explode stops Spark from inlining this into a downstream filter and re-splitting the text per line.
    return expand_struct(annotated_df, F.explode(F.array(result))).drop(
        key_col, retained_col, lines_col, output_indices_col
    )


def has_content(text: Column) -> Column:
    """Check for non-whitespace text. Testing the first character usually suffices and is much cheaper than the regex."""
    return (F.ascii(text) > ord(" ")) | text.rlike(r"\S")


def character_shingles(
    lines: pa.Array, width: int, kind: type = np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(*to_code_points(lines, kind), width)


def min_hash(shingles: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Compute a MinHash signature of ``length`` values for each non-empty sequence of shingle hashes.

    Each permutation gives four values: min and max, as in Ji et al., "Min-Max Hash" (2013), both unsigned and signed.
    """
    values = shingles.astype(np.uint32, copy=False) | 1
    starts = counts_to_offsets(counts)[:-1]
    odd_multipliers = (
        mix_bits(np.arange(1, math.ceil(length / len(_ORDERS)) + 1, dtype=np.uint32))
        | 1
    )
    permuted = np.empty_like(values)
    signatures = np.empty((len(odd_multipliers), len(_ORDERS), len(counts)), np.uint32)
    for multiplier, outputs in zip(odd_multipliers, signatures):
        np.multiply(values, multiplier, out=permuted)
        for (reducer, dtype), output in zip(_ORDERS, outputs):
            reducer.reduceat(permuted.view(dtype), starts, out=output.view(dtype))
    return np.concatenate(signatures)[:length].T


def _find_retained_lines(
    docs: DataFrame, threshold: float, width: int, banding: Banding
) -> DataFrame:
    """Return each ``document`` with the ``numbers`` of its lines that come first in their connected component."""
    keyed_df = docs.select(document_key().alias("document"), "text")
    lines_df = keyed_df.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    grouped_by_text = lines_df.filter(has_content(F.col("text"))).groupBy(
        F.xxhash64("text"), "text"
    )
    distinct_df = grouped_by_text.agg(
        F.min(F.struct("document", "number")).alias("place")
    )
    items_df = stored(
        distinct_df.select(
            F.monotonically_increasing_id().alias("item"), "place", "text"
        )
    )

    keys_of = partial(_compute_band_keys, banding=banding, width=width)
    buckets_df = stored(
        find_candidate_buckets(items_df.select("item", "text"), keys_of, banding)
    )
    similarity = SimilarityConfig(
        partial(character_shingles, width=width), threshold, BLOCK_BYTES
    )
    components_df = verify_candidates(buckets_df, items_df, similarity)

    first_lines_df = components_df.groupBy("root").agg(F.min("place").alias("first"))
    duplicates_df = (
        lookup(components_df, first_lines_df, ["root"])
        .filter("place != first")
        .select("place.*")
        .toDF("document", "lost")
    )
    # A document's lines are scattered across partitions, so map-side aggregation before the shuffle would not help.
    positions_df = union_all([items_df.select("place.*"), duplicates_df]).withColumn(
        "text_hash", F.col("document.text_hash")
    )
    grouped_by_document = positions_df.repartition("document").groupBy(
        "text_hash", "document"
    )
    retained_numbers = F.array_except(F.collect_list("number"), F.collect_list("lost"))
    return grouped_by_document.agg(retained_numbers.alias("numbers")).select(
        "document", "numbers"
    )


def _compute_band_keys(rows: pa.RecordBatch, banding: Banding, width: int) -> pa.Array:
    lines = rows["text"]
    shingle_chunks = (
        character_shingles(lines[chunk], width, np.uint32)
        for chunk in iter_text_slices(lines, SIGNING_BYTES)
    )
    return pa.concat_arrays(
        [
            banding.keys(min_hash(*chunk, banding.signature_length))
            for chunk in shingle_chunks
        ]
    )
