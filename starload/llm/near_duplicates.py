"""Near-duplicate document detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_per_sequence,
    hash_values,
    mix_bits,
    counts_to_parent_indices,
    shingle_hashes,
    split_words,
    iter_text_slices,
    build_normalization_table,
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
from starload.operators.joins import lookup

WORD_FOLDING = build_normalization_table(b"\t\n\v\f\r")
BAND_ROWS = 7
MISS_CHANCE = 1e-5
BLOCK_BYTES = 2**21

_UNSET = np.iinfo(np.uint64).max


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each document becomes a set of ``shingle_words``-word
    shingles, or a single shingle if it has fewer words. Two documents match if the Jaccard similarity of their sets is
    at least ``threshold``. There are no false positives, and a pair exactly at the threshold is missed with probability
    below ``MISS_CHANCE``. Each connected component is identified by its minimum ``doc_id``, which is the document kept.

    Null texts and texts without words have no shingles and never match. Texts are not truncated. Duplicate rows get
    the same result; rows that share only an ID are separate documents. A null ID is used as the component ID only if
    the component has no other ID. Extra columns are ignored, and empty input produces empty output.
    """
    return _materialize_groups(docs, threshold, shingle_words, block_bytes).drop(
        "document"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicate_groups``, with all their columns and no duplicate rows."""
    key_col = temp_column_name()
    duplicates_df = _materialize_groups(
        docs, threshold, shingle_words, BLOCK_BYTES
    ).filter("NOT kept")
    distinct_df = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_df.join(
        duplicates_df.select(F.col("document").alias(key_col)).distinct(),
        key_col,
        "left_anti",
    ).drop(key_col)


def word_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, counts = split_words(texts, WORD_FOLDING)
    encoded = words.dictionary_encode()
    return shingle_hashes(
        hash_values(encoded.dictionary)[encoded.indices.to_numpy()], counts, width
    )


def super_min_hash(elements: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``length`` values for each set of 64-bit elements.

    Each element seeds its own permutation of the slots and generates a value in [j, j + 1) for the slot at rank j.
    One element therefore rarely supplies the minimum for several slots, which reduces variance. All elements advance
    one rank per iteration, and a set stops early once its slots are filled, since later ranks only give larger values.
    """
    signatures = np.full((len(sizes), length), _UNSET)
    set_indices = counts_to_parent_indices(sizes)
    is_active = sizes > 0
    swap_history = np.empty((0, len(elements)), np.min_scalar_type(length))
    for rank in range(length):
        if not len(elements):
            break
        random_bits = mix_bits(elements + np.uint64((rank + 1) * GOLDEN_GAMMA % 2**64))
        swaps = (rank + ((random_bits >> 32) * (length - rank) >> 32)).astype(
            swap_history.dtype
        )
        slots = _trace_shuffled_values(swaps, swap_history)
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * length + slots,
            random_bits % 2**32 + np.uint64(rank << 32),
        )
        is_active[is_active] = signatures[is_active].max(axis=1) == _UNSET
        active_indices = np.flatnonzero(is_active[set_indices])
        elements = elements[active_indices]
        set_indices = set_indices[active_indices]
        swap_history = np.vstack([swap_history, swaps]).take(active_indices, axis=1)
    return signatures


def _trace_shuffled_values(positions: np.ndarray, swaps: np.ndarray) -> np.ndarray:
    """Return the value at each position of a per-column Fisher-Yates shuffle whose step i swapped i and ``swaps[i]``.

    Tracing the swaps backwards avoids storing a full permutation for every element.
    """
    values = positions.copy()
    pending = np.flatnonzero((swaps == values).any(axis=0))
    while len(pending):
        pending_swaps = swaps[:, pending]
        values[pending] = (
            len(swaps) - 1 - (pending_swaps == values[pending])[::-1].argmax(axis=0)
        )
        pending = pending[(pending_swaps == values[pending]).any(axis=0)]
    return values


def _materialize_groups(
    docs: DataFrame, threshold: float, shingle_words: int, block_bytes: int
) -> DataFrame:
    ship_library(docs.sparkSession)
    similarity = SimilarityConfig(
        partial(word_shingles, width=shingle_words), threshold, block_bytes
    )
    banding = Banding.catching(threshold, BAND_ROWS, MISS_CHANCE)
    return materialize_result(
        docs.sparkSession, lambda: _find_components(docs, similarity, banding)
    )


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, banding: Banding
) -> DataFrame:
    """Assign documents to components. Identical texts are merged before any shuffle and searched as a single item."""
    hashed_df = docs.select(
        "doc_id",
        "text",
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
    )
    distinct_df = hashed_df.groupBy("digest").agg(
        F.min("doc_id").alias("least_id"), F.first("text").alias("text")
    )
    items_df = distinct_df.withColumn("item", F.monotonically_increasing_id())
    sketches_df = stored(expand_struct(items_df, _compute_sketch(similarity, banding)))
    band_keys_df = sketches_df.filter("n_shingles > 0").select("item", "keys")
    buckets_df = stored(
        find_candidate_buckets(band_keys_df, itemgetter("keys"), banding)
    )

    components_df = verify_candidates(
        buckets_df, sketches_df.select("item", "text", "least_id"), similarity
    )
    component_ids_df = lookup(
        components_df,
        components_df.groupBy("root").agg(F.min("least_id").alias("least_linked")),
        ["root"],
        "inner",
    )
    item_metadata_df = sketches_df.drop("text", "keys").join(
        component_ids_df.select("item", "least_linked"), "item", "left"
    )
    joined_df = lookup(
        stored(hashed_df.select("doc_id", document_key().alias("document"), "digest")),
        item_metadata_df,
        ["digest"],
    )
    component_id = F.when(
        F.col("n_shingles") > 0, F.coalesce("least_linked", "least_id")
    ).otherwise(F.col("doc_id"))
    is_kept = F.col("doc_id").eqNullSafe(component_id)
    return joined_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
        "document",
    )


def _compute_sketch(similarity: SimilarityConfig, banding: Banding) -> Column:
    def sketch_chunk(texts: pa.Array) -> pa.Array:
        shingles, sizes = distinct_per_sequence(*similarity.shingles(texts))
        keys = banding.keys(super_min_hash(shingles, sizes, banding.signature_length))
        return pa.StructArray.from_arrays(
            [pa.array(sizes), keys], ["n_shingles", "keys"]
        )

    @F.arrow_udf("n_shingles long, keys binary")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                sketch_chunk(texts[chunk])
                for chunk in iter_text_slices(texts, BLOCK_BYTES)
            ]
        )

    return sketch("text")
