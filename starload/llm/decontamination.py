"""Benchmark decontamination using suffix arrays over the training text.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). Each task splits its documents
into shards, builds a word-level suffix array per shard, and looks up every benchmark suffix by binary search.
The corpus is never shuffled. The benchmark is broadcast in blocks of bounded size, one per pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
    iter_text_slices,
    build_normalization_table,
)
from starload.llm.runtime import with_row_struct, ship_library, stored, temp_column_name

SHARD_BYTES = 2**22
BENCHMARK_BLOCK_BYTES = 2**24

# Each block in a query plan needs its own Python worker per task, so materialize the rows after this many blocks.
BLOCKS_PER_PLAN = 4

NORMALIZATION_TABLE = build_normalization_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

# Sentinel token ID that never matches. It terminates every text and replaces words outside the benchmark vocabulary.
SEPARATOR_ID = 0


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, the exact ``matches`` against ``benchmark`` (item_id, text), ``n_hit`` and ``contaminated``.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. A match is a maximal run of
    at least ``window`` words, or an entire item if it is shorter. Each match has a ``start`` in the document, a
    ``length``, an ``item_id`` and an ``item_start``, measured in words. ``n_hit`` counts the words in any match.

    Null and empty texts have no words and never match, and matches never span documents. Texts are not truncated.
    Rows are processed independently. Benchmark items are deduplicated, and a null ``item_id`` is treated as a regular
    ID. With an empty benchmark, no document is contaminated.
    """
    ship_library(docs.sparkSession)
    items_df = benchmark.select("item_id", "text").distinct()
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)

    result_df = docs
    result_cols = [temp_column_name() for _ in range(num_blocks)]
    for block_index, column in enumerate(result_cols):
        if block_index and block_index % BLOCKS_PER_PLAN == 0:
            result_df = stored(result_df)
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        ).dropna(subset="text")
        result_df = result_df.withColumn(column, _find_block_matches(block_df, window))
    matches = F.sort_array(
        F.concat(*(F.col(column)["matches"] for column in result_cols))
    )
    matched_df = result_df.withColumns(
        {"n_words": F.col(result_cols[0])["n_words"], "matches": matches}
    ).drop(*result_cols)
    return matched_df.withColumns(
        {
            "n_hit": _count_covered_words(F.col("matches")),
            "contaminated": F.size("matches") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents with no benchmark match, preserving the input columns."""
    return (
        find_contamination(with_row_struct(docs, "text"), benchmark, window)
        .filter("NOT contaminated")
        .select("row.*")
    )


def find_longest_matches(contamination_df: DataFrame) -> DataFrame:
    """Return each leaked item's longest match and its location, given the output of ``find_contamination``.

    Ties are broken by ``doc_id``, then ``start``.
    """
    matches_df = contamination_df.select("doc_id", F.inline("matches"))
    sort_key = F.struct(-F.col("length"), "doc_id", "start", "item_start")
    longest = F.min_by(F.struct("length", "doc_id", "start", "item_start"), sort_key)
    per_item_df = matches_df.groupBy("item_id").agg(
        longest.alias("longest"), F.count("*").alias("n_matches")
    )
    return per_item_df.select("item_id", "longest.*", "n_matches")


class SuffixArray:
    """Suffix array over token IDs ending in ``SEPARATOR_ID``, sorted by the first ``depth`` tokens of each suffix.

    Built by prefix doubling, where each pass sorts only the suffixes that are still tied.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.text = text
        self.order = np.flatnonzero(text != SEPARATOR_ID)
        ranks = text.astype(np.int64)
        tied = np.arange(len(self.order))
        prefix_length = 1
        while len(tied) and prefix_length < max(depth, 2):
            suffixes = self.order[tied]
            keys = ranks[suffixes] << 32 | ranks.take(
                suffixes + prefix_length, mode="clip"
            )
            sort_order = np.argsort(keys)
            self.order[tied] = suffixes = suffixes[sort_order]
            is_run_start = run_start_mask(keys[sort_order])
            ranks[suffixes] = np.maximum.accumulate(is_run_start * tied) + 1
            tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
            prefix_length = 2 * prefix_length

    def bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, token_ids: np.ndarray
    ) -> np.ndarray:
        """In each range of suffixes sharing ``depth`` tokens, find the first whose next token is >= the given one."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self.text[self.order[mid] + depth] < token_ids[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active = active[low[active] < high[active]]
        return low

    def maximal_matches(
        self, query: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text start, length, query start) rows for maximal matches that meet their suffix's minimum length.

        Each query suffix narrows its search range one token at a time. Text suffixes that drop out of the range have
        matched for exactly the current length.
        """
        suffixes = np.flatnonzero(query != SEPARATOR_ID)
        length = 0
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        while len(suffixes):
            token_ids = query[suffixes + length]
            next_low = self.bisect(low, high, length, token_ids)
            next_high = self.bisect(
                next_low,
                np.where(token_ids == SEPARATOR_ID, next_low, high),
                length,
                token_ids + 1,
            )
            for range_start, range_stop in ((low, next_low), (next_high, high)):
                match_counts = (range_stop - range_start) * (
                    length >= min_lengths[suffixes]
                )
                starts = self.order[concat_ranges(range_start, match_counts)]
                query_starts = np.repeat(suffixes, match_counts)
                prev_token_ids = query[query_starts - 1]
                is_left_maximal = (prev_token_ids == SEPARATOR_ID) | (
                    prev_token_ids != self.text[starts - 1]
                )
                yield np.column_stack(
                    [starts, np.full_like(starts, length), query_starts]
                )[is_left_maximal]
            is_active = next_low < next_high
            suffixes = suffixes[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length = length + 1


@dataclass(frozen=True)
class _TestSet:
    """A block of benchmark items encoded as a single sequence of token IDs."""

    item_ids: pa.Array
    vocabulary: pa.Array
    text: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> "_TestSet":
        words, counts = split_words(items["text"].combine_chunks(), NORMALIZATION_TABLE)
        vocabulary = words.unique()
        return cls(
            items["item_id"].combine_chunks(),
            vocabulary,
            _encode_words(words, counts, vocabulary),
            counts,
        )

    def search(self, shard: pa.Array, window: int) -> pa.Array:
        words, counts = split_words(shard, NORMALIZATION_TABLE)
        suffix_array = SuffixArray(
            _encode_words(words, counts, self.vocabulary),
            self.word_counts.max(initial=0),
        )
        min_lengths = np.repeat(
            np.minimum(self.word_counts, window), self.word_counts + 1
        )
        raw_matches = np.concatenate(
            [
                np.empty((0, 3), np.int64),
                *suffix_array.maximal_matches(self.text, min_lengths),
            ]
        )
        positions, lengths, query_positions = raw_matches[
            np.argsort(raw_matches[:, 0])
        ].T
        doc_indices, starts = _locate_positions(positions, counts)
        item_indices, item_starts = _locate_positions(query_positions, self.word_counts)
        fields = {
            "start": starts,
            "length": lengths,
            "item_id": self.item_ids.take(item_indices),
            "item_start": item_starts,
        }
        matches = to_list_array(
            pa.record_batch(fields).to_struct_array(),
            np.bincount(doc_indices, minlength=len(shard)),
        )
        return pa.StructArray.from_arrays(
            [pa.array(counts), matches], ["n_words", "matches"]
        )


def _encode_words(
    words: pa.Array, counts: np.ndarray, vocabulary: pa.Array
) -> np.ndarray:
    token_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1
    return np.insert(token_ids, np.cumsum(counts), SEPARATOR_ID)


def _locate_positions(
    positions: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map positions in a concatenated token sequence to source text indices and word offsets within those texts."""
    offsets = counts_to_offsets(counts + 1)
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    return text_indices, positions - offsets[text_indices]


def _find_block_matches(block_df: DataFrame, window: int) -> Column:
    test_set_broadcast = block_df.sparkSession.sparkContext.broadcast(
        _TestSet.of(block_df.toArrow())
    )
    id_type = block_df.schema["item_id"].dataType.simpleString()

    @F.arrow_udf(
        f"n_words long, matches array<struct<start long, length long, item_id {id_type}, item_start long>>"
    )
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                test_set_broadcast.value.search(texts[shard], window)
                for shard in iter_text_slices(texts, SHARD_BYTES)
            ]
        )

    return search.asNondeterministic()("text")


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start position."""

    def merge_interval(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(end.alias("end"), word_count.alias("words"))

    return F.aggregate(
        matches, F.expr("named_struct('end', 0L, 'words', 0L)"), merge_interval
    )["words"]
