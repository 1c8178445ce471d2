"""Best-fit decreasing packing of tokenized documents into training sequences.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Best fit depends only on lengths, and pieces
of equal length are placed consecutively. The packing plan for the whole corpus is therefore built from a length
histogram, and each piece looks up its position by rank. The result matches a sequential run at any corpus size.
"""

from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.runtime import ship_library, stored, temp_column_name, expand_struct
from starload.llm.tokens import ID_TYPE, token_ids
from starload.operators.ranking import with_row_numbers


class Placement(NamedTuple):
    """One step of the packing plan, covering the pieces that start at ``first_rank``.

    Each consecutive sequence from ``first_sequence`` gets ``per_sequence`` pieces, starting at token offset ``used``.
    """

    first_rank: int
    first_sequence: int
    per_sequence: int
    used: int


class OpenBins:
    """Ranges of consecutive bins, indexed by remaining capacity in a max segment tree.

    A leaf stores its capacity if any bin has exactly that much free space, and 0 otherwise. An internal node stores
    the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._runs = [deque() for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that fits ``length``, in logarithmic time. Such a bin must exist."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def take(self, free_space: int, max_bins: int) -> range:
        """Remove and return between one and ``max_bins`` consecutive bins with the given free space."""
        bins = self._runs[free_space].popleft()
        if bins[max_bins:]:
            self._runs[free_space].appendleft(bins[max_bins:])
        self._update(free_space)
        return bins[:max_bins]

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign ``counts[length]`` pieces of each length to their best-fitting bins, longest first.

    A bin stays the best fit for a length until no more such pieces fit, so it is filled in a single step.
    """
    open_bins, rank = OpenBins(capacity), 0
    open_bins.add(capacity, range(sum(counts.values())))
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space = open_bins.tightest(length)
            per_bin = min(free_space // length, remaining)
            bins = open_bins.take(free_space, remaining // per_bin)
            open_bins.add(free_space - per_bin * length, bins)
            yield Placement(rank, bins.start, per_bin, capacity - free_space)
            rank += per_bin * len(bins)
            remaining -= per_bin * len(bins)


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents with ``token_ids`` into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and all others are full.
    Null or empty text produces one piece containing only ``end_id``. Each row is a separate document, even if its id
    is null or duplicated. Extra columns are ignored.
    """
    encoded = docs.select(
        "doc_id",
        token_ids(docs.sparkSession, "text", tokenizer_path, end_id).alias("ids"),
    )
    num_tokens = F.expr(f"octet_length(ids) div {ID_TYPE.itemsize}")

    def build_piece(end: Column, index: Column) -> Column:
        start = F.greatest(end - capacity, F.lit(0))
        first_byte = start * ID_TYPE.itemsize + 1
        byte_count = (end - start) * ID_TYPE.itemsize
        ids = F.col("ids").substr(first_byte.cast("int"), byte_count.cast("int"))
        return F.struct(
            index.alias("piece"),
            start.alias("start"),
            (end - start).alias("length"),
            ids.alias("ids"),
        )

    end_offsets = F.sequence(
        (num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity).cast("long")
    )
    return encoded.select("doc_id", F.inline(F.transform(end_offsets, build_piece)))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and contiguous.

    Pieces of equal ``length`` are ordered by ``doc_id`` (nulls first) and ``piece``. Duplicate rows each get their
    own position, and empty input produces no rows. Only one count per length is collected to the driver.
    """
    ship_library(pieces.sparkSession)
    row_id_col = temp_column_name()
    position_col = temp_column_name()
    pieces_with_ids = stored(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    counts = dict(pieces_with_ids.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in counts):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")

    sort_keys = [F.desc("length"), "doc_id", "piece", row_id_col]
    ranked = with_row_numbers(
        pieces_with_ids.select(row_id_col, "length", "doc_id", "piece"),
        sort_keys,
        "rank",
        after=-1,
    )
    positions = ranked.select(
        row_id_col,
        _place_by_rank(list(best_fit_decreasing(counts, capacity))).alias(position_col),
    )
    return expand_struct(
        pieces_with_ids.join(positions, row_id_col), F.col(position_col)
    ).drop(row_id_col, position_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _place_by_rank(plan: list[Placement]) -> Column:
    first_ranks, first_sequences, per_sequence, start_offsets = (
        np.array(plan, np.int64).reshape(-1, 4).T
    )

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_position(ranks: pa.Array, lengths: pa.Array) -> pa.Array:
        step = np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1
        sequence_index, piece_index = np.divmod(
            ranks.to_numpy() - first_ranks[step], per_sequence[step]
        )
        positions = [
            first_sequences[step] + sequence_index,
            start_offsets[step] + piece_index * lengths.to_numpy(),
        ]
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    return lookup_position("rank", "length")
