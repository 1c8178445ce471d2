"""Cluster bucketed candidate texts by exact Jaccard similarity, without materializing candidate pairs.

The first pass compares each text in a large bucket with one anchor, the smallest item across its large buckets. This
is linear and merges nearly all of a duplicate cluster, regardless of size. The second pass covers every bucket that
still has multiple components: each text outside the largest component is compared with all others, so no link is lost.

Comparisons run in tiles of two size-bounded blocks of texts, and each tile returns a spanning forest instead of pairs.
Only texts that share buckets without being linked require superlinear work.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import (
    ROW_BYTES,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_text_slices,
)
from starload.llm.runtime import stored
from starload.llm.union_find import LINKS_SCHEMA, UnionFind, resolve_roots
from starload.operators.joins import lookup

# Smaller buckets skip the anchor pass: comparing them exhaustively is cheaper than shuffling their texts twice.
LARGE_BUCKET_THRESHOLD = 16
# Blocks compared with only a few probes are shrunk by up to this factor to increase parallelism.
BLOCK_SPLIT_FACTOR = 16
# Maximum number of 64-bit words in the broadcast bitmap that filters out unneeded texts before the shuffle.
BITMAP_WORDS = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking similar texts. ``shingles`` returns their 64-bit shingle hashes and counts."""

    shingles: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    threshold: float
    block_bytes: int

    def reached(
        self, intersection_sizes: np.ndarray, summed_sizes: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold using integer arithmetic, so a pair exactly at the threshold is linked."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_sizes * ratio.denominator
            >= (summed_sizes - intersection_sizes) * ratio.numerator
        )


def verify_candidates(
    buckets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the rows of ``texts`` that are in a bucket, replacing the text with the ``root`` of their cluster.

    The root is the cluster's smallest item. ``buckets`` (bucket, item) and ``texts`` (item, text, ...) must be
    materialized.
    """
    # Use an inner join because Spark would push a semi-join below the prefilter.
    bucketed_texts = _prefilter_texts(texts, buckets).join(
        buckets.select("item").distinct(), "item"
    )
    row_bytes = F.least(
        F.octet_length("text") + ROW_BYTES, F.lit(similarity.block_bytes)
    )
    candidates = stored(bucketed_texts.withColumn("bytes", row_bytes))
    anchor_roots = resolve_roots(
        stored(_find_links_in_groups(_group_by_anchor(buckets), candidates, similarity))
    )
    new_links = stored(
        _find_links_in_groups(
            _group_unresolved_buckets(buckets, anchor_roots), candidates, similarity
        )
    )
    roots = (
        anchor_roots
        if new_links.isEmpty()
        else resolve_roots(anchor_roots.unionByName(new_links))
    )
    with_roots = candidates.drop("text", "bytes").join(
        roots.withColumnRenamed("node", "item"), "item", "left"
    )
    return stored(with_roots.withColumn("root", F.coalesce("root", "item")))


def _prefilter_texts(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Keep a superset of the texts whose ``item`` is in ``items``. False positives grow as the bitmap saturates."""
    word = F.expr(f"pmod(xxhash64(item DIV 64), {BITMAP_WORDS}) AS word")
    bit = "int(item % 64)"
    bitmap = items.groupBy(word).agg(F.expr(f"bit_or(shiftleft(1L, {bit})) AS bits"))
    with_bits = texts.select("*", word).join(F.broadcast(bitmap), "word")
    return with_bits.filter(f"getbit(bits, {bit}) = 1").drop("word", "bits")


def _group_by_anchor(buckets: DataFrame) -> DataFrame:
    """Build one comparison group (``team``) per anchor, with the anchor as its only probe."""
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("item").alias("team"), F.count("*").alias("items")
    )
    anchors = stored(
        bucket_stats.filter(F.col("items") >= LARGE_BUCKET_THRESHOLD).drop("items")
    )
    assigned = (
        lookup(buckets, anchors, ["bucket"], "inner")
        .groupBy("item")
        .agg(F.min("team").alias("team"))
    )
    members = (
        assigned.filter("item != team")
        .select("team", F.explode(F.array("item", "team")).alias("item"))
        .distinct()
    )
    return members.withColumns(
        {"component": F.col("item"), "probe": F.col("item") == F.col("team")}
    )


def _group_unresolved_buckets(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Group multi-component buckets by their largest component. Items in the other components are the probes."""
    labelled = buckets.join(roots.withColumnRenamed("node", "item"), "item", "left")
    labelled = stored(
        labelled.select("bucket", "item", F.coalesce("root", "item").alias("component"))
    )
    component_sizes = labelled.groupBy("bucket", "component").count()
    largest = F.min_by("component", F.struct(-F.col("count"), "component"))
    bucket_stats = component_sizes.groupBy("bucket").agg(
        largest.alias("team"), F.count("*").alias("components")
    )
    members = lookup(
        labelled, bucket_stats.filter("components > 1"), ["bucket"], "inner"
    )
    return (
        members.select("team", "item", "component")
        .distinct()
        .withColumn("probe", F.expr("component != team"))
    )


def _find_links_in_groups(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links between components by comparing each probe with all members of its group.

    The first blocks of a group hold its probes. Each probe block forms a tile with every later block.
    """
    members = stored(groups.join(texts.select("item", "bytes"), "item"))
    probe = F.col("probe")
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    probe_bytes, other_bytes = (
        F.sum(F.when(side, F.col("bytes"))) for side in (probe, ~probe)
    )
    max_block_bytes = F.lit(similarity.block_bytes)
    other_block_bytes = F.least(
        F.greatest(probe_bytes, max_block_bytes / BLOCK_SPLIT_FACTOR), max_block_bytes
    )
    block_counts = members.groupBy("team").agg(
        F.ceil(probe_bytes / max_block_bytes).alias("probe_blocks"),
        F.least(F.ceil(other_bytes / other_block_bytes), F.count_if(~probe)).alias(
            "other_blocks"
        ),
    )
    item_hash = F.xxhash64("item")
    block = F.when(probe, F.pmod(item_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(item_hash, other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(probe, probe_blocks + other_blocks).otherwise(probe_blocks) - 1
    )
    with_blocks = lookup(members, block_counts, ["team"], "inner").withColumn(
        "block", block
    )
    with_texts = with_blocks.join(
        _prefilter_texts(texts.select("item", "text"), members), "item"
    )
    paired = with_texts.withColumn("partner", F.explode(partner_blocks)).filter(
        "partner != block"
    )
    tile = F.xxhash64(
        "team", F.least("block", "partner"), F.greatest("block", "partner")
    )
    tiles = paired.select(
        tile.alias("tile"),
        F.expr("block < partner").alias("probe"),
        "component",
        "text",
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", F.desc("probe")
    )
    return sorted_tiles.mapInArrow(
        partial(_compare_tiles, similarity=similarity), LINKS_SCHEMA
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Process sorted rows a few complete tiles at a time, buffering the last tile in case more of its rows follow."""
    pending = []
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], similarity.block_bytes):
            rows = pa.concat_batches([*pending, batch[row_slice]])
            tiles = rows["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
            pending = [rows[last_tile_start:]]
            if last_tile_start:
                yield _find_spanning_links(rows[:last_tile_start], similarity)
    for rows in pending:
        yield _find_spanning_links(rows, similarity)


def _find_spanning_links(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Compare each probe with the later rows of its tile, processing one probe per tile in each iteration.

    Skips pairs that are already connected and pairs that cannot reach the threshold. The upper bound on a pair's
    intersection is the number of shingles that either text shares with any other text in the tile.
    """
    tiles = rows["tile"].to_numpy()
    is_probe = rows["probe"].to_numpy(zero_copy_only=False)
    sizes, shared_ids, counts = _find_shared_shingles(
        *similarity.shingles(rows["text"]), tiles
    )
    starts = counts_to_offsets(counts)

    forest = UnionFind(rows["component"].to_numpy())
    marked_by = np.full(len(shared_ids), -1)
    pending = np.flatnonzero((counts > 0) & similarity.reached(counts, sizes + counts))
    while len(pending):
        is_tile_start = run_start_mask(tiles[pending])
        probes = pending[is_tile_start][np.cumsum(is_tile_start) - 1]
        follows_probe = ~is_tile_start & is_probe[probes]
        pending = pending[follows_probe]
        probes = probes[follows_probe]
        is_candidate = similarity.reached(
            np.minimum(counts[probes], counts[pending]), sizes[probes] + sizes[pending]
        )
        is_candidate &= forest.find(probes) != forest.find(pending)
        left = probes[is_candidate]
        right = pending[is_candidate]
        if len(left):
            active = left[run_start_mask(left)]
            marked_by[shared_ids[concat_ranges(starts[active], counts[active])]] = (
                np.repeat(active, counts[active])
            )
            in_both = marked_by[
                shared_ids[concat_ranges(starts[right], counts[right])]
            ] == np.repeat(left, counts[right])
            intersection_sizes = np.add.reduceat(
                in_both, counts_to_offsets(counts[right])[:-1], dtype=np.int64
            )
            is_match = similarity.reached(
                intersection_sizes, sizes[left] + sizes[right]
            )
            forest.union(left[is_match], right[is_match])
    return forest.links()


def _find_shared_shingles(
    shingles: np.ndarray, counts: np.ndarray, tiles: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's shingle set size, the dense ids of the shingles it shares within its tile, and their count.

    The row index is packed into the low bits of each hash, so a single sort is enough to find all three.
    """
    n_rows = len(counts)
    row_bits = len(counts).bit_length()
    tags = tiles.view(np.uint64) << row_bits | np.arange(n_rows, dtype=np.uint64)
    keys = np.sort(shingles << row_bits ^ np.repeat(tags, counts))
    keys = keys[run_start_mask(keys)]
    row_ids = (keys & 2**row_bits - 1).astype(np.min_scalar_type(n_rows))
    is_first = run_start_mask(keys >> row_bits)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    shared_row_ids = row_ids[is_shared]
    shingle_ids = np.cumsum(is_first[is_shared]) - 1
    ids_by_row = shingle_ids[np.argsort(shared_row_ids, kind="stable")]
    return (
        np.bincount(row_ids, minlength=n_rows),
        ids_by_row,
        np.bincount(shared_row_ids, minlength=n_rows),
    )
