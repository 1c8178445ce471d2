"""Locality-sensitive hashing (LSH) by banding: texts whose signatures match on an entire band share a bucket.

Unrelated texts also collide by chance, increasingly so as the corpus grows. Each band key therefore carries a
fingerprint of its text, built from one bit per signature value (Li and König, "b-Bit Minwise Hashing", 2010), which
filters out most false positives before any text has to be fetched.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starload.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_bytes,
    mix_bits,
    counts_to_offsets,
    run_start_mask,
)
from starload.operators.sizing import get_shuffle_partitions

KEYS_PER_PARTITION = 2**19
HOT_KEY_THRESHOLD = 16
FINGERPRINT_BITS = 64

# Each row packs keys from one hash partition (``home``), within which a 32-bit tag identifies the bucket.
# Item IDs are stored as 16-bit offsets (``steps``) from ``base``.
_PACKED_KEYS_SCHEMA = "part int, home long, known boolean, base long, tags binary, steps binary, fingerprints binary"
_ITEM_OFFSET_RANGE = 2**16


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. ``tolerance`` is the maximum Hamming distance between two candidates' fingerprints."""

    bands: int
    rows: int
    tolerance: int = FINGERPRINT_BITS

    @classmethod
    def catching(cls, similarity: float, rows: int, max_miss_rate: float) -> "Banding":
        """Choose the fewest bands of ``rows`` values that meet ``max_miss_rate`` for pairs at exactly ``similarity``.

        The fingerprint filter may use only the false negative budget left over after banding.
        """
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        bands = (
            1
            if similarity == 1
            else math.ceil(math.log(max_miss_rate) / math.log1p(-(similarity**rows)))
        )
        miss_budget = max(max_miss_rate - (1 - similarity**rows) ** bands, 0)
        bits = min(bands * rows, FINGERPRINT_BITS)
        flip_prob = (1 - similarity) / 2
        distance_pmf = [
            math.comb(bits, flips)
            * flip_prob**flips
            * (1 - flip_prob) ** (bits - flips)
            for flips in range(bits + 1)
        ]
        return cls(
            bands,
            rows,
            next(
                limit
                for limit in range(bits + 1)
                if sum(distance_pmf[limit + 1 :]) <= miss_budget
            ),
        )

    @property
    def signature_length(self) -> int:
        return self.bands * self.rows

    def keys(self, signatures: np.ndarray) -> pa.Array:
        """Return one binary value per signature, holding its 64-bit band keys followed by its fingerprint."""
        values = signatures.reshape(len(signatures), self.rows, self.bands)
        keys = np.tile(
            mix_bits(np.arange(1, self.bands + 1, dtype=np.uint64)),
            (len(signatures), 1),
        )
        for row in range(self.rows):
            keys += values[:, row]
            keys *= GOLDEN_GAMMA
        packed = pa.py_buffer(
            np.column_stack([mix_bits(keys), fingerprints(signatures)]).tobytes()
        )
        return pa.Array.from_buffers(
            pa.binary(8 * (self.bands + 1)), len(keys), [None, packed]
        ).cast(pa.binary())


def fingerprints(signatures: np.ndarray) -> np.ndarray:
    """Return one fingerprint per signature by hashing each of its first ``FINGERPRINT_BITS`` values to a single bit."""
    values = signatures[:, :FINGERPRINT_BITS]
    odd_multipliers = mix_bits(~np.arange(values.shape[1], dtype=values.dtype)) | 1
    bits = np.zeros((len(values), FINGERPRINT_BITS), bool)
    bits[:, : values.shape[1]] = (
        values * odd_multipliers > np.iinfo(values.dtype).max // 2
    )
    return np.packbits(bits).view(np.uint64)


def find_candidate_buckets(
    items_df: DataFrame, keys_of: Callable[[pa.RecordBatch], pa.Array], banding: Banding
) -> DataFrame:
    """Return ``bucket`` and ``item`` rows for every bucket with more than one item.

    ``items_df`` must already be materialized. ``keys_of`` returns ``banding.keys`` for a batch of its rows.

    Almost all keys are singletons, so keys are shuffled as packed bytes and only collisions are expanded into rows.
    Each batch sends at most ``HOT_KEY_THRESHOLD`` items per bucket to that bucket's partition. Any overflow is already
    known to collide and is spread evenly, so a hot bucket is never collected in one task. Smaller buckets drop items
    with no similar fingerprint and use their minimum item as the bucket ID, which deduplicates the buckets that
    near-duplicates share across many bands.
    """
    num_tasks = get_shuffle_partitions(items_df)
    parts = num_tasks * max(
        math.ceil(items_df.count() * banding.bands / KEYS_PER_PARTITION / num_tasks), 1
    )
    packed_df = items_df.mapInArrow(
        partial(_partition_band_keys, keys_of=keys_of, parts=parts), _PACKED_KEYS_SCHEMA
    ).repartitionById(num_tasks, "part")

    def find_collisions(packed_keys: pa.Table) -> pa.Table:
        return _find_key_collisions(packed_keys, banding.tolerance)

    return (
        packed_df.groupBy("part")
        .applyInArrow(find_collisions, "bucket long, item long")
        .distinct()
    )


def _partition_band_keys(
    batches: Iterator[pa.RecordBatch], keys_of: Callable, parts: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = batch["item"].to_numpy()
        for start, stop in pairwise(
            [
                *np.flatnonzero(run_start_mask(items // _ITEM_OFFSET_RANGE)).tolist(),
                len(items),
            ]
        ):
            key_matrix = (
                flatten_bytes(keys_of(batch[start:stop]))[0]
                .view(np.uint64)
                .reshape(stop - start, -1)
            )
            yield _pack_band_keys(
                items[start:stop], key_matrix[:, :-1], key_matrix[:, -1], parts
            )


def _pack_band_keys(
    items: np.ndarray, band_keys: np.ndarray, item_fingerprints: np.ndarray, parts: int
) -> pa.RecordBatch:
    """Pack band keys by hash partition. Hot key overflow (``known``) is partitioned by item instead to avoid skew."""
    keys = band_keys.ravel()
    bands = band_keys.shape[1]
    partition_dtype = np.min_scalar_type(2 * parts)
    key_partitions = (keys % parts).astype(partition_dtype)
    is_overflow = _hot_key_mask(keys)
    item_partitions = np.repeat(
        (mix_bits(items.view(np.uint64)) % parts).astype(partition_dtype), bands
    )
    routing_keys = np.where(is_overflow, 2 * item_partitions + 1, 2 * key_partitions)
    order = np.lexsort((key_partitions, routing_keys))
    item_indices = order // bands
    starts = np.flatnonzero(
        run_start_mask(routing_keys[order]) | run_start_mask(key_partitions[order])
    )
    headers = {
        "part": routing_keys[order[starts]].astype(np.int32) // 2,
        "home": key_partitions[order[starts]].astype(np.int64),
        "known": is_overflow[order[starts]],
        "base": np.full(len(starts), items[0] - items[0] % _ITEM_OFFSET_RANGE),
    }
    payloads = {
        "tags": (keys >> 32).astype(np.uint32)[order],
        "steps": (items % _ITEM_OFFSET_RANGE).astype(np.uint16)[item_indices],
        "fingerprints": item_fingerprints.copy()[item_indices],
    }
    offsets = np.append(starts, len(keys))
    packed = {
        name: to_binary_array(values, values.itemsize * offsets).cast(pa.binary())
        for name, values in payloads.items()
    }
    return pa.record_batch(headers | packed)


def _hot_key_mask(keys: np.ndarray) -> np.ndarray:
    """Flag each key's occurrences beyond ``HOT_KEY_THRESHOLD``. Hot keys are rare, so only they are argsorted."""
    sorted_keys = np.sort(keys)
    hot_keys = sorted_keys[HOT_KEY_THRESHOLD:][
        sorted_keys[HOT_KEY_THRESHOLD:] == sorted_keys[:-HOT_KEY_THRESHOLD]
    ]
    indices = np.flatnonzero(
        pc.is_in(keys, pa.array(hot_keys)).to_numpy(zero_copy_only=False)
    )
    indices = indices[np.argsort(keys[indices], kind="stable")]
    is_overflow = np.zeros(len(keys), bool)
    is_overflow[indices[HOT_KEY_THRESHOLD:]] = (
        keys[indices[HOT_KEY_THRESHOLD:]] == keys[indices[:-HOT_KEY_THRESHOLD]]
    )
    return is_overflow


def _find_key_collisions(packed_keys: pa.Table, tolerance: int) -> pa.Table:
    tags, item_offsets, item_fingerprints = (
        flatten_bytes(packed_keys[name].combine_chunks())[0].view(dtype)
        for name, dtype in (
            ("tags", np.uint32),
            ("steps", np.uint16),
            ("fingerprints", np.uint64),
        )
    )
    counts = pc.binary_length(packed_keys["tags"]).to_numpy() // tags.itemsize
    is_overflow = np.repeat(packed_keys["known"].to_numpy(), counts)
    bucket_prefixes = tags.astype(np.int64) << 32

    def unpack_buckets_and_items(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.searchsorted(np.cumsum(counts), indices, "right")
        return (
            bucket_prefixes[indices] | packed_keys["home"].to_numpy()[rows],
            packed_keys["base"].to_numpy()[rows] + item_offsets[indices],
        )

    sorted_entries = np.sort(
        (bucket_prefixes | np.arange(len(bucket_prefixes)))[~is_overflow]
    )
    is_run_start = run_start_mask(sorted_entries >> 32)
    indices = sorted_entries[~(is_run_start & np.roll(is_run_start, -1))] % 2**32
    bucket_sizes = np.diff(
        np.flatnonzero(run_start_mask(tags[indices])), append=len(indices)
    )
    is_small = np.repeat(bucket_sizes < HOT_KEY_THRESHOLD, bucket_sizes)
    hot_buckets, hot_items = unpack_buckets_and_items(
        np.append(indices[~is_small], np.flatnonzero(is_overflow))
    )

    indices = indices[is_small]
    small_buckets, members = unpack_buckets_and_items(
        indices[
            _has_similar_fingerprint(
                tags[indices], item_fingerprints[indices], tolerance
            )
        ]
    )
    is_run_start = run_start_mask(small_buckets)
    min_items = np.minimum.reduceat(members, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    return pa.table(
        {
            "bucket": np.append(hot_buckets, min_items),
            "item": np.append(hot_items, members),
        }
    )


def _has_similar_fingerprint(
    buckets: np.ndarray, item_fingerprints: np.ndarray, tolerance: int
) -> np.ndarray:
    """Flag rows within ``tolerance`` bits of another fingerprint in their bucket. Expects small, contiguous buckets."""
    has_match = np.zeros(len(buckets), bool)
    for lag in range(1, HOT_KEY_THRESHOLD):
        is_similar = (buckets[lag:] == buckets[:-lag]) & (
            np.bitwise_count(item_fingerprints[lag:] ^ item_fingerprints[:-lag])
            <= tolerance
        )
        has_match[lag:] |= is_similar
        has_match[:-lag] |= is_similar
    return has_match
