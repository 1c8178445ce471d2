"""Whole-batch work on Arrow and NumPy arrays inside tasks.

A batch of sequences, such as the words of many texts, is one flat array together with the ``counts`` of
the sequences that follow each other in it.
"""

from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
# By bytes per integer, the shifts and multipliers of the finalizers of SplitMix64 and MurmurHash3.
FINALIZER_PARAMS = {
    8: (30, 0xBF58476D1CE4E5B9, 27, 0x94D049BB133111EB, 31),
    4: (16, 0x85EBCA6B, 13, 0xC2B2AE35, 16),
}

SPACE_BYTE = 0x20

# What a row costs besides its text, so that a slice of very many short texts is bounded too.
ROW_BYTES = 256

# Once it has freed a block this large, the C library reuses smaller ones instead of asking the system for new pages.
np.empty(2**24, np.uint8)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 32-bit or 64-bit integers, one to one."""
    first_shift, first_factor, second_shift, second_factor, last_shift = (
        FINALIZER_PARAMS[values.itemsize]
    )
    mixed = values >> first_shift
    mixed ^= values
    for factor, shift in ((first_factor, second_shift), (second_factor, last_shift)):
        mixed *= factor
        mixed ^= mixed >> shift
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each sequence starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each element, the number of its sequence."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binary values, and their offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def iter_text_slices(texts: pa.Array, most_bytes: int) -> Iterator[slice]:
    """Cut a batch between rows into at least one part. Without its last text, a part is below ``most_bytes``.

    After the last part, Arrow returns the memory that was freed, which a worker would otherwise hold on to for good.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    cuts = np.flatnonzero(run_start_mask(counts_to_offsets(sizes)[:-1] // most_bytes))[
        1:
    ].tolist()
    yield from (slice(start, stop) for start, stop in pairwise([0, *cuts, len(texts)]))
    pa.default_memory_pool().release_unused()


def build_normalization_table(separators: bytes) -> bytes:
    """The table for ``split_words`` that lower-cases A-Z and ends words at spaces and at the given ASCII bytes."""
    return bytes.maketrans(
        separators + ascii_uppercase.encode(),
        b" " * len(separators) + ascii_lowercase.encode(),
    )


def split_words(texts: pa.Array, folding: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts as UTF-8, and their counts."""
    data, offsets = flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(folding), np.uint8)
    inside = data != SPACE_BYTE
    after_gap = np.concatenate(([True], ~inside))
    after_gap[offsets] = True
    begins = inside & after_gap[:-1]
    letters = data[inside]
    words = to_binary_array(
        letters, np.append(np.flatnonzero(begins[inside]), len(letters))
    )
    return words, np.diff(np.searchsorted(np.flatnonzero(begins), offsets))


def hash_values(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def to_code_points(
    texts: pa.Array, kind: type = np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts plus one, so that none is zero, and their counts. The texts must be valid UTF-8."""
    data, offsets = flatten_bytes(texts)
    points = (
        np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4").astype(
            kind, copy=False
        )
        + 1
    )
    return (
        points,
        pc.utf8_length(
            to_binary_array(data, offsets).view(pa.large_string())
        ).to_numpy(),
    )


def shingle_hashes(
    units: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of every ``width`` consecutive non-zero units, in the type of those, and their counts.

    A shorter sequence is one shingle, and an empty one has none.
    """
    missing = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    if missing.any():
        units = np.insert(units, np.repeat(np.cumsum(counts), missing), 0)
    places = max(len(units) - width + 1, 0)
    rolled = units[:places].copy()
    for shift in range(1, width):
        rolled *= GOLDEN_GAMMA % 256**units.itemsize
        rolled += units[shift : shift + places]
    across_an_end = (
        np.cumsum(counts + missing)[counts > 0, None] - np.arange(1, width)
    ).ravel()
    inside = np.delete(rolled, across_an_end[across_an_end < places])
    return mix_bits(inside), np.maximum(counts + missing - width + 1, 0)


def distinct_per_sequence(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each sequence as a sorted set."""
    values = values.copy()
    owners = counts_to_parent_indices(counts)
    for start, stop in pairwise(counts_to_offsets(counts).tolist()):
        values[start:stop].sort()
    first = run_start_mask(values) | run_start_mask(owners)
    return values[first], np.bincount(owners[first], minlength=len(counts))
