"""Tokenize texts with a ``tokenizers`` file, caching the token ids of each distinct word.

Byte-level BPE never merges across pre-tokenizer boundaries, and words repeat throughout a corpus. Texts are
therefore split into parts at those boundaries, the library encodes only the parts missing from the worker's
cache, and the ids are concatenated. This is several times cheaper and produces identical ids.
"""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    iter_text_slices,
)
from starload.llm.runtime import ship_library

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 10 * 2**20
MOST_REMEMBERED_BYTES = 2**26
PARTS_PER_CALL = 256

# Splitting is enabled for a tokenizer only if it leaves the token ids of this sample text unchanged.
PROBE = "It's 10.5 km,\nsaid ΟΔΟΣ  (né\u00a0e\u0301).\n\n\tx = y;  \n 東京, ok... "

_UNSURE, _SPACE, _LINE_FEED, _VISIBLE, _STOP, _ALPHANUMERIC = range(6)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors for use with ``get_encoder``."""
    ship_library(spark)
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def token_ids(
    spark: SparkSession, text: Column | str, tokenizer_path: str, end_id: int
) -> Column:
    """Return a text's token ids plus ``end_id`` as little-endian uint32 binary. Null is treated as empty text."""
    definition = broadcast_tokenizer(spark, tokenizer_path)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = get_encoder(definition.value)
        encoded = (
            encoder.encode(texts[row_slice], end_id)
            for row_slice in iter_text_slices(texts, SLICE_BYTES)
        )
        packed = [
            to_binary_array(ids, counts_to_offsets(counts) * ID_TYPE.itemsize)
            for ids, counts in encoded
        ]
        return pa.concat_arrays(packed).cast(pa.binary())

    return encode.asNondeterministic()(text)


class Encoder:
    """Tokenizer wrapper with a size-bounded cache of encoded text parts."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._parts = self._part_ids = pa.array([], pa.large_binary())
        self.cuts_texts = True
        sample = PROBE + " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        split_ids, _ = self.encode(pa.array([sample]), 0)
        self.cuts_texts = (
            split_ids[:-1].tolist()
            == self._tokenizer.encode(sample, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids, with ``end_id`` after each text, and per-text counts. Adds no special tokens."""
        data, offsets = flatten_bytes(texts)
        is_split = (
            _find_safe_split_points(data)
            if self.cuts_texts
            else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        id_bytes, part_offsets = flatten_bytes(
            self._ids_of(to_binary_array(data, split_points))
        )
        text_offsets = (
            part_offsets[np.searchsorted(split_points, offsets)] // ID_TYPE.itemsize
        )
        return (
            np.insert(id_bytes.view(ID_TYPE), text_offsets[1:], end_id),
            np.diff(text_offsets) + 1,
        )

    def _ids_of(self, parts: pa.Array) -> pa.Array:
        """Return each part's token ids. Builds the hash table on the input, not the larger cache, to keep it small."""
        encoded = parts.dictionary_encode()
        matches = pc.index_in(self._parts, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_parts = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._parts) + np.arange(len(new_parts))

        batches = (
            new_parts[start : start + PARTS_PER_CALL]
            for start in range(0, len(new_parts), PARTS_PER_CALL)
        )
        cached_ids = pa.concat_arrays([self._part_ids, *map(self._encode_new, batches)])
        self._parts, self._part_ids = (
            pa.concat_arrays([self._parts, new_parts]),
            cached_ids,
        )
        if self._parts.nbytes + cached_ids.nbytes > MOST_REMEMBERED_BYTES:
            self._parts, self._part_ids = encoded.dictionary, cached_ids.take(
                cache_indices
            )
        return cached_ids.take(cache_indices[encoded.indices.to_numpy()])

    def _encode_new(self, parts: pa.Array) -> pa.Array:
        texts = [
            part.decode(errors="replace")
            for part in parts.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return to_binary_array(
            np.array(encoding.ids, ID_TYPE),
            counts_to_offsets(counts) * ID_TYPE.itemsize,
        )


@lru_cache(maxsize=1)
def get_encoder(definition: bytes) -> Encoder:
    """Return this worker's cached encoder, which is reused across tasks."""
    return Encoder(definition)


def _classify_byte(byte: int) -> int:
    """Classify a UTF-8 byte. All non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3."""
    char = bytes([byte])
    if char.isalnum():
        return _ALPHANUMERIC
    if char in b".,;:!?":
        return _STOP
    if char in b" \n":
        return _SPACE if char == b" " else _LINE_FEED
    return _UNSURE if byte < 0x20 or char in b"\xc2\xe1\xe2\xe3" else _VISIBLE


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points, with one entry before each byte and one for the end of the text.

    A split is safe where whitespace begins, where punctuation follows a letter or digit, and after a lone line feed.
    """
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_unambiguous = classes != _UNSURE
    is_visible = classes >= _VISIBLE
    is_visible[1:] &= is_unambiguous[:-1]
    is_visible[2:] &= is_unambiguous[:-2]
    is_line_feed = classes == _LINE_FEED
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_visible[:-1] & (is_line_feed | (classes == _SPACE))[1:]
    is_split[1:-1] |= (classes[:-1] == _ALPHANUMERIC) & (classes[1:] == _STOP)
    is_split[2:-1] |= is_visible[:-2] & is_line_feed[1:-1] & is_visible[2:]
    return is_split
