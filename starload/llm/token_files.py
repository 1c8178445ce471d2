"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map without copying.

The documents in a file are packed contiguously and split into fixed-length rows. Each row has

- ``input_ids``: a fixed-size list of unsigned 16-bit ids, or 32-bit ids for a larger vocabulary,
- ``attention_mask``: one boolean per token, false only for the padding in the file's last row,
- ``end_mask``: one boolean per token, true at the last token of a document,
- ``doc_ids``: the documents that end in the row.

A manifest, written last, lists the files and the offset of every record batch. Each task attempt writes to a
unique file name, so orphaned files from a lost executor are never listed or read.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.filesystem import escape_glob, qualify_path
from starload.llm.arrays import to_binary_array, to_list_array, iter_text_slices
from starload.llm.runtime import (
    create_file,
    repartition_by_file,
    open_file,
    ship_library,
    stored,
)
from starload.llm.tokens import ID_TYPE, SLICE_BYTES, get_encoder, broadcast_tokenizer
from starload.operators.ranking import with_running_sums

MANIFEST = "manifest"
TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 1024,
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to a new folder in ascending ``doc_id`` order.

    Returns the manifest: one row per file with ``path``, ``n_tokens``, ``n_sequences``, ``batch_offsets``, and the
    file's corpus-wide offsets ``first_token`` and ``first_sequence``.

    A null or empty text produces only ``end_id``, and a long text spans multiple rows. Null doc ids sort first.
    Rows with a duplicate ``doc_id`` are all written, ordered by text hash. Extra columns are ignored, and empty
    input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    # Use the input partition id as the last sort key so heavily duplicated rows can be split across ranges.
    keys = {
        "doc_id": F.col("doc_id").cast("long"),
        "text_hash": F.xxhash64("text"),
        "origin": F.spark_partition_id(),
    }
    sorted_df = (
        docs.select("doc_id", "text")
        .withColumns(keys)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    write_fn = partial(
        _write_range,
        folder,
        broadcast_tokenizer(spark, tokenizer_path),
        end_id,
        sequence_length,
    )
    files = sorted_df.select("doc_id", "text").mapInArrow(
        write_fn,
        "range long, name string, n_tokens long, n_sequences long, batch_offsets array<long>",
    )
    totals = with_running_sums(
        stored(files),
        ["range"],
        {"tokens": F.col("n_tokens"), "rows": F.col("n_sequences")},
    )
    manifest = totals.selectExpr(
        "name",
        "running_tokens - n_tokens AS first_token",
        "running_rows - n_sequences AS first_sequence",
        "n_tokens",
        "n_sequences",
        "batch_offsets",
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    folder = qualify_path(spark, folder)
    manifest = spark.read.parquet(escape_glob(f"{folder}/{MANIFEST}"))
    return manifest.withColumn("path", F.concat(F.lit(f"{folder}/"), "name")).drop(
        "name"
    )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and 32-bit binary ``ids``."""
    ship_library(spark)
    files = repartition_by_file(
        read_manifest(spark, folder).select("path", "first_token")
    )
    return files.mapInArrow(
        _read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in the file described by a manifest row. Does not require Spark."""

    def __init__(self, entry: Mapping):
        self._file = open_file(entry["path"])
        self._length = entry["n_sequences"]
        self._offsets = entry["batch_offsets"]
        self._schema = pa.ipc.open_stream(self._file).schema
        self._batch_rows = int(self._schema.metadata[b"rows_per_batch"])

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, number: int) -> dict[str, pa.Array]:
        """Return the columns of one row. On a mounted filesystem, these are zero-copy views of the memory map."""
        batch_index, row_index = divmod(range(self._length)[number], self._batch_rows)
        self._file.seek(self._offsets[batch_index])
        batch = pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self._schema)
        return {name: batch[name][row_index].values for name in self._schema.names}


class _SequenceWriter:
    """Appends documents to an Arrow stream. All record batches except the last have the same number of rows."""

    # Arrow end-of-stream marker: the continuation marker followed by a message length of zero.
    END_OF_STREAM = b"\xff\xff\xff\xff\x00\x00\x00\x00"

    def __init__(self, output: pa.NativeFile, id_type: type, length: int):
        self.token_count, self.batch_offsets = 0, []
        self._output = output
        self._length = length
        self._batch_rows = max(TOKENS_PER_BATCH // length, 1)
        self._ids = np.empty(0, id_type)
        self._is_end = np.empty(0, bool)
        self._doc_ids = pa.array([], pa.int64())
        fields = {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
            "attention_mask": pa.list_(pa.bool_(), length),
            "end_mask": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()),
        }
        self._schema = pa.schema(fields, {"rows_per_batch": str(self._batch_rows)})
        output.write(self._schema.serialize())

    def add(self, doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray) -> None:
        is_end = np.zeros(len(ids), bool)
        is_end[np.cumsum(token_counts) - 1] = True
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        self._is_end = np.concatenate([self._is_end, is_end])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        while len(self._ids) >= self._batch_rows * self._length:
            self._write_batch(self._batch_rows * self._length)

    def finish(self) -> None:
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._output.write(self.END_OF_STREAM)

    def _write_batch(self, n_tokens: int) -> None:
        unpadded = (
            self._ids[:n_tokens],
            np.ones(n_tokens, bool),
            self._is_end[:n_tokens],
        )
        ids, mask, is_end = (
            np.pad(values, (0, -n_tokens % self._length)) for values in unpadded
        )
        docs_per_row = is_end.reshape(-1, self._length).sum(axis=1)
        n_docs = int(docs_per_row.sum())
        columns = [
            pa.FixedSizeListArray.from_arrays(values, self._length)
            for values in (ids, mask, is_end)
        ]
        batch = pa.record_batch(
            [*columns, to_list_array(self._doc_ids[:n_docs], docs_per_row)],
            schema=self._schema,
        )
        self.batch_offsets.append(self._output.tell())
        self._output.write(batch.serialize())
        self.token_count += n_tokens
        self._ids, self._is_end, self._doc_ids = (
            self._ids[n_tokens:],
            self._is_end[n_tokens:],
            self._doc_ids[n_docs:],
        )


def _write_range(
    folder: str,
    definition: Broadcast,
    end_id: int,
    length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = get_encoder(definition.value)
    partition = TaskContext.get().partitionId()
    id_type = (
        np.uint16 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else np.uint32
    )
    name = f"tokens-{partition:06d}-{uuid.uuid4().hex}.arrows"
    with create_file(f"{folder}/{name}") as output:
        writer = _SequenceWriter(output, id_type, length)
        for batch in chain([first_batch], batches):
            for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                writer.add(
                    batch["doc_id"][row_slice],
                    *encoder.encode(batch["text"][row_slice], end_id),
                )
        writer.finish()
    sizes = {
        "n_tokens": writer.token_count,
        "n_sequences": -(-writer.token_count // length),
    }
    yield pa.RecordBatch.from_pylist(
        [
            {
                "range": partition,
                "name": name,
                **sizes,
                "batch_offsets": writer.batch_offsets,
            }
        ]
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(entry["path"]) as source:
            yield from _iter_documents(pa.ipc.open_stream(source), entry["first_token"])


def _iter_documents(
    stream: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    pending_ids = np.empty(0, ID_TYPE)
    for batch in stream:
        ends = (
            len(pending_ids)
            + 1
            + np.flatnonzero(batch["end_mask"].flatten().to_numpy(zero_copy_only=False))
        )
        ids = np.concatenate([pending_ids, batch["input_ids"].flatten().to_numpy()])
        offsets = np.append(0, ends)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets * ID_TYPE.itemsize).cast(
                    pa.binary()
                ),
            }
        )
        pending_ids = ids[offsets[-1] :]
        start = start + offsets[-1]
