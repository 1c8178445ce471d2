"""Spark runtime helpers for shipping code to executors, materializing intermediate results and file I/O in tasks."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextvars import Context
from importlib.resources import files
from importlib.resources.abc import Traversable
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.filesystem import resolve_path
from starload.scratch import scratch_scope, new_scratch_path
from starload.session import PARQUET_OPTIONS, default_conf

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A Python worker uses many times its batch size in memory, outside the executor heap.
BATCH_BYTES = 2**23

# Intermediate data holds text and hashes, which do not benefit from dictionary encoding. It is always read in full,
# so column statistics would not enable data skipping.
INTERMEDIATE_WRITE_OPTIONS = PARQUET_OPTIONS | {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors so that Python workers can import it even where it is not installed."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, module in _iter_modules(files("starload"), "starload"):
                archive.writestr(name, module.read_bytes())
        # Executors that start later also fetch this file, so it must be outside any temporary scratch scope.
        filesystem, location = resolve_path(
            spark, Context().run(new_scratch_path, spark, "library") + ".zip"
        )
        output = filesystem.create(location)
        output.write(zip_buffer.getvalue())
        output.close()
        sc.addPyFile(location.toUri().toString())
        _shipped_app_ids.add(sc.applicationId)


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss, and clean up its shuffle files."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "step")
    with (
        default_conf(spark, SHUFFLE_CLEANUP_SETTING, "true"),
        default_conf(spark, BATCH_SIZE_SETTING, str(BATCH_BYTES)),
    ):
        df.write.options(**INTERMEDIATE_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate data that it wrote."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        return stored(compute(), path)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any column of the same name."""
    struct_col = temp_column_name()
    with_struct = df.withColumn(struct_col, struct)
    fields = with_struct.schema[struct_col].dataType.fieldNames()
    return with_struct.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def with_row_struct(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that keeps the input safe from name collisions. ``row.*`` unpacks it."""
    return df.select(F.struct("*").alias("row")).select(
        "row", *(f"row.{column}" for column in columns)
    )


def document_key() -> Column:
    """Return a join key that distinguishes documents with null or duplicate ids. Structs with null fields still join."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing into as many partitions as it has files."""
    return files_df.repartitionByRange(max(files_df.count(), 1), "path")


def create_file(path: str) -> pa.NativeFile:
    """Open a new file at a fully qualified path for writing from within a task."""
    filesystem, location = _resolve_filesystem(path)
    filesystem.create_dir(location.rpartition("/")[0])
    return filesystem.open_output_stream(location, compression=None, buffer_size=2**20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading. Local and mounted files are memory-mapped for zero-copy reads."""
    filesystem, location = _resolve_filesystem(path)
    return (
        pa.memory_map(location)
        if isinstance(filesystem, LocalFileSystem)
        else filesystem.open_input_file(location)
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop path to a PyArrow filesystem and path. Hadoop paths are unescaped and use ``s3a`` for S3."""
    if path.startswith(("file:", "/")):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _iter_modules(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
