"""Helpers for reading incoming files as a stream and processing them in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starload.filesystem import is_file
from starload.schema import Schema, to_ddl
from starload.scratch import scratch_scope
from starload.session import default_conf
from starload.sources.warehouse import Warehouse

FILES_PER_BATCH = 10_000

# Late data is never dropped, so streaming state grows without bound and must be stored on disk.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving under a directory, or a single Parquet file, with an explicit schema."""
    if is_file(spark, path):
        # The file source accepts only directories and glob patterns.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    return _create_stream_reader(spark, schema, files_per_batch).parquet(path)


def read_path_stream(
    spark: SparkSession, directory: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each file arriving under a directory, without opening the files."""
    schema = {
        "path": "string",
        "modificationTime": "timestamp",
        "length": "bigint",
        "content": "binary",
    }
    return (
        _create_stream_reader(spark, schema, files_per_batch)
        .format("binaryFile")
        .load(directory)
        .select("path")
    )


def drain(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
) -> None:
    """Process all data that has arrived since the stream ``name`` last ran with ``write_batch``, then return.

    ``write_batch`` receives the new or updated rows and a batch name. After an interruption, the last
    batch is replayed with the same rows and name, so ``write_batch`` must be idempotent.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_batch(batch_df, f"{name}-{batch_id}")

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with default_conf(
        spark, "spark.sql.streaming.stateStore.providerClass", _ROCKSDB_PROVIDER
    ):
        query = writer.option(
            "checkpointLocation", f"{warehouse.root}/streams/{name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _create_stream_reader(
    spark: SparkSession, schema: Schema, files_per_batch: int
) -> DataStreamReader:
    # With the default maxFileAge, Spark silently skips files moved in more than a week after they were written.
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(to_ddl(schema)).options(**options)
