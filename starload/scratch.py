"""Materialize intermediate results on shared storage so that they survive executor loss.

Each application writes to its own randomly named directory under ``spark.checkpoint.dir``. This
module creates the directory, which is deleted when the application exits. The setting is optional
only in local mode, where all tasks run on one machine.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starload.filesystem import COMMIT_MARKER_OPTION, qualify_path, resolve_path
from starload.session import PARQUET_OPTIONS

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_lock = threading.Lock()
_application_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "disposable_folder", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_scoped_scratch_dir.get() or _get_application_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``spark`` session if given.

    This truncates the lineage. Unlike a checkpoint, it also enables column pruning downstream
    and gives the optimizer accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(**PARQUET_OPTIONS).option(COMMIT_MARKER_OPTION, False).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so that long-running streams do not accumulate scratch files."""
    scope_dir = new_scratch_path(spark, "batch")
    token = _scoped_scratch_dir.set(scope_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        filesystem, hadoop_path = resolve_path(spark, scope_dir)
        filesystem.delete(hadoop_path, True)


def _get_application_dir(spark: SparkSession) -> str:
    with _lock:
        shared_dir = _get_shared_dir(spark)
        cache_key = (spark.sparkContext.applicationId, shared_dir)
        if cache_key not in _application_dirs:
            application_dir = qualify_path(
                spark, f"{shared_dir}/starload-{uuid.uuid4().hex}"
            )
            filesystem, hadoop_path = resolve_path(spark, application_dir)
            filesystem.mkdirs(hadoop_path)
            filesystem.deleteOnExit(hadoop_path)
            _application_dirs[cache_key] = application_dir
        return _application_dirs[cache_key]


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every machine of the cluster can reach."
        )
    return f"file:{tempfile.gettempdir()}"
