"""File system helpers built on the Hadoop FileSystem API, so they work on any path that Spark can read."""

import re
from contextlib import closing
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"
COMMIT_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_folder(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to this exact folder completed, based on its commit marker."""
    return is_file(spark, f"{folder}/{COMMIT_MARKER}")


def list_name_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the entry names that start with ``prefix``, with the prefix removed. Empty if the folder is missing."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating its parent folder if needed. Fails if the file already exists."""
    filesystem, hadoop_path = resolve_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as output_stream:
        output_stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it is missing."""
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.isFile(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as input_stream:
        return input_stream.readAllBytes().decode()


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
