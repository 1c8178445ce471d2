"""Spark tuning settings for the jobs. None of them affects results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These can only be set at session startup. A load builds a few hundred query plans, the same ones for every batch.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A slice is often written by only a few tasks. Small row groups let the next step read it with higher parallelism.
# Size statistics slow down every write, and Spark never reads them.
PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": 2**24,
    "parquet.size.statistics.enabled": False,
}


@contextmanager
def default_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set config ``name`` to ``value`` inside the block, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def temporary_conf(spark: SparkSession, values: Mapping[str, int]) -> Iterator[None]:
    """Override session config values inside the block and restore the originals on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
