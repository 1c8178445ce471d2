"""Size estimates and other properties of a DataFrame, read from its query plan before execution.

PySpark has no public API for this, so all access to the JVM query plan is confined to this module.
"""

from contextlib import AbstractContextManager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame

from starload.session import temporary_conf

# Inputs in this size range benefit from several tasks, but may have fewer Parquet row groups than there are cores.
LEAST_SPREAD_BYTES = 2**19
MOST_SPREAD_BYTES_PER_CORE = 2**24

# A join's hash table cannot spill. Estimates are compressed file sizes, so this can take 100 MB of memory.
MOST_HASHED_BYTES_PER_TASK = 2**22

# Rows take up to twenty times their compressed size in a task that sorts or aggregates them.
HELD_BYTES_PER_TASK = 2**24

# Spark reports the maximum possible size when the actual size is unknown.
_UNKNOWN_BYTES = 2**62

_SCAN_STEPS = frozenset(
    {
        "LogicalRelation",
        "LocalRelation",
        "Range",
        "Project",
        "Filter",
        "Generate",
        "Union",
    }
)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for stored data but far too high after a join."""
    return _get_plan_size_bytes(rows._jdf.queryExecution().optimizedPlan())


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total estimated size of the DataFrame's source tables."""
    return sum(
        map(
            _get_plan_size_bytes,
            _seq_to_list(rows._jdf.queryExecution().analyzed().collectLeaves()),
        )
    )


def estimate_required_partitions(rows: DataFrame, growth_factor: int = 1) -> int:
    """Estimate the shuffle partitions needed to sort or aggregate ``growth_factor`` times the input in memory."""
    input_bytes = estimate_input_bytes(rows)
    return max(
        get_shuffle_partitions(rows),
        (
            input_bytes * growth_factor // HELD_BYTES_PER_TASK + 1
            if input_bytes < _UNKNOWN_BYTES
            else 1
        ),
    )


def use_small_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager for jobs whose tasks buffer all their input, such as sorts or high-cardinality groupings.

    It lowers the file split size and raises the initial shuffle partition count, so more input produces more tasks
    rather than larger ones. Settings that already give small enough partitions are left unchanged.
    """
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    overrides = {}
    if conf.filesMaxPartitionBytes() > HELD_BYTES_PER_TASK:
        overrides["spark.sql.files.maxPartitionBytes"] = HELD_BYTES_PER_TASK
    if (
        not rows.isStreaming
        and (num_partitions := estimate_required_partitions(rows))
        > conf.numShufflePartitions()
    ):
        overrides["spark.sql.shuffle.partitions"] = num_partitions
        overrides["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            num_partitions
        )
    return temporary_conf(rows.sparkSession, overrides)


def fits_broadcast(table: DataFrame) -> bool:
    """The check that Spark's planner makes: estimated size against ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= threshold


def fits_shuffled_hash(table: DataFrame) -> bool:
    """Return whether each shuffle partition of the table fits in memory, assuming an even distribution."""
    return (
        estimate_size_bytes(table)
        <= get_shuffle_partitions(table) * MOST_HASHED_BYTES_PER_TASK
    )


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the rows come directly from files or literals, and therefore have a deterministic order."""
    stack = [rows._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() not in _SCAN_STEPS:
            return False
        stack += _seq_to_list(node.children())
    return True


def repartition_if_small(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are left unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        LEAST_SPREAD_BYTES
        <= estimate_input_bytes(rows)
        <= cores * MOST_SPREAD_BYTES_PER_CORE
    ):
        return rows.repartition(cores, *partition_cols)
    return rows


def _get_plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _seq_to_list(seq: JavaObject) -> list[JavaObject]:
    return [seq.apply(index) for index in range(seq.size())]
