"""Helpers for collecting Spark task metrics and generating sales data for resource usage tests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from starload.scratch import materialize
from tests.helpers import make_sale, sales


@dataclass
class UsageMetrics:
    shuffled_rows: int = 0
    written_rows: int = 0
    most_rows_read_by_a_task: int = 0


@contextmanager
def measure_usage(spark) -> Iterator[UsageMetrics]:
    """Collect task metrics for the Spark jobs run in the block. The metrics are populated on exit."""
    jvm_sc = spark.sparkContext._jsc.sc()
    usage = UsageMetrics()
    status_store = jvm_sc.statusStore()
    start_stage_id = _run_marker_stage(spark)
    yield usage
    for stage_id in range(start_stage_id + 1, _run_marker_stage(spark)):
        tasks = status_store.taskList(stage_id, 0, 10_000).iterator()
        while tasks.hasNext():
            if (metrics := tasks.next().taskMetrics()).isDefined():
                rows_read = metrics.get().inputMetrics().recordsRead()
                usage.shuffled_rows += (
                    metrics.get().shuffleWriteMetrics().recordsWritten()
                )
                usage.written_rows += metrics.get().outputMetrics().recordsWritten()
                usage.most_rows_read_by_a_task = max(
                    usage.most_rows_read_by_a_task, rows_read
                )


def generate_sales(spark, num_rows: int, **overrides: str):
    """Generate a single file of distinct sales with low-cardinality dimension keys.

    ``overrides`` maps column names to SQL expressions, which may reference the row's ``id``.
    """
    column_exprs = {
        "branch_id": "concat('B', id % 20)",
        "dealer_id": "concat('D', id % 19)",
        "date_id": "printf('DT%05d', 1 + id DIV 200)",
        "revenue": "id",
    } | overrides
    template_df = sales(spark, make_sale())
    df = spark.range(0, num_rows, 1, 1).crossJoin(template_df.hint("broadcast"))
    passthrough_columns = [
        column for column in template_df.columns if column not in column_exprs
    ]
    return materialize(
        df.selectExpr(
            *passthrough_columns,
            *(f"{expr} AS {column}" for column, expr in column_exprs.items()),
        )
    )


def _run_marker_stage(spark) -> int:
    """Run a single-stage job and return its stage ID after all pending listener events are processed."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    spark.range(1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = sc.statusTracker().getJobIdsForGroup(job_group_id)
    return max(sc.statusTracker().getJobInfo(job_id).stageIds)
