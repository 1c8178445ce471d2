"""Global row numbers and running sums without moving all rows to a single partition.

Rows are range-partitioned. Each partition is computed by its own task and then offset by the totals of the
preceding partitions; only those totals, one per shuffle partition, are collected. The partitioned data is
materialized first, because Spark samples the range boundaries and they could differ on each evaluation.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.constants import array_literal
from starload.scratch import materialize

_RANGE_ID_COL = "_range"
_POSITION_COL = "_place"

# The lower 33 bits of monotonically_increasing_id are the zero-based row index within the partition.
_POSITION_IN_PARTITION_SQL = f"(monotonically_increasing_id() & {2**33 - 1}L) + 1"


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        sorted_df.withColumns(
            {
                _RANGE_ID_COL: F.spark_partition_id(),
                _POSITION_COL: F.expr(_POSITION_IN_PARTITION_SQL),
            }
        )
    )
    offset = F.lit(0)
    if len(partitioned.inputFiles()) > 1:
        offset, _ = _compute_range_offsets(partitioned, {"rows": F.lit(1)})["rows"]
    return partitioned.withColumn(
        output_col, offset + F.expr(f"{_POSITION_COL} + {after}")
    ).drop(_RANGE_ID_COL, _POSITION_COL)


def with_running_sums(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each integer amount. ``order_by`` must have no ties."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_ID_COL, F.spark_partition_id()
        )
    )
    running_window = (
        Window.partitionBy(_RANGE_ID_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_columns = {}
    for name, (offset, total) in _compute_range_offsets(partitioned, amounts).items():
        new_columns[f"running_{name}"] = offset + F.coalesce(
            F.sum(amounts[name]).over(running_window), F.lit(0)
        )
        new_columns[f"total_{name}"] = F.lit(total).cast("bigint")
    return partitioned.withColumns(new_columns).drop(_RANGE_ID_COL)


def _compute_range_offsets(
    partitioned: DataFrame, amounts: Mapping[str, Column]
) -> dict[str, tuple[Column, int]]:
    """For each amount, return a column with its sum over all preceding ranges, and its grand total."""
    range_sums = (
        partitioned.groupBy(_RANGE_ID_COL)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .collect()
    )
    range_count = max((row[_RANGE_ID_COL] for row in range_sums), default=0) + 1
    result = {}
    for name in amounts:
        sum_by_range = {row[_RANGE_ID_COL]: row[name] or 0 for row in range_sums}
        *offsets, total = accumulate(
            (sum_by_range.get(range_id, 0) for range_id in range(range_count)),
            initial=0,
        )
        result[name] = F.get(array_literal(offsets, "bigint"), _RANGE_ID_COL), total
    return result
