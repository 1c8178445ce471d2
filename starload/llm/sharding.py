"""Weighted rendezvous hashing of records to shards, using only built-in Spark functions.

See Schindelhauer and Schomaker, "Weighted Distributed Hash Tables" (2005). For each key, every shard gets an
exponentially distributed score with a rate equal to its weight, and the lowest score wins. A score depends only on
the key and the shard, so adding, removing or reweighting a shard moves records only to or from that shard.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.constants import array_literal
from starload.llm.runtime import temp_column_name
from starload.operators.ranking import with_row_numbers


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the zero-based shard for ``key``. Shard i gets ``weights[i] / sum(weights)`` of the keys.

    A weight of 0 disables a shard. Keys are hashed as strings, so widening a numeric column does not change shards.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    key_str = key.cast("string")

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), key_str, shard), 12) + 0.5
        ) / float(2**52)
        return F.struct(
            F.when(weight > 0, -F.log(uniform) / weight).otherwise(math.inf),
            shard.alias("shard"),
        )

    return F.array_min(F.transform(array_literal(weights, "double"), score_shard))[
        "shard"
    ]


def assign_shards(
    df: DataFrame, key: str, weights: Sequence[float], seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its zero-based, contiguous ``slot`` within that shard.

    Slots are ordered by a hash of the key, giving each shard a stable pseudorandom order. They are numbered over
    range partitions, so no task has to process a whole shard. Null is treated like any other key. Rows with the same
    key share a shard and get consecutive slots. Only the key column is used, and empty input produces no rows.
    """
    # The input partition id lets a hot key be split across ranges. Unlike a generated row id, it is stable on retry.
    sort_keys = {
        "shard": rendezvous_shard(df[key], weights, seed),
        "draw": F.xxhash64(df[key].cast("string"), F.lit(seed)),
        "origin": F.spark_partition_id(),
    }
    nested = df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in sort_keys.items())
    )
    numbered = with_row_numbers(nested, list(sort_keys), "place", after=-1)
    shard_sizes = dict(numbered.groupBy("shard").count().collect())
    shard_offsets = accumulate(
        (shard_sizes.get(shard, 0) for shard in range(len(weights))), initial=0
    )
    slot = F.col("place") - F.get(array_literal(shard_offsets, "bigint"), "shard")

    shard_col = temp_column_name()
    slot_col = temp_column_name()
    flattened = numbered.select(
        "row.*", F.col("shard").alias(shard_col), slot.alias(slot_col)
    )
    return flattened.withColumns(
        {"shard": F.col(shard_col), "slot": F.col(slot_col)}
    ).drop(shard_col, slot_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files by name gives slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
