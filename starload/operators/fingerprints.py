"""Content fingerprints for identifying delivered files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.parsing import is_data_line

LINES_PER_BLOCK = 65_536

# One 64-bit hash per seed. Three make the chance of an accidental collision negligible.
_SEEDS = (1, 2, 3)


def compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``data_lines`` and a ``fingerprint`` shared by files with the same lines in the same order.

    Each full line is hashed with its position, and the hashes are combined with XOR. XOR is
    order-independent, so a file of any size can be aggregated map-side.
    """
    hashes = [
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "place", "line_text")))
        for seed in _SEEDS
    ]
    by_file = _with_line_positions(lines).groupBy("file_name")
    return by_file.agg(
        F.count_if(is_data_line(lines)).alias("data_lines"),
        F.concat_ws("-", F.count("*"), *hashes).alias("fingerprint"),
    )


def _with_line_positions(lines: DataFrame) -> DataFrame:
    """Add ``place``, each line's 1-based position in its file. Lines are renumbered only if ``line_no`` has gaps."""
    gap_flags = lines.groupBy("file_name").agg(
        F.expr("min(line_no) != 1 OR max(line_no) != count(*)").alias("has_gaps")
    )
    if gap_flags.filter("has_gaps").isEmpty():
        return lines.withColumn("place", F.col("line_no"))

    with_block = lines.withColumn("block", F.expr(f"line_no DIV {LINES_PER_BLOCK}"))
    running_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = (
        with_block.groupBy("file_name", "block")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    position_in_block = F.row_number().over(
        Window.partitionBy("file_name", "block").orderBy("line_no")
    )
    return with_block.join(block_offsets, ["file_name", "block"]).withColumn(
        "place", F.col("before") + position_in_block
    )
