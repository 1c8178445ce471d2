"""Skew-resistant joins for data in which one key, or duplicates of one row, make up a large share of the rows."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from starload.functions.constants import null_safe_isin
from starload.functions.text import hash_prefixed_keys
from starload.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    fits_shuffled_hash,
    is_plain_scan,
    get_shuffle_partitions,
)
from starload.scratch import materialize

# A key is hot if it holds at least a quarter of an average partition's rows and at least this fraction of all rows.
# At most 1 / LEAST_HOT_SHARE keys can be hot; milder skew is left to adaptive query execution.
LEAST_HOT_SHARE = 0.001
# Hot keys are salted finely enough that this many salt buckets add up to one average partition.
PIECES_PER_TASK = 8

# Approximate sample size needed to detect keys at the minimum hot share; a higher threshold needs a smaller sample.
# The sampling fraction has a lower bound in case the size estimate is wrong.
# Sampling only affects how rows are partitioned; every row is still joined.
SAMPLE_BYTES = 2**20
LEAST_SAMPLE_SHARE = 0.0001

MOST_LISTED_VALUES = 10_000

# The Bloom filter has one 64-bit word per this many keys, up to 16 MB. Overfilling it only adds false positives.
KEYS_PER_SIEVE_WORD = 8
MOST_SIEVE_WORDS = 2**21

_SERIAL = "_serial"
_SALT = "_salt"
_ENTRY = "_entry"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has few rows per key.

    A table within the session's broadcast threshold is left for Spark to broadcast. A larger one uses a
    shuffle join in which hot keys are salted and their table rows are replicated for every salt.
    If each partition of the table fits in memory, a shuffled hash join is used to avoid sorting the rows.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Detecting hot keys costs one pass
    over the join keys, so ``rows`` should be cheap to recompute.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    return _join_sequentially(
        rows, {tuple(on): table}, how, "<=>" if nulls_match else "="
    )


def lookup_each(rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run a left ``lookup`` against each table in turn. ``tables`` is keyed by join column. No join is recomputed."""
    return _join_sequentially(
        rows, {(column,): table for column, table in tables.items()}, "left", "="
    )


def sparse_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a null-safe ``lookup`` optimized for the case where few rows match. Both sides are read twice.

    A Bloom filter of the table's keys is broadcast, and only the rows that pass it are shuffled and joined.
    """
    if fits_broadcast(table):
        return lookup(rows, table, on, how, nulls_match=True)
    if rows.select(*on).dtypes != table.select(*on).dtypes:
        raise ValueError(
            f"The join columns {list(on)} must have the same types on both sides."
        )
    key_hash = _key_hash(on)
    num_words = min(table.count() // KEYS_PER_SIEVE_WORD + 1, MOST_SIEVE_WORDS)
    word_index = F.expr(f"pmod(shiftright({key_hash}, 18), {num_words})")
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = materialize(
        table.groupBy(word_index.alias("_word")).agg(
            F.expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.expr(f"(({bit_mask}) & ~coalesce(_bits, 0L)) = 0")
    joined = lookup(
        materialize(probed.filter(may_match).select(*rows.columns)),
        table,
        on,
        how,
        nulls_match=True,
    )
    if how in ("inner", "left_semi"):
        return joined
    return union_all([joined, probed.filter(~may_match).select(*rows.columns)])


def lookup_as_of(
    rows: DataFrame, tables: Mapping[str, DataFrame], time_col: str
) -> DataFrame:
    """As-of version of ``lookup_each``: join each row to its key's latest entry at or before its ``time_col``.

    Each table must have at most one entry per key and time; null times sort first. Rows and entries are
    sorted together, so the cost per row does not grow with history length. Hot keys are salted as in ``lookup``.
    """
    hot_shares_per_table = _find_hot_key_shares(
        rows, [_key_hash([column]) for column in tables]
    )
    joined = _with_row_ids(rows) if any(hot_shares_per_table) else rows
    for (column, table), hot_shares in zip(
        tables.items(), hot_shares_per_table, strict=True
    ):
        left_columns, on = joined.columns, [column]
        entry = F.struct(*table.drop(column, time_col).columns).alias(_ENTRY)
        entries = table.filter(F.isnotnull(column)).select(column, time_col, entry)
        if hot_shares:
            joined, entries = _salt_hot_keys(joined, entries, _key_hash(on), hot_shares)
            on = [column, _SALT]
        as_of_window = (
            Window.partitionBy(*on)
            .orderBy(time_col, F.isnull(_ENTRY))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        combined = union_all([joined, entries]).withColumn(
            "_last", F.last(_ENTRY, ignorenulls=True).over(as_of_window)
        )
        joined = combined.filter(F.isnull(_ENTRY)).select(*left_columns, "_last.*")
    return joined.drop(_SERIAL)


def merge_join(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full outer join possibly skewed ``rows`` to a ``table`` with unique keys, shuffling each side once.

    Join keys must not be null, but may be structs with null fields. ``known`` is true if the key occurs in
    ``rows``, and ``leading`` flags one output row per key. Hot keys are salted as in ``lookup``, so replicas of
    their table row may also appear unmatched; those are still flagged as ``known``.
    """
    serialized_key = f"to_json(struct({', '.join(on)}))"
    (hot_shares,) = _find_hot_key_shares(rows, [serialized_key])
    left = rows.withColumn("known", F.lit(True))
    right = table
    is_known = F.isnotnull("known")
    is_first_salt = F.lit(True)
    if hot_shares:
        left, right = _salt_hot_keys(
            _with_row_ids(left), right, serialized_key, hot_shares
        )
        on = [*on, _SALT]
        is_known = is_known | null_safe_isin(serialized_key, hot_shares)
        is_first_salt = F.col(_SALT) == 0
    left = left.withColumn(
        "leading", F.row_number().over(Window.partitionBy(*on).orderBy(*on)) == 1
    )
    flags = {
        "known": is_known,
        "leading": is_first_salt & F.coalesce("leading", F.lit(True)),
    }
    return left.join(right, list(on), "full").withColumns(flags).drop(_SALT, _SERIAL)


def replace_by_key(
    stored: DataFrame, replacements: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the replacements plus the stored rows whose keys they do not match. Key comparison is null-safe."""
    return lookup(
        stored, replacements.select(*keys), keys, "left_anti", nulls_match=True
    ).unionByName(replacements)


def collect_distinct_if_small(rows: DataFrame) -> list[Row] | None:
    """Collect the distinct rows, such as a slice's dates, or return ``None`` if they exceed ``MOST_LISTED_VALUES``.

    Unlike a join, filtering on the collected values allows partition pruning and row group skipping.
    """
    distinct_rows = rows.distinct().take(MOST_LISTED_VALUES + 1)
    return distinct_rows if len(distinct_rows) <= MOST_LISTED_VALUES else None


def _join_sequentially(
    rows: DataFrame,
    tables: Mapping[tuple[str, ...], DataFrame],
    how: str,
    equality_op: str,
) -> DataFrame:
    shuffle_keys = [on for on, table in tables.items() if not fits_broadcast(table)]
    hot_shares_by_key = dict(
        zip(
            shuffle_keys,
            _find_hot_key_shares(rows, [_key_hash(on) for on in shuffle_keys]),
            strict=True,
        )
    )
    joined = _with_row_ids(rows) if any(hot_shares_by_key.values()) else rows
    for on, table in tables.items():
        right, join_columns = table, on
        if hot_shares_by_key.get(on):
            if joined.select(*on).dtypes != table.select(*on).dtypes:
                raise ValueError(
                    f"The join columns {list(on)} must have the same types on both sides."
                )
            joined, right = _salt_hot_keys(
                joined, table, _key_hash(on), hot_shares_by_key[on]
            )
            join_columns = (*on, _SALT)
        if on in hot_shares_by_key and fits_shuffled_hash(table):
            right = right.hint("shuffle_hash")
        aliases = {column: f"_partner_{column}" for column in join_columns}
        condition = F.expr(
            " AND ".join(
                f"{column} {equality_op} {aliases[column]}" for column in join_columns
            )
        )
        joined = joined.join(right.withColumnsRenamed(aliases), condition, how).drop(
            _SALT, *aliases.values()
        )
    return joined.drop(_SERIAL)


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)})"


def _find_hot_key_shares(
    rows: DataFrame, keys: Sequence[str]
) -> list[dict[int | str, float]]:
    """For each key (a non-null SQL expression), map its hot values to their share of rows. Uses a single pass."""
    if not keys:
        return []
    hot_threshold = max(0.25 / get_shuffle_partitions(rows), LEAST_HOT_SHARE)
    key_bytes = max(estimate_size_bytes(rows.selectExpr(*keys)), 1)
    sample_fraction = min(
        max(
            SAMPLE_BYTES * LEAST_HOT_SHARE / hot_threshold / key_bytes,
            LEAST_SAMPLE_SHARE,
        ),
        1.0,
    )
    sampled_keys = rows.sample(sample_fraction, seed=0).selectExpr(
        f"posexplode(array({', '.join(keys)})) AS (key, value)"
    )
    counts_with_total = sampled_keys.groupingSets(
        [["key", "value"], []], "key", "value"
    ).count()
    top_counts = counts_with_total.orderBy(F.desc("count")).take(
        len(keys) * int(1 / hot_threshold) + 1
    )
    total = max((count for *_, count in top_counts), default=0) / len(keys)
    hot_counts = [row for row in top_counts if row["count"] >= hot_threshold * total]
    return [
        {value: count / total for key, value, count in hot_counts if key == index}
        for index in range(len(keys))
    ]


def _with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a unique row id so that even duplicate rows can be salted into different partitions.

    A retried task must assign every row to the same partition, or rows would be lost or duplicated.
    File scans have a deterministic order; shuffled rows do not, so they are sorted first.
    """
    ordered = (
        rows
        if is_plain_scan(rows)
        else rows.sortWithinPartitions(*hash_prefixed_keys(*rows.columns))
    )
    return ordered.withColumn(_SERIAL, F.monotonically_increasing_id())


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, key: str, hot_shares: Mapping[int | str, float]
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each row of a hot key, and replicate that key's table rows for every salt."""
    num_salts = math.ceil(
        max(hot_shares.values()) * get_shuffle_partitions(rows) * PIECES_PER_TASK
    )
    salts_for_key = F.when(null_safe_isin(key, hot_shares), num_salts).otherwise(1)
    row_salt = F.pmod(F.hash(_SERIAL), salts_for_key)
    all_salts = F.explode(F.sequence(F.lit(0), salts_for_key - 1))
    return rows.withColumn(_SALT, row_salt), table.withColumn(_SALT, all_salts)
