"""Approximate maximum inner product search using multi-index hashing of learned binary codes.

See Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing" (2012). Vectors are mean-centred before encoding, which preserves their ranking by inner
product with any query.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.arrays import counts_to_offsets, concat_ranges
from starload.llm.runtime import ship_library, stored

CODE_BITS = 64
TABLE_BITS = 16
ROTATION_ITERATIONS = 30
RADIUS_STEP = 4
ANGLE_STEPS = 512
# Score candidates in batches so that their vectors stay in the CPU cache.
SCORING_BATCH_SIZE = 512


@dataclass(frozen=True)
class Coder:
    """Encodes vectors as binary codes, using the signs of ``CODE_BITS`` learned projections."""

    mean: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "Coder":
        """Run PCA on the sample, then learn a rotation that minimizes the quantization error (ITQ)."""
        mean = sample.sum(axis=0) / max(len(sample), 1)
        centred = sample - mean
        normalized = centred / np.maximum(
            np.linalg.norm(centred, axis=1, keepdims=True), np.finfo(float).tiny
        )
        components = np.linalg.eigh(normalized.T @ normalized).eigenvectors[
            :, -CODE_BITS:
        ]
        projected = normalized @ components
        rotation = np.linalg.qr(
            np.random.default_rng(0).standard_normal((CODE_BITS, CODE_BITS))
        ).Q[: components.shape[1]]
        for _ in range(ROTATION_ITERATIONS):
            u, _, vh = np.linalg.svd(
                projected.T @ np.sign(projected @ rotation), full_matrices=False
            )
            rotation = u @ vh
        return cls(mean, components @ rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return (
            np.packbits(vectors @ self.projection > 0, axis=1).view(np.uint64).ravel()
        )


@dataclass(frozen=True)
class VectorIndex:
    """The materialized ``rows`` (vec_id, embedding, code) of all valid vectors, and their encoder."""

    rows: DataFrame
    coder: Coder


class MultiIndex:
    """A Hamming-space index with one hash table per code substring of about log2(rows) bits.

    By the pigeonhole principle, a code within radius r of another differs from it in at most (r - i) // m bits of
    substring i, for one of its m substrings. Probing those buckets therefore finds every such code.
    """

    def __init__(self, codes: np.ndarray):
        substrings = np.array_split(
            np.arange(CODE_BITS),
            math.ceil(CODE_BITS / min(max(len(codes).bit_length(), 8), TABLE_BITS)),
        )
        self._codes = codes
        self._shifts = np.array([bits[0] for bits in substrings], np.uint64)
        self._masks = np.array([2 ** len(bits) - 1 for bits in substrings], np.uint64)

        # All tables share one array. The high bits of a bucket id identify its table.
        buckets = (
            self._substrings(codes[:, None]) | np.arange(len(substrings)) << TABLE_BITS
        ).ravel()
        self._sizes = np.bincount(buckets, minlength=len(substrings) << TABLE_BITS)
        self._starts = counts_to_offsets(self._sizes)
        self._rows = np.argsort(buckets) // len(substrings)

        # A probe is an XOR mask for one substring. Probes are sorted by the minimum radius that requires them.
        probes = np.concatenate(
            [
                np.arange(2 ** len(bits)) | n << TABLE_BITS
                for n, bits in enumerate(substrings)
            ]
        )
        radii = np.bitwise_count(probes % 2**TABLE_BITS).astype(int) * len(
            substrings
        ) + (probes >> TABLE_BITS)
        self._probes = probes[np.argsort(radii, kind="stable")]
        self._probes_before = counts_to_offsets(np.bincount(radii))

    def around(self, code: np.uint64) -> Callable[[int], np.ndarray]:
        """Return a search function that takes increasing radii and returns the indices of codes newly in range."""
        query_substrings, distances, searched_radius = (
            self._substrings(code),
            np.full(len(self._codes), -1, np.int8),
            -1,
        )

        def expand_search(radius: int) -> np.ndarray:
            nonlocal searched_radius
            probes = self._probes[
                self._probes_before[searched_radius + 1] : self._probes_before[
                    radius + 1
                ]
            ]
            buckets = probes ^ query_substrings.take(probes >> TABLE_BITS)
            candidates = self._rows.take(
                concat_ranges(self._starts.take(buckets), self._sizes.take(buckets))
            )
            distances[candidates] = np.bitwise_count(
                self._codes.take(candidates) ^ code
            ).view(np.int8)
            previous_radius, searched_radius = searched_radius, radius
            return np.flatnonzero((distances > previous_radius) & (distances <= radius))

        return expand_search

    def _substrings(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> self._shifts & self._masks).astype(np.int64)


def build_index(vectors: DataFrame, sample_rows: int = 10_000) -> VectorIndex:
    """Encode ``vectors`` (vec_id, embedding) into an index, fitting the encoder on at most ``sample_rows`` rows.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. Extra columns are ignored, and empty input produces an empty index.
    """
    ship_library(vectors.sparkSession)
    valid_df = stored(_get_valid_vectors(vectors))
    dimensions = valid_df.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = valid_df.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()
    coder = Coder.fit(_to_matrix(sample["embedding"], dimensions))

    @F.arrow_udf("long")
    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            coder.codes(_to_matrix(embeddings, dimensions) - coder.mean).view(np.int64)
        )

    return VectorIndex(stored(valid_df.withColumn("code", encode("embedding"))), coder)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    shard_rows: int = 2**15,
    block_rows: int = 2**12,
) -> DataFrame:
    """Return the top ``k`` matches per query (vec_id, embedding) as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact inner product in double precision, and the smaller id wins ties. A query never matches its
    own id, and matches all other rows if there are at most ``k``. Invalid queries are dropped as in ``build_index``.

    Each block of about ``block_rows`` queries is searched against each shard of about ``shard_rows`` rows. Within a
    shard, the Hamming radius grows until a row that outscores the current k-th match would be found with probability
    ``recall``. A recall of 1 makes the search exact.
    """
    valid_queries = stored(_get_valid_vectors(queries))
    num_shards, num_blocks = (
        max(math.ceil(n), 1)
        for n in (index.rows.count() / shard_rows, valid_queries.count() / block_rows)
    )
    index_groups = _replicate_for_block_join(
        index.rows, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    query_groups = _replicate_for_block_join(
        valid_queries, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    search = partial(_search_shard, index.coder, k, _radii(recall))
    candidates = index_groups.cogroup(query_groups).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.max("embedding").alias("embedding"))


def _replicate_for_block_join(
    rows: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each row into a bucket, and replicate it once per bucket on the other side of the join."""
    bucketed = rows.withColumn(
        bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")
    )
    return bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def _to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int, kind: type | None = float
) -> np.ndarray:
    """Stack vectors into a matrix of dtype ``kind``: double by default, or the source dtype if ``None``."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = pc.list_flatten(embeddings).to_numpy()
    matrix = np.zeros(
        (len(lengths), lengths.max(initial=dimensions)), kind or values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def _hamming_distance_cdf(flip_probs: np.ndarray) -> np.ndarray:
    """Return the binomial CDF over Hamming distances 0 to ``CODE_BITS`` for each bit-flip probability."""
    distances = np.arange(CODE_BITS + 1)
    probs = flip_probs[:, None]
    coefficients = np.array(
        [float(math.comb(CODE_BITS, distance)) for distance in distances]
    )
    return np.cumsum(
        coefficients * probs**distances * (1 - probs) ** (CODE_BITS - distances), axis=1
    )


def _radii(recall: float) -> np.ndarray:
    """Return the Hamming radius that achieves ``recall`` at each angle from 0 to pi, given P(bit flip) = angle / pi."""
    if recall >= 1:
        return np.full(ANGLE_STEPS + 1, CODE_BITS)
    return (
        _hamming_distance_cdf(np.linspace(0, 1, ANGLE_STEPS + 1))[:, :CODE_BITS]
        < recall
    ).sum(axis=1)


class _Shard:
    """An in-memory search index over the rows of one task."""

    def __init__(self, rows: pa.Table, coder: Coder, k: int, radii: np.ndarray):
        self._k = k
        self._radii = radii
        self._mean = coder.mean
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows["embedding"], len(coder.mean), kind=None)
        self._index = MultiIndex(rows["code"].to_numpy().view(np.uint64))
        self._reach = np.linalg.norm(self._vectors - coder.mean, axis=1).max()
        self._first_radius = int(
            (
                _hamming_distance_cdf(np.array([0.5]))[0, :CODE_BITS] * len(self._ids)
                < k
            ).sum()
        )

    def nearest(
        self, query_id: int, query: np.ndarray, code: np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, scores = np.empty(0, np.int64), np.empty(0)
        expand_search = self._index.around(code)
        searched_radius = -1
        radius = self._first_radius
        while radius > searched_radius:
            indices = expand_search(radius)
            indices = indices[self._ids[indices] != query_id]
            ids = np.concatenate([ids, self._ids[indices]])
            scores = np.concatenate([scores, *self._scores(indices, query)])
            required_radius = CODE_BITS
            if len(scores) >= self._k:
                cutoff = np.partition(scores, -self._k)[-self._k]
                ids = ids[scores >= cutoff]
                scores = scores[scores >= cutoff]
                required_radius = self._radius_to_beat(query, cutoff)
            searched_radius = radius
            radius = min(required_radius, radius + RADIUS_STEP)
        top_k = np.lexsort((ids, -scores))[: self._k]
        return ids[top_k], scores[top_k]

    def _scores(self, indices: np.ndarray, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield inner products in batches.

        Unlike a matrix product, ``einsum`` sums every row in the same order, so identical vectors tie exactly.
        """
        for start in range(0, len(indices), SCORING_BATCH_SIZE):
            vectors = self._vectors.take(
                indices[start : start + SCORING_BATCH_SIZE], axis=0
            )
            yield np.einsum("ij,j->i", vectors.astype(float), query)

    def _radius_to_beat(self, query: np.ndarray, score: float) -> int:
        """Return the Hamming radius needed to find rows that exceed ``score`` at the target recall.

        The largest centred norm in the shard bounds the angle between the query and any such row.
        """
        upper_bound = np.linalg.norm(query) * self._reach
        cosine = (
            np.clip((score - query @ self._mean) / upper_bound, -1, 1)
            if 0 < upper_bound < math.inf
            else -1
        )
        return int(self._radii[math.ceil(math.acos(cosine) / math.pi * ANGLE_STEPS)])


def _search_shard(
    coder: Coder, k: int, radii: np.ndarray, rows: pa.Table, queries: pa.Table
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if rows.num_rows and queries.num_rows:
        shard = _Shard(rows, coder, k, radii)
        vectors = _to_matrix(queries["embedding"], len(coder.mean))
        for query_id, query, code in zip(
            queries["vec_id"].to_numpy(), vectors, coder.codes(vectors)
        ):
            ids, scores = shard.nearest(query_id, query, code)
            results.append((np.full_like(ids, query_id), ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
