"""Dealer segmentation using k-means on sales volume, model range and price level."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.sales import has_price, revenue_per_unit
from starload.scratch import materialize

DEFAULT_NUM_SEGMENTS = 5
SEED = 1
MAX_ITERATIONS = 50
# Training stops when no centroid moves further than this, in standard deviations.
TOLERANCE = 0.01

MIN_TRAINING_TASKS = 8
DEALERS_PER_TASK = 1_000_000
# Differences beyond this precision are floating-point noise from summation order and must not separate dealers.
DECIMALS = 9

_FEATURES = {
    "volume": "ln(row_count)",
    "breadth": "ln(1 + model_count)",
    "price": "mean_log_price",
}

Point = tuple[float, ...]


def segment_dealers(
    sales: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Return each dealer's ``row_count``, ``model_count``, ``mean_log_price`` and ``segment``.

    Segments are numbered by ascending volume.
    """
    profiles = materialize(build_dealer_profiles(sales))
    scaled_profiles, dealer_count = _standardise_features(profiles)
    if dealer_count == 0:
        return profiles.withColumn("segment", F.lit(0))
    centroids = _fit_centroids(scaled_profiles, dealer_count, num_segments)
    return scaled_profiles.select(
        *profiles.columns,
        _nearest_centroid(sorted(centroids))["segment"].alias("segment"),
    )


def build_dealer_profiles(sales: DataFrame) -> DataFrame:
    """Aggregate priced sales into a row count, model count and mean log price per dealer."""
    per_model = (
        sales.filter(has_price() & F.isnotnull("dealer_id"))
        .groupBy("dealer_id", "model_id")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.ln(revenue_per_unit())).alias("log_prices"),
        )
    )
    return per_model.groupBy("dealer_id").agg(
        F.sum("rows").alias("row_count"),
        F.count("model_id").alias("model_count"),
        (F.sum("log_prices") / F.sum("rows")).alias("mean_log_price"),
    )


def _standardise_features(profiles: DataFrame) -> tuple[DataFrame, int]:
    """Scale each feature to zero mean and unit variance (0 if constant). Return the result and the dealer count."""
    stats = profiles.selectExpr(
        "count(*) AS dealers",
        *(
            f"struct(avg({expr}), stddev_pop({expr})) AS {name}"
            for name, expr in _FEATURES.items()
        ),
    ).first()

    def z_score(name: str) -> Column:
        mean, stddev = stats[name]
        if not stddev or stddev < 10**-DECIMALS:
            return F.lit(0.0)
        return F.round(
            (F.expr(_FEATURES[name]) - round(mean, DECIMALS))
            / float(f"{stddev:.{DECIMALS}g}"),
            DECIMALS,
        )

    return (
        profiles.withColumns({name: z_score(name) for name in _FEATURES}),
        stats["dealers"],
    )


def _fit_centroids(
    points: DataFrame, dealer_count: int, num_segments: int
) -> list[Point]:
    # Random initialisation depends on partitioning and row order, so derive both from the dealers for reproducibility.
    num_partitions = max(MIN_TRAINING_TASKS, math.ceil(dealer_count / DEALERS_PER_TASK))
    repartitioned = points.repartition(
        num_partitions, "dealer_id"
    ).sortWithinPartitions("dealer_id")
    features = repartitioned.select(
        array_to_vector(F.array(*_FEATURES)).alias("features")
    )
    # The default solver fails if initialisation yields fewer than k distinct centroids; the row solver tolerates this.
    model = KMeans(
        k=num_segments, seed=SEED, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
    ).fit(features)
    cluster_sizes = model.summary.clusterSizes
    centroids = [
        tuple(centroid.tolist())
        for i, centroid in enumerate(model.clusterCenters())
        if cluster_sizes[i]
    ]
    return _fill_empty_segments(points, centroids, num_segments)


def _fill_empty_segments(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Reseed empty clusters with the points farthest from their nearest centroid.

    K-means can return too few centroids when many dealers are alike.
    """
    while len(centroids) < num_segments:
        distance, *point = points.select(
            F.max(F.struct(_nearest_centroid(centroids)["distance"], *_FEATURES))
        ).first()[0]
        if distance < 10 ** (-2 * DECIMALS):
            break
        candidates = [*centroids, tuple(point)]
        non_empty_segments = (
            points.select(_nearest_centroid(candidates)["segment"]).distinct().collect()
        )
        centroids = sorted(candidates[segment] for (segment,) in non_empty_segments)
    return centroids


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index as ``segment``."""
    candidate_exprs = []
    for segment, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow({name} - double('{value}'), 2)"
            for name, value in zip(_FEATURES, centroid)
        )
        candidate_exprs.append(f"struct({distance} AS distance, {segment} AS segment)")
    return F.expr(f"array_min(array({', '.join(candidate_exprs)}))")
