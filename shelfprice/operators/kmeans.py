"""K-means implemented with Spark aggregations, fitting several clusterings in each data pass.

MLlib's version does not accept initial centroids, runs a single initialization and depends on
input partitioning. Store cluster IDs are keys in other tables, so the clusters must be both high
quality and reproducible.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asc_nulls_last,
    avg,
    col,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

MAX_ITERATIONS = 300

# Squared distances within this tolerance are tied, and the lowest centroid index is chosen.
# An outlier can compress all other points, so the default only covers floating-point error.
TIE_TOLERANCE = 1e-20

# Number of sampling passes for candidate centroids, and the sample size per pass.
INIT_STEPS = 4
DRAWN_PER_PASS = 256
# Number of initializations tried on the sample, and how many of the best are refined on all points.
SEED_ATTEMPTS = 24
NUM_STARTS = 3
# Further decimals depend on summation order, so they must not affect sampling or cluster IDs.
STABLE_DECIMALS = 8

Point = Sequence[float]


class Cluster(NamedTuple):
    """A centroid, its point count, and the mean squared distance of its points to it."""

    centre: Point
    size: int = 0
    spread: float = 0.0


Clusterings = Mapping[int, Sequence[Cluster]]

_CLUSTERS_SCHEMA = "array<struct<centre: array<double>, size: bigint, spread: double>>"


def _clusterings_literal(clusterings: Clusterings) -> Column:
    payload = {
        key: [cluster._asdict() for cluster in clusters]
        for key, clusters in clusterings.items()
    }
    return from_json(lit(json.dumps(payload)), f"map<string, {_CLUSTERS_SCHEMA}>")


def _coordinates(feature_cols: Sequence[str]) -> Column:
    return array(*feature_cols).cast("array<double>").alias("_point")


def _squared_distances(centroids_col: str, num_features: int) -> Column:
    sum_of_squares = " + ".join(
        f"pow(_point[{i}] - centre[{i}], 2)" for i in range(num_features)
    )
    return expr(f"transform({centroids_col}, centre -> {sum_of_squares})")


def _with_nearest_centre(
    df: DataFrame, num_features: int, clusters: str, name: str, tie: float
) -> DataFrame:
    tie_condition = f"d <= distance * (1 + 1e-12) + {tie:e}"
    nearest_position = (
        f"array_position(transform(distances, d -> {tie_condition}), true)"
    )
    return (
        df.withColumn(
            "distances", _squared_distances(f"{clusters}.centre", num_features)
        )
        .withColumn("distance", array_min("distances"))
        .withColumn(name, expr(f"int({nearest_position}) - 1"))
    )


def assign_clusters(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    clusterings: Clusterings,
    tie: float = TIE_TOLERANCE,
) -> DataFrame:
    """Return one row per point and ``grouping``, with the nearest centroid's index as ``cluster``.

    Each row also includes that clustering's ``clusters``, the squared ``distances`` to all of
    them, and the minimum ``distance``.
    """
    exploded_clusterings = explode(_clusterings_literal(clusterings)).alias(
        "grouping", "clusters"
    )
    df = points_df.select("*", _coordinates(feature_cols), exploded_clusterings)
    df = df.withColumn("grouping", col("grouping").cast("int"))
    return _with_nearest_centre(df, len(feature_cols), "clusters", "cluster", tie).drop(
        "_point"
    )


def _run_lloyd_iteration(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    current: Clusterings,
    previous: Clusterings,
    tie: float,
) -> dict[tuple[int, int], Row]:
    """Assign each point to its nearest centroid and return statistics per non-empty cluster."""
    exploded_clusterings = explode(_clusterings_literal(current)).alias(
        "grouping", "clusters"
    )
    df = points_df.select(_coordinates(feature_cols), exploded_clusterings)
    num_features = len(feature_cols)
    df = df.withColumn("earlier", _clusterings_literal(previous)[col("grouping")])
    df = _with_nearest_centre(df, num_features, "earlier", "was", tie)
    stats_df = (
        _with_nearest_centre(df, num_features, "clusters", "cluster", tie)
        .groupBy("grouping", "cluster")
        .agg(
            array(*[expr(f"avg(_point[{i}])") for i in range(num_features)]).alias(
                "mean"
            ),
            F.count("*").alias("size"),
            avg("distance").alias("spread"),
            count_if(~col("cluster").eqNullSafe(col("was"))).alias("arrivals"),
            F.max(struct("distance", "_point")).alias("farthest"),
        )
    )
    return {(int(row.grouping), row.cluster): row for row in stats_df.collect()}


def refine_clusters(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    initial_centroids: Mapping[int, Sequence[Point]],
    *,
    refill: bool = False,
    tie: float = TIE_TOLERANCE,
) -> dict[int, list[Cluster]]:
    """Run Lloyd's algorithm from each list of initial centroids until assignments stop changing.

    Centroids keep their list indices. An empty cluster keeps its centroid or, with ``refill``, is
    reinitialized at the point farthest from its assigned centroid.
    """
    active = {
        key: [Cluster(list(c)) for c in centroids]
        for key, centroids in initial_centroids.items()
    }
    latest: dict[int, list[Cluster]] = {}
    for _ in range(MAX_ITERATIONS):
        if not active:
            break
        all_stats = _run_lloyd_iteration(points_df, feature_cols, active, latest, tie)
        for key, clusters in list(active.items()):
            stats = {
                i: all_stats[key, i]
                for i in range(len(clusters))
                if (key, i) in all_stats
            }
            latest[key] = [
                (
                    Cluster(cluster.centre, stats[i].size, stats[i].spread)
                    if i in stats
                    else cluster
                )
                for i, cluster in enumerate(clusters)
            ]
            active[key] = [
                Cluster(stats[i].mean) if i in stats else cluster
                for i, cluster in enumerate(clusters)
            ]
            empty_indices = [i for i in range(len(clusters)) if i not in stats]
            max_distance, farthest_point = max(
                (row.farthest for row in stats.values()), default=(0, None)
            )
            if refill and empty_indices and max_distance > 2 * tie:
                active[key][empty_indices[0]] = Cluster(farthest_point)
            elif not any(row.arrivals for row in stats.values()):
                del active[key]
    return latest


def _sample_candidate_centres(
    points_df: DataFrame, feature_cols: Sequence[str], seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample weighted candidate centroids as in k-means|| (Bahmani et al., 2012).

    A candidate's weight is the number of points nearest to it. Each pass favours points far from
    the existing candidates, so both outliers and fine structure in the remaining data are covered.
    Sampling is deterministic because the random values come from a hash of the coordinates.
    """
    rounded_point = array(
        *[F.round(name, STABLE_DECIMALS) for name in feature_cols]
    ).alias("_point")
    distinct_df = points_df.groupBy(rounded_point).agg(F.count("*").alias("copies"))
    candidates, distances_df = [], distinct_df.withColumn("distances", lit([1.0]))
    for step in range(INIT_STEPS):
        uniform = (
            shiftrightunsigned(xxhash64("_point", lit([seed, step])), 12) + 0.5
        ) / 2**52
        sampling_weight = col("copies") * array_min("distances")
        sampling_keys_df = distances_df.select(
            "_point", try_divide(-log(uniform), sampling_weight).alias("wait")
        )
        sampled_rows = sampling_keys_df.orderBy(asc_nulls_last("wait"), "_point").take(
            DRAWN_PER_PASS
        )
        candidates += [
            point for point, sampling_key in sampled_rows if sampling_key is not None
        ]
        centroids = from_json(lit(json.dumps(candidates)), "array<array<double>>")
        distances_df = distinct_df.withColumn("drawn", centroids)
        distances_df = distances_df.withColumn(
            "distances", _squared_distances("drawn", len(feature_cols))
        )
        if len(candidates) < (step + 1) * DRAWN_PER_PASS:
            break
    nearest_index = array_position("distances", array_min("distances")) - 1
    weights = dict(distances_df.groupBy(nearest_index).sum("copies").collect())
    return np.array(candidates), np.array(
        [weights.get(i, 0) for i in range(len(candidates))]
    )


def _init_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> tuple[float, tuple]:
    """Run weighted k-means++ once on the candidates and return the cost and sorted centroids."""
    seed_indices = []
    min_distances = np.full(len(candidates), np.inf)
    for _ in range(count):
        sampling_weights = (
            weights * min_distances if seed_indices and min_distances.any() else weights
        )
        seed_indices.append(
            rng.choice(len(candidates), p=sampling_weights / sampling_weights.sum())
        )
        min_distances = np.minimum(
            min_distances,
            ((candidates - candidates[seed_indices[-1]]) ** 2).sum(axis=1),
        )
    centroids, labels = candidates[seed_indices], None
    for _ in range(MAX_ITERATIONS):
        prev_labels = labels
        labels = ((centroids**2).sum(axis=1) - 2 * candidates @ centroids.T).argmin(
            axis=1
        )
        if np.array_equal(prev_labels, labels):
            break
        member_weights = (labels == np.arange(count)[:, None]) * weights
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        centroids = np.where(
            cluster_weights > 0,
            member_weights @ candidates / np.maximum(cluster_weights, 1),
            centroids,
        )
    cost = weights @ ((candidates - centroids[labels]) ** 2).sum(axis=1)
    return cost, tuple(sorted(map(tuple, centroids.tolist())))


def _inertia(clusters: Sequence[Cluster]) -> float:
    """Return the sum of squared distances, rounded to remove noise from summation order."""
    return float(f"{sum(cluster.size * cluster.spread for cluster in clusters):.9g}")


def fit(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    cluster_counts: Sequence[int],
    seed: int,
) -> dict[int, list[Cluster]]:
    """Fit k-means to standardized points for each cluster count, sorting clusters by centroid.

    Several initializations are refined in the same passes, and the one with the lowest inertia is
    kept. Empty clusters are dropped, so a result has fewer clusters than requested only if there
    are too few distinct points. ``points_df`` is read once per pass and should be materialized.
    """
    if min(cluster_counts) < 1:
        raise ValueError("A grouping needs at least one cluster")
    candidates, weights = _sample_candidate_centres(points_df, feature_cols, seed)
    if not len(candidates):
        return {}
    initial_centroids = []
    for count in cluster_counts:
        rng = np.random.default_rng(seed)
        trials = {
            _init_kmeans_plus_plus(candidates, weights, count, rng)
            for _ in range(SEED_ATTEMPTS)
        }
        initial_centroids += [centroids for _, centroids in sorted(trials)[:NUM_STARTS]]
    refined = refine_clusters(
        points_df, feature_cols, dict(enumerate(initial_centroids)), refill=True
    ).values()
    best_by_k = {
        k: min((result for result in refined if len(result) == k), key=_inertia)
        for k in cluster_counts
    }
    return {
        count: sorted(
            (cluster for cluster in clusters if cluster.size),
            key=lambda cluster: np.round(cluster.centre, STABLE_DECIMALS).tolist(),
        )
        for count, clusters in best_by_k.items()
    }
