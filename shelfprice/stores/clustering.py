"""Cluster similar stores so that key value items and prices can vary by cluster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    zip_with,
)

from shelfprice.functions.numbers import nan_to_null, or_zero
from shelfprice.operators import kmeans
from shelfprice.operators.scaling import standardize
from shelfprice.policy import CLUSTER_COUNT, CLUSTER_SEED, NO_CLUSTER
from shelfprice.stores.assignment import CLUSTER_COLUMN, with_cluster
from shelfprice.stores.features import (
    SCALED_FEATURES,
    scaled_store_features,
    till_profiles,
)
from shelfprice.workspace import materialize

# During a refit, squared distances within this tolerance are tied and the lower cluster ID is used.
REFIT_TIE_TOLERANCE = 1e-9


def cluster_stores(
    stock: DataFrame,
    till: DataFrame,
    cluster_count: int = CLUSTER_COUNT,
    seed: int = CLUSTER_SEED,
) -> DataFrame:
    """Run k-means on stocked stores using format, assortment, price, sales and customer features."""
    stores = scaled_store_features(stock, till)
    model = kmeans.fit(stores, SCALED_FEATURES, [cluster_count], seed)
    return kmeans.assign_clusters(stores, SCALED_FEATURES, model).select(
        "store_id",
        col("cluster").cast("bigint").alias(CLUSTER_COLUMN),
        "format_desc",
        "region",
    )


def sweep_cluster_counts(
    stores: DataFrame,
    cluster_counts: Sequence[int] = range(2, 11),
    seed: int = CLUSTER_SEED,
) -> DataFrame:
    """Cluster the scaled stores for each k, returning inertia and per-store silhouette scores.

    A point's mean squared distance to a cluster's members equals its squared distance to the
    centroid plus the cluster's variance (``spread``), so no pairwise distances are needed.
    """
    fitted = kmeans.fit(stores, SCALED_FEATURES, cluster_counts, seed)
    models = {k: clusters for k, clusters in fitted.items() if len(clusters) == k}
    cluster_id = col("cluster")
    size = col("clusters")[cluster_id]["size"]
    mean_sq_dists = zip_with(
        "distances", "clusters", lambda sq_dist, cluster: sq_dist + cluster["spread"]
    )
    intra_dist = try_divide(mean_sq_dists[cluster_id] * size, size - 1)
    inter_dist = array_min(F.filter(mean_sq_dists, lambda _, i: i != cluster_id))
    inertia = aggregate(
        "clusters", lit(0.0), lambda acc, c: acc + c["size"] * c["spread"]
    )
    return kmeans.assign_clusters(stores, SCALED_FEATURES, models).select(
        col("grouping").alias("cluster_count"),
        "store_id",
        cluster_id.cast("bigint").alias(CLUSTER_COLUMN),
        inertia.alias("inertia"),
        or_zero(
            try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist))
        ).alias("silhouette"),
    )


def refit_clusters(stores: DataFrame, saved_clusters: DataFrame) -> DataFrame:
    """Refit k-means on the scaled stores, warm-starting from saved clusters and keeping their IDs.

    ``nearest_cluster_id`` is the closest saved cluster before refitting, and
    ``store_cluster_id`` is the assignment after the centroids converge.
    """
    centroids = (
        stores.join(saved_clusters.select("store_id", CLUSTER_COLUMN), "store_id")
        .groupBy(CLUSTER_COLUMN)
        .agg(array(*map(avg, SCALED_FEATURES)))
    )
    initial_centroids = dict(sorted(centroids.collect()))
    result = with_cluster(stores, saved_clusters).withColumnRenamed(
        CLUSTER_COLUMN, "saved_cluster_id"
    )
    if not initial_centroids:
        unassigned = lit(NO_CLUSTER).cast("bigint")
        return result.withColumns(
            {"nearest_cluster_id": unassigned, CLUSTER_COLUMN: unassigned}
        )

    models = {
        "nearest_cluster_id": {
            0: [kmeans.Cluster(centroid) for centroid in initial_centroids.values()]
        },
        CLUSTER_COLUMN: kmeans.refine_clusters(
            stores,
            SCALED_FEATURES,
            {0: list(initial_centroids.values())},
            tie=REFIT_TIE_TOLERANCE,
        ),
    }
    saved_id = lit(list(initial_centroids))[col("cluster")].cast("bigint")
    for output_col, model in models.items():
        assigned = kmeans.assign_clusters(
            result, SCALED_FEATURES, model, REFIT_TIE_TOLERANCE
        )
        result = assigned.select(*result.columns, saved_id.alias(output_col))
    return result


def demographic_segments(
    profiles: DataFrame,
    till: DataFrame,
    cluster_count: int = CLUSTER_COUNT,
    seed: int = CLUSTER_SEED,
) -> DataFrame:
    """Cluster stores by demographics and customer behaviour, mean-imputing missing features."""
    features = {
        "income": nan_to_null("median_income"),
        "families": nan_to_null("family_share"),
        "density": log(nan_to_null("population_density")),
        "spend": col("avg_basket"),
        "loyalty": col("loyalty_rate"),
    }
    features_df = profiles.join(till_profiles(till), "store_id", "left").select(
        "store_id", *[value.alias(name) for name, value in features.items()]
    )
    stores = standardize(materialize(features_df, "neighbourhoods"), list(features))
    scaled_cols = [f"z_{name}" for name in features]
    return kmeans.assign_clusters(
        stores, scaled_cols, kmeans.fit(stores, scaled_cols, [cluster_count], seed)
    ).select(
        "store_id",
        col("cluster").alias("segment_id"),
        sqrt("distance").alias("distance"),
    )
