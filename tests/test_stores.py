"""Tests for store clustering, checked against a NumPy reference implementation."""

import random

import numpy as np
import pytest

import shelfprice
from shelfprice.definitions import build_definition_sql
from shelfprice.session import run_concurrently
from shelfprice.sources import schemas
from shelfprice.sources.files import read_clusters
from shelfprice.sources.tables import Tables
from shelfprice.stores import queries
from shelfprice.stores.clustering import (
    cluster_stores,
    refit_clusters,
    sweep_cluster_counts,
)
from shelfprice.stores.features import scaled_store_features
from tests import chains
from tests.support import (
    assert_same_rows,
    group_rows,
    open_duckdb_session,
    parametrize_jobs,
)

FORMATS = ["HYPERMARKET"] * 3 + ["SUPERMARKET"] * 4 + ["MINI SUPERMARKET"] * 5


def load_store_features(database) -> dict[int, list[float]]:
    return {
        row[0]: row[1:]
        for row in database.sql(
            build_definition_sql("store_features_scaled")
        ).fetchall()
    }


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def run_lloyd_iterations(points: np.ndarray, centroids: np.ndarray) -> list[np.ndarray]:
    """Run Lloyd's algorithm to convergence and return the cluster labels from each iteration."""
    assignments = []
    while len(assignments) < 2 or (assignments[-1] != assignments[-2]).any():
        distances = squared_distances(points, centroids)
        assignments.append(
            (distances <= distances.min(axis=1, keepdims=True) + 1e-9).argmax(axis=1)
        )
        for label in set(assignments[-1]):
            centroids[label] = points[assignments[-1] == label].mean(axis=0)
    return assignments


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((members - members.mean(axis=0)) ** 2).sum() for members in clusters)


def assert_near_optimal_clustering(
    points: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Assert that the clustering uses all k labels, has converged and has near-optimal inertia.

    The baseline is the best of many random restarts. Return each point's squared distance
    to its centroid.
    """
    assert set(labels) == set(range(k))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(k)])
    distances = squared_distances(points, centroids)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-8).all()
    rng = np.random.default_rng(0)
    restarts = [
        run_lloyd_iterations(points, rng.choice(points, k, replace=False))[-1]
        for _ in range(150)
    ]
    assert assigned_distances.sum() <= 1.2 * min(
        inertia(points, restart_labels) for restart_labels in restarts
    )
    return assigned_distances


def create_three_format_inputs(spark):
    store_ids = range(len(FORMATS))
    stock_df = chains.stock(
        spark, *[{"location": n, "format_desc": FORMATS[n]} for n in store_ids]
    )
    return stock_df, chains.till(spark, *[{"store_id": n} for n in [*store_ids, 99]])


@pytest.mark.parametrize(
    ("count", "sizes"), [(1, [12]), (3, [3, 4, 5]), (50, [3, 4, 5])]
)
def test_otherwise_identical_stores_cluster_by_format(spark, count, sizes):
    clusters = group_rows(
        cluster_stores(*create_three_format_inputs(spark), count).collect(),
        "store_cluster_id",
    )
    assert {label: len(rows) for label, rows in clusters.items()} == dict(
        enumerate(sizes)
    )


def test_clustering_is_near_optimal_and_independent_of_partitioning(spark, folders):
    tables = Tables(spark, folders["sample"])
    features = load_store_features(open_duckdb_session(folders["sample"]))
    rows = cluster_stores(tables.stock, tables.till).collect()
    assert sorted(row.store_id for row in rows) == sorted(features)
    labels = np.array([row.store_cluster_id for row in rows])
    assert_near_optimal_clustering(
        np.array([features[row.store_id] for row in rows]), labels, 5
    )
    assert_same_rows(
        cluster_stores(tables.stock.repartition(7), tables.till.repartition(5)), rows
    )


def one_outlier_beside_close_groups() -> list[float]:
    return [10.0, 11.0, 12.0, 13.0] * 50 + [7.0, 16.0, 100_000.0]


def thousands_beside_an_outlier() -> list[float]:
    rng = random.Random(1)
    return [rng.gauss(10 + n % 4, 0.05) for n in range(4999)] + [100_000.0]


@pytest.mark.parametrize(
    "make", [one_outlier_beside_close_groups, thousands_beside_an_outlier]
)
def test_clustering_jobs_are_robust_to_an_outlier(spark, tmp_path, make):
    values = make()
    stores = [
        {"row_no": n, "location": n, "lasted_price": x} for n, x in enumerate(values)
    ]
    rows_by_table = {
        "stock_snapshot": [chains.DEFAULT_STOCK_ROW | store for store in stores],
        "store_profiles": [
            {"store_id": n, "median_income": x} for n, x in enumerate(values)
        ],
    }
    tables = Tables(spark, chains.write_tables(tmp_path, rows_by_table))
    paths = tables.path("stock_snapshot"), tables.path("till_lines")
    jobs = [
        lambda: shelfprice.cluster_stores_from_files(spark, *paths),
        lambda: cluster_stores(tables.stock.repartition(7), tables.till),
        lambda: shelfprice.run_daily_pricing(spark, *paths).clusters,
        lambda: queries.cluster_count_sweep(spark, tables.folder).filter(
            "cluster_count = 5"
        ),
        lambda: queries.demographic_store_clusters(spark, tables.folder),
    ]
    clusterings = [
        sorted(df.drop("cluster_count").collect())
        for df in run_concurrently(spark, *jobs)
    ]
    assert clusterings[0] == clusterings[1] == clusterings[2]
    points = np.array(values)[:, None]
    baseline_inertia = inertia(
        points, np.where(points > 99, 0, points.round().clip(10, 13))[:, 0]
    )
    for rows in clusterings:
        assert (
            inertia(points, np.array([row[1] for row in rows]))
            <= 1.01 * baseline_inertia
        )


@parametrize_jobs("cluster_count_sweep")
def test_sweep_reports_inertia_and_silhouette_for_each_k(outcome, database):
    features = load_store_features(database)
    clusterings = group_rows(outcome.rows, "cluster_count")
    assert sorted(clusterings) == list(range(2, 11))
    for k, rows in clusterings.items():
        assert sorted(row.store_id for row in rows) == sorted(features)
        points = np.array([features[row.store_id] for row in rows])
        labels = np.array([row.store_cluster_id for row in rows])
        expected_inertia = assert_near_optimal_clustering(points, labels, k).sum()
        for row, label, distances in zip(
            rows, labels, squared_distances(points, points), strict=True
        ):
            n_peers = (labels == label).sum() - 1
            intra_dist = distances[labels == label].sum() / max(n_peers, 1)
            inter_dist = min(
                distances[labels == other].mean() for other in set(labels) - {label}
            )
            silhouette = (
                (inter_dist - intra_dist) / max(intra_dist, inter_dist)
                if n_peers
                else 0
            )
            assert (row.inertia, row.silhouette) == pytest.approx(
                (expected_inertia, silhouette)
            )


def test_sweep_and_refit_handle_few_distinct_stores(spark):
    features_df = scaled_store_features(*create_three_format_inputs(spark))
    assert {
        row.cluster_count for row in sweep_cluster_counts(features_df).collect()
    } == {2, 3}
    unmatched_df = chains.create_df(spark, schemas.CLUSTERS_SCHEMA, [(404, 1)])
    refitted_df = refit_clusters(features_df, unmatched_df).select(
        "nearest_cluster_id", "store_cluster_id"
    )
    assert refitted_df.collect() == [(-1, -1)] * len(FORMATS)


@parametrize_jobs("stable_cluster_refit")
def test_refit_matches_lloyd_initialized_from_saved_clusters(outcome, database):
    features = load_store_features(database)
    saved_clusters = dict(
        database.sql("SELECT store_id, store_cluster_id FROM saved_clusters").fetchall()
    )
    points = np.array(list(features.values()))
    saved_labels = np.array([saved_clusters.get(store_id, -1) for store_id in features])
    cluster_ids = np.array(sorted(set(saved_labels) - {-1}))
    assignments = run_lloyd_iterations(
        points,
        np.array([points[saved_labels == label].mean(axis=0) for label in cluster_ids]),
    )
    columns = [
        labels.tolist()
        for labels in (
            saved_labels,
            cluster_ids[assignments[0]],
            cluster_ids[assignments[-1]],
        )
    ]
    assert_same_rows(outcome.rows, zip(features, *columns, strict=True))


def test_refit_saves_clusters_that_scoring_can_read(spark, folders, tmp_path):
    refitted_df = queries.stable_cluster_refit(
        spark, folders["messy"], f"{tmp_path}/clusters"
    )
    columns = ["store_id", "store_cluster_id"]
    assert_same_rows(
        read_clusters(spark, f"{tmp_path}/clusters").select(columns),
        refitted_df.select(columns),
    )


@parametrize_jobs("demographic_store_clusters")
def test_demographic_clustering_uses_standardized_features(outcome, database):
    profile_rows = database.sql("""
        SELECT store_id, median_income, family_share,
            CASE WHEN population_density > 0 THEN ln(population_density) END,
            avg(total_net_spend_amt) FILTER (NOT isnan(total_net_spend_amt)),
            count(*) FILTER (cc_flag = 'cc') / nullif(count(received_at), 0)
        FROM store_profiles LEFT JOIN till_lines USING (store_id)
        GROUP BY ALL ORDER BY store_id
    """).fetchall()
    features = np.array(profile_rows, dtype=float)[:, 1:]
    points = np.nan_to_num(
        (features - np.nanmean(features, 0)) / np.nanstd(features, 0)
    )
    store_ids, labels, distances = zip(*sorted(outcome.rows), strict=True)
    assert list(store_ids) == [row[0] for row in profile_rows]
    assert distances == pytest.approx(
        assert_near_optimal_clustering(points, np.array(labels), 5) ** 0.5
    )
