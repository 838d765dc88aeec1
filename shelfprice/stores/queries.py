"""Store-level jobs and reports that read from a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfprice.sources import schemas
from shelfprice.sources.files import save_table
from shelfprice.sources.tables import Tables
from shelfprice.stores import clustering, features, pilot


def _load_scaled_store_features(tables: Tables) -> DataFrame:
    return features.scaled_store_features(tables.stock, tables.till)


def store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each store by format, assortment, prices, sales velocity, spend and loyalty."""
    tables = Tables(spark, data_dir)
    return features.store_features(tables.stock, tables.till)


def store_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's features as z-scores relative to all stores."""
    return _load_scaled_store_features(Tables(spark, data_dir)).select(
        "store_id", *features.SCALED_FEATURES
    )


def approx_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's medians and distinct item count using sketches."""
    return features.approximate_stock_profiles(Tables(spark, data_dir).stock)


def store_basket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure spend, size and loyalty per basket, rather than per line, for each store."""
    return features.basket_metrics(Tables(spark, data_dir).till)


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate k-means for k from 2 to 10 to help choose the number of clusters."""
    return clustering.sweep_cluster_counts(
        _load_scaled_store_features(Tables(spark, data_dir))
    )


def stable_cluster_refit(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Refit the saved clusters, preserving their IDs, and save the result as a new table."""
    tables = Tables(spark, data_dir)
    refitted = clustering.refit_clusters(
        _load_scaled_store_features(tables), tables.clusters
    )
    comparison_cols = ["saved_cluster_id", "nearest_cluster_id"]
    saved = save_table(
        refitted.select(*schemas.CLUSTERS_SCHEMA, *comparison_cols),
        output_path,
        "clusters",
    )
    return saved.select("store_id", *comparison_cols, "store_cluster_id")


def demographic_store_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores by local demographics and customer behaviour."""
    tables = Tables(spark, data_dir)
    return clustering.demographic_segments(tables.store_profiles, tables.till)


def pilot_uplift(
    spark: SparkSession, data_dir: str, start: date = pilot.TRIAL_START
) -> DataFrame:
    """Estimate the pricing trial's revenue uplift per division."""
    tables = Tables(spark, data_dir)
    return pilot.trial_uplift(tables.till, tables.store_profiles, tables.catalog, start)
