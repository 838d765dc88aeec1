"""Standalone jobs for each stage of the daily run, taking CSV or Parquet paths."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfprice.demand import choice
from shelfprice.demand.elasticity import get_latest_coefficients
from shelfprice.inventory import rules
from shelfprice.inventory.quality import till_control_totals
from shelfprice.kvi import scoring, signals
from shelfprice.policy import (
    CLUSTER_COUNT,
    CLUSTER_SEED,
    InventoryPolicy,
    Policy,
    ScoringPolicy,
)
from shelfprice.pricing.recommend import as_recommendations, price_scores
from shelfprice.pricing.summary import summarize_run
from shelfprice.session import run_concurrently
from shelfprice.sources import files, schemas
from shelfprice.stores import features
from shelfprice.stores.assignment import CLUSTER_COLUMN, with_cluster
from shelfprice.stores.clustering import cluster_stores


def cluster_stores_from_files(
    spark: SparkSession,
    stock_path: str,
    till_path: str,
    cluster_count: int = CLUSTER_COUNT,
    output_path: str | None = None,
    seed: int = CLUSTER_SEED,
) -> DataFrame:
    """Cluster the stores and save the assignments as Parquet for later scoring."""
    stock_df, till_df = run_concurrently(
        spark,
        lambda: files.read_numeric_stock(spark, stock_path, features.STOCK_COLUMNS),
        lambda: files.read_till(spark, till_path, features.TILL_COLUMNS, wanted=()),
    )
    clusters_df = cluster_stores(stock_df, till_df, cluster_count, seed)
    return files.save_table(clusters_df, output_path, "clusters")


def score_items_from_files(
    spark: SparkSession,
    stock_path: str,
    till_path: str,
    clusters_path: str,
    policy: ScoringPolicy = ScoringPolicy(),
) -> DataFrame:
    """Score the items using saved store clusters, without refitting them."""
    stock_cols = scoring.STOCK_COLUMNS, scoring.SCORE_COLUMNS
    stock_df, till_df = run_concurrently(
        spark,
        lambda: files.read_numeric_stock(spark, stock_path, *stock_cols),
        lambda: files.read_till(spark, till_path, signals.TILL_COLUMNS, wanted=()),
    )
    return scoring.score_items(
        stock_df, till_df, files.read_clusters(spark, clusters_path), policy
    )


def decide_inventory_from_file(
    spark: SparkSession, stock_path: str, policy: InventoryPolicy = InventoryPolicy()
) -> DataFrame:
    """Apply the inventory rules to a stock file, keeping all of its rows and columns."""
    apply_row_rules = partial(rules.apply_rules, policy=policy)
    decisions_df = files.read_file(
        spark,
        stock_path,
        schemas.STOCK_SCHEMA,
        rules.STOCK_COLUMNS,
        per_row=apply_row_rules,
    )
    return rules.apply_cannibalization_guard(decisions_df, policy)


def load_elasticities(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load coefficients from an optional file, keeping the last row per item and cluster."""
    return get_latest_coefficients(files.read_elasticity_feed(spark, path))


def reprice_from_files(
    spark: SparkSession,
    scores_path: str,
    stock_path: str,
    calendar_date: date | str,
    elasticity_path: str | None = None,
    policy: Policy = Policy(),
) -> DataFrame:
    """Recommend prices from a saved score table and a new stock file, without reading till data."""
    decisions_df = decide_inventory_from_file(spark, stock_path, policy.inventory)
    scores_df = files.read_saved(spark, scores_path)
    elasticities_df = load_elasticities(spark, elasticity_path)
    priced_df = price_scores(scores_df, decisions_df, elasticities_df, policy.pricing)
    return as_recommendations(priced_df, calendar_date)


def review_saved_run(spark: SparkSession, run_path: str) -> DataFrame:
    """Summarize the price changes of a published run using only its saved table."""
    return summarize_run(files.read_saved(spark, run_path))


def transfer_elasticity_file(
    spark: SparkSession,
    elasticity_path: str,
    old_clusters_path: str,
    new_clusters_path: str,
    output_path: str | None = None,
) -> DataFrame:
    """Remap an elasticity file from the old store clusters to the new ones."""
    old_df, new_df = (
        files.read_clusters(spark, path)
        for path in (old_clusters_path, new_clusters_path)
    )
    mapping_df = with_cluster(
        new_df.selectExpr("store_id", f"{CLUSTER_COLUMN} AS new"), old_df
    )
    mapping_df = mapping_df.selectExpr(
        f"{CLUSTER_COLUMN} AS {choice.OLD_CLUSTER}", f"new AS {CLUSTER_COLUMN}"
    )
    feed_df = files.read_elasticity_feed(spark, elasticity_path)
    return files.save_elasticities(
        choice.remap_coefficients(feed_df, mapping_df), output_path
    )


def load_till_files(
    spark: SparkSession, till_path: str, output_path: str | None = None
) -> DataFrame:
    """Ingest the raw transaction log into a typed table and return its control totals."""
    till_df = files.read_till(spark, till_path, schemas.TILL_LINES_SCHEMA, ()).select(
        *schemas.TILL_LINES_SCHEMA
    )
    return till_control_totals(files.save_table(till_df, output_path, "till-lines"))
