"""Demand jobs and reports that run on a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfprice.demand import choice, elasticity, forecast
from shelfprice.functions.weeks import week_of
from shelfprice.policy import PRICING_DATE
from shelfprice.sources.files import save_elasticities
from shelfprice.sources.replay import split_by_arrival, process_available_batches
from shelfprice.sources.tables import Tables
from shelfprice.stores.queries import stable_cluster_refit
from shelfprice.workspace import new_scratch_path

RECENT_WEEKS = 13
BACKTEST_WEEKS = 4


def elasticity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each cluster's assortment falls back to the default elasticity."""
    tables = Tables(spark, data_dir)
    return elasticity.compute_feed_coverage(
        tables.stock, tables.clusters, tables.elasticity_feed
    )


def elasticity_cluster_transfer(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Remap the supplied elasticities from the saved clusters to the refitted clusters."""
    feed = Tables(spark, data_dir).elasticity_feed
    cluster_mapping = stable_cluster_refit(spark, data_dir)
    return save_elasticities(
        choice.remap_coefficients(feed, cluster_mapping), output_path
    )
