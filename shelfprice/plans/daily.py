"""The daily job: price all items on sale from the stock, till and elasticity files."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from shelfprice.kvi.signals import sales_signals
from shelfprice.plans.stages import load_elasticities
from shelfprice.policy import CLUSTER_COUNT, Policy
from shelfprice.pricing.recommend import (
    STOCK_INPUTS,
    as_recommendations,
    preview,
    price_stock,
)
from shelfprice.session import run_concurrently
from shelfprice.sources import files
from shelfprice.sources.database import DatabaseTable
from shelfprice.stores.clustering import cluster_stores
from shelfprice.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PricingRun:
    """A run's saved recommendations, row count, preview in stock file order, and store clusters."""

    recommendations: DataFrame
    row_count: int
    preview: list[Row]
    clusters: DataFrame


def run_daily_pricing(
    spark: SparkSession,
    stock_path: str,
    till_path: str,
    calendar_date: date | str | None = None,
    *,
    elasticity_path: str | None = None,
    cluster_count: int = CLUSTER_COUNT,
    clusters_path: str | None = None,
    output_path: str | None = None,
    database: DatabaseTable | None = None,
    policy: Policy = Policy(),
) -> PricingRun:
    """Cluster the stores, score the items, apply the inventory rules and recommend prices.

    ``calendar_date`` defaults to today and only labels the rows. Results overwrite any existing
    Parquet output at ``output_path`` and are appended to ``database``, if these are provided.

    Elasticities are keyed by cluster ID, and refitting the clusters reassigns the IDs. To keep an
    elasticity file mapped to the right stores, pass its cluster assignments as ``clusters_path``.
    """
    stock_df, till_df, elasticities_df = run_concurrently(
        spark,
        lambda: files.read_numeric_stock(
            spark, stock_path, files.STOCK_REQUIRED, STOCK_INPUTS
        ),
        lambda: files.read_till(spark, till_path, wanted=()),
        lambda: load_elasticities(spark, elasticity_path),
    )
    if clusters_path:
        clusters_df = files.read_clusters(spark, clusters_path)
    else:
        clusters_df = materialize(
            cluster_stores(stock_df, till_df, cluster_count), "clusters"
        )
    signals_df = sales_signals(till_df, clusters_df)
    priced_df = price_stock(
        stock_df, signals_df, clusters_df, elasticities_df, policy, stored=True
    )

    # Materialize to scratch storage first, so a pricing failure leaves the previous output intact.
    run_date = calendar_date or date.today()
    staged_df = materialize(as_recommendations(priced_df, run_date, "row_no"), "run")
    output_df = staged_df.drop("row_no")
    if output_path:
        output_df = files.save_table(output_df, output_path)
    if database:
        database.append(output_df)

    run = PricingRun(
        output_df, output_df.count(), preview(staged_df).collect(), clusters_df
    )
    log.info("Recommended %d prices, beginning with %s", run.row_count, run.preview)
    return run
