"""Competitor reports that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfprice.competitors import response
from shelfprice.kvi.scoring import score_stock
from shelfprice.sources.tables import Tables


def competitor_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare our net selling prices with each competitor's prices, by week and tier."""
    tables = Tables(spark, data_dir)
    scored = score_stock(tables.stock, tables.till, tables.clusters)
    return response.compute_price_index(scored, tables.till, tables.competitor_prices)


def competitor_sensitivity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each competitor's prices affect our sales volume in each division."""
    tables = Tables(spark, data_dir)
    return response.fit_sensitivities(
        tables.till, tables.competitor_prices, tables.clusters, tables.catalog
    )
