"""Basket reports that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfprice.baskets import associations, coverage, traffic
from shelfprice.kvi.scoring import score_stock
from shelfprice.sources.tables import Tables


def product_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of items that are bought together, with confidence and lift."""
    return associations.find_item_pairs(Tables(spark, data_dir).till)


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more items."""
    return associations.find_frequent_itemsets(Tables(spark, data_dir).till)


def traffic_driver_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by the purchases they drive, directly and indirectly."""
    return traffic.rank_traffic_drivers(Tables(spark, data_dir).till)


def basket_profit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute basket margin to key value items and flag loss leaders."""
    tables = Tables(spark, data_dir)
    scored = score_stock(tables.stock, tables.till, tables.clusters)
    return traffic.attribute_basket_profit(scored, tables.till)


def kvi_basket_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to twenty items per cluster to maximize basket coverage."""
    tables = Tables(spark, data_dir)
    return coverage.select_covering_items(tables.till, tables.clusters)
