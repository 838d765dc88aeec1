"""Key value item jobs and reports that run on a data directory, using its saved clusters."""

from pyspark.sql import DataFrame, SparkSession

from shelfprice.demand.elasticity import get_latest_coefficients
from shelfprice.kvi import evidence, lists, perception, scoring, shoppers, validation
from shelfprice.kvi.signals import sales_signals
from shelfprice.sources.files import save_table
from shelfprice.sources.tables import Tables
from shelfprice.stores.assignment import CLUSTER_COLUMN


def _scored(tables: Tables) -> DataFrame:
    return scoring.score_stock(tables.stock, tables.till, tables.clusters)


def item_cluster_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase frequency, discount rate and loyalty share per item and cluster."""
    tables = Tables(spark, data_dir)
    return sales_signals(tables.till, tables.clusters)


def kvi_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KVI score and tier of every item in every store."""
    tables = Tables(spark, data_dir)
    return scoring.score_items(tables.stock, tables.till, tables.clusters)


def kvi_score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each stock row's score into its scaled signals and list membership bonus."""
    tables = Tables(spark, data_dir)
    scorer = scoring.Scorer(
        tables.stock, item_cluster_signals(spark, data_dir), tables.clusters
    )
    return scorer.score(tables.stock).select(
        "row_no",
        "item",
        "location",
        CLUSTER_COLUMN,
        *scoring.SALES_SIGNALS,
        *scoring.COMPONENTS
    )


def local_kvi_lists(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write each cluster's top 1,000 items, partitioned by cluster."""
    top_items = lists.get_top_items_by_cluster(_scored(Tables(spark, data_dir)))
    return save_table(top_items, output_path, "kvi-lists", partition_by=CLUSTER_COLUMN)


def kvi_scope_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each item as a KVI in all, some or none of the clusters that stock it."""
    return lists.classify_item_scopes(_scored(Tables(spark, data_dir)))


def legacy_list_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the legacy KVI list and each cluster's scores."""
    tables = Tables(spark, data_dir)
    return lists.find_legacy_gaps(tables.stock, tables.till, tables.clusters)


def key_value_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the divisions, departments and sections that drive price perception in each cluster."""
    return lists.roll_up_category_scores(_scored(Tables(spark, data_dir)))


def channel_kvi_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 300 items by basket count for each sales channel."""
    return lists.get_top_items_by_channel(Tables(spark, data_dir).till)


def kvi_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month tier transitions across the assortment."""
    tables = Tables(spark, data_dir)
    return validation.compute_tier_migration(tables.stock, tables.till, tables.clusters)


def kvi_tier_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly KPIs to check that sales, basket reach and elasticity increase with tier."""
    tables = Tables(spark, data_dir)
    elasticities = get_latest_coefficients(tables.elasticity_feed)
    return validation.compute_tier_kpis(
        _scored(tables), tables.till, tables.clusters, elasticities
    )


def online_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize searches, clicks and reviews to show which items shoppers research."""
    tables = Tables(spark, data_dir)
    return shoppers.rank_online_interest(tables.online_signals, tables.catalog)


def item_shopping_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat purchase and basket spend share metrics for each item."""
    return shoppers.compute_shopping_habits(Tables(spark, data_dir).till)


def approx_customer_breadth(
    spark: SparkSession, data_dir: str, summaries_path: str | None = None
) -> DataFrame:
    """Save monthly HyperLogLog sketches and estimate each item's distinct buyers from them."""
    tables = Tables(spark, data_dir)
    sketches = shoppers.build_buyer_sketches(tables.till, tables.clusters)
    return shoppers.estimate_distinct_buyers(
        save_table(sketches, summaries_path, "buyer-sketches")
    )


def kvi_membership_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict legacy KVI list membership to identify candidates missing from the list."""
    tables = Tables(spark, data_dir)
    return perception.predict_list_membership(
        tables.stock, tables.till, tables.online_signals
    )


def item_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify catalog items as destination, everyday or impulse."""
    tables = Tables(spark, data_dir)
    return perception.item_roles(tables.till, tables.catalog, tables.online_signals)


def price_recognition_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how well each cluster's shoppers know each item's price."""
    tables = Tables(spark, data_dir)
    return perception.score_price_recognition(
        tables.till, tables.clusters, tables.online_signals, tables.competitor_prices
    )


def price_recall_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the exit survey to check that price recall increases with tier."""
    tables = Tables(spark, data_dir)
    return evidence.compute_recall_by_tier(_scored(tables), tables.recall_survey)


def item_role_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the derived item roles with category manager labels."""
    return evidence.compute_role_agreement(
        item_roles(spark, data_dir), Tables(spark, data_dir).role_labels
    )
