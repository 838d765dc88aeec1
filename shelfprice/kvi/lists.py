"""Build key value item and category lists from store-level scores."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    grouping_id,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from shelfprice.functions.flags import is_in_basket, is_kvi, is_listed
from shelfprice.functions.logic import all_not_null
from shelfprice.inventory.shelf import has_shelf_key
from shelfprice.kvi.scoring import score_stock, tier_of
from shelfprice.operators.ranking import top_k
from shelfprice.policy import SUPER_KVI, ScoringPolicy
from shelfprice.stores.assignment import CLUSTER_COLUMN

HIERARCHY = ("division_name", "department_name", "section_name")


def compute_cluster_scores(
    scored_stock: DataFrame, policy: ScoringPolicy = ScoringPolicy()
) -> DataFrame:
    """Compute each item's mean score across a cluster's stores, and the corresponding tier.

    Scores are summed as integer hundredths and divided once. Equal means therefore produce the
    same double regardless of summation order, and can be compared and ranked exactly.
    """
    hundredths = rint(col("kvi_score") * 100).cast("bigint")
    return (
        scored_stock.filter(has_shelf_key())
        .groupBy(CLUSTER_COLUMN, "item")
        .agg(
            (F.sum(hundredths) / (100 * count("*"))).alias("mean_score"),
            count("*").alias("stores"),
            count_if(col("kvi_tier") == SUPER_KVI).alias("super_kvi_stores"),
            F.max(is_listed()).alias("listed"),
        )
        .withColumn("kvi_tier", tier_of(col("mean_score"), policy))
    )


def get_top_items_by_cluster(scored_stock: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the top-scoring items per cluster, breaking ties by highest store count."""
    order_by = [desc("mean_score"), desc("stores"), "item"]
    return top_k(
        compute_cluster_scores(scored_stock),
        [CLUSTER_COLUMN],
        order_by,
        limit,
        "list_rank",
    ).select(
        CLUSTER_COLUMN,
        "item",
        "list_rank",
        "mean_score",
        "kvi_tier",
        "stores",
        "super_kvi_stores",
    )


def classify_item_scopes(scored_stock: DataFrame) -> DataFrame:
    """Classify each item as a KVI in all, some or none of the clusters that stock it."""
    best_cluster = F.min(struct(-col("mean_score"), CLUSTER_COLUMN))[CLUSTER_COLUMN]
    scope = (
        when(F.min(is_kvi()), "everywhere")
        .when(F.max(is_kvi()), "local")
        .otherwise("none")
    )
    return (
        compute_cluster_scores(scored_stock)
        .groupBy("item")
        .agg(
            count("*").alias("clusters"),
            count_if(is_kvi()).alias("kvi_clusters"),
            scope.alias("kvi_scope"),
            best_cluster.alias("best_cluster_id"),
            F.max("mean_score").alias("best_score"),
            F.min("mean_score").alias("worst_score"),
            F.sum("super_kvi_stores").alias("super_kvi_stores"),
        )
    )


def find_legacy_gaps(
    stock: DataFrame,
    transactions: DataFrame,
    clusters: DataFrame,
    policy: ScoringPolicy = ScoringPolicy(),
) -> DataFrame:
    """Return the items each cluster should add to or drop from the legacy KVI list.

    Scores exclude the list membership bonus so that the list cannot bias its own evaluation.
    """
    scores_without_bonus = score_stock(
        stock, transactions, clusters, replace(policy, listed_bonus=0.0)
    )
    return (
        compute_cluster_scores(scores_without_bonus, policy)
        .filter(col("listed") != is_kvi())
        .select(
            CLUSTER_COLUMN,
            "item",
            "stores",
            col("mean_score").alias("earned_score"),
            when(col("listed"), "drop").otherwise("add").alias("action"),
        )
    )


def roll_up_category_scores(scored_stock: DataFrame) -> DataFrame:
    """Roll up scores by product hierarchy within each cluster, from ``depth`` 3 (section) to 0."""
    velocity = greatest("velocity_combined", lit(0.0))
    item_totals = (
        scored_stock.filter(has_shelf_key())
        .groupBy(CLUSTER_COLUMN, *HIERARCHY, "item")
        .agg(
            count("*").alias("rows"),
            count_if(is_kvi()).alias("kvis"),
            F.sum("kvi_score").alias("points"),
            F.sum(velocity).alias("velocity"),
            F.sum(when(is_kvi(), velocity).otherwise(0.0)).alias("kvi_velocity"),
        )
    )
    grouping_sets = [
        [CLUSTER_COLUMN, *HIERARCHY[:depth]] for depth in range(len(HIERARCHY) + 1)
    ]
    measures = {
        "shelf_rows": F.sum("rows"),
        "distinct_items": count_distinct("item"),
        "kvi_rows": F.sum("kvis"),
        "mean_score": F.sum("points") / F.sum("rows"),
        "kvi_velocity_share": try_divide(F.sum("kvi_velocity"), F.sum("velocity")),
    }
    depth = len(HIERARCHY) - bit_count(grouping_id())
    return (
        item_totals.groupingSets(grouping_sets, CLUSTER_COLUMN, *HIERARCHY)
        .agg(
            depth.alias("depth"),
            *[value.alias(name) for name, value in measures.items()]
        )
        .select(CLUSTER_COLUMN, "depth", *HIERARCHY, *measures)
    )


def get_top_items_by_channel(transactions: DataFrame, limit: int = 300) -> DataFrame:
    """Return each sales channel's top items by basket count, flagging those on every list."""
    basket_lines = transactions.filter(is_in_basket() & all_not_null("channel"))
    basket_count = count_distinct("transaction_uid")
    channel_totals = basket_lines.groupBy("channel").agg(
        basket_count.alias("channel_baskets")
    )
    item_totals = basket_lines.groupBy("channel", "tpnd").agg(
        basket_count.alias("baskets")
    )
    top_items = top_k(
        item_totals, ["channel"], [desc("baskets"), "tpnd"], limit, "list_rank"
    )
    item_channel_count = expr("count(*) OVER (PARTITION BY tpnd)")
    channel_count = channel_totals.agg(count_if(col("channel_baskets") > 0)).scalar()
    return top_items.join(channel_totals, "channel").select(
        "channel",
        "tpnd",
        "list_rank",
        "baskets",
        (col("baskets") / col("channel_baskets")).alias("basket_reach"),
        (item_channel_count == channel_count).alias("in_every_channel"),
    )
