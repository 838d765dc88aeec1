"""Traffic driver ranking and basket profit attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, when

from shelfprice.functions.flags import is_kvi, is_sale
from shelfprice.functions.logic import all_not_null
from shelfprice.functions.numbers import is_positive, or_zero, snap_to_zero
from shelfprice.operators.joins import skew_safe_join
from shelfprice.operators.pagerank import compute_pagerank
from shelfprice.workspace import materialize

BASKET_ID = "transaction_uid"


def filter_basket_sales(transactions: DataFrame) -> DataFrame:
    """Return the sales that have a non-null basket id."""
    return transactions.filter(is_sale() & all_not_null(BASKET_ID))


def rank_traffic_drivers(transactions: DataFrame) -> DataFrame:
    """Rank items by the other purchases they drive, directly and indirectly.

    The item on a basket's highest-spend line is its anchor, assumed to be the reason for the trip.
    Every other item in the basket adds an edge to the anchor. The score is the PageRank of the
    resulting weighted graph.
    """
    sales = filter_basket_sales(transactions)
    top_spend_item = F.min(struct(-col("total_net_spend_amt"), "tpnd"))["tpnd"]
    anchors = sales.groupBy(BASKET_ID).agg(top_spend_item.alias("target"))
    pair_counts = materialize(
        skew_safe_join(
            sales.select(BASKET_ID, col("tpnd").alias("source")).distinct(),
            anchors,
            [BASKET_ID],
        )
        .groupBy("source", "target")
        .agg(count("*").alias("weight")),
        "votes",
    )
    edges = pair_counts.filter(col("source") != col("target"))
    scores = compute_pagerank(
        pair_counts.select(col("source").alias("node")).distinct(), edges
    )
    in_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("votes")
    )
    return scores.join(in_weights, "node", "left").select(
        col("node").alias("tpnd"),
        or_zero("votes").alias("votes"),
        col("score").alias("driver_score"),
    )


def attribute_basket_profit(scored: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each KVI's own margin and its equal share of the non-KVI margin in its baskets."""
    item_costs = scored.filter(is_positive("avail_stock_cost_value")).select(
        col("item").alias("tpnd"),
        col("location").alias("store_id"),
        col("avail_stock_cost_value").alias("cost"),
        is_kvi().alias("is_kvi"),
    )
    margin = col("total_net_spend_amt") - col("quantity") * col("cost")
    # One row per KVI in each basket, plus one row with a null item for all its non-KVI lines.
    basket_margins = (
        skew_safe_join(
            filter_basket_sales(transactions), item_costs, ["tpnd", "store_id"], "inner"
        )
        .groupBy(BASKET_ID, when(col("is_kvi"), col("tpnd")).alias("tpnd"))
        .agg(F.sum(margin).alias("margin"))
    )
    basket_margins = materialize(basket_margins, "basket-margins")
    non_kvi_margin = or_zero(F.sum(when(~all_not_null("tpnd"), col("margin"))))
    shares = basket_margins.groupBy(BASKET_ID).agg(
        try_divide(non_kvi_margin, count("tpnd")).alias("share")
    )
    return (
        skew_safe_join(basket_margins.filter(all_not_null("tpnd")), shares, [BASKET_ID])
        .groupBy("tpnd")
        .agg(
            count("*").alias("baskets"),
            snap_to_zero(F.sum("margin"), 1e-6).alias("own_margin"),
            snap_to_zero(F.sum("share"), 1e-6).alias("attributed_margin"),
        )
        .withColumn("loss_leader", col("own_margin") < 0)
    )
