"""Shopper metrics per item: online interest, repeat purchases and basket composition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    col,
    count,
    count_if,
    datediff,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    median,
    row_number,
    to_date,
    trunc,
    try_divide,
    when,
)

from shelfprice.baskets.traffic import BASKET_ID, filter_basket_sales
from shelfprice.functions.logic import all_not_null
from shelfprice.functions.numbers import magnitude_bucket, or_zero
from shelfprice.functions.sketches import distinct_sketch
from shelfprice.operators.joins import skew_safe_join
from shelfprice.operators.medians import exact_median
from shelfprice.operators.running import RunningAggregate, with_running_aggregates
from shelfprice.stores.assignment import CLUSTER_COLUMN, with_cluster
from shelfprice.workspace import materialize


def aggregate_online_signals(signals: DataFrame) -> DataFrame:
    """Deduplicate online signals and aggregate impressions, clicks and reviews per item."""
    has_click_metrics = all_not_null("impressions", "click_throughs")
    valid_ratings = F.filter("review_stars", lambda rating: rating.between(1, 5))
    rating_sum = aggregate(
        "stars", lit(0).cast("bigint"), lambda acc, rating: acc + rating
    )
    review_count = F.sum(array_size("stars"))
    return (
        signals.filter(all_not_null("item"))
        .distinct()
        .withColumn("stars", valid_ratings)
        .groupBy("item")
        .agg(
            F.sum(when(has_click_metrics, col("impressions"))).alias("impressions"),
            F.sum(when(has_click_metrics, col("click_throughs"))).alias(
                "click_throughs"
            ),
            review_count.alias("reviews"),
            try_divide(F.sum(rating_sum), review_count).alias("mean_stars"),
            avg("search_rank").alias("mean_search_rank"),
        )
    )


def rank_online_interest(signals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return online metrics for every catalog item, ranked by clicks within its section."""
    unique_signals = signals.filter(all_not_null("item")).distinct()
    item_metrics = materialize(
        catalog.select("item", "section_name")
        .join(aggregate_online_signals(signals), "item", "left")
        .join(
            exact_median(unique_signals, ["item"], "search_rank", "median_search_rank"),
            "item",
            "left",
        )
        .fillna(0, ["impressions", "click_throughs", "reviews"]),
        "online-interest",
    )
    rank_keys = ["section_name", "click_throughs"]
    ranks = with_running_aggregates(
        item_metrics.groupBy(*rank_keys).count(),
        ["section_name"],
        ["click_throughs"],
        magnitude_bucket("click_throughs"),
        {"ahead": RunningAggregate(F.sum, col("count"), after=True)},
    )
    impressions = col("impressions")
    return skew_safe_join(item_metrics, ranks, rank_keys, nulls_match=True).select(
        "item",
        "section_name",
        impressions,
        "click_throughs",
        when(impressions > 0, col("click_throughs") / impressions).alias("click_rate"),
        "median_search_rank",
        "reviews",
        "mean_stars",
        (1 + or_zero("ahead")).alias("interest_rank"),
    )


def compute_basket_context(transactions: DataFrame) -> DataFrame:
    """Compute each item's basket count, single-item basket share and mean share of basket spend."""
    basket_items = (
        filter_basket_sales(transactions)
        .groupBy(BASKET_ID, "tpnd")
        .agg(F.sum("total_net_spend_amt").alias("spend"))
    )
    basket_totals = basket_items.groupBy(BASKET_ID).agg(
        count("*").alias("items"), F.sum("spend").alias("basket_spend")
    )
    return (
        skew_safe_join(basket_items, basket_totals, [BASKET_ID])
        .groupBy("tpnd")
        .agg(
            count("*").alias("baskets"),
            avg((col("items") == 1).cast("int")).alias("solo_share"),
            avg(col("spend") / col("basket_spend")).alias("mean_spend_share"),
        )
    )


def compute_repeat_purchases(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute buyer and repeat buyer counts and the median days between purchases per key.

    Only cardholders are counted. Each buyer has one row per date and gaps are whole days, so the
    length of the history bounds both the window partition size and the median's aggregation state.
    """
    visit_window = Window.partitionBy(*keys, "customer_id").orderBy("day")
    return (
        sales.filter(all_not_null("customer_id"))
        .select(*keys, "customer_id", to_date("sold_at").alias("day"))
        .distinct()
        .withColumn("visit", row_number().over(visit_window))
        .withColumn("gap", datediff("day", lag("day").over(visit_window)))
        .groupBy(*keys)
        .agg(
            count_if(col("visit") == 1).alias("buyers"),
            count_if(col("visit") == 2).alias("repeat_buyers"),
            median("gap").alias("median_gap_days"),
        )
    )


def compute_shopping_habits(transactions: DataFrame) -> DataFrame:
    """Compute basket and repeat purchase metrics for every item sold in a known basket."""
    return (
        compute_basket_context(transactions)
        .join(
            compute_repeat_purchases(filter_basket_sales(transactions), "tpnd"),
            "tpnd",
            "left",
        )
        .fillna(0, ["buyers", "repeat_buyers"])
    )


def build_buyer_sketches(transactions: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build a fixed-size HyperLogLog sketch of buyers per item, cluster and ingestion month."""
    month = trunc(to_date("received_at"), "month").alias("month_start")
    return (
        with_cluster(transactions.filter(all_not_null("tpnd", "customer_id")), clusters)
        .groupBy("tpnd", CLUSTER_COLUMN, month)
        .agg(
            count("*").alias("line_count"),
            distinct_sketch("customer_id").alias("sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per item and cluster. Chain-wide totals have a null cluster."""
    return sketches.groupingSets(
        [["tpnd", CLUSTER_COLUMN], ["tpnd"]], "tpnd", CLUSTER_COLUMN
    ).agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )
