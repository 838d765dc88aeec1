"""Validate KVI tiers and item roles against shopper surveys and category manager labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lower, trim

from shelfprice.functions.logic import all_not_null
from shelfprice.functions.numbers import is_positive, nan_to_null
from shelfprice.inventory.shelf import SHELF_KEY
from shelfprice.kvi.perception import ROLE_TRAITS
from shelfprice.operators.joins import skew_safe_join
from shelfprice.operators.ranking import last_per_key
from shelfprice.stores.assignment import CLUSTER_COLUMN


def compute_recall_by_tier(
    scored_stock: DataFrame, survey: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Compute the shares of shoppers who recall and who compare prices, per cluster and tier.

    A recalled price is correct if its relative error is within ``tolerance``; a missing one counts
    as incorrect. Responses are deduplicated and limited to stocked items with a shelf price. If the
    tiers are valid, both shares should increase with the tier.
    """
    responses = survey.filter(is_positive("shelf_price")).distinct()
    responses = responses.withColumnRenamed("store_id", "location")
    price = col("shelf_price")
    is_correct = F.abs(nan_to_null("recalled_price") - price) <= tolerance * price
    return (
        skew_safe_join(
            responses,
            scored_stock.select(*SHELF_KEY, CLUSTER_COLUMN, "kvi_tier"),
            SHELF_KEY,
            "inner",
        )
        .groupBy(CLUSTER_COLUMN, "kvi_tier")
        .agg(
            count("*").alias("responses"),
            (count_if(is_correct) / count("*")).alias("recall_share"),
            avg(col("compares").cast("int")).alias("comparing_share"),
        )
    )


def compute_role_agreement(roles: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the distribution of derived roles for each manager-assigned role.

    Each item takes its most frequent label, with ties broken by recency. Matching ignores case
    and surrounding spaces, and labels that match no known role are dropped.
    """
    label = lower(trim("role")).alias("labelled_role")
    label_counts = (
        labels.filter(all_not_null("item") & label.isin(*ROLE_TRAITS))
        .groupBy("item", label)
        .agg(count("*").alias("votes"), F.max("label_id").alias("latest"))
    )
    return (
        last_per_key(label_counts, ["item"], "votes", "latest")
        .join(roles, "item")
        .groupBy("labelled_role", col("role").alias("derived_role"))
        .agg(count("*").alias("items"))
        .withColumn(
            "share",
            col("items") / F.sum("items").over(Window.partitionBy("labelled_role")),
        )
    )
