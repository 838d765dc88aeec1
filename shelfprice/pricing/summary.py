"""Summary statistics for a published run at store, cluster and chain level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from shelfprice.operators.joins import skew_safe_join
from shelfprice.operators.medians import exact_median
from shelfprice.policy import BACKGROUND, ScoringPolicy
from shelfprice.stores.assignment import CLUSTER_COLUMN

_SCOPES_EXPR = f"""stack(3,
    'chain', NULL, NULL,
    'cluster', {CLUSTER_COLUMN}, NULL,
    'store', {CLUSTER_COLUMN}, location
) AS (scope, {CLUSTER_COLUMN}, location)"""


def summarize_run(recommendations: DataFrame) -> DataFrame:
    """Aggregate price change counts and ratios by reason at chain, cluster and store level.

    Only the published columns are read. Ratios are recommended price divided by current price.
    """
    new_price = col("recommended_price")
    old_price = col("current_price")
    count_conditions = {
        "priced_rows": lit(True),
        "kvi_rows": col("kvi_score") > dict(ScoringPolicy().tier_ceilings)[BACKGROUND],
        "rises": new_price > old_price,
        "cuts": new_price < old_price,
        "at_lower_bound": new_price == col("price_lower_bound"),
        "at_upper_bound": new_price == col("price_upper_bound"),
    }
    group_keys = ["scope", CLUSTER_COLUMN, "location", "trigger_reason"]
    df = recommendations.withColumns(
        count_conditions | {"ratio": try_divide(new_price, old_price)}
    )
    df = df.selectExpr(_SCOPES_EXPR, "trigger_reason", "ratio", *count_conditions)
    totals_df = df.groupBy(*group_keys).agg(
        *[count_if(name).alias(name) for name in count_conditions],
        F.min("ratio").alias("min_ratio"),
        F.max("ratio").alias("max_ratio"),
    )
    # Ratios are concentrated near 1. Subtracting 1 is exact and spreads them over far more buckets.
    medians_df = exact_median(
        df.withColumn("move", col("ratio") - 1), group_keys, "move", "move"
    )
    return skew_safe_join(totals_df, medians_df, group_keys, nulls_match=True).select(
        *group_keys,
        *count_conditions,
        "min_ratio",
        (col("move") + 1).alias("median_ratio"),
        "max_ratio",
    )
