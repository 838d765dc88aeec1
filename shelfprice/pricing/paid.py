"""Paid price analysis, used to validate price bounds and consistency across channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from shelfprice.functions.flags import is_sale
from shelfprice.functions.logic import all_not_null
from shelfprice.functions.sketches import QUANTILE_ACCURACY
from shelfprice.functions.weeks import week_start

IN_STORE_CHANNEL = "store"

# The range of price ratios within which a channel counts as aligned with in-store prices.
CHANNEL_TOLERANCE = 0.05
ALIGNED_RATIO_RANGE = (1 - CHANNEL_TOLERANCE, 1 + CHANNEL_TOLERANCE)


def paid_price_bands(transactions: DataFrame) -> DataFrame:
    """Return the exact min and max and approximate p05, p50 and p95 of each item's paid unit price."""
    unit_price = col("total_net_spend_amt") / col("quantity")
    percentiles = {"p05": 0.05, "p50": 0.50, "p95": 0.95}
    quantiles = percentile_approx(
        unit_price, list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        transactions.filter(is_sale())
        .groupBy("tpnd")
        .agg(
            count("*").alias("sale_count"),
            F.min(unit_price).alias("min_price"),
            *[quantiles[i].alias(name) for i, name in enumerate(percentiles)],
            F.max(unit_price).alias("max_price"),
        )
    )


def channel_gaps(
    transactions: DataFrame, aligned_range: tuple[float, float] = ALIGNED_RATIO_RANGE
) -> DataFrame:
    """Compare each item's online paid prices with in-store prices for the same store and week."""
    join_keys = ["tpnd", "store_id", "week"]
    sales_df = transactions.filter(is_sale() & all_not_null("store_id")).withColumn(
        "week", week_start("sold_at")
    )
    units = F.sum("quantity")
    revenue = F.sum("total_net_spend_amt")
    is_in_store = col("channel") == IN_STORE_CHANNEL
    store_prices_df = (
        sales_df.filter(is_in_store)
        .groupBy(*join_keys)
        .agg((revenue / units).alias("store_price"))
    )
    return (
        sales_df.filter(~is_in_store)
        .groupBy(*join_keys, "channel")
        .agg(units.alias("units"), revenue.alias("paid"))
        .join(store_prices_df, join_keys)
        .groupBy("tpnd", "channel")
        .agg(
            count("*").alias("cells"),
            F.sum("units").alias("units"),
            F.sum("paid").alias("paid"),
            F.sum(col("units") * col("store_price")).alias("at_store_prices"),
        )
        .withColumn("price_ratio", col("paid") / col("at_store_prices"))
        .withColumn("decoupled", ~F.round("price_ratio", 6).between(*aligned_range))
    )
