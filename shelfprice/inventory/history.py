"""Price periods and stockouts derived from the weekly shelf counts.

Counts are first deduplicated to the latest per item, store and day. Each window partition
therefore holds at most one row per day of history, regardless of the number of recounts.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    sequence,
    to_date,
    when,
)

from shelfprice.functions.flags import is_sale
from shelfprice.functions.logic import all_not_null
from shelfprice.functions.numbers import is_positive, or_zero
from shelfprice.inventory.shelf import SHELF_KEY
from shelfprice.operators.ranking import last_per_key


def _get_latest_counts(history: DataFrame) -> DataFrame:
    keys = [*SHELF_KEY, "counted_on"]
    return last_per_key(history.filter(all_not_null(*keys)), keys, "count_id")


def _shelf_window(order_col: str) -> WindowSpec:
    return Window.partitionBy(*SHELF_KEY).orderBy(order_col)


def build_price_periods(history: DataFrame) -> DataFrame:
    """Return one row per constant-price period. ``valid_to`` is exclusive and null if open."""
    count_window = _shelf_window("counted_on")
    period_window = _shelf_window("valid_from")
    price_changed = ~col("shelf_price").eqNullSafe(
        lag("shelf_price").over(count_window)
    )
    return (
        _get_latest_counts(history)
        .filter(is_positive("shelf_price"))
        .withColumn("changed", price_changed)
        .withColumn("period", count_if("changed").over(count_window))
        .groupBy(*SHELF_KEY, "period", "shelf_price")
        .agg(F.min("counted_on").alias("valid_from"), count("*").alias("counts"))
        .select(
            *SHELF_KEY,
            "valid_from",
            lead("valid_from").over(period_window).alias("valid_to"),
            "shelf_price",
            lag("shelf_price").over(period_window).alias("previous_price"),
            "counts",
        )
    )


def stockout_spells(history: DataFrame) -> DataFrame:
    """Return one row per run of consecutive out-of-stock counts for an item and store."""
    count_window = _shelf_window("counted_on")
    in_stock = col("stock_qty") > 0
    window_cols = {
        "spell": count_if(in_stock).over(count_window),
        "stock_before": lag("stock_qty").over(count_window),
        "next_count": lead("counted_on").over(count_window),
    }
    return (
        _get_latest_counts(history)
        .filter(all_not_null("stock_qty"))
        .withColumns(window_cols)
        .filter(~in_stock)
        .groupBy(*SHELF_KEY, "spell")
        .agg(
            F.min("counted_on").alias("first_empty"),
            F.max("counted_on").alias("last_empty"),
            count("*").alias("empty_counts"),
            min_by("stock_before", "counted_on").alias("stock_before"),
            max_by("next_count", "counted_on").alias("restocked_on"),
        )
        .withColumn("days_out", datediff("restocked_on", "first_empty"))
        .drop("spell")
    )


def measure_price_cut_response(
    periods: DataFrame, transactions: DataFrame, window_days: int = 7
) -> DataFrame:
    """Sum units and revenue before and after each price cut. The cut date counts as after."""
    daily_sales = (
        transactions.filter(is_sale())
        .groupBy(
            col("tpnd").alias("item"),
            col("store_id").alias("location"),
            to_date("sold_at").alias("day"),
        )
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("total_net_spend_amt").alias("revenue"),
        )
    )
    date_range = sequence(
        date_sub("cut_on", window_days), date_add("cut_on", window_days - 1)
    )
    phase_filters = {
        "before": col("day") < col("cut_on"),
        "after": col("day") >= col("cut_on"),
    }
    agg_exprs = [
        or_zero(F.sum(when(in_phase, col(metric)))).alias(f"{metric}_{phase}")
        for metric in ("units", "revenue")
        for phase, in_phase in phase_filters.items()
    ]
    return (
        periods.filter(col("shelf_price") < col("previous_price"))
        .withColumnRenamed("valid_from", "cut_on")
        .withColumn("day", explode(date_range))
        .join(daily_sales, [*SHELF_KEY, "day"], "left")
        .groupBy(*SHELF_KEY, "cut_on", "previous_price", "shelf_price")
        .agg(*agg_exprs)
    )
