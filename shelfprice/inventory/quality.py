"""Data quality checks to run on source data before pricing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stack,
    to_date,
    when,
)

from shelfprice.functions.flags import is_discounted, is_loyalty
from shelfprice.functions.logic import first_match, all_not_null
from shelfprice.functions.numbers import nan_to_null, parse_double, or_false, or_zero
from shelfprice.inventory.shelf import SHELF_KEY, has_shelf_key
from shelfprice.operators.joins import skew_safe_join

CHECKED_COLUMNS = (
    "avg_daily_sales_365",
    "avg_daily_sales_13wk",
    "unique_customer",
    "lasted_price",
    "doh",
    "expected_doh",
    "avail_stock_volume",
    "soh_on_order_qty",
    "shelflifedur",
    "incident_zoh",
    "forecast_next_7_days",
    "avail_stock_cost_value",
)


def profile_numeric_columns(stock: DataFrame) -> DataFrame:
    """Report null, unparseable, zero and negative counts, plus min and max, per store and column."""
    stack_args = [
        expr
        for name in CHECKED_COLUMNS
        for expr in (lit(name), col(name).isNull(), parse_double(stock, name))
    ]
    unpivoted = stack(lit(len(CHECKED_COLUMNS)), *stack_args).alias(
        "column_name", "absent", "value"
    )
    is_missing = col("absent")
    value = col("value")
    return (
        stock.select("location", unpivoted)
        .groupBy("location", "column_name")
        .agg(
            count("*").alias("stock_rows"),
            count_if(is_missing).alias("null_values"),
            count_if(~is_missing & value.isNull()).alias("unreadable_values"),
            count_if(value == 0).alias("zero_values"),
            count_if(value < 0).alias("negative_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def find_key_conflicts(stock: DataFrame) -> DataFrame:
    """Find duplicate item-store keys and count their distinct row versions."""
    versions = (
        stock.filter(has_shelf_key())
        .groupBy(*[name for name in stock.columns if name != "row_no"])
        .agg(count("*").alias("copies"), F.min("row_no").alias("row_no"))
    )
    return (
        versions.groupBy(*SHELF_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.min("row_no").alias("kept_row_no"),
            count("*").alias("versions"),
            F.min(nan_to_null("lasted_price")).alias("min_price"),
            F.max(nan_to_null("lasted_price")).alias("max_price"),
        )
        .filter(col("copies") > 1)
    )


def get_rejected_rows(stock: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Return rows whose key is null or duplicates an earlier row's, with a rejection ``reason``."""
    reason = first_match(
        [
            (col("item").isNull(), "no_item"),
            (col("location").isNull(), "no_location"),
            (col("row_no") > col("kept_row_no"), "repeated_key"),
        ],
        None,
    )
    return (
        skew_safe_join(stock, conflicts.select(*SHELF_KEY, "kept_row_no"), SHELF_KEY)
        .withColumn("reason", reason)
        .filter(all_not_null("reason"))
    )


def reconcile_stock_and_sales(
    stock: DataFrame, transactions: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Count matched and unmatched items between the stock file and transaction log per store."""
    stock_items = stock.select(
        "item", col("location").alias("store_id"), lit(False).alias("line")
    )
    sold_items = transactions.select(
        col("tpnd").alias("item"), "store_id", lit(True).alias("line")
    )
    is_stocked = col("stocked")
    is_sold = col("lines") > 0
    return (
        stock_items.unionByName(sold_items)
        .filter(all_not_null("item", "store_id"))
        .groupBy("store_id", "item")
        .agg(F.max(~col("line")).alias("stocked"), count_if("line").alias("lines"))
        .groupBy("store_id")
        .agg(
            count_if(is_stocked & is_sold).alias("stocked_and_sold"),
            count_if(~is_sold).alias("stocked_only"),
            count_if(~is_stocked).alias("sold_only"),
            or_zero(F.sum(when(~is_stocked, col("lines")))).alias("unmatched_lines"),
        )
        .join(
            clusters.select("store_id", lit(True).alias("has_cluster")),
            "store_id",
            "left",
        )
        .withColumn("has_cluster", or_false("has_cluster"))
    )


def till_control_totals(transactions: DataFrame) -> DataFrame:
    """Compute daily store totals to reconcile the transaction log with point-of-sale records."""
    amount = nan_to_null("total_net_spend_amt")
    return transactions.groupBy("store_id", to_date("sold_at").alias("sale_date")).agg(
        count("*").alias("line_count"),
        count_distinct("transaction_uid").alias("baskets"),
        count_distinct("tpnd").alias("distinct_items"),
        count_if(is_loyalty()).alias("loyalty_lines"),
        count_if(is_discounted()).alias("discounted_lines"),
        or_zero(F.sum("quantity")).alias("units"),
        or_zero(F.sum(when(amount > 0, amount))).alias("paid"),
        or_zero(F.sum(when(amount < 0, -amount))).alias("refunded"),
    )
