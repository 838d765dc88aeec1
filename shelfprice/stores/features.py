"""Store-level features derived from stock and transaction data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    hll_sketch_estimate,
    min_by,
    percentile_approx,
    when,
)

from shelfprice.functions.flags import is_loyalty
from shelfprice.functions.logic import first_match, all_not_null
from shelfprice.functions.numbers import nan_to_null, parse_double, or_zero
from shelfprice.functions.sketches import QUANTILE_ACCURACY, distinct_sketch
from shelfprice.operators.medians import exact_median
from shelfprice.operators.scaling import standardize
from shelfprice.sources.schemas import normalize_stock, normalize_till
from shelfprice.workspace import materialize

STOCK_COLUMNS = (
    "item",
    "location",
    "format_desc",
    "region",
    "avg_daily_sales_365",
    "lasted_price",
)
TILL_COLUMNS = ("store_id", "transaction_uid", "cc_flag", "total_net_spend_amt")

# Ordinal encoding of store formats, largest first. Unknown formats default to supermarket.
FORMAT_CODES = {"HYPERMARKET": 0, "SUPERMARKET": 1, "MINI SUPERMARKET": 2}

MEDIAN_COLUMNS = {
    "median_daily_sales": "avg_daily_sales_365",
    "median_price": "lasted_price",
}
FEATURES = (
    "format_code",
    *MEDIAN_COLUMNS,
    "unique_items",
    "avg_basket",
    "loyalty_rate",
)
SCALED_FEATURES = tuple(f"z_{name}" for name in FEATURES)


def _with_store_id(stock: DataFrame) -> DataFrame:
    return stock.filter(all_not_null("location")).withColumn(
        "store_id", col("location")
    )


def _first_non_null(name: str) -> Column:
    return min_by(name, when(all_not_null(name), col("row_no"))).alias(name)


def stock_profiles(stock: DataFrame) -> DataFrame:
    """Return each store's format, region, median sales, median price and distinct item count."""
    stock = _with_store_id(stock)
    format_code = first_match(
        [(col("format_desc") == name, code) for name, code in FORMAT_CODES.items()],
        FORMAT_CODES["SUPERMARKET"],
    )
    # min_by on strings requires a sort, so pre-aggregate to each store's few distinct values.
    label_cols = ["store_id", "format_desc", "region"]
    item_counts = stock.groupBy("store_id").agg(
        count_distinct("item").alias("unique_items")
    )
    labels = (
        stock.groupBy(*label_cols)
        .agg(F.min("row_no").alias("row_no"))
        .groupBy("store_id")
        .agg(*map(_first_non_null, label_cols[1:]))
        .withColumn("format_code", format_code)
        .join(item_counts, "store_id")
    )
    metrics = stock.unpivot(
        "store_id",
        [
            parse_double(stock, source_col).alias(name)
            for name, source_col in MEDIAN_COLUMNS.items()
        ],
        "name",
        "value",
    )
    medians = (
        exact_median(metrics, ["store_id", "name"], "value", "median")
        .groupBy("store_id")
        .agg(
            *[
                F.max(when(col("name") == n, col("median"))).alias(n)
                for n in MEDIAN_COLUMNS
            ]
        )
    )
    return labels.join(medians, "store_id", "left").select(
        *label_cols, "format_code", *MEDIAN_COLUMNS, "unique_items"
    )


def till_profiles(till: DataFrame) -> DataFrame:
    """Return per-store mean line spend, loyalty line share and count of lines with a transaction ID."""
    return (
        till.filter(all_not_null("store_id"))
        .groupBy("store_id")
        .agg(
            avg(parse_double(till, "total_net_spend_amt")).alias("avg_basket"),
            avg(is_loyalty().cast("int")).alias("loyalty_rate"),
            count("transaction_uid").alias("txn_count"),
        )
    )


def store_features(stock: DataFrame, till: DataFrame) -> DataFrame:
    """Join stock and till profiles for every stocked store, including those without sales."""
    stock = normalize_stock(stock, STOCK_COLUMNS)
    till = normalize_till(till, TILL_COLUMNS)
    profiles = stock_profiles(stock).join(till_profiles(till), "store_id", "left")
    return profiles.withColumn("txn_count", or_zero("txn_count"))


def scaled_store_features(stock: DataFrame, till: DataFrame) -> DataFrame:
    """Standardize the six clustering features to z-scores, filling missing values with 0 first."""
    features = store_features(stock, till).drop("txn_count").fillna(0, list(FEATURES))
    return standardize(materialize(features, "store-features"), FEATURES)


def approximate_stock_profiles(stock: DataFrame) -> DataFrame:
    """Estimate medians and item counts with fixed-size sketches, in one pass and a small shuffle."""
    medians = [
        percentile_approx(
            parse_double(stock, source_col), 0.5, QUANTILE_ACCURACY
        ).alias(name)
        for name, source_col in MEDIAN_COLUMNS.items()
    ]
    return (
        _with_store_id(stock)
        .groupBy("store_id")
        .agg(
            count("*").alias("stock_rows"),
            *medians,
            hll_sketch_estimate(distinct_sketch("item")).alias("unique_items"),
        )
    )


def basket_metrics(till: DataFrame) -> DataFrame:
    """Compute basket-level spend, size and loyalty for each store, after deduplicating lines."""
    baskets = materialize(
        till.filter(all_not_null("store_id", "transaction_uid"))
        .distinct()
        .groupBy("store_id", "transaction_uid")
        .agg(
            F.sum(or_zero(nan_to_null("total_net_spend_amt"))).alias("spend"),
            count_distinct("tpnd").alias("size"),
            F.max(is_loyalty().cast("int")).alias("loyalty"),
        )
        .drop("transaction_uid"),
        "baskets",
    )
    means = baskets.groupBy("store_id").agg(
        count("*").alias("baskets"),
        avg("spend").alias("mean_spend"),
        avg("size").alias("mean_size"),
        avg("loyalty").alias("loyalty_rate"),
    )
    medians = exact_median(baskets, ["store_id"], "spend", "median_spend")
    return means.join(medians, "store_id", "left").select(
        "store_id", "baskets", "mean_spend", "median_spend", "mean_size", "loyalty_rate"
    )
