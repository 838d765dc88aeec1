"""Detect idle and slow-moving stock and predict zero-sales risk."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    lit,
    struct,
    tanh,
    to_date,
    when,
)

from shelfprice.functions.flags import is_sale
from shelfprice.functions.logic import all_not_null
from shelfprice.functions.numbers import (
    is_positive,
    safe_log1p,
    parse_double,
    or_false,
    or_zero,
)
from shelfprice.functions.weeks import explode_period_starts, week_of, week_start
from shelfprice.inventory.rules import clean_stock, is_discontinued
from shelfprice.inventory.shelf import SHELF_KEY, get_unique_shelf_rows
from shelfprice.operators.crossfit import predict_out_of_fold
from shelfprice.operators.joins import skew_safe_join
from shelfprice.policy import InventoryPolicy

PERIOD_WEEKS = 4

# A season has ended once sales fall below half of a peak of at least this many units.
SEASON_PEAK_UNITS = 20
SEASON_FALL_FACTOR = 2

# Yesterday's sales are deliberately excluded to avoid target leakage.
RISK_FEATURES = (
    "avg_daily_sales_365",
    "avg_daily_sales_13wk",
    "forecast_next_7_days",
    "unique_customer",
    "lasted_price",
    "doh",
    "expected_doh",
    "avail_stock_volume",
    "soh_on_order_qty",
    "shelflifedur",
)


def _sales_before(transactions: DataFrame, as_of: date) -> DataFrame:
    sales = transactions.filter(is_sale() & (to_date("sold_at") < lit(as_of)))
    return sales.withColumnsRenamed({"tpnd": "item", "store_id": "location"})


def find_idle_stock(
    stock: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Return stock with no sales in the four weeks before ``as_of``, with its incident flag."""
    last_sales = (
        _sales_before(transactions, as_of)
        .filter(all_not_null("location"))
        .groupBy(*SHELF_KEY)
        .agg(F.max(to_date("sold_at")).alias("last_sale_date"))
    )
    has_recent_sale = col("last_sale_date") >= lit(
        as_of - timedelta(weeks=PERIOD_WEEKS)
    )
    store_counts = last_sales.groupBy("item").agg(
        count_if(has_recent_sale).alias("stores_selling")
    )
    idle_stock = (
        get_unique_shelf_rows(stock)
        .filter(is_positive("avail_stock_volume"))
        .join(last_sales, SHELF_KEY, "left")
        .filter(~or_false(has_recent_sale))
    )
    return skew_safe_join(idle_stock, store_counts, ["item"]).select(
        *SHELF_KEY,
        "avail_stock_volume",
        "last_sale_date",
        datediff(lit(as_of), "last_sale_date").alias("idle_days"),
        or_zero("stores_selling").alias("stores_selling"),
        (parse_double(stock, "incident_zoh", 0) == 1).alias("flagged"),
    )


def find_ended_seasons(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return items whose sales in the last four full weeks fell far below their four-week peak."""
    latest_start = lit(week_of(as_of) - timedelta(weeks=PERIOD_WEEKS))
    start, units = col("start"), col("units")
    period_sales = (
        _sales_before(transactions, as_of)
        .groupBy("item", week_start("sold_at").alias("week"))
        .agg(F.sum("quantity").alias("units"))
        .withColumn("start", explode_period_starts("week", PERIOD_WEEKS))
        .filter(start <= latest_start)
        .groupBy("item", "start")
        .agg(F.sum(units).alias("units"))
    )
    peak = col("peak_units")
    return (
        period_sales.groupBy("item")
        .agg(
            F.max(struct(units, start))["start"].alias("peak_start"),
            F.max(units).alias("peak_units"),
            or_zero(F.sum(when(start == latest_start, units))).alias("recent_units"),
        )
        .filter(
            (peak >= SEASON_PEAK_UNITS)
            & (peak > SEASON_FALL_FACTOR * col("recent_units"))
        )
    )


def compute_season_excess(
    stock: DataFrame,
    transactions: DataFrame,
    as_of: date,
    policy: InventoryPolicy = InventoryPolicy(),
) -> DataFrame:
    """Compute the units each store holds above plan for items whose season has ended."""
    cover_days = parse_double(stock, "doh", 0)
    planned_days = parse_double(stock, "expected_doh", 0)
    volume = parse_double(stock, "avail_stock_volume", 0)
    is_overstocked = (
        (planned_days > policy.seasonal_cover_days)
        & (cover_days > planned_days)
        & (volume > 0)
    )
    with_excess = stock.withColumn(
        "excess_units", when(is_overstocked, volume * (1 - planned_days / cover_days))
    )
    overstock = get_unique_shelf_rows(with_excess).filter(all_not_null("excess_units"))
    return skew_safe_join(
        overstock, find_ended_seasons(transactions, as_of), ["item"], "inner"
    ).select(*SHELF_KEY, "peak_start", "peak_units", "recent_units", "excess_units")


def zero_sales_risk(
    stock: DataFrame, policy: InventoryPolicy = InventoryPolicy()
) -> DataFrame:
    """Predict each shelf row's zero-sales incident probability, training on other stores' flags."""
    incident_flag = parse_double(stock, "incident_zoh")
    raw_features = {name: parse_double(stock, name) for name in RISK_FEATURES}
    log_features = {
        f"{name}_size": safe_log1p(value) for name, value in raw_features.items()
    }
    null_indicators = {
        f"{name}_unknown": value.isNull() for name, value in raw_features.items()
    }
    stock_features = get_unique_shelf_rows(stock).withColumns(
        {"incident": when(incident_flag.isin(0, 1), incident_flag == 1)}
        | log_features
        | null_indicators
    )
    features = {name: col(name) for name in log_features | null_indicators} | {
        "trend": tanh("velocity_trend"),
        "perishable": col("perishable_flag"),
        "discontinued": is_discontinued(stock, policy),
    }
    return predict_out_of_fold(
        clean_stock(stock_features, policy),
        SHELF_KEY,
        features,
        "incident",
        "location",
        "risk",
    )
