"""Look up supplied price elasticities and fit new ones, per item and store cluster.

The fits regress log units on log net selling price over the weeks in which the item sold.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from shelfprice.functions.logic import all_not_null
from shelfprice.functions.numbers import nan_to_null, or_zero, snap_to_zero
from shelfprice.inventory.shelf import get_unique_shelf_rows
from shelfprice.operators.joins import skew_safe_join
from shelfprice.operators.ranking import last_per_key
from shelfprice.policy import DEFAULT_ELASTICITY, NO_CLUSTER
from shelfprice.stores.assignment import CLUSTER_COLUMN, with_cluster

ITEM_CLUSTER_KEY = ["tpnd", CLUSTER_COLUMN]

# Slopes smaller than this in magnitude are floating-point noise.
_VARIATION_EPSILON = 1e-9


def get_latest_coefficients(
    feed: DataFrame, default: float | None = DEFAULT_ELASTICITY
) -> DataFrame:
    """Return the latest coefficient per item and cluster, or ``default`` if it is null or NaN."""
    return last_per_key(
        feed.filter(all_not_null(*ITEM_CLUSTER_KEY)), ITEM_CLUSTER_KEY, "row_no"
    ).select(
        *ITEM_CLUSTER_KEY,
        coalesce(nan_to_null("elasticity_coeff"), lit(default)).alias(
            "elasticity_coeff"
        ),
    )


def with_elasticity(
    df: DataFrame, elasticities: DataFrame, default: float | None = DEFAULT_ELASTICITY
) -> DataFrame:
    """Add ``elasticity_coeff`` from a lookup table with one row per item and cluster."""
    lookup = elasticities.select(
        col("tpnd").alias("item"), CLUSTER_COLUMN, "elasticity_coeff"
    )
    return skew_safe_join(df, lookup, ["item", CLUSTER_COLUMN]).withColumn(
        "elasticity_coeff", coalesce("elasticity_coeff", lit(default))
    )


def compute_feed_coverage(
    stock: DataFrame, clusters: DataFrame, feed: DataFrame
) -> DataFrame:
    """Count the shelf rows that have a supplied elasticity, per cluster and division."""
    shelf_rows = with_cluster(get_unique_shelf_rows(stock), clusters, "location")
    coeff = col("elasticity_coeff")
    return (
        with_elasticity(
            shelf_rows, get_latest_coefficients(feed, default=None), default=None
        )
        .groupBy(CLUSTER_COLUMN, "division_name")
        .agg(
            count("*").alias("shelf_rows"),
            count(coeff).alias("covered_rows"),
            count_if(coeff >= 0).alias("non_negative_rows"),
            avg(coalesce(coeff, lit(DEFAULT_ELASTICITY))).alias("mean_elasticity"),
        )
    )


def _compute_moments(weekly_sales: DataFrame, *period_columns: Column) -> DataFrame:
    """Compute centred sums of squares and products of log price and log units per item-cluster."""
    log_units = log("units")
    log_price = log("unit_price")
    return weekly_sales.groupBy(*ITEM_CLUSTER_KEY, *period_columns).agg(
        count("*").alias("weeks"),
        regr_sxx(log_units, log_price).alias("sxx"),
        regr_sxy(log_units, log_price).alias("sxy"),
        (F.max("unit_price") / F.min("unit_price")).alias("price_range"),
    )


def fit_elasticities(
    weekly_sales: DataFrame, min_weeks: int = 8, min_price_ratio: float = 1.01
) -> DataFrame:
    """Fit the OLS slope for each item-cluster pair with enough weeks and price variation."""
    slope = snap_to_zero(try_divide("sxy", "sxx"), _VARIATION_EPSILON)
    return (
        _compute_moments(weekly_sales)
        .filter(
            (col("weeks") >= min_weeks) & (F.round("price_range", 6) > min_price_ratio)
        )
        .select(*ITEM_CLUSTER_KEY, "weeks", slope.alias("elasticity_coeff"))
    )


def pool_elasticities(
    weekly_sales: DataFrame,
    catalog: DataFrame,
    clusters: DataFrame,
    prior_weight: float = 0.1,
) -> DataFrame:
    """Estimate an elasticity for every catalog item in every cluster, even without sales.

    Each pair's slope is shrunk towards that of its section, and each section's towards the
    default. ``prior_weight`` is the strength of the prior, in units of price variation (``sxx``).
    """

    def shrink_slope(sxy: Column, sxx: Column, prior: Column) -> Column:
        return (or_zero(sxy) + prior_weight * prior) / (or_zero(sxx) + prior_weight)

    items = catalog.selectExpr("item AS tpnd", "section_name")
    moments = _compute_moments(weekly_sales)
    section_slope = shrink_slope(F.sum("sxy"), F.sum("sxx"), lit(DEFAULT_ELASTICITY))
    sections = (
        items.join(moments, "tpnd", "left")
        .groupBy("section_name")
        .agg(section_slope.alias("section_elasticity"))
    )
    cluster_ids = array_union(
        collect_set(CLUSTER_COLUMN), lit([NO_CLUSTER]).cast("array<bigint>")
    )
    pair_slope = shrink_slope(col("sxy"), col("sxx"), col("section_elasticity"))
    return (
        skew_safe_join(items, sections, ["section_name"], nulls_match=True)
        .withColumn(CLUSTER_COLUMN, clusters.agg(cluster_ids).scalar())
        .withColumn(CLUSTER_COLUMN, explode(CLUSTER_COLUMN))
        .join(moments, ITEM_CLUSTER_KEY, "left")
        .select(
            *ITEM_CLUSTER_KEY,
            or_zero("weeks").alias("weeks"),
            "section_elasticity",
            pair_slope.alias("elasticity_coeff"),
        )
    )


def detect_elasticity_shifts(
    weekly_sales: DataFrame,
    split_date: date,
    min_variation: float = 0.05,
    min_shift: float = 0.5,
) -> DataFrame:
    """Compare each item's elasticity before and since ``split_date``, pooled over clusters."""
    period_filters = {"early": ~col("is_recent"), "recent": col("is_recent")}

    def sum_for_period(column: str, period: str) -> Column:
        return F.sum(when(period_filters[period], col(column)))

    def fit_slope(period: str) -> Column:
        variation = sum_for_period("sxx", period)
        slope = when(
            variation > min_variation, sum_for_period("sxy", period) / variation
        )
        return snap_to_zero(slope, _VARIATION_EPSILON)

    change = col("recent_elasticity") - col("early_elasticity")
    shift = when(change < -min_shift, "more_sensitive").when(
        change > min_shift, "less_sensitive"
    )
    return (
        _compute_moments(
            weekly_sales, (col("week_start") >= lit(split_date)).alias("is_recent")
        )
        .groupBy("tpnd")
        .agg(
            *[
                sum_for_period("weeks", period).alias(f"{period}_points")
                for period in period_filters
            ],
            *[
                fit_slope(period).alias(f"{period}_elasticity")
                for period in period_filters
            ],
        )
        .filter(change.isNotNull())
        .withColumn("shift", shift.otherwise("stable"))
    )
