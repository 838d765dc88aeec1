"""Backtest elasticity sources and remap coefficients when stores are reclustered."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    log,
    sqrt,
    when,
)

from shelfprice.demand.elasticity import (
    ITEM_CLUSTER_KEY,
    get_latest_coefficients,
    pool_elasticities,
)
from shelfprice.functions.numbers import snap_to_zero
from shelfprice.operators.joins import skew_safe_join
from shelfprice.policy import DEFAULT_ELASTICITY
from shelfprice.stores.assignment import CLUSTER_COLUMN
from shelfprice.workspace import materialize

OLD_CLUSTER = "saved_cluster_id"
_EPSILON = 1e-9


def backtest_elasticities(
    weekly_sales: DataFrame,
    catalog: DataFrame,
    clusters: DataFrame,
    supplied: DataFrame,
    test_start: date,
) -> DataFrame:
    """Compute each elasticity source's error in log units per cluster, from ``test_start`` on.

    A prediction is the item-cluster pair's training mean plus the elasticity times the change in
    log price. The sources are none (zero), the default, the supplied coefficients, and those
    fitted on the training weeks only. All are evaluated on the same rows: catalog items with
    sales in the training period.
    """
    weekly_sales = weekly_sales.join(
        catalog.selectExpr("item AS tpnd"), "tpnd", "left_semi"
    )
    weekly_sales = materialize(
        weekly_sales.select(*ITEM_CLUSTER_KEY, "week_start", "units", "unit_price"),
        "weekly-sales",
    )
    is_train = col("week_start") < lit(test_start)
    log_deltas = {
        name: log(column)
        - avg(when(is_train, log(column))).over(Window.partitionBy(*ITEM_CLUSTER_KEY))
        for name, column in (("x", "unit_price"), ("y", "units"))
    }
    test_df = weekly_sales.withColumns(log_deltas).filter(
        ~is_train & col("x").isNotNull()
    )
    fitted = pool_elasticities(weekly_sales.filter(is_train), catalog, clusters)
    for name, coefficients in (("supplied", supplied), ("fitted", fitted)):
        test_df = test_df.join(
            coefficients.selectExpr(*ITEM_CLUSTER_KEY, f"elasticity_coeff AS {name}"),
            ITEM_CLUSTER_KEY,
            "left",
        )
    sources = {
        "none": lit(0.0),
        "default": lit(DEFAULT_ELASTICITY),
        "supplied": coalesce("supplied", lit(DEFAULT_ELASTICITY)),
        "fitted": col("fitted"),
    }
    error = col("y") - col("elasticity") * col("x")
    return (
        test_df.withColumns(sources)
        .unpivot([*ITEM_CLUSTER_KEY, "x", "y"], list(sources), "source", "elasticity")
        .groupBy("source", CLUSTER_COLUMN)
        .agg(
            count("*").alias("test_rows"),
            count_distinct("tpnd").alias("tested_items"),
            snap_to_zero(sqrt(avg(error * error)), _EPSILON).alias("rms_error"),
            snap_to_zero(avg(F.abs(error)), _EPSILON).alias("mean_abs_error"),
        )
    )


def remap_coefficients(feed: DataFrame, cluster_mapping: DataFrame) -> DataFrame:
    """Remap a feed's coefficients to new clusters by averaging over each new cluster's stores.

    ``cluster_mapping`` has one row per store, with its ``saved_cluster_id`` (the join key to the
    feed) and its new cluster. Stores with no coefficient in the feed are excluded from the mean.
    """
    transitions = cluster_mapping.groupBy(OLD_CLUSTER, CLUSTER_COLUMN).agg(
        count("*").alias("stores")
    )
    transitions = transitions.withColumn(
        "cluster_stores", F.sum("stores").over(Window.partitionBy(CLUSTER_COLUMN))
    )
    transitions = materialize(transitions, "moves")
    supplied = get_latest_coefficients(feed, default=None).withColumnRenamed(
        CLUSTER_COLUMN, OLD_CLUSTER
    )
    coeff = col("elasticity_coeff")
    store_count = col("stores")
    # Clamp the mean to [min, max] so floating-point error cannot alter a lone coefficient.
    weighted_mean = least(
        greatest(F.sum(coeff * store_count) / F.sum(store_count), F.min(coeff)),
        F.max(coeff),
    )
    return (
        skew_safe_join(
            supplied.filter(coeff.isNotNull()), transitions, [OLD_CLUSTER], "inner"
        )
        .groupBy(*ITEM_CLUSTER_KEY, "cluster_stores")
        .agg(
            F.sum(store_count).alias("supplied_stores"),
            snap_to_zero(weighted_mean, _EPSILON).alias("elasticity_coeff"),
            F.min(coeff).alias("min_coeff"),
            F.max(coeff).alias("max_coeff"),
        )
    )
