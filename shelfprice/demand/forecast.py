"""Forecast weekly units per item and cluster from sales history."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
)

from shelfprice.demand.elasticity import ITEM_CLUSTER_KEY
from shelfprice.functions.logic import total
from shelfprice.functions.numbers import or_zero
from shelfprice.workspace import materialize

# Lookback windows in weeks. The forecast is a fitted blend of mean weekly units over each window.
WINDOW_WEEKS = (1, 4, 13, 52)
MEAN_COLUMNS = [f"mean_{span}" for span in WINDOW_WEEKS]


def _build_rolling_features(weekly_sales: DataFrame, last_week: date) -> DataFrame:
    """Build lagged rolling means for each item-cluster pair and every week after its first sale.

    Each pair has one row per week of history, which bounds the map and window partition sizes.
    """
    weekly_sales = weekly_sales.filter(col("week_start") <= lit(last_week))
    units_by_week = map_from_entries(collect_list(struct("week_start", "units")))
    weeks = sequence("first_week", lit(last_week), expr("INTERVAL 7 DAYS"))
    history_start = weekly_sales.agg(F.min("week_start")).scalar()
    window = Window.partitionBy(*ITEM_CLUSTER_KEY).orderBy("week_start")
    cumulative_units = col("so_far")
    rolling_means = {
        name: try_divide(
            cumulative_units - lag(cumulative_units, span, 0).over(window),
            least("logged", lit(span)),
        )
        for name, span in zip(MEAN_COLUMNS, WINDOW_WEEKS, strict=True)
    }
    return (
        weekly_sales.groupBy(*ITEM_CLUSTER_KEY)
        .agg(F.min("week_start").alias("first_week"), units_by_week.alias("sold"))
        .withColumn("week_start", explode(weeks))
        .withColumn("units", or_zero(col("sold")[col("week_start")]))
        .withColumn("logged", datediff("week_start", history_start) / 7)
        .withColumn("so_far", F.sum("units").over(window) - col("units"))
        .withColumns(rolling_means)
        .filter(col("week_start") > col("first_week"))
        .drop("sold", "logged", "so_far")
    )


def _fit_blend_weights(examples: DataFrame) -> list[float]:
    """Fit weighted least squares, weighting rows inversely to sales level to suit count data."""
    if examples.isEmpty():
        return [1 / len(MEAN_COLUMNS)] * len(MEAN_COLUMNS)
    train_df = examples.select(
        col("units").alias("label"),
        array_to_vector(array(*MEAN_COLUMNS)).alias("features"),
        (1 / (1 + greatest(*MEAN_COLUMNS[1:]))).alias("weight"),
    )
    model = LinearRegression(
        solver="normal", fitIntercept=False, weightCol="weight"
    ).fit(train_df)
    # Round off the floating-point noise caused by nondeterministic aggregation order across tasks.
    return model.coefficients.toArray().round(6).tolist()


def forecast_weeks(
    weekly_sales: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Return one-week-ahead forecasts and actuals from ``first_week`` through ``last_week``.

    Only item-cluster pairs with sales before ``first_week`` are included. The blend weights are
    also fitted on the weeks before it, so no data leaks from the forecast week or later.
    """
    start = lit(first_week)
    history = materialize(
        _build_rolling_features(weekly_sales, last_week).filter(
            col("first_week") < start
        ),
        "history",
    )
    weights = _fit_blend_weights(history.filter(col("week_start") < start))
    forecast = total(
        weight * col(name) for weight, name in zip(weights, MEAN_COLUMNS, strict=True)
    )
    return history.filter(col("week_start") >= start).select(
        *ITEM_CLUSTER_KEY,
        "week_start",
        col("units").alias("actual_units"),
        col("mean_1").cast("bigint").alias("last_week_units"),
        greatest(forecast, lit(0.0)).alias("forecast_units"),
    )
