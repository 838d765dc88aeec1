"""Weekly markdown schedule optimization for clearance and end-of-season stock."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, least, lit, pandas_udf, struct, when

from shelfprice.demand.elasticity import with_elasticity
from shelfprice.inventory.rules import rule_name
from shelfprice.inventory.shelf import SHELF_KEY, get_unique_shelf_rows
from shelfprice.stores.assignment import with_cluster
from shelfprice.workspace import materialize

CLEARANCE_RULES = ("clearance", "seasonal_ramp_down")


def _best_schedule(num_weeks: int, depth_step: float, *input_cols: Column) -> Column:
    """Search all schedules given each row's weeks of cover, elasticity and number of depth steps.

    Earnings are measured in weeks of full-price revenue. With the defaults there are at most 3,003
    schedules. Rows are processed in chunks so that the working arrays fit in the CPU cache.
    """

    @pandas_udf("earnings double, depths array<double>")
    def search_schedules(
        cover: pd.Series, elasticity: pd.Series, steps: pd.Series
    ) -> pd.DataFrame:
        cover = cover.to_numpy()[:, None]
        elasticity = elasticity.to_numpy()[:, None]
        best_revenue = np.zeros(len(steps))
        best_depths = np.zeros((len(steps), num_weeks))
        for max_step, row_indices in steps.groupby(steps).indices.items():
            depths = np.round(np.arange(max_step + 1) * depth_step, 10)
            schedules = np.array(
                list(combinations_with_replacement(range(max_step + 1), num_weeks))
            )
            for chunk in np.array_split(
                row_indices, 1 + len(row_indices) * len(schedules) // 50_000
            ):
                demand = (1 - depths) ** elasticity[chunk]
                remaining, revenue = cover[chunk], 0.0
                for depth_indices in schedules.T:
                    sold = np.minimum(remaining, demand[:, depth_indices])
                    remaining = remaining - sold
                    revenue = revenue + sold * (1 - depths[depth_indices])
                best_revenue[chunk] = revenue.max(axis=1)
                best_depths[chunk] = depths[schedules[revenue.argmax(axis=1)]]
        return pd.DataFrame({"earnings": best_revenue, "depths": list(best_depths)})

    return search_schedules(*input_cols)


def clearance_schedules(
    decisions: DataFrame,
    clusters: DataFrame,
    elasticities: DataFrame,
    num_weeks: int = 8,
    depth_step: float = 0.05,
) -> DataFrame:
    """Find the revenue-maximizing weekly markdown depths for each clearance or end-of-season row.

    Depths are non-decreasing multiples of ``depth_step``, capped at the row's ``markdown_pct``.
    Assumes demand follows the item's elasticity, with no replenishment and no salvage value.
    """
    price = col("lasted_price")
    volume = col("avail_stock_volume")
    weekly_units = 7 * col("avg_daily_sales_13wk")
    candidates = get_unique_shelf_rows(decisions).where(
        rule_name().isin(*CLEARANCE_RULES)
        & (price > 0)
        & (volume > 0)
        & (weekly_units > 0)
    )
    weeks_of_cover = volume / weekly_units
    elasticity = col("elasticity_coeff")
    # A markdown can only raise revenue if demand is elastic and stock would not sell out anyway.
    can_raise_revenue = (elasticity < -1) & (weeks_of_cover > num_weeks)
    steps = when(
        can_raise_revenue, floor(col("markdown_pct") / depth_step + 1e-9)
    ).otherwise(0)
    candidates = materialize(
        with_elasticity(
            with_cluster(candidates, clusters, "location"), elasticities
        ).select(
            *SHELF_KEY,
            (price * weekly_units).alias("weekly_revenue"),
            weeks_of_cover.alias("cover"),
            elasticity,
            steps.alias("steps"),
        ),
        "clearance-rows",
    )
    baseline_earnings = least("cover", lit(num_weeks))
    baseline_schedule = struct(
        baseline_earnings.alias("earnings"), lit([0.0] * num_weeks).alias("depths")
    )
    optimal_schedule = _best_schedule(
        num_weeks, depth_step, col("cover"), elasticity, col("steps")
    )
    return (
        candidates.where("steps = 0")
        .withColumn("best", baseline_schedule)
        .union(candidates.where("steps > 0").withColumn("best", optimal_schedule))
        .select(
            *SHELF_KEY,
            (col("weekly_revenue") * baseline_earnings).alias("full_price_revenue"),
            (col("weekly_revenue") * col("best.earnings")).alias("best_revenue"),
            "best.depths",
        )
    )
