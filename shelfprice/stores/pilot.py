"""Measure the effect of a pricing trial by comparing pilot and control stores."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    sqrt,
    to_date,
    try_divide,
    var_samp,
    when,
)

from shelfprice.functions.flags import is_sale
from shelfprice.functions.logic import all_not_null, total
from shelfprice.operators.joins import skew_safe_join

TRIAL_START = date(2026, 1, 7)
ARMS = ("pilot", "control")


def trial_uplift(
    till: DataFrame,
    profiles: DataFrame,
    catalog: DataFrame,
    start_date: date = TRIAL_START,
) -> DataFrame:
    """Estimate uplift per division using difference-in-differences on log revenue.

    ``revenue_ratio`` is 1 if the trial had no effect, and ``std_error`` is on the log scale.
    A store is included only in divisions where it has sales both before and during the trial.
    """
    arms = profiles.filter(col("pilot_group").isin(*ARMS)).select(
        "store_id", "pilot_group"
    )
    divisions = catalog.filter(all_not_null("division_name")).selectExpr(
        "item AS tpnd", "division_name"
    )
    in_trial = to_date("sold_at") >= lit(start_date)
    revenue = (
        till.filter(is_sale())
        .join(arms, "store_id")
        .groupBy("tpnd", "pilot_group", "store_id", in_trial.alias("started"))
        .agg(F.sum("total_net_spend_amt").alias("spend"))
    )
    started, spend = col("started"), col("spend")
    log_growth = log(F.sum(when(started, spend)) / F.sum(when(~started, spend)))
    growth_by_arm = {
        arm: when(col("pilot_group") == arm, col("growth")) for arm in ARMS
    }
    variance = total(try_divide(var_samp(x), count(x)) for x in growth_by_arm.values())
    return (
        skew_safe_join(revenue, divisions, ["tpnd"], "inner")
        .groupBy("division_name", "pilot_group", "store_id")
        .agg(log_growth.alias("growth"))
        .groupBy("division_name")
        .agg(
            *[count(x).alias(f"{arm}_stores") for arm, x in growth_by_arm.items()],
            *[avg(x).alias(f"{arm}_growth") for arm, x in growth_by_arm.items()],
            exp(avg(growth_by_arm["pilot"]) - avg(growth_by_arm["control"])).alias(
                "revenue_ratio"
            ),
            sqrt(variance).alias("std_error"),
        )
        .filter(all_not_null("revenue_ratio"))
    )
