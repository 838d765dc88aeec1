"""Selection of one online price per item that matches the shelf price in the most stores."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct, when

from shelfprice.functions.numbers import (
    clip,
    magnitude_bucket,
    nearest_cents,
    parse_double,
    or_zero,
)
from shelfprice.operators.joins import skew_safe_join
from shelfprice.operators.running import RunningAggregate, with_running_aggregates
from shelfprice.pricing.paid import CHANNEL_TOLERANCE
from shelfprice.workspace import materialize

# A double cannot represent every whole cent above this limit, so larger prices are invalid.
_MAX_CENTS = 2**53


def _find_price_breakpoints(
    shelf_prices_df: DataFrame, price_col: str, tolerance: Fraction
) -> DataFrame:
    """Count shelf prices and tolerance interval starts and exclusive ends, per item and cent."""
    tolerance_cents_sql = (
        f"cents::DECIMAL(19) * {tolerance.numerator} DIV {tolerance.denominator}"
    )
    event_exprs = [
        "cents, n, 0L, 0L",
        "cents - reach, 0L, n, 0L",
        "cents + reach + 1, 0L, 0L, n",
    ]
    return (
        shelf_prices_df.select(
            "item",
            nearest_cents(parse_double(shelf_prices_df, price_col)).alias("cents"),
        )
        .filter(f"item IS NOT NULL AND cents BETWEEN 1 AND {_MAX_CENTS}")
        .groupBy("item", col("cents").cast("long").alias("cents"))
        .agg(count("*").alias("n"))
        .withColumn("reach", expr(tolerance_cents_sql))
        .selectExpr(
            "item",
            f"stack(3, {', '.join(event_exprs)}) AS (cents, lying, begun, ceased)",
        )
        .groupBy("item", "cents")
        .agg(*[F.sum(name).alias(name) for name in ("lying", "begun", "ceased")])
    )


def online_prices(
    shelf_prices_df: DataFrame,
    tolerance: float = CHANNEL_TOLERANCE,
    price_col: str = "final_price",
) -> DataFrame:
    """Return the whole-cent price per ``item`` within ``tolerance`` of the most shelf prices.

    The result need not equal any store's price. Ties are broken by distance to the lower median
    shelf price, then by lowest price. Unmatched stores are counted in ``dearer_stores`` or
    ``cheaper_stores``. Rows with a null item or a price under half a cent are excluded.

    Each shelf price matches an interval of cents. A sweep line over the interval endpoints finds
    the maximum overlap without pairwise comparisons, and items with a wide price range are split
    across several tasks.
    """
    if not 0 <= tolerance < 1:
        raise ValueError("tolerance must be at least 0 and below 1")
    breakpoints_df = materialize(
        _find_price_breakpoints(shelf_prices_df, price_col, Fraction(str(tolerance))),
        "price-stops",
    )
    count_cols = ("lying", "begun", "ceased")
    aggregates = {
        f"{name}_before": RunningAggregate(F.sum, col(name)) for name in count_cols
    }
    aggregates["next_stop"] = RunningAggregate(F.min, col("cents"), after=True)
    aggregates["lying_after"] = RunningAggregate(F.sum, col("lying"), after=True)
    cumulative_df = with_running_aggregates(
        breakpoints_df, ["item"], ["cents"], magnitude_bucket("cents"), aggregates
    )
    cumulative_df = cumulative_df.withColumns(
        {name: col(name) + or_zero(f"{name}_before") for name in count_cols}
    )

    median_candidate = when(col("lying") >= or_zero("lying_after"), col("cents"))
    item_stats_df = cumulative_df.groupBy("item").agg(
        F.max("lying").alias("stores"), F.min(median_candidate).alias("median")
    )
    online_cents = clip("median", "cents", col("next_stop") - 1)
    match_count = col("begun") - col("ceased")
    result_struct = struct(
        (online_cents / 100).alias("online_price"),
        match_count.alias("matched_stores"),
        (col("stores") - col("begun")).alias("dearer_stores"),
        col("ceased").alias("cheaper_stores"),
    )
    sort_key = struct(-match_count, F.abs(online_cents - col("median")), online_cents)
    return (
        skew_safe_join(cumulative_df.filter(match_count > 0), item_stats_df, ["item"])
        .groupBy("item", "stores", (col("median") / 100).alias("median_price"))
        .agg(min_by(result_struct, sort_key).alias("best"))
        .select("item", "stores", "median_price", "best.*")
    )
