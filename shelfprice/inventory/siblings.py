"""Detection of full-price items (siblings) that a markdown could cannibalize.

A sibling shares the store and subclass of a marked-down row and is priced within a band around
it. The data can be heavily skewed by store and subclass, so this module avoids pairwise
comparisons and never collects a whole group in one task.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log2,
    min_by,
    rint,
    sequence,
    struct,
    when,
)

from shelfprice.functions.logic import all_not_null
from shelfprice.functions.numbers import magnitude_bucket, or_false, or_zero
from shelfprice.operators.joins import skew_safe_join
from shelfprice.operators.running import RunningAggregate, with_running_aggregates
from shelfprice.policy import MARKDOWN
from shelfprice.workspace import materialize

LADDER_KEY = ["subclass", "location"]


def within_band(price: Column, other_price: Column, tolerance: float) -> Column:
    """Check whether ``other_price`` is within ``tolerance * max(price, 1)`` of ``price``."""
    return F.abs(other_price - price) / greatest(price, lit(1.0)) <= tolerance


def _price_bucket(price: Column, tolerance: float) -> Column:
    """Assign a price to a bucket wider than half a price band but narrower than a full band."""
    scaled_price = when(price > 1, 1 + log(price)).otherwise(price)
    return rint(scaled_price / (-1.05 * math.log1p(-tolerance)))


def get_full_price_rows(decisions: DataFrame, *, per_store: bool = False) -> DataFrame:
    """Return sibling candidates: rows with a non-zero price whose item has no markdown in any store.

    With ``per_store``, an item is excluded only in the stores where it is marked down.
    """
    join_keys = ["item", "location"] if per_store else ["item"]
    markdown_keys = (
        decisions.filter(col("inventory_flag") == MARKDOWN)
        .select(*join_keys)
        .distinct()
    )
    candidates = decisions.filter(
        all_not_null("item", *LADDER_KEY) & (col("lasted_price") != 0)
    )
    return skew_safe_join(candidates, markdown_keys, join_keys, "left_anti")


def with_has_sibling(df: DataFrame, siblings: DataFrame, tolerance: float) -> DataFrame:
    """Add ``has_sibling``, which is true if any sibling is within the row's price band.

    A band overlaps at most its own price bucket and the two adjacent ones, and never lies strictly
    inside a bucket. Checking four prices is therefore enough: the min and max of its own bucket,
    the max of the bucket below and the min of the bucket above. One aggregation computes them.
    """
    price = col("lasted_price")
    offset = col("_shift")
    bucket = _price_bucket(price, tolerance)
    bound_exprs = {
        "_below": F.max(when(offset == 1, price)),
        "_lowest": F.min(when(offset == 0, price)),
        "_highest": F.max(when(offset == 0, price)),
        "_above": F.min(when(offset == -1, price)),
    }
    bucket_bounds = (
        siblings.select(*LADDER_KEY, price, bucket.alias("_cell"))
        .withColumn("_shift", explode(lit([-1, 0, 1])))
        .groupBy(*LADDER_KEY, (col("_cell") + offset).alias("_cell"))
        .agg(*[expr.alias(name) for name, expr in bound_exprs.items()])
    )
    any_in_band = greatest(
        *[within_band(price, col(name), tolerance) for name in bound_exprs]
    )
    return (
        skew_safe_join(
            df.withColumn("_cell", bucket), bucket_bounds, [*LADDER_KEY, "_cell"]
        )
        .withColumn("has_sibling", or_false(any_in_band))
        .drop("_cell", *bound_exprs)
    )


def band_boundary(other_price: Column, tolerance: float, direction: int) -> Column:
    """Find the lowest (direction -1) or highest (+1) price whose band contains ``other_price``.

    Prices often fall exactly on a band boundary, where the closed-form solution and floating-point
    check disagree. The closed-form estimate is therefore refined by bisection to full precision.
    """
    outermost = greatest if direction > 0 else least
    estimate = outermost(
        other_price / (1 - direction * tolerance), other_price + direction * tolerance
    )
    scale = greatest(F.abs(estimate), lit(1.0))
    step_size = F.pow(lit(2.0), rint(log2(scale)) - 47) * direction
    # Doubles are denser near zero, so bisection needs more iterations there.
    num_iterations = when(F.abs(estimate) > 0.25, 10).otherwise(
        64 - int(math.log2(tolerance))
    )

    def refine_boundary(acc: Column, _: Column) -> Column:
        candidate = acc["price"] + acc["stride"]
        price = when(
            within_band(candidate, other_price, tolerance), candidate
        ).otherwise(acc["price"])
        return struct(price.alias("price"), (acc["stride"] / 2).alias("stride"))

    initial_price = (rint(estimate / step_size) - 1) * step_size
    initial_state = struct(initial_price.alias("price"), step_size.alias("stride"))
    return aggregate(sequence(lit(1), num_iterations), initial_state, refine_boundary)[
        "price"
    ]


def _build_sweep_events(siblings: DataFrame, tolerance: float) -> DataFrame:
    """Build start (+1) and end (-1) events for the price intervals where each item is a sibling.

    Overlapping intervals are merged so that an item listed at several prices is counted once.
    """
    price = col("lasted_price")
    item_window = Window.partitionBy(*LADDER_KEY, "item").orderBy("cell")
    start, end = col("start"), col("end")
    merged_start = when(~or_false(lag(end).over(item_window) >= start), start)
    merged_end = when(~or_false(lead(start).over(item_window) <= end), end)
    return (
        siblings.groupBy(*LADDER_KEY, "item", "cell")
        .agg(F.min(price).alias("lowest"), F.max(price).alias("highest"))
        .withColumn("start", band_boundary(col("lowest"), tolerance, -1))
        .withColumn("end", band_boundary(col("highest"), tolerance, +1))
        .select(*LADDER_KEY, merged_start.alias("opens"), merged_end.alias("closes"))
        .selectExpr(
            *LADDER_KEY, "stack(2, opens, 1, closes, -1) AS (lasted_price, step)"
        )
        .filter(price.isNotNull())
    )


def _filter_nearby_siblings(
    siblings: DataFrame, df: DataFrame, tolerance: float
) -> DataFrame:
    """Keep siblings in or adjacent to a price bucket in ``df``. No others can be in a row's band."""
    bucket = _price_bucket(col("lasted_price"), tolerance)
    target_buckets = df.select(
        *LADDER_KEY, explode(array(bucket - 1, bucket, bucket + 1)).alias("cell")
    )
    bucketed_siblings = siblings.select(
        *LADDER_KEY, "item", "row_no", "lasted_price", bucket.alias("cell")
    )
    return skew_safe_join(
        bucketed_siblings, target_buckets.distinct(), [*LADDER_KEY, "cell"], "left_semi"
    )


def with_sibling_details(
    df: DataFrame, siblings: DataFrame, tolerance: float
) -> DataFrame:
    """Add ``sibling_count`` (distinct items), ``nearest_item`` and ``nearest_price``.

    A sweep line over the distinct prices per store and subclass tracks the number of in-band items
    and the closest sibling on each side. Ties are broken by lower price, then earlier row.
    """
    price = col("lasted_price")
    count_delta = col("step")
    price_keys = [*LADDER_KEY, "lasted_price"]
    df = materialize(df, "markdowns")
    siblings = materialize(_filter_nearby_siblings(siblings, df, tolerance), "siblings")
    price_points = (
        _build_sweep_events(siblings, tolerance)
        .unionByName(
            siblings.select(*price_keys, "item", "row_no"), allowMissingColumns=True
        )
        .unionByName(
            df.select(*price_keys, lit(True).alias("asked")), allowMissingColumns=True
        )
        .filter(all_not_null(*LADDER_KEY))
        .groupBy(*price_keys)
        .agg(
            count_if(count_delta > 0).alias("opened"),
            F.sum(count_delta).alias("step"),
            min_by("item", "row_no").alias("item"),
            F.max("asked").alias("asked"),
        )
    )
    sibling_entry = when(col("item").isNotNull(), struct(price.alias("price"), "item"))
    running_stats = with_running_aggregates(
        price_points,
        LADDER_KEY,
        ["lasted_price"],
        magnitude_bucket(price),
        {
            "open": RunningAggregate(F.sum, count_delta),
            "below": RunningAggregate(F.max, sibling_entry),
            "above": RunningAggregate(F.min, sibling_entry, after=True),
        },
    )
    sibling_count = or_zero("open") + col("opened")
    above_is_nearer = col("above.price") - price < price - col("below.price")
    nearest_candidate = coalesce(
        sibling_entry, when(above_is_nearer, col("above")), "below", "above"
    )
    nearest_sibling = when(sibling_count > 0, nearest_candidate)
    sibling_details = running_stats.filter("asked").select(
        *price_keys,
        sibling_count.alias("sibling_count"),
        nearest_sibling["item"].alias("nearest_item"),
        nearest_sibling["price"].alias("nearest_price"),
    )
    return skew_safe_join(df, sibling_details, price_keys).withColumn(
        "sibling_count", or_zero("sibling_count")
    )
