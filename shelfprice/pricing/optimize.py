"""Joint price optimization per store, where background items fund lower KVI prices.

The objective is to minimize price image while preserving the store's daily margin. Every price
starts at the bottom of its range, which creates a margin shortfall. The shortfall is recovered by
small increases, in descending order of margin gain per point of price image. Successive increases
of a price have diminishing returns, so this greedy order is optimal up to the last one applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    rint,
    when,
)

from shelfprice.functions.flags import is_kvi
from shelfprice.functions.numbers import magnitude_bucket, or_false, or_zero
from shelfprice.inventory.shelf import SHELF_KEY
from shelfprice.operators.joins import skew_safe_join
from shelfprice.operators.running import RunningAggregate, with_running_aggregates
from shelfprice.policy import OK
from shelfprice.pricing.review import (
    BRAND_GAP,
    BRAND_SHELF,
    attention,
    margin_at,
    with_pack,
)
from shelfprice.workspace import materialize

PRICE_INCREASE_STEPS = 6

_OUTPUT_COLUMNS = (
    *SHELF_KEY,
    "kvi_score",
    "kvi_tier",
    "price_lower_bound",
    "price_upper_bound",
    "current_price",
    "recommended_price",
)
_DEMAND_COLUMNS = ("velocity_combined", "elasticity_coeff", "unit_cost")


def _ceil_to_cents(price: Column) -> Column:
    return ceil(price * 100) / 100


def _floor_to_cents(price: Column) -> Column:
    return F.floor(price * 100) / 100


def _with_price_ranges(priced_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the allowed price range ``low..high``, which always contains the recommended price.

    KVI prices may decrease down to unit cost and other prices may increase. Rows with an inventory
    decision, or without valid cost, sales or elasticity, are fixed. Where private-label and national
    brands share a shelf, each side may use half of the slack above the required price gap.
    """
    brand_columns = (*BRAND_SHELF[1:], "private_label", "pack_amount", "unit_price")
    df = materialize(
        with_pack(priced_df, catalog, "left").select(
            *_OUTPUT_COLUMNS, *_DEMAND_COLUMNS, "inventory_flag", *brand_columns
        ),
        "priced",
    )
    is_private_label = col("private_label")
    unit_price = col("unit_price")
    national_min = F.min(when(~is_private_label, unit_price))
    required_min = F.max(when(is_private_label, unit_price)) / (1 - BRAND_GAP)
    unit_floor = when(required_min > national_min, national_min).otherwise(
        (required_min + national_min) / 2
    )
    brand_floors_df = df.groupBy(*BRAND_SHELF).agg(unit_floor.alias("brand_floor"))
    brand_floor = col("brand_floor") * col("pack_amount")
    gap_floor = when(~is_private_label, _ceil_to_cents(brand_floor))
    gap_ceiling = when(is_private_label, _floor_to_cents(brand_floor * (1 - BRAND_GAP)))
    floor = greatest("price_lower_bound", _ceil_to_cents(col("unit_cost")), gap_floor)
    ceiling = least("price_upper_bound", gap_ceiling)

    recommended = col("recommended_price")
    is_adjustable = or_false(
        (col("inventory_flag") == OK)
        & (col("unit_cost") > 0)
        & (col("elasticity_coeff") <= 0)
        & (attention() > 0)
    )
    return skew_safe_join(df, brand_floors_df, BRAND_SHELF).select(
        *_OUTPUT_COLUMNS,
        *_DEMAND_COLUMNS,
        least(recommended, when(is_adjustable & is_kvi(), floor)).alias("low"),
        greatest(recommended, when(is_adjustable & ~is_kvi(), ceiling)).alias("high"),
    )


def _find_profitable_increases(ranges_df: DataFrame) -> DataFrame:
    """Return the price steps that add margin, with their ``cost`` in price image per unit of gain."""
    low = col("low")
    high = col("high")
    step = col("step")

    def price_at_step(step_number: Column) -> Column:
        return (
            rint((low + (high - low) * step_number / PRICE_INCREASE_STEPS) * 100) / 100
        )

    from_price = col("from_price")
    to_price = col("to_price")
    price_image_delta = attention() * (to_price - from_price) / col("current_price")
    return (
        ranges_df.filter(high > low)
        .withColumn("step", explode(lit(list(range(1, PRICE_INCREASE_STEPS + 1)))))
        .withColumns(
            {"from_price": price_at_step(step - 1), "to_price": price_at_step(step)}
        )
        .withColumn("gain", margin_at(to_price) - margin_at(from_price))
        .filter(col("gain") > 0)
        .select(
            *SHELF_KEY,
            "to_price",
            "gain",
            (price_image_delta / col("gain")).alias("cost"),
        )
    )


def optimize_prices(priced_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each shelf row's ``optimized_price`` and its daily margin at all three prices.

    Each store earns at least the margin of the recommended prices, and at least that of the current
    prices if its ranges allow. Margins only include rows with a known cost.
    """
    ranges_df = materialize(_with_price_ranges(priced_df, catalog), "price-ranges")
    current_margin, recommended_margin, low_margin = (
        F.sum(margin_at(col(name)))
        for name in ("current_price", "recommended_price", "low")
    )
    shortfalls_df = ranges_df.groupBy("location").agg(
        (greatest(current_margin, recommended_margin) - low_margin).alias("shortfall")
    )
    increases_df = with_running_aggregates(
        _find_profitable_increases(ranges_df),
        ["location"],
        ["cost", "item", "to_price"],
        magnitude_bucket("cost"),
        {"earned": RunningAggregate(F.sum, col("gain"))},
    )
    raised_prices_df = (
        skew_safe_join(increases_df, shortfalls_df, ["location"])
        .filter(or_zero("earned") < col("shortfall"))
        .groupBy(*SHELF_KEY)
        .agg(F.max("to_price").alias("raised_to"))
    )
    stages = ("current", "recommended", "optimized")
    return (
        ranges_df.join(raised_prices_df, SHELF_KEY, "left")
        .withColumn("optimized_price", coalesce("raised_to", "low"))
        .select(
            *_OUTPUT_COLUMNS,
            "optimized_price",
            *[
                margin_at(col(f"{stage}_price")).alias(f"{stage}_margin")
                for stage in stages
            ],
        )
    )
