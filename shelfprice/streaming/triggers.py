"""Price review triggers that are created, updated or retracted as till lines arrive.

Each job stores weekly unit sales and, after each batch, recomputes the triggers only for the weeks
that the batch could have affected.
"""

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, when

from shelfprice.demand.sales import (
    SALE_COLUMNS,
    WEEKLY_KEY,
    WeeklySalesTable,
    weekly_subclass_sales,
)
from shelfprice.functions.weeks import add_weeks
from shelfprice.operators.joins import skew_safe_join
from shelfprice.stores.assignment import CLUSTER_COLUMN
from shelfprice.streaming.job import StreamJob

# Velocity triggers compare a week with the mean of the preceding weeks.
BASELINE_WEEKS = 4
MIN_BASELINE_UNITS = 10
VELOCITY_DEVIATION_PERCENT = 15

# Share triggers compare a week with the previous week, within a subclass.
MIN_SUBCLASS_UNITS = 50
SHARE_SHIFT_PERCENT = 10

VELOCITY_TRIGGER_SCHEMA = {
    "tpnd": "string",
    CLUSTER_COLUMN: "bigint",
    "week_start": "date",
    "units": "bigint",
    "baseline_units": "double",
    "direction": "string",
}
ITEM_WEEK_SCHEMA = {"tpnd": "string", "week_start": "date", "subclass": "string"}
SHARE_TRIGGER_SCHEMA = ITEM_WEEK_SCHEMA | {
    "subclass_units": "bigint",
    "previous_share": "double",
    "unit_share": "double",
}


def _shift_weeks(weeks: Iterable[str], offsets: Collection[int]) -> set[str]:
    return {
        str(date.fromisoformat(week) + timedelta(weeks=offset))
        for week in weeks
        for offset in offsets
    }


def _with_trailing_units(
    weekly_df: DataFrame,
    keys: Collection[str],
    lookback_weeks: int,
    target_weeks: Collection[str],
) -> DataFrame:
    """Sum the units sold in each target week (``units``) and its lookback window (``earlier``)."""
    is_current_week = col("ahead") == 0
    return (
        weekly_df.withColumn("ahead", explode(lit(list(range(lookback_weeks + 1)))))
        .withColumn("week_start", add_weeks("week_start", col("ahead")))
        .filter(
            col("week_start").isin([date.fromisoformat(week) for week in target_weeks])
        )
        .groupBy(*keys)
        .agg(
            F.sum(when(is_current_week, col("units")).otherwise(0)).alias("units"),
            F.sum(when(is_current_week, 0).otherwise(col("units"))).alias("earlier"),
        )
    )


def _weeks_with_baseline(sales_weeks: Collection[str]) -> set[str]:
    """Return the weeks up to the latest sale whose baseline window is complete and has sales."""
    if not sales_weeks:
        return set()
    (first_eligible_week,) = _shift_weeks([min(sales_weeks)], [BASELINE_WEEKS])
    candidate_weeks = _shift_weeks(sales_weeks, range(1, BASELINE_WEEKS + 1))
    return {
        week
        for week in candidate_weeks
        if first_eligible_week <= week <= max(sales_weeks)
    }


class VelocityTriggers(StreamJob):
    """Flags weeks in which an item's units in a cluster deviate from their trailing baseline."""

    columns = SALE_COLUMNS

    def __init__(
        self, spark: SparkSession, state_dir: str, clusters: DataFrame
    ) -> None:
        super().__init__(spark, state_dir)
        self._clusters = clusters
        self._weekly = WeeklySalesTable(spark, f"{state_dir}/weekly")
        self._triggers = self._table(
            "triggers", VELOCITY_TRIGGER_SCHEMA, col("week_start")
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        self._weekly.merge(batch_df, self._clusters, version)
        weekly_sums = self._weekly.sums
        # A batch can also make weeks eligible for comparison by extending the history at either end.
        eligible_weeks = _weeks_with_baseline(weekly_sums.partitions())
        newly_eligible_weeks = eligible_weeks - _weeks_with_baseline(
            weekly_sums.partitions(before=version)
        )
        affected_weeks = _shift_weeks(
            weekly_sums.changed_by(version), range(BASELINE_WEEKS + 1)
        )
        stale_weeks = newly_eligible_weeks | (affected_weeks & eligible_weeks)

        weekly_df = weekly_sums.read(
            _shift_weeks(stale_weeks, range(-BASELINE_WEEKS, 1))
        )
        baseline_total = col("earlier")
        deviation = BASELINE_WEEKS * col("units") - baseline_total
        triggers_df = (
            _with_trailing_units(weekly_df, WEEKLY_KEY, BASELINE_WEEKS, stale_weeks)
            .filter(baseline_total >= BASELINE_WEEKS * MIN_BASELINE_UNITS)
            .filter(
                100 * F.abs(deviation) > VELOCITY_DEVIATION_PERCENT * baseline_total
            )
            .withColumn("baseline_units", baseline_total / BASELINE_WEEKS)
            .withColumn("direction", when(deviation > 0, "up").otherwise("down"))
        )
        self._triggers.replace(version, triggers_df, stale_weeks)

    def result(self) -> DataFrame:
        return self._triggers.read()


class ShareTriggers(StreamJob):
    """Flags weeks in which an item's share of its subclass's units rises or falls sharply."""

    columns = SALE_COLUMNS

    def __init__(
        self, spark: SparkSession, state_dir: str, catalog_df: DataFrame
    ) -> None:
        super().__init__(spark, state_dir)
        self._catalog = catalog_df
        self._weekly = self._table(
            "weekly", ITEM_WEEK_SCHEMA | {"units": "bigint"}, col("week_start")
        )
        self._triggers = self._table(
            "triggers", SHARE_TRIGGER_SCHEMA, col("week_start")
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        sales_df = weekly_subclass_sales(batch_df, self._catalog).select(
            *ITEM_WEEK_SCHEMA, "units"
        )
        self._weekly.accumulate(version, sales_df, list(ITEM_WEEK_SCHEMA))
        stale_weeks = _shift_weeks(self._weekly.changed_by(version), (0, 1))

        weekly_df = self._weekly.read(_shift_weeks(stale_weeks, (-1, 0)))
        item_units_df = _with_trailing_units(
            weekly_df, ITEM_WEEK_SCHEMA, 1, stale_weeks
        )
        subclass_keys = ["subclass", "week_start"]
        current_total = col("subclass_units")
        previous_total = col("subclass_earlier")
        subclass_totals_df = (
            item_units_df.groupBy(*subclass_keys)
            .agg(
                F.sum("units").alias("subclass_units"),
                F.sum("earlier").alias("subclass_earlier"),
            )
            .filter(least(current_total, previous_total) >= MIN_SUBCLASS_UNITS)
        )
        # Compare shares by cross-multiplying integers to avoid rounding errors at the threshold.
        current_decimal, previous_decimal = (
            total.cast("decimal(17, 0)") for total in (current_total, previous_total)
        )
        scaled_shift = F.abs(
            col("units") * previous_decimal - col("earlier") * current_decimal
        )
        triggers_df = (
            skew_safe_join(item_units_df, subclass_totals_df, subclass_keys, "inner")
            .filter(
                100 * scaled_shift
                >= SHARE_SHIFT_PERCENT * current_decimal * previous_decimal
            )
            .withColumn("previous_share", col("earlier") / previous_total)
            .withColumn("unit_share", col("units") / current_total)
        )
        self._triggers.replace(version, triggers_df, stale_weeks)

    def result(self) -> DataFrame:
        return self._triggers.read()
