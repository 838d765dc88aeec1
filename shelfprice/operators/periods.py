"""Point-in-time (as-of) join of rows to the validity periods of their key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    when,
)

from shelfprice.functions.numbers import clip
from shelfprice.functions.weeks import week_start
from shelfprice.operators.joins import skew_safe_join

_WEEK_SECONDS = 7 * 24 * 3600


def _week_bucket(timestamp_col: str) -> Column:
    """Return a timestamp's bucket index, clipped to ``_week``. Null maps to the last bucket."""
    num_buckets = coalesce("_cells", lit(1))
    elapsed_seconds = (col(timestamp_col) - col("_week").cast("timestamp_ntz")).cast(
        "bigint"
    )
    bucket_index = coalesce(
        floor(elapsed_seconds / _WEEK_SECONDS * num_buckets), num_buckets
    )
    return clip(bucket_index, lit(0), num_buckets - 1)


def _period_weeks() -> Column:
    """Return the weeks of a period that fall within the ``_calendar`` range."""
    first_week = greatest(week_start("valid_from"), "_calendar.first")
    last_week = least(week_start("valid_to"), "_calendar.last")
    # An outlier date could extend an open period over millennia, so fall back to the known weeks.
    is_short = datediff(last_week, first_week).between(0, 7 * size("_calendar.weeks"))
    return when(
        is_short, sequence(first_week, last_week, expr("INTERVAL 7 DAYS"))
    ).otherwise(
        F.filter("_calendar.weeks", lambda week: week.between(first_week, last_week))
    )


def join_periods(
    df: DataFrame,
    periods_df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    weeks_df: DataFrame,
) -> DataFrame:
    """Join each row to every period with the same key that contains its ``timestamp_col``.

    A period spans ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if open-ended).
    ``weeks_df`` lists the distinct trading weeks in which rows may fall, as ``week_start``.

    Each key's week is split into as many buckets as there are periods starting in it, and rows are
    joined only to periods that overlap their bucket. This keeps non-matching candidates per row
    low, even for hot keys. ``periods_df`` is read several times and should be materialized.
    """
    week_keys = [*keys, "_week"]
    bucket_counts_df = periods_df.groupBy(
        *keys, week_start("valid_from").alias("_week")
    ).agg(count("*").alias("_cells"))
    calendar_df = weeks_df.selectExpr(
        "struct(min(week_start) AS first, max(week_start) AS last, array_agg(week_start) AS weeks)"
    )
    weekly_periods_df = periods_df.withColumn("_calendar", calendar_df.scalar()).select(
        *periods_df.columns, explode(_period_weeks()).alias("_week")
    )
    buckets = explode(sequence(_week_bucket("valid_from"), _week_bucket("valid_to")))
    bucketed_periods_df = (
        skew_safe_join(weekly_periods_df, bucket_counts_df, week_keys)
        .withColumn("_cell", buckets)
        .drop("_cells")
    )
    weekly_rows_df = skew_safe_join(
        df.withColumn("_week", week_start(timestamp_col)), bucket_counts_df, week_keys
    )
    return (
        skew_safe_join(
            weekly_rows_df.withColumn("_cell", _week_bucket(timestamp_col)),
            bucketed_periods_df,
            [*week_keys, "_cell"],
            "inner",
        )
        .filter(
            f"valid_from <= {timestamp_col} AND (valid_to IS NULL OR {timestamp_col} < valid_to)"
        )
        .drop("_week", "_cells", "_cell")
    )
