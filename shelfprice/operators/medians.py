"""Exact per-group medians that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from shelfprice.functions.numbers import magnitude_bucket, parse_double
from shelfprice.operators.joins import skew_safe_join


def _contains_median(offset: Column, size: Column) -> Column:
    """Check whether the ``size`` sorted values starting at ``offset`` include a middle value."""
    return (2 * offset <= col("_total")) & (2 * (offset + size) >= col("_total"))


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of ``value_col`` per group as ``output_col``.

    The two middle values are averaged for even counts. Null and NaN are ignored, and groups with
    no values are omitted. Spark's built-in ``median`` holds all of a group's distinct values in one
    task's memory. This version uses a histogram to find the bucket (0.05% wide) that contains the
    median, then sorts only that bucket's distinct values.
    """
    value_counts_df = (
        df.select(*keys, parse_double(df, value_col).alias("_value"))
        .filter(col("_value").isNotNull())
        .groupBy(*keys, "_value")
        .agg(count("*").alias("_copies"))
        .withColumn("_block", magnitude_bucket("_value", finer=64))
    )
    window = Window.partitionBy(*keys)
    bucket_size = col("_size")
    value_count = col("_copies")
    median_buckets_df = (
        value_counts_df.groupBy(*keys, "_block")
        .agg(F.sum(value_count).alias("_size"))
        .withColumn(
            "_before", F.sum(bucket_size).over(window.orderBy("_block")) - bucket_size
        )
        .withColumn("_total", F.sum(bucket_size).over(window))
        .filter(_contains_median(col("_before"), bucket_size))
    )
    offset = (
        F.min("_before").over(window)
        + F.sum(value_count).over(window.orderBy("_value"))
        - value_count
    )
    return (
        skew_safe_join(
            value_counts_df,
            median_buckets_df,
            [*keys, "_block"],
            "inner",
            nulls_match=True,
        )
        .withColumn("_passed", offset)
        .filter(_contains_median(col("_passed"), value_count))
        .groupBy(*keys)
        .agg(avg("_value").alias(output_col))
    )
