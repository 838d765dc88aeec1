"""Collect grouped values into arrays of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, collect_set, count, pmod, xxhash64

from shelfprice.operators.joins import skew_safe_join
from shelfprice.workspace import materialize

CHUNK_ROWS = 256


def large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the groups too large for one array, with the number of ``chunks`` each needs."""
    chunk_counts_df = df.groupBy(*keys).agg(
        ceil(count("*") / CHUNK_ROWS).alias("chunks")
    )
    return materialize(chunk_counts_df.filter("chunks > 1"), "large-groups")


def collect_chunked_sets(
    df: DataFrame,
    keys: Sequence[str],
    large_groups_df: DataFrame,
    value: str,
    name: str,
) -> DataFrame:
    """Collect each group's distinct values into an array column called ``name``.

    A regular group produces one row, with null ``chunks`` and ``chunk``. A large group is
    hash-partitioned by value into at most ``chunks`` rows, so no value appears in more than one.
    """
    # The arrays are small but expensive to process downstream, so prevent partition coalescing.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        skew_safe_join(df, large_groups_df, keys)
        .groupBy(*keys, "chunks", pmod(xxhash64(value), "chunks").alias("chunk"))
        .agg(collect_set(value).alias(name))
        .repartition(num_partitions, *keys, "chunk")
    )
