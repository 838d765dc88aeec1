"""Joins that tolerate hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

BROADCAST_ROWS = 1_000_000


def skew_safe_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to a table with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. A plain join to an
    aggregate on the same keys violates the first condition, so one task would process the hot key.
    Null-safe equality shuffles on derived keys, which decouples the join's partitioning from
    adjacent operators and keeps it splittable. Spark still broadcasts the table if runtime
    statistics show that it is small.
    """
    key_aliases = {key: f"_partner_{key}" for key in keys}
    conditions = [f"{key} <=> {alias}" for key, alias in key_aliases.items()]
    if not nulls_match:
        conditions += [f"{alias} IS NOT NULL" for alias in key_aliases.values()]
    joined_df = df.join(
        table.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return (
        joined_df
        if how in ("left_semi", "left_anti")
        else joined_df.drop(*key_aliases.values())
    )


def broadcast_if_small(table: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow table if ``max_rows``, an upper bound on its row count, is small enough."""
    return broadcast(table) if max_rows <= BROADCAST_ROWS else table
