"""Feature scaling: min-max normalization and z-score standardization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, stddev_pop, struct

from shelfprice.functions.numbers import or_zero, snap_to_zero


def compute_value_ranges(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the per-group minimum and maximum of each column, for use by ``min_max_scale``.

    Joining these back avoids a window, which would process each entire group in one task.
    """
    min_exprs = [F.min(name).alias(f"{name}_low") for name in columns]
    max_exprs = [F.max(name).alias(f"{name}_high") for name in columns]
    return df.groupBy(*keys).agg(*min_exprs, *max_exprs)


def min_max_scale(col_name: str) -> Column:
    """Scale a column to [0, 1] within its group, returning 0 if the group is constant."""
    min_col = f"{col_name}_low"
    max_col = f"{col_name}_high"
    return expr(
        f"if({max_col} > {min_col}, ({col_name} - {min_col}) / ({max_col} - {min_col}), 0D)"
    )


def _z_score(col_name: str, stats: Row) -> Column:
    # Means of equal amounts can differ by floating-point error, which is not real variance.
    if not stats.deviation or stats.deviation <= 1e-13 * abs(stats.mean):
        return lit(0.0)
    return or_zero(snap_to_zero((col(col_name) - stats.mean) / stats.deviation, 1e-9))


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a z-score ``z_<name>`` for each column, using the population standard deviation.

    Nulls and constant columns yield 0. The statistics are computed eagerly, so materialize ``df``
    first if it is expensive to compute.
    """
    column_stats = df.agg(
        *[
            struct(avg(c).alias("mean"), stddev_pop(c).alias("deviation"))
            for c in columns
        ]
    ).first()
    return df.withColumns(
        {
            f"z_{c}": _z_score(c, stats)
            for c, stats in zip(columns, column_stats, strict=True)
        }
    )
