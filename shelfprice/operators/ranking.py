"""Top-k selection per group.

Spark optimizes a filter on ``row_number`` into a window group limit that each map task applies
before the shuffle. At most ``k`` rows per group and map task are shuffled, whatever the group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, xxhash64

# When k exceeds this size, a first pass ranks each group across this many salt buckets.
SHORTLIST_SIZE = 100
SHORTLIST_SALTS = 256


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per group, ranked from 1 in ``rank_col``.

    ``order_by`` must define a total ordering.
    """

    def rank_and_filter(
        candidates_df: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(
            f"{rank_col} <= {k}"
        )

    if k > SHORTLIST_SIZE:
        salt = pmod(xxhash64(*df.columns), lit(SHORTLIST_SALTS))
        df = rank_and_filter(df, [*keys, salt]).drop(rank_col)
    return rank_and_filter(df, keys)


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per key by ``order_by``. Null keys are equal, and nulls sort lowest."""
    return top_k(df, keys, order_by, 1, "_place").drop("_place")


def last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row per key by ``order_by``. Null keys are equal, and nulls sort lowest."""
    return top_k(df, keys, [desc(name) for name in order_by], 1, "_place").drop(
        "_place"
    )
