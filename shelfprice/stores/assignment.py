"""Join store cluster assignments onto a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfprice.policy import NO_CLUSTER

CLUSTER_COLUMN = "store_cluster_id"


def with_cluster(
    df: DataFrame, clusters: DataFrame, store_col: str = "store_id"
) -> DataFrame:
    """Add ``store_cluster_id``, using -1 if the store is null or has no cluster assignment."""
    assignments = clusters.selectExpr(
        "store_id AS _store", f"bigint({CLUSTER_COLUMN}) AS _cluster"
    )
    return df.join(assignments, expr(f"{store_col} = _store"), "left").selectExpr(
        "* EXCEPT (_store, _cluster)",
        f"coalesce(_cluster, {NO_CLUSTER}) AS {CLUSTER_COLUMN}",
    )
