"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and the number of iterations is logarithmic in the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from shelfprice.operators.joins import skew_safe_join
from shelfprice.workspace import materialize


def _find_min_neighbours(edges_df: DataFrame, key: str) -> DataFrame:
    return edges_df.groupBy(col("node").alias(key)).agg(F.min("root").alias("lowest"))


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum neighbour, then merge each node's targets."""
    redirected_df = skew_safe_join(
        edges_df, _find_min_neighbours(edges_df, "root"), ["root"]
    ).select("node", coalesce("lowest", "root").alias("root"))
    new_source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        skew_safe_join(
            redirected_df, _find_min_neighbours(redirected_df, "node"), ["node"]
        )
        .select(new_source.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in no other edge."""
    return (
        edges_df.selectExpr("stack(2, node, true, root, false) AS (vertex, points)")
        .groupBy("vertex")
        .agg((F.max("points") & (count("*") > 1)).alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def find_component_roots(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component."""
    directed_df = edges_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges_df = materialize(directed_df, "edges")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_compress_paths(edges_df), "edges")
    return edges_df
