"""Greedy maximum coverage: select a small set of items that covers the most baskets.

The greedy algorithm repeatedly selects the item in the most uncovered baskets. A naive
implementation needs one pass over the baskets per item. Instead, each pass evaluates a complete
tentative selection: it finds the top candidates at every position given the items before it. The
selection is correct up to its first mismatch, where the pass yields the true greedy choice, and
the remaining candidates form the next tentative selection. This converges to the exact greedy
result, usually in a few passes.
"""

import json
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    from_json,
    inline,
    lit,
    sequence,
    transform,
    when,
)

from shelfprice.functions.flags import is_in_basket
from shelfprice.operators.chunks import collect_chunked_sets, large_groups
from shelfprice.operators.joins import skew_safe_join
from shelfprice.operators.ranking import top_k
from shelfprice.stores.assignment import CLUSTER_COLUMN, with_cluster
from shelfprice.workspace import materialize

_BASKET_KEY = [CLUSTER_COLUMN, "transaction_uid"]

# Maps each position to its top candidate items and their marginal gains (newly covered baskets).
TopCandidates = dict[int, dict[str, int]]


def _with_first_covering_position(
    baskets: DataFrame, selections: dict[int, list[str]], has_chunks: bool
) -> DataFrame:
    """Add the first position in the cluster's selection that covers each basket, or null."""
    selection_map = from_json(lit(json.dumps(selections)), "map<string, array<string>>")
    selection = selection_map[col(CLUSTER_COLUMN).cast("string")]
    positions = transform(
        "items", lambda item: array_position(selection, item).cast("int")
    )
    df = baskets.withColumn("reached_at", array_min(array_remove(positions, 0)))
    if not has_chunks:
        return df
    unchunked = df.filter("chunks IS NULL")
    chunked = df.filter("chunks IS NOT NULL")
    first_positions = chunked.groupBy(*_BASKET_KEY).agg(
        F.min("reached_at").alias("reached_at")
    )
    return unchunked.unionByName(
        skew_safe_join(chunked.drop("reached_at"), first_positions, _BASKET_KEY)
    )


def _find_top_candidates(
    baskets: DataFrame, max_items: int
) -> dict[int, TopCandidates]:
    """Collect up to ``max_items`` top candidates per cluster and position in a single pass."""
    uncovered_positions = sequence(lit(1), coalesce("reached_at", lit(max_items)))
    gains = (
        baskets.withColumn("tpnd", explode("items"))
        .groupBy(CLUSTER_COLUMN, "tpnd", "reached_at")
        .count()
        .withColumn("pick_no", explode(uncovered_positions))
        .groupBy(CLUSTER_COLUMN, "pick_no", "tpnd")
        .agg(F.sum("count").alias("gain"))
    )
    top_gains = top_k(
        gains, [CLUSTER_COLUMN, "pick_no"], [desc("gain"), "tpnd"], max_items, "rank"
    )
    candidates: dict[int, TopCandidates] = defaultdict(lambda: defaultdict(dict))
    for cluster, position, item, gain, _ in top_gains.collect():
        candidates[cluster][position][item] = gain
    return candidates


def _refine_selection(
    candidates: TopCandidates, selection: list[str], max_items: int
) -> list[str]:
    """Select the unused item with the highest marginal gain at each position.

    An item displaced from the previous selection has no gain at later positions, because the pass
    treated it as already selected. It remains a candidate with the gain from its old position.
    """
    refined: list[str] = []
    displaced: dict[str, int] = {}
    for position in range(1, max_items + 1):
        gains = displaced | candidates[position]
        ranked = sorted(
            (-gain, item) for item, gain in gains.items() if item not in refined
        )
        if not ranked:
            break
        refined.append(ranked[0][1])
        displaced |= {
            item: gains[item]
            for item in selection[position - 1 : position]
            if item in gains
        }
    return refined


def select_covering_items(
    transactions: DataFrame, clusters: DataFrame, max_items: int = 20
) -> DataFrame:
    """Return each cluster's greedy selection, with marginal gains and cumulative coverage."""
    line_items = with_cluster(transactions.filter(is_in_basket()), clusters)
    large_baskets = large_groups(line_items, _BASKET_KEY)
    baskets = materialize(
        collect_chunked_sets(line_items, _BASKET_KEY, large_baskets, "tpnd", "items"),
        "baskets",
    )
    has_chunks = not large_baskets.isEmpty()

    selections: dict[int, list[str]] = {}
    while True:
        candidates = _find_top_candidates(
            _with_first_covering_position(baskets, selections, has_chunks), max_items
        )
        refined = {
            c: _refine_selection(candidates[c], selections.get(c, []), max_items)
            for c in candidates
        }
        if refined == selections:
            break
        selections = refined

    records = [
        {
            CLUSTER_COLUMN: c,
            "pick_no": position,
            "tpnd": item,
            "new_baskets": candidates[c][position][item],
        }
        for c, items in selections.items()
        for position, item in enumerate(items, start=1)
    ]
    schema_fields = (
        f"{CLUSTER_COLUMN}: bigint, pick_no: int, tpnd: string, new_baskets: bigint"
    )
    selected_items = from_json(
        lit(json.dumps(records)), f"array<struct<{schema_fields}>>"
    )
    covered_count = expr(
        f"sum(new_baskets) OVER (PARTITION BY {CLUSTER_COLUMN} ORDER BY pick_no)"
    )
    cluster_items = F.filter(
        selected_items, lambda record: record[CLUSTER_COLUMN] == col("cluster")
    )
    is_unchunked = col("chunks").isNull()
    basket_count = count_if(is_unchunked) + count_distinct(
        when(~is_unchunked, col("transaction_uid"))
    )
    return (
        baskets.groupBy(col(CLUSTER_COLUMN).alias("cluster"))
        .agg(basket_count.alias("baskets"))
        .select(inline(cluster_items), "baskets")
        .withColumn("covered_share", covered_count / col("baskets"))
        .drop("baskets")
    )
