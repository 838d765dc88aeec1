"""Find items that are frequently bought together, so markdowns can keep those baskets intact."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide

from shelfprice.functions.flags import is_in_basket
from shelfprice.operators.itemsets import frequent_sets
from shelfprice.operators.joins import skew_safe_join
from shelfprice.workspace import materialize


def _get_basket_items(transactions: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) rows and the basket count, scanning the input once."""
    basket_items = transactions.filter(is_in_basket()).selectExpr(
        "transaction_uid AS basket", "tpnd AS item"
    )
    basket_items = materialize(basket_items.distinct(), "basket-lines")
    return basket_items, basket_items.select("basket").distinct().count()


def find_item_pairs(transactions: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return item pairs found in at least ``min_baskets`` baskets, with confidence and lift."""
    basket_items, basket_count = _get_basket_items(transactions)
    itemsets = materialize(
        frequent_sets(basket_items, min_baskets, max_size=2), "item-pairs"
    )
    item_counts = itemsets.filter("size(items) = 1").selectExpr("items[0]", "baskets")
    pairs = itemsets.filter("size(items) = 2").selectExpr(
        "items[0] AS item_a", "items[1] AS item_b", "baskets AS together"
    )
    for side in "ab":
        pairs = skew_safe_join(
            pairs, item_counts.toDF(f"item_{side}", f"baskets_{side}"), [f"item_{side}"]
        )
    confidence = {
        f"confidence_{s}": col("together") / col(f"baskets_{s}") for s in "ab"
    }
    lift = confidence["confidence_a"] * basket_count / col("baskets_b")
    return pairs.withColumns(confidence | {"lift": lift})


def find_frequent_itemsets(
    transactions: DataFrame, min_baskets: int = 20, support_divisor: int = 50_000
) -> DataFrame:
    """Return all frequent itemsets of two or more items.

    An itemset must appear in at least ``min_baskets`` baskets and have a support of at least
    ``1 / support_divisor``.
    """
    basket_items, basket_count = _get_basket_items(transactions)
    threshold = max(min_baskets, math.ceil(basket_count / support_divisor))
    return (
        frequent_sets(basket_items, threshold)
        .selectExpr("items AS item_set", "size(items) AS set_size", "baskets")
        .filter("set_size > 1")
        .withColumn("support", try_divide("baskets", lit(basket_count)))
    )
