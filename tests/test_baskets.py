"""Tests for the iterative basket jobs against brute-force references."""

from collections import Counter

import numpy as np
import pytest

from shelfprice.baskets.coverage import select_covering_items
from shelfprice.definitions import build_definition_sql
from shelfprice.sources import schemas
from tests import chains
from tests.support import assert_same_rows, parametrize_jobs


@parametrize_jobs("kvi_basket_coverage")
def test_coverage_matches_greedy_reference(outcome, database):
    clusters = database.sql(f"""
        SELECT store_cluster_id, list(items) FROM (
            SELECT store_cluster_id, list(DISTINCT tpnd) AS items
            FROM ({build_definition_sql("clustered_lines")})
            WHERE tpnd IS NOT NULL AND transaction_uid IS NOT NULL AND quantity > 0
            GROUP BY store_cluster_id, transaction_uid
        ) GROUP BY store_cluster_id
    """).fetchall()
    expected = []
    for cluster_id, baskets in clusters:
        uncovered = baskets
        for rank in range(1, 21):
            if uncovered:
                counts = Counter(item for basket in uncovered for item in basket)
                best_item, gain = min(
                    counts.items(), key=lambda entry: (-entry[1], entry[0])
                )
                uncovered = [basket for basket in uncovered if best_item not in basket]
                expected.append(
                    (
                        cluster_id,
                        rank,
                        best_item,
                        gain,
                        1 - len(uncovered) / len(baskets),
                    )
                )
    assert_same_rows(outcome.rows, expected)


def test_coverage_skips_redundant_items_and_stops_at_full_coverage(spark):
    baskets = ["ab", "ab", "ab", "abc", "cd", "d", "e"]
    lines = [
        {"transaction_uid": f"B{basket_id}", "tpnd": item}
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    coverage_df = select_covering_items(
        chains.till(spark, *lines), chains.create_df(spark, schemas.CLUSTERS_SCHEMA, [])
    )
    assert_same_rows(
        coverage_df,
        [(-1, 1, "a", 4, 4 / 7), (-1, 2, "d", 2, 6 / 7), (-1, 3, "e", 1, 1.0)],
    )


@parametrize_jobs("traffic_driver_rank")
def test_traffic_scores_match_exact_pagerank(outcome, database):
    baskets = database.sql(f"""
        SELECT first(tpnd ORDER BY spend DESC, tpnd), list(DISTINCT tpnd)
        FROM ({build_definition_sql("sales")}) WHERE transaction_uid IS NOT NULL GROUP BY transaction_uid
    """).fetchall()
    items, in_weights, scores = zip(*sorted(outcome.rows), strict=True)
    assert list(items) == sorted(
        {item for _, basket_items in baskets for item in basket_items}
    )
    edge_weights = np.zeros((len(items), len(items)))
    for anchor, basket_items in baskets:
        for item in set(basket_items) - {anchor}:
            edge_weights[items.index(item), items.index(anchor)] += 1
    damped_transitions = (
        0.85 * edge_weights / np.maximum(edge_weights.sum(axis=1, keepdims=True), 1)
    )
    solution = np.linalg.solve(
        np.eye(len(items)) - damped_transitions.T, np.ones(len(items))
    )
    assert list(in_weights) == edge_weights.sum(axis=0).tolist()
    assert scores == pytest.approx(solution / solution.sum(), rel=1e-8)
