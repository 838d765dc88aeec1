"""Tests comparing generic operators with brute force on inputs with hot keys, ties and nulls."""

import math
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, when

from shelfprice.functions.weeks import week_start
from shelfprice.operators import chunks, itemsets, kmeans, pagerank
from shelfprice.operators.components import find_component_roots
from shelfprice.operators.joins import skew_safe_join
from shelfprice.operators.medians import exact_median
from shelfprice.operators.periods import join_periods
from shelfprice.operators.ranking import first_per_key, last_per_key, top_k
from shelfprice.operators.running import RunningAggregate, with_running_aggregates
from shelfprice.operators.scaling import standardize
from tests.chains import create_df
from tests.support import assert_same_rows

KEYED_SCHEMA = {"key": "string", "n": "bigint"}


def test_skew_safe_join_matches_null_keys_only_when_enabled(spark):
    df = create_df(spark, {"key": "string"}, [("a",), ("",), (None,)])
    lookup_df = create_df(spark, KEYED_SCHEMA, [("a", 1), (None, 2)])
    assert_same_rows(
        skew_safe_join(df, lookup_df, ["key"]), [("a", 1), ("", None), (None, None)]
    )
    assert_same_rows(
        skew_safe_join(df, lookup_df, ["key"], "left_anti"), [("",), (None,)]
    )
    assert_same_rows(
        skew_safe_join(df, lookup_df, ["key"], "inner", nulls_match=True),
        [("a", 1), (None, 2)],
    )


@pytest.mark.parametrize("k", [2, 150])
def test_top_k_keeps_highest_ranked_rows_per_group(spark, k):
    values_by_key = {"hot": range(2000), "few": range(3), None: range(160)}
    df = create_df(
        spark,
        KEYED_SCHEMA,
        [(key, n) for key, values in values_by_key.items() for n in values],
    )
    expected = [
        (key, n, len(values) - n)
        for key, values in values_by_key.items()
        for n in values[-k:]
    ]
    assert_same_rows(top_k(df, ["key"], [desc("n")], k, "rank"), expected)


def test_first_and_last_per_key_order_nulls_first(spark):
    df = create_df(
        spark, KEYED_SCHEMA, [("a", 2), ("a", None), ("a", 1), (None, 5), (None, 4)]
    )
    assert_same_rows(first_per_key(df, ["key"], "n"), [("a", None), (None, 4)])
    assert_same_rows(last_per_key(df, ["key"], "n"), [("a", 2), (None, 5)])


def test_running_aggregates_carry_across_buckets(spark):
    rng = random.Random(3)
    values_by_key = {
        key: sorted(rng.sample(range(500), size))
        for key, size in [("a", 200), (None, 9)]
    }
    df = create_df(
        spark,
        KEYED_SCHEMA,
        [(key, n) for key, values in values_by_key.items() for n in values],
    )
    n = col("n")
    aggregates = {
        "sum": RunningAggregate(F.sum, n),
        "next": RunningAggregate(F.min, when(n % 7 == 0, n), after=True),
    }
    expected = [
        (
            key,
            n,
            sum(values[:i]) if i else None,
            next((m for m in values[i + 1 :] if m % 7 == 0), None),
        )
        for key, values in values_by_key.items()
        for i, n in enumerate(values)
    ]
    assert_same_rows(
        with_running_aggregates(df, ["key"], ["n"], floor(n / 20), aggregates), expected
    )


def test_join_periods_matches_brute_force_range_join(spark):
    rng = random.Random(9)
    wednesday = datetime(2026, 1, 7)
    offsets = {
        "busy": rng.sample(range(40_000), 150),
        "calm": [0, 7 * 24 * 60, -(10**7), 10**8],
    }
    periods = []
    for timeline, minutes in offsets.items():
        starts = [wednesday + timedelta(minutes=offset) for offset in sorted(minutes)]
        periods += [
            ("a", timeline, start, end) for start, end in pairwise([*starts, None])
        ]
    deltas = [timedelta(microseconds=n) for n in (-1, 0, 0, 10**9)]
    events = [
        (key, start + delta)
        for _, _, start, _ in periods
        for delta in deltas
        for key in "ab"
    ]
    expected = [
        (key, event_time, timeline, start, end)
        for key, event_time in events
        for period_key, timeline, start, end in periods
        if key == period_key and start <= event_time < (end or datetime.max)
    ]
    events_df = create_df(spark, {"key": "string", "at": "timestamp_ntz"}, events)
    validity_schema = dict.fromkeys(["valid_from", "valid_to"], "timestamp_ntz")
    periods_df = create_df(
        spark, {"key": "string", "line": "string"} | validity_schema, periods
    )
    weeks_df = events_df.select(week_start("at").alias("week_start")).distinct()
    assert_same_rows(
        join_periods(events_df, periods_df, ["key"], "at", weeks_df), expected
    )


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(4)
    groups = {
        "spread": [rng.lognormvariate(0, 3) - 1 for _ in range(3000)],
        "narrow": [1000 + rng.random() for _ in range(501)],
        "far apart": [-5.0, -5.0, 1e9, 1e9],
        "repeats": [2.0] * 40 + [3.0] * 39,
        None: [0.0],
    }
    rows = [
        (key, x) for key, values in groups.items() for x in [*values, None, math.nan]
    ]
    df = create_df(spark, {"key": "string", "x": "double"}, [*rows, ("nothing", None)])
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(exact_median(df, ["key"], "x", "median"), expected)


def test_standardize_returns_zero_for_nulls_and_constants(spark):
    df = create_df(
        spark, {"x": "double", "c": "double"}, [(1, 0.1 + 0.2), (3, 0.3), (None, 0.3)]
    )
    scaled_df = standardize(df, ["x", "c"]).select("z_x", "z_c")
    assert_same_rows(scaled_df, [(-1.0, 0.0), (1.0, 0.0), (0.0, 0.0)])


def test_connected_components_resolve_long_paths(spark):
    path_nodes = random.Random(5).sample(range(1, 200), 120)
    star_edges = [(500, leaf) for leaf in range(300, 400)]
    edges_df = create_df(
        spark,
        {"a": "int", "b": "int"},
        [*pairwise(path_nodes), *star_edges, *star_edges, (900, 900)],
    )
    expected = [
        (node, min(path_nodes)) for node in path_nodes if node != min(path_nodes)
    ]
    expected += [(node, 300) for node in [*range(301, 400), 500]]
    assert_same_rows(find_component_roots(edges_df, "a", "b"), expected)


@pytest.mark.parametrize("extrapolated", [0, 8])
def test_pagerank_converges_on_graph_with_closed_cycle(
    spark, monkeypatch, extrapolated
):
    monkeypatch.setattr(pagerank, "EXTRAPOLATED_SERIES", extrapolated)
    nodes_df = create_df(spark, {"node": "string"}, [("a",), ("b",), ("c",)])
    edges = [("a", "b", 1), ("b", "a", 5), ("c", "a", 2)]
    edges_df = create_df(
        spark, {"source": "string", "target": "string", "weight": "int"}, edges
    )
    scores = dict(pagerank.compute_pagerank(nodes_df, edges_df, damping=0.5).collect())
    assert scores == pytest.approx({"a": 8 / 18, "b": 7 / 18, "c": 3 / 18}, rel=1e-8)


def test_kmeans_finds_small_distant_clusters_from_few_sampled_points(
    spark, monkeypatch
):
    monkeypatch.setattr(kmeans, "DRAWN_PER_PASS", 5)
    rng = random.Random(6)
    cluster_sizes = {(0, 0): 2000, (9, 9): 300, (-200, 50): 2}
    rows = [
        (rng.gauss(x, 1), rng.gauss(y, 1))
        for (x, y), n in cluster_sizes.items()
        for _ in range(n)
    ]
    points_df = create_df(spark, {"x": "double", "y": "double"}, rows)
    assert [c.size for c in kmeans.fit(points_df, ["x", "y"], [3], seed=1)[3]] == [
        2,
        2000,
        300,
    ]


@pytest.mark.parametrize("name", ["c", "distance"])
def test_kmeans_separates_close_points_regardless_of_column_name(spark, name):
    points_df = create_df(spark, {name: "double"}, [(0.0,), (0.0,), (0.001,), (0.002,)])
    clusters_by_k = kmeans.fit(points_df, [name], [1, 3, 4], seed=1)
    assert {k: [c.size for c in clusters] for k, clusters in clusters_by_k.items()} == {
        1: [4],
        3: [2, 1, 1],
        4: [2, 1, 1],
    }


@pytest.mark.parametrize(
    ("chunk_rows", "set_aside"), [(4, 3), (4, 63), (20, 63), (256, 63)]
)
def test_frequent_itemsets_are_exact_whether_or_not_baskets_are_split(
    spark, monkeypatch, chunk_rows, set_aside
):
    monkeypatch.setattr(itemsets, "_MASK_BITS", set_aside)
    monkeypatch.setattr(chunks, "CHUNK_ROWS", chunk_rows)
    rng = random.Random(7)
    items = [f"i{n:02}" for n in range(24)]
    sizes = [24, 20, 17, 12, 9, *rng.choices(range(1, 7), k=120)]
    baskets = [sorted(rng.sample(items, size)) for size in sizes]
    rows = [
        (f"b{basket_id}", item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    lines_df = create_df(
        spark, {"basket": "string", "item": "string"}, rows + rows[::5]
    )
    counts = Counter(
        itemset
        for basket in baskets
        for n in range(1, 5)
        for itemset in combinations(basket, n)
    )
    expected = [
        (list(itemset), count) for itemset, count in counts.items() if count >= 4
    ]
    assert max(len(itemset) for itemset, _ in expected) == 4
    assert_same_rows(itemsets.frequent_sets(lines_df, 4, max_size=4), expected)


def test_ten_large_baskets_generate_only_frequent_candidate_pairs(spark):
    rng = random.Random(10)
    large_baskets = [set(rng.sample(range(1200), 400)) for _ in range(10)]
    rows = [
        (f"giant {n}", item)
        for n, basket in enumerate(large_baskets)
        for item in basket
    ]
    rows += [(f"single {item} {n}", item) for item in range(1200) for n in range(5)]
    lines_df = create_df(spark, {"basket": "string", "item": "bigint"}, rows)
    counts = Counter(
        pair for basket in large_baskets for pair in combinations(sorted(basket), 2)
    )
    baskets = itemsets._Baskets(
        lines_df, itemsets._encode_frequent_items(lines_df, 5), 5
    )
    candidate_count = baskets.proposals(2, None).count()
    assert (
        candidate_count == sum(n >= 5 for n in counts.values()) < counts.total() / 100
    )


def test_hundred_large_baskets_generate_only_frequent_candidate_pairs(spark):
    rng = random.Random(12)
    large_baskets = [rng.sample(range(600), 300) for _ in range(100)]
    rows = [
        (f"giant {n}", item)
        for n, basket in enumerate(large_baskets)
        for item in basket
    ]
    lines_df = create_df(spark, {"basket": "string", "item": "bigint"}, rows)
    counts = Counter(
        pair for basket in large_baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [(list(pair), count) for pair, count in counts.items() if count >= 36]
    baskets = itemsets._Baskets(
        lines_df, itemsets._encode_frequent_items(lines_df, 36), 36
    )
    assert baskets.proposals(2, None).count() == len(expected) < counts.total() / 1000
    itemsets_df = itemsets.frequent_sets(lines_df, 36, max_size=2)
    assert_same_rows(itemsets_df.filter("size(items) = 2"), expected)


def create_single_group_df(spark, tag_sets: list[set[int]]):
    rows = [(row_id, 0, sorted(tags)) for row_id, tags in enumerate(tag_sets)]
    return create_df(spark, {"id": "int", "group": "int", "tags": "array<int>"}, rows)


def reference_similar_pairs(tag_sets: list[set[int]], threshold: float) -> list[tuple]:
    pairs = combinations(enumerate(tag_sets), 2)
    jaccard_scores = (
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in pairs
    )
    return [pair for pair in jaccard_scores if pair[2] >= threshold]
