"""Tests for KVI scores and tiers, using datasets small enough to verify by hand."""

import math

from pyspark.sql.functions import col

from shelfprice.kvi import queries
from shelfprice.kvi.lists import get_top_items_by_channel, get_top_items_by_cluster
from shelfprice.kvi.scoring import STOCK_COLUMNS, score_items, score_stock, tier_of
from shelfprice.sources import schemas
from shelfprice.sources.tables import Tables
from tests import chains
from tests.support import assert_same_rows, group_rows


def create_single_cluster_df(spark):
    return chains.create_df(spark, schemas.CLUSTERS_SCHEMA, [(1, 0)])


def make_stock_row(
    item: str, daily_sales: float, customer_count: float, **overrides
) -> dict:
    averages = {"avg_daily_sales_365": daily_sales, "avg_daily_sales_13wk": daily_sales}
    return {"item": item, "unique_customer": customer_count} | averages | overrides


def collect_scores(spark, stock_df, till_df) -> list[tuple]:
    rows = score_items(stock_df, till_df, create_single_cluster_df(spark)).collect()
    return [(row.kvi_score, row.kvi_tier) for row in sorted(rows)]


def test_score_is_weighted_sum_of_four_signals_plus_bonus(spark):
    stock_df = chains.stock(
        spark,
        make_stock_row("milk", 41, 410, top300_kvi="Y"),
        make_stock_row("jam", 21, 110, top300_kvi="y"),
        make_stock_row("tea", 21, 110, top300_kvi=" Y"),
        make_stock_row("wax", 1, 10),
    )
    lines = [{"tpnd": "milk"}] * 10 + [{"tpnd": "wax", "discount_amt": 2.0}]
    lines += [{"tpnd": "jam"}] * 3 + [{"tpnd": "jam", "discount_amt": 2.0}]
    assert collect_scores(spark, stock_df, chains.till(spark, *lines)) == [
        (100.0, "Super KVI"),
        (17.5 + 6.25 + 8 + 15 + 10, "Traffic Driver"),
        (17.5 + 6.25 + 0 + 10, "Background"),
        (2.0, "Long-tail"),
    ]


def test_boundary_score_falls_in_lower_tier(spark):
    expected = [(20.0, "Long-tail"), (20.01, "Background"), (50.0, "Background")]
    expected += [(80.0, "Traffic Driver"), (80.01, "Super KVI")]
    scores_df = chains.create_df(spark, {"score": "double"}, expected)
    assert_same_rows(scores_df.select("score", tier_of(col("score"))), expected)


def test_single_row_cluster_scores_twenty_plus_bonus(spark):
    stock_df = chains.stock(
        spark, {}, {"location": 404, "top300_kvi": "Y", "doh": "NaN"}
    )
    scored_df = score_items(
        stock_df, chains.till(spark), create_single_cluster_df(spark)
    )
    assert_same_rows(
        scored_df.select("store_cluster_id", "kvi_score", "doh"),
        [(0, 20.0, 20.0), (-1, 30.0, 999.0)],
    )


def test_signals_are_normalized_before_deduplication(spark):
    stock_df = chains.stock(
        spark,
        make_stock_row("A", 10, 1),
        make_stock_row("B", math.nan, 1),
        make_stock_row("A", 40, 1, lasted_price=0.0),
    )
    assert collect_scores(spark, stock_df, chains.till(spark)) == [
        (28.75, "Background"),
        (20.0, "Long-tail"),
    ]


def test_name_and_hierarchy_columns_are_optional(spark):
    stock_df = chains.stock(spark, {}).select("row_no", *STOCK_COLUMNS)
    scored_df = score_items(
        stock_df, chains.till(spark, {}), create_single_cluster_df(spark)
    )
    assert not {"item_name", "lasted_price", "section_name"} & set(scored_df.columns)
    assert scored_df.first().kvi_score == 20


def test_accepts_uppercase_columns_other_types_and_missing_row_no(spark):
    rows = [
        make_stock_row("7", 9, 1),
        make_stock_row("8", 1, 1),
        make_stock_row("7", 1, 1),
    ]
    stock_df = chains.stock(spark, *rows).drop("row_no")
    stock_df = stock_df.withColumns(
        {name: col(name).cast("int") for name in ("item", "doh")}
    )
    stock_df = stock_df.toDF(*[name.upper() for name in stock_df.columns])
    till_df = chains.till(spark, {"tpnd": "7"}, {"tpnd": "not a number"})
    scored_df = score_items(stock_df, till_df, create_single_cluster_df(spark))
    assert_same_rows(
        scored_df["item", "kvi_score", "doh"], [("7", 75.0, 20.0), ("8", 0.0, 20.0)]
    )


def test_top_n_lists_are_prefixes_of_longer_lists(spark, folders):
    tables = Tables(spark, folders["messy"])
    scored_df = score_stock(tables.stock, tables.till, tables.clusters)
    assert_same_rows(
        get_top_items_by_cluster(scored_df, 3),
        get_top_items_by_cluster(scored_df).filter("list_rank <= 3"),
    )
    top_item_groups = group_rows(
        get_top_items_by_channel(tables.till, 10).collect(), "tpnd"
    ).values()
    assert {len(rows) for rows in top_item_groups} > {3}
    assert all(
        row.in_every_channel == (len(rows) == 3)
        for rows in top_item_groups
        for row in rows
    )


def test_kvi_lists_are_partitioned_by_cluster(spark, folders, tmp_path):
    published_df = queries.local_kvi_lists(spark, folders["messy"], f"{tmp_path}/lists")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/lists/store_cluster_id=-1"),
        published_df.filter("store_cluster_id = -1").drop("store_cluster_id"),
    )
