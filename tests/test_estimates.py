"""Tests for approximate aggregation error bounds and out-of-sample model predictions."""

import math
from datetime import date
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from shelfprice.definitions import build_definition_sql
from shelfprice.inventory.queries import zero_sales_risk_model
from shelfprice.kvi.perception import item_roles
from shelfprice.operators.crossfit import predict_out_of_fold
from shelfprice.sources import schemas
from shelfprice.sources.tables import Tables
from tests import chains
from tests.support import assert_same_rows, group_rows, parametrize_jobs


def assert_near_quantile(
    estimate: float | None, values: list[float], quantile: float
) -> None:
    valid_values = np.array(
        [value for value in values if value is not None and not math.isnan(value)]
    )
    if not len(valid_values):
        assert estimate is None
        return
    assert (valid_values <= estimate).mean() >= quantile - 0.01
    assert (valid_values >= estimate).mean() >= 1 - quantile - 0.01


def area_under_curve(predictions: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        np.array([p for label, p in predictions if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives[None]).mean() + 1) / 2


@parametrize_jobs("approx_store_features")
def test_approx_store_features_are_within_tolerance(outcome, database):
    exact = database.sql("""
        SELECT location, list(avg_daily_sales_365), list(lasted_price), count(DISTINCT item)
        FROM stock_snapshot WHERE location IS NOT NULL GROUP BY location ORDER BY location
    """).fetchall()
    for row, (store, sales, prices, item_count) in zip(
        sorted(outcome.rows), exact, strict=True
    ):
        assert (row.store_id, row.stock_rows) == (store, len(prices))
        assert_near_quantile(row.median_daily_sales, sales, 0.5)
        assert_near_quantile(row.median_price, prices, 0.5)
        assert row.unique_items == pytest.approx(item_count, rel=0.03, abs=1)


@parametrize_jobs("approx_paid_price_bands")
def test_approx_paid_price_bands_are_within_tolerance(outcome, database):
    paid_prices = database.sql(f"""
        SELECT tpnd, list(spend / quantity) FROM ({build_definition_sql("sales")}) GROUP BY tpnd ORDER BY tpnd
    """).fetchall()
    for row, (item, prices) in zip(sorted(outcome.rows), paid_prices, strict=True):
        assert (row.tpnd, row.sale_count) == (item, len(prices))
        assert (
            min(prices)
            == row.min_price
            <= row.p05
            <= row.p50
            <= row.p95
            <= row.max_price
        )
        assert row.max_price == max(prices)
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_near_quantile(estimate, prices, quantile)


@parametrize_jobs("approx_customer_breadth")
def test_approx_customer_counts_are_within_tolerance(outcome, database):
    exact = database.sql(f"""
        SELECT tpnd, store_cluster_id, count(*), count(DISTINCT customer_id)
        FROM ({build_definition_sql("clustered_lines")}) WHERE tpnd IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY tpnd, ROLLUP (store_cluster_id)
    """).fetchall()
    actual = {row[:2]: row[2:] for row in outcome.rows}
    assert len(outcome.rows) == len(exact)
    for item, cluster, line_count, customer_count in exact:
        assert actual[item, cluster] == (
            line_count,
            pytest.approx(customer_count, rel=0.03, abs=1),
        )


@parametrize_jobs("kvi_membership_model")
def test_model_predicts_kvi_membership(folder, outcome, database):
    expected_labels = database.sql("""
        SELECT item, count(*) FILTER (top300_kvi IN ('Y', 'y')) > 0
        FROM stock_snapshot WHERE item IS NOT NULL GROUP BY item
    """).fetchall()
    assert_same_rows([row[:2] for row in outcome.rows], expected_labels)
    assert all(0 <= row.kvi_probability <= 1 for row in outcome.rows)
    if folder == "sample":
        assert area_under_curve([row[1:] for row in outcome.rows]) >= 0.85


@parametrize_jobs("zero_sales_risk_model")
def test_zero_sales_risk_is_predictive_and_calibrated(folder, outcome, database):
    expected_labels = database.sql(f"""
        SELECT item, location, CASE incident_zoh WHEN 1 THEN true WHEN 0 THEN false END
        FROM ({build_definition_sql("shelf_stock")})
    """).fetchall()
    assert_same_rows([row[:3] for row in outcome.rows], expected_labels)
    assert all(0 <= row.risk <= 1 for row in outcome.rows)
    if folder == "sample":
        predictions = [row[2:] for row in outcome.rows if row.incident is not None]
        assert area_under_curve(predictions) >= 0.70
        assert abs(mean(risk - incident for incident, risk in predictions)) <= 0.02


def test_zero_sales_risk_is_predictive_with_only_two_stores(spark, folders, tmp_path):
    two_store_columns = {
        "item": col("row_no").cast("string"),
        "location": 3 + pmod(F.hash("row_no"), lit(2)).cast("bigint"),
    }
    stock_df = Tables(spark, folders["sample"]).stock.withColumns(two_store_columns)
    stock_df.write.parquet(f"{tmp_path}/stock_snapshot.parquet")
    predictions = (
        zero_sales_risk_model(spark, str(tmp_path))["incident", "risk"]
        .dropna()
        .collect()
    )
    assert area_under_curve(predictions) >= 0.70
    assert abs(mean(risk - incident for incident, risk in predictions)) <= 0.02


def test_out_of_fold_predictions_do_not_leak_group_labels(spark):
    def predict_probabilities(label_fn) -> list[float]:
        rows = [(n, n % 12, float(n % 7), label_fn(n)) for n in range(240)]
        schema = {"id": "int", "store": "int", "size": "double", "label": "boolean"}
        scored_df = predict_out_of_fold(
            chains.create_df(spark, schema, rows),
            ["id"],
            {"x": col("size")},
            "label",
            "store",
            "p",
        )
        return [row.p for row in sorted(scored_df.collect())]

    baseline = predict_probabilities(lambda n: n % 7 + n % 5 > 5)
    flipped = predict_probabilities(lambda n: (n % 7 + n % 5 > 5) != (n % 12 == 0))
    assert baseline[::12] == flipped[::12]
    assert baseline != flipped
    assert max(predict_probabilities(lambda n: False)) < 0.02
    assert set(predict_probabilities(lambda n: None)) == {0.5}


def test_assigns_expected_roles_to_typical_items(spark):
    def make_sale(
        item: str, basket_id: str, customer_id: int, day: int, price: float
    ) -> dict:
        sold_at = chains.DEFAULT_SALE_ROW["sold_at"].replace(day=day)
        line = {
            "tpnd": item,
            "transaction_uid": basket_id,
            "customer_id": customer_id,
            "sold_at": sold_at,
        }
        return line | {"total_net_spend_amt": price}

    visits = [(customer_id, day) for customer_id in range(8) for day in range(1, 11)]
    lines = [
        make_sale("milk", f"{customer_id}/{day}", customer_id, day, 2)
        for customer_id, day in visits
    ]
    lines += [
        make_sale("gum", f"{customer_id}/1", customer_id, 1, 0.5)
        for customer_id in range(8)
    ]
    lines += [
        make_sale("tv", f"{customer_id}/tv", customer_id, 20, 900)
        for customer_id in range(4)
    ]
    subclasses = {
        "milk": "dairy",
        "gum": "sweets",
        "tv": "video",
        "new tv": "video",
        "odd": None,
    }
    catalog = [
        {"item": item, "subclass": subclass} for item, subclass in subclasses.items()
    ]
    online_signals = [{"item": "tv", "impressions": 9000, "click_throughs": 700}]
    roles_df = item_roles(
        chains.till(spark, *lines),
        chains.create_df(spark, schemas.CATALOG_SCHEMA, catalog),
        chains.create_df(spark, schemas.ONLINE_SIGNALS_SCHEMA, online_signals),
    )
    assert_same_rows(
        roles_df.select("item", "role", "role_basis"),
        [
            ("milk", "everyday", "own_sales"),
            ("gum", "impulse", "own_sales"),
            ("tv", "destination", "own_sales"),
            ("new tv", "destination", "subclass"),
            ("odd", None, "none"),
        ],
    )


@parametrize_jobs("item_roles", on=["sample"])
def test_roles_match_expected_feature_profiles(outcome, database):
    catalog = database.sql("SELECT item FROM product_catalog").fetchall()
    assert_same_rows([row[:1] for row in outcome.rows], catalog)
    rows_by_role = group_rows([row for row in outcome.rows if row.baskets], "role")

    def sort_roles_by_median(feature: str) -> list[str]:
        return sorted(
            rows_by_role,
            key=lambda role: median(row[feature] for row in rows_by_role[role]),
        )

    assert sort_roles_by_median("paid_price") == ["impulse", "everyday", "destination"]
    assert sort_roles_by_median("clicks_per_basket")[-1] == "destination"
    assert sort_roles_by_median("repeat_share")[-1] == "everyday"


@parametrize_jobs("price_recognition_index")
def test_recognition_index_is_bounded_and_predicts_curated_kvi_list(
    folder, outcome, database
):
    expected_keys = database.sql(
        f"SELECT DISTINCT tpnd, store_cluster_id FROM ({build_definition_sql('sales')})"
    )
    assert_same_rows([row[:2] for row in outcome.rows], expected_keys.fetchall())
    assert all(
        0 <= score <= 1 for row in outcome.rows for score in [*row[3:-1], row[-1] / 100]
    )
    if folder == "sample":
        kvi_query = database.sql(
            "SELECT item FROM stock_snapshot WHERE top300_kvi = 'Y'"
        )
        kvi_items = set(kvi_query.fetchall())
        assert (
            area_under_curve([(row[:1] in kvi_items, row[-1]) for row in outcome.rows])
            >= 0.8
        )
