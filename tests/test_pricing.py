"""Tests for price recommendations, price publishing and joint price optimization."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import lit, raise_error

from shelfprice.definitions import build_definition_sql
from shelfprice.pricing.publish import (
    PRICE_LIST_SCHEMA,
    PriceList,
    RecommendationHistory,
)
from shelfprice.pricing.recommend import (
    RECOMMENDATIONS_SCHEMA,
    as_recommendations,
    price_scores,
)
from shelfprice.sources import schemas
from tests.chains import create_df
from tests.support import assert_same_rows, group_rows, parametrize_jobs

SCORE_SCHEMA = {
    "item": "string",
    "kvi_score": "double",
    "kvi_tier": "string",
    "lasted_price": "double",
}
DECISION_SCHEMA = {
    "item": "string",
    "inventory_flag": "string",
    "markdown_pct": "double",
    "doh": "double",
    "expected_doh": "double",
    "avail_stock_cost_value": "double",
    "row_no": "bigint",
    "trigger_reason": "string",
}
MONDAY = date(2026, 4, 6)
TUESDAY = date(2026, 4, 7)


def recommend(spark, scores, decisions=(), elasticities=()):
    store_columns = {"location": lit(1), "store_cluster_id": lit(0)}
    priced_df = price_scores(
        create_df(spark, SCORE_SCHEMA, scores).withColumns(store_columns),
        create_df(spark, DECISION_SCHEMA, decisions).withColumns(store_columns),
        create_df(spark, schemas.ELASTICITIES_SCHEMA, elasticities),
    )
    return as_recommendations(priced_df, MONDAY)


def test_prices_and_bounds_are_exact_to_the_cent(spark):
    scores = [
        ("A", 90, "Super KVI", 100),
        ("B", 60, "Traffic Driver", 50),
        ("C", 30, "Background", 20),
        ("D", 5, "Long-tail", 10),
        ("held", 30, "Background", 100),
        ("frozen", 100, "Super KVI", 8),
        ("costly", 0, "Long-tail", 10),
    ]
    decisions = [
        ("A", "ok", 0, 15, 20, 60),
        ("B", "markdown", 0.15, 5, 10, 30),
        ("C", "ok", 0, 20, 20, 10),
        ("D", "ok", 0, 30, 20, 5),
        ("held", "hold", 0, 2, 0, math.nan),
        ("frozen", "markdown", 0.30, 90, 20, 1),
        ("costly", "markdown", 0.30, 20, 20, 500),
    ]
    prices_df = recommend(spark, scores, decisions)
    bounds_df = prices_df.select(
        "item", "price_lower_bound", "recommended_price", "price_upper_bound"
    )
    assert set(bounds_df.collect()) == {
        ("A", 97.00, 100.00, 101.50),
        ("B", 44.00, 46.62, 53.00),
        ("C", 15.80, 20.00, 22.10),
        ("D", 7.15, 9.96, 11.43),
        ("held", 79.00, 100.48, 110.50),
        ("frozen", 8.00, 8.00, 8.00),
        ("costly", 7.00, 11.50, 11.50),
    }


def test_elasticity_limits_markdown_depth(spark):
    items = ["default", "deaf", "keen", "other cluster"]
    prices_df = recommend(
        spark,
        [(item, 0, "Long-tail", 100) for item in items],
        [(item, "markdown", 0.30) for item in items],
        [("deaf", 0, 0.0), ("keen", 0, 2.0), ("other cluster", 1, -9.0)],
    )
    assert_same_rows(
        prices_df.select("item", "elasticity_coeff", "recommended_price"),
        zip(items, [-1.2, 0.0, 2.0, -1.2], [96.4, 100.0, 94.0, 96.4], strict=True),
    )


def test_missing_scores_and_decisions_use_defaults(spark):
    prices_df = recommend(
        spark,
        [
            ("undecided", None, None, 10),
            ("twice", 0, "Seasonal", 100),
            (None, 0, "Long-tail", 10),
        ],
        [
            ("twice", "markdown", 0.3, 0, 0, 0, 8),
            ("twice", "hold", 0, 0, 0, 0, 3),
            (None, "hold"),
        ],
    )
    assert_same_rows(
        prices_df.select(
            "item", "item_name", "kvi_tier", "inventory_flag", "recommended_price"
        ),
        [
            ("undecided", "", "Background", "ok", 10.0),
            ("twice", "", "Seasonal", "hold", 100.48),
            (None, "", "Long-tail", "ok", 10.0),
        ],
    )


def test_no_valid_prices_returns_empty_df_with_all_columns(spark):
    prices_df = recommend(
        spark, [(str(p), 10, "Long-tail", p) for p in (0, -1, None, math.nan)]
    )
    assert prices_df.columns == list(RECOMMENDATIONS_SCHEMA)
    assert prices_df.count() == 0


def test_history_overwrites_only_rerun_date_and_survives_failed_write(spark, tmp_path):
    def create_run_df(*prices: float):
        return recommend(
            spark, [(f"at {price}", 100, "Super KVI", price) for price in prices]
        )

    def read_history(day: date | None = None):
        history = RecommendationHistory(spark, str(tmp_path))
        return history.read(day).select("calendar_date", "recommended_price")

    history = RecommendationHistory(spark, str(tmp_path))
    history.record(create_run_df(1.0, 2.0), MONDAY)
    history.record(create_run_df(3.0), TUESDAY)
    failing_df = (
        create_run_df(4.0, 5.0)
        .repartition(2)
        .withColumn("item_name", raise_error(lit("stopped")))
    )
    with pytest.raises(Exception, match="stopped"):
        history.record(failing_df, MONDAY)
    assert_same_rows(read_history(MONDAY), [("2026-04-06", 1.0), ("2026-04-06", 2.0)])

    history.record(create_run_df(4.0), MONDAY)
    assert_same_rows(read_history(), [("2026-04-06", 4.0), ("2026-04-07", 3.0)])
    assert all("2026-04-07" in path for path in read_history(TUESDAY).inputFiles())
    history.record(create_run_df(), TUESDAY)
    assert_same_rows(read_history(), [("2026-04-06", 4.0)])


def test_applying_changes_updates_price_list_idempotently(spark, tmp_path):
    old_rows = [("same", 1, 1.0), ("moved", 1, 2.0), ("gone", 2, 3.0), ("same", 3, 1.0)]
    new_df = create_df(
        spark,
        PRICE_LIST_SCHEMA,
        [old_rows[0], ("moved", 1, 2.5), ("fresh", 4, 9.0), old_rows[3]],
    )
    price_list = PriceList(spark, str(tmp_path))
    price_list.reset(create_df(spark, PRICE_LIST_SCHEMA, old_rows))
    changes_df = price_list.changes_to(new_df)
    for _ in range(2):
        price_list.apply(changes_df)
        assert_same_rows(price_list.read(), new_df)
    assert_same_rows(
        changes_df.select("item", "change_type"),
        [("moved", "changed"), ("gone", "removed"), ("fresh", "added")],
    )
    assert price_list.changes_to(new_df).isEmpty()


@parametrize_jobs("joint_price_optimization")
def test_joint_optimization_respects_bounds_and_preserves_store_margin(
    outcome, database
):
    priced_rows = database.sql(f"""
        SELECT item, location, recommended_price, inventory_flag, units, elasticity, unit_cost
        FROM ({build_definition_sql("priced_rows")}) WHERE on_shelf
    """).fetchall()
    rows_by_key = {(row.item, row.location): row for row in outcome.rows}
    assert len(outcome.rows) == len(rows_by_key) == len(priced_rows)
    for item, location, recommended, flag, units, elasticity, cost in priced_rows:
        row = rows_by_key[item, location]
        price = row.optimized_price
        assert (
            row.price_lower_bound <= price <= row.price_upper_bound
            and price == round(price, 2)
        )
        assert price <= recommended if row.kvi_score > 50 else price >= recommended
        assert price == recommended or (
            flag == "ok" and price >= min(cost, recommended)
        )
        if cost and price:
            margin = units * (price / row.current_price) ** elasticity * (price - cost)
            assert row.optimized_margin == pytest.approx(margin)
    for rows in group_rows(outcome.rows, "location").values():
        assert (
            sum(row.optimized_margin - row.recommended_margin for row in rows) > -1e-6
        )
