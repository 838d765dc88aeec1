"""Tests for inventory rules, the cannibalization guard, and stock jobs with no SQL equivalent."""

import math
import random
from dataclasses import replace
from datetime import datetime
from itertools import combinations_with_replacement

import pytest
from pyspark.sql.functions import col, lit

from shelfprice.definitions import build_definition_sql
from shelfprice.inventory import queries
from shelfprice.inventory.markdowns import find_markdown_siblings
from shelfprice.inventory.rules import DECISION_COLUMNS, STOCK_COLUMNS, decide_inventory
from shelfprice.inventory.siblings import band_boundary
from shelfprice.inventory.updates import StockTable, merge_updates
from shelfprice.policy import InventoryPolicy
from shelfprice.sources import schemas
from tests import chains
from tests.support import assert_same_rows, parametrize_jobs

NO_ACTION = ("ok", 0.0, "")
REPLENISH_HOLD = ("hold", 0.0, "replenish_signal")
CLEARANCE_MARKDOWN = ("markdown", 0.30, "clearance")
CAPPED_CLEARANCE_MARKDOWN = ("markdown", 0.10, "clearance|cannibal_capped")
ZERO_SALES_MARKDOWN = ("markdown", 0.20, "zero_sales_risk")
PERISHABLE_MARKDOWN = ("markdown", 0.15, "perishable_overstock")
SEASONAL_MARKDOWN = ("markdown", 0.10, "seasonal_ramp_down")

CLEARANCE_STOCK = {"doh": "60", "provision_status": "Discontinue"}
END_OF_SEASON_STOCK = {"expected_doh": "50", "avg_daily_sales_13wk": 8.0}


def collect_decisions(stock_df, **policy) -> list[tuple]:
    rows = (
        decide_inventory(stock_df, InventoryPolicy(**policy))
        .select("row_no", *DECISION_COLUMNS)
        .collect()
    )
    return [tuple(row[1:]) for row in sorted(rows)]


def test_rule_boundaries_and_precedence(spark):
    cases = [
        ({}, NO_ACTION),
        ({"doh": "5"}, REPLENISH_HOLD),
        ({"doh": "7"}, NO_ACTION),
        ({"doh": "5", "soh_on_order_qty": 100.0}, NO_ACTION),
        ({"doh": "5", "avail_stock_volume": math.nan}, NO_ACTION),
        ({"doh": None}, REPLENISH_HOLD),
        ({"doh": "n/a"}, REPLENISH_HOLD),
        (CLEARANCE_STOCK, CLEARANCE_MARKDOWN),
        (CLEARANCE_STOCK | {"provision_status": "DISCONTINUED"}, CLEARANCE_MARKDOWN),
        (CLEARANCE_STOCK | {"provision_status": "Discontinue "}, NO_ACTION),
        (CLEARANCE_STOCK | {"doh": "45"}, NO_ACTION),
        ({"incident_zoh": " 1.00"}, ZERO_SALES_MARKDOWN),
        ({"incident_zoh": "1", "avail_stock_volume": 0.0}, NO_ACTION),
        ({"incident_zoh": "1", "doh": "5"}, ZERO_SALES_MARKDOWN),
        ({"perishable_flag": " Y\t", "doh": "5"}, PERISHABLE_MARKDOWN),
        ({"perishable_flag": "y"}, NO_ACTION),
        ({"perishable_flag": "1", "shelflifedur": "0"}, NO_ACTION),
        (END_OF_SEASON_STOCK, SEASONAL_MARKDOWN),
        (END_OF_SEASON_STOCK | {"expected_doh": "45"}, NO_ACTION),
        (END_OF_SEASON_STOCK | {"avg_daily_sales_365": 0.0}, NO_ACTION),
        (END_OF_SEASON_STOCK | {"perishable_flag": "true"}, PERISHABLE_MARKDOWN),
        (
            END_OF_SEASON_STOCK | CLEARANCE_STOCK | {"doh": "100", "incident_zoh": "1"},
            CLEARANCE_MARKDOWN,
        ),
    ]
    stock_df = chains.stock(spark, *[overrides for overrides, _ in cases])
    assert collect_decisions(stock_df) == [decision for _, decision in cases]


def test_markdown_is_capped_only_by_full_price_sibling_in_price_band(spark):
    cases = [
        (CLEARANCE_STOCK, {"lasted_price": 105.0}, CAPPED_CLEARANCE_MARKDOWN),
        (CLEARANCE_STOCK, {"lasted_price": 85.0}, CAPPED_CLEARANCE_MARKDOWN),
        (CLEARANCE_STOCK, {"lasted_price": 115.0}, CAPPED_CLEARANCE_MARKDOWN),
        (CLEARANCE_STOCK, {"lasted_price": 115.01}, CLEARANCE_MARKDOWN),
        (CLEARANCE_STOCK, {"doh": "5"}, CAPPED_CLEARANCE_MARKDOWN),
        (CLEARANCE_STOCK, {"location": 2}, CLEARANCE_MARKDOWN),
        (CLEARANCE_STOCK, {"item": None}, CLEARANCE_MARKDOWN),
        (CLEARANCE_STOCK, {"item": "cut elsewhere"}, CLEARANCE_MARKDOWN),
        (CLEARANCE_STOCK | {"subclass": None}, {"subclass": None}, CLEARANCE_MARKDOWN),
        (
            CLEARANCE_STOCK | {"lasted_price": 0.1},
            {"lasted_price": 0.0},
            CLEARANCE_MARKDOWN,
        ),
        (
            CLEARANCE_STOCK | {"lasted_price": 0.1},
            {"lasted_price": 0.24},
            CAPPED_CLEARANCE_MARKDOWN,
        ),
        (END_OF_SEASON_STOCK, {}, SEASONAL_MARKDOWN),
    ]
    markdown_rows = [{"subclass": f"s{n}"} | case[0] for n, case in enumerate(cases)]
    sibling_rows = [
        {"subclass": f"s{n}", "item": "B"} | case[1] for n, case in enumerate(cases)
    ]
    other_store_row = CLEARANCE_STOCK | {"item": "cut elsewhere", "location": 9}
    stock_df = chains.stock(spark, *markdown_rows, *sibling_rows, other_store_row)
    assert collect_decisions(stock_df)[: len(cases)] == [case[2] for case in cases]


def test_policy_overrides_thresholds_and_markdown_depths(spark):
    stock_df = chains.stock(
        spark, CLEARANCE_STOCK, {"item": "B", "lasted_price": 140.0, "doh": "9"}
    )
    decisions = collect_decisions(
        stock_df, replenish_cover_days=10, sibling_tolerance=0.4, capped_depth=0.25
    )
    assert decisions == [
        ("markdown", 0.25, "clearance|cannibal_capped"),
        REPLENISH_HOLD,
    ]
    with pytest.raises(ValueError, match="sibling_tolerance"):
        replace(InventoryPolicy(), sibling_tolerance=0.9)


def test_optional_columns_may_be_missing_and_extra_columns_pass_through(spark):
    minimal_df = chains.stock(spark, {"doh": "5"}).select(
        *STOCK_COLUMNS, lit("kept").alias("Own Note")
    )
    row = decide_inventory(minimal_df.withColumnRenamed("doh", "DOH")).first()
    assert (row["Own Note"], row.perishable_flag, row.velocity_trend) == (
        "kept",
        0,
        0.0,
    )
    assert row.trigger_reason == "replenish_signal"
    with pytest.raises(ValueError, match="subclass, doh"):
        decide_inventory(minimal_df.drop("doh", "subclass"))


def is_in_price_band(price: float, other_price: float, tolerance: float) -> bool:
    return abs(other_price - price) / max(price, 1) <= tolerance


@pytest.mark.parametrize("tolerance", [0.01, 0.15, 0.5])
def test_band_boundary_is_bit_exact(spark, tolerance):
    rng = random.Random(1)
    prices = [cents / 100 for cents in range(-150, 3000)]
    prices += [rng.lognormvariate(0, 6) for _ in range(3000)]
    prices_df = chains.create_df(
        spark, {"price": "double"}, [(price,) for price in prices]
    )
    bounds = [
        band_boundary(col("price"), tolerance, direction).alias(f"to{direction}")
        for direction in (-1, 1)
    ]
    for price, low, high in prices_df.select("price", *bounds).collect():
        assert is_in_price_band(low, price, tolerance) and is_in_price_band(
            high, price, tolerance
        )
        assert not is_in_price_band(math.nextafter(low, -math.inf), price, tolerance)
        assert not is_in_price_band(math.nextafter(high, math.inf), price, tolerance)


@pytest.mark.parametrize("tolerance", [0.02, 0.5])
def test_markdown_caps_and_sibling_counts_match_brute_force(spark, tolerance):
    rng = random.Random(2)
    rows = [
        {
            "item": f"cut{n}" if n % 2 else f"full{rng.randrange(4)}",
            "subclass": f"s{rng.randrange(60)}",
            "lasted_price": round(rng.lognormvariate(0.3, 1.2) - 0.5, 2),
        }
        | (CLEARANCE_STOCK if n % 2 else {})
        for n in range(1200)
    ]
    expected_counts = [
        len(
            {
                candidate["item"]
                for candidate in rows[::2]
                if candidate["subclass"] == row["subclass"]
                and candidate["lasted_price"]
                and is_in_price_band(
                    row["lasted_price"], candidate["lasted_price"], tolerance
                )
            }
        )
        for row in rows[1::2]
    ]
    stock_df = chains.stock(spark, *rows)
    actual = find_markdown_siblings(
        stock_df, InventoryPolicy(sibling_tolerance=tolerance)
    ).collect()
    assert [row.sibling_count for row in sorted(actual)] == expected_counts
    decisions = collect_decisions(stock_df, sibling_tolerance=tolerance)[1::2]
    assert decisions == [
        CAPPED_CLEARANCE_MARKDOWN if count else CLEARANCE_MARKDOWN
        for count in expected_counts
    ]


def test_duplicate_and_null_key_rows_are_quarantined(spark, tmp_path):
    row_overrides = [
        {},
        {"doh": "20.0"},
        {"item": None},
        {"location": None},
        {"item": "B"},
    ]
    rows = [
        chains.DEFAULT_STOCK_ROW | {"row_no": n} | overrides
        for n, overrides in enumerate(row_overrides)
    ]
    folder = chains.write_tables(tmp_path, {"stock_snapshot": rows})
    conflicts_df = queries.stock_key_conflicts(spark, folder, f"{tmp_path}/quarantine")
    assert_same_rows(conflicts_df, [("A", 1, 2, 0, 2, 100.0, 100.0)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("row_no", "reason"),
        [(1, "repeated_key"), (2, "no_item"), (3, "no_location")],
    )


def test_late_update_does_not_restore_deleted_key(spark, tmp_path):
    def create_update_df(update_id: int, hour: int, **overrides):
        row = {
            "update_id": update_id,
            "changed_at": datetime(2026, 4, 1, hour),
            "is_delete": False,
        }
        return chains.create_df(
            spark,
            schemas.STOCK_UPDATES_SCHEMA,
            [chains.DEFAULT_STOCK_ROW | row | overrides],
        )

    snapshot_df = chains.stock(spark, {}, {"item": "B"})
    batches = [
        create_update_df(1, 12, is_delete=True),
        create_update_df(2, 9),
        create_update_df(3, 8, item="B", doh=None),
    ]
    stock_table = StockTable(spark, str(tmp_path))
    stock_table.seed(snapshot_df)
    for batch_id in (0, 1, 1, 2, 0):
        stock_table.merge(batches[batch_id], batch_id)
    stock_table.seed(snapshot_df)
    assert_same_rows(
        stock_table.read().select("item", "doh", "update_id"), [("B", None, 3)]
    )
    single_merge_df = merge_updates(
        snapshot_df, batches[2].union(batches[1]).union(batches[0])
    )
    assert_same_rows(stock_table.read(), single_merge_df)


def compute_schedule_revenue(
    depths, price: float, volume: float, daily_sales: float, elasticity: float
) -> float:
    revenue = 0.0
    for depth in depths:
        units_sold = min(volume, 7 * daily_sales * (1 - depth) ** elasticity)
        volume = volume - units_sold
        revenue = revenue + units_sold * price * (1 - depth)
    return revenue


@parametrize_jobs("clearance_schedules")
def test_clearance_schedule_maximizes_revenue(outcome, database):
    inputs = database.sql(f"""
        SELECT d.item, location, markdown_pct, lasted_price, avail_stock_volume,
            avg_daily_sales_13wk, coalesce(elasticity_coeff, -1.2e0)
        FROM (
            SELECT * FROM ({build_definition_sql("inventory_decisions")})
            QUALIFY row_no = min(row_no) OVER (PARTITION BY item, location)
        ) d
        LEFT JOIN saved_clusters c ON store_id = location
        LEFT JOIN ({build_definition_sql("elasticity_load")}) e
            ON tpnd = item AND e.store_cluster_id = coalesce(c.store_cluster_id, -1)
        WHERE item IS NOT NULL AND location IS NOT NULL
            AND regexp_matches(trigger_reason, '^(clearance|seasonal)')
            AND least(lasted_price, avail_stock_volume, avg_daily_sales_13wk) > 0
    """).fetchall()
    rows_by_key = {(row.item, row.location): row for row in outcome.rows}
    assert len(outcome.rows) == len(rows_by_key) == len(inputs)
    for item, location, max_depth, *revenue_args in inputs:
        row = rows_by_key[item, location]
        allowed_depths = [step / 20 for step in range(round(max_depth * 20) + 1)]
        schedules = combinations_with_replacement(allowed_depths, 8)
        revenues = {
            depths: compute_schedule_revenue(depths, *revenue_args)
            for depths in schedules
        }
        assert row.full_price_revenue == pytest.approx(revenues[(0,) * 8], rel=1e-12)
        assert row.best_revenue == pytest.approx(max(revenues.values()), rel=1e-12)
        assert row.best_revenue == pytest.approx(revenues[tuple(row.depths)], rel=1e-12)
    assert any(row.best_revenue > 1.01 * row.full_price_revenue for row in outcome.rows)
