"""Tests for crash-safe saves, online prices and price drift across repeated runs."""

import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

import shelfprice
from shelfprice.sources import files, schemas
from shelfprice.sources.folders import Folder
from shelfprice.workspace import new_scratch_path
from tests import chains
from tests.support import assert_same_rows

DAY = date(2026, 4, 1)
SHELF_PRICE_SCHEMA = {"item": "string", "final_price": "double"}


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing `except Exception` handlers."""


def test_saved_table_survives_crash_between_folder_moves(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/prices"
    original_move = Folder.move_to

    def crash_before_second_move(folder: Folder, target: Folder) -> None:
        if folder.name.startswith("draft"):
            raise SimulatedCrash
        original_move(folder, target)

    for row_count in (2, 3):
        files.save_table(spark.range(row_count), path)
    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Folder, "move_to", crash_before_second_move)
            files.save_table(spark.range(4), path)
        assert_same_rows(shelfprice.read_saved(spark, path), spark.range(3))
    files.save_table(spark.range(5), path)
    assert_same_rows(spark.read.parquet(path), spark.range(5))


def brute_force_best_price(cents: list[int], tolerance_pct: int) -> tuple:
    median = sorted(cents)[(len(cents) - 1) // 2]

    def count_by_band(online_price: int) -> tuple:
        n_higher = sum(
            100 * online_price < (100 - tolerance_pct) * shelf_price
            for shelf_price in cents
        )
        n_lower = sum(
            100 * online_price > (100 + tolerance_pct) * shelf_price
            for shelf_price in cents
        )
        return len(cents) - n_higher - n_lower, n_higher, n_lower

    best_price = min(
        range(2 * max(cents)), key=lambda c: (-count_by_band(c)[0], abs(c - median), c)
    )
    return len(cents), median / 100, best_price / 100, *count_by_band(best_price)


@pytest.mark.parametrize("percent", [0, 5, 29])
def test_online_price_matches_brute_force_search(spark, percent):
    rng = random.Random(percent)
    cents_by_item = {
        str(n): rng.choices(range(1, 8 * n), k=1 + n % 9) for n in range(1, 80)
    }
    cents_by_item["between two shelves"] = [100, 110]
    rows = [
        (item, price / 100) for item, cents in cents_by_item.items() for price in cents
    ]
    rows += [(None, 1.0), ("1", None), ("2", float("nan")), ("3", 0.004), ("free", 0.0)]
    result_df = shelfprice.online_prices(
        chains.create_df(spark, SHELF_PRICE_SCHEMA, rows), percent / 100
    )
    assert_same_rows(
        result_df,
        [
            (item, *brute_force_best_price(c, percent))
            for item, c in cents_by_item.items()
        ],
    )


def test_drift_matches_full_runs_when_markdown_undercuts_sibling_items(spark):
    clearance_fields = {"provision_status": "Discontinued", "doh": "90"}
    overrides = [
        {"item": "clearing", "lasted_price": 135.0} | clearance_fields,
        {"item": "rising sibling", "doh": "3"},
        {"item": "rising sibling", "lasted_price": 88.0},
        {"item": "vanishing", "lasted_price": 0.004, "avail_stock_cost_value": 0.0},
    ]
    clusters_df = chains.create_df(spark, schemas.CLUSTERS_SCHEMA, [(1, 0)])
    inputs = shelfprice.sales_signals(chains.till(spark), clusters_df), clusters_df
    inputs += (chains.create_df(spark, schemas.ELASTICITIES_SCHEMA, []),)
    drift_df = shelfprice.price_drift(chains.stock(spark, *overrides), *inputs, runs=5)
    prices_by_item = {override["item"]: [] for override in overrides}
    reasons = []
    for _ in range(5):
        for row in shelfprice.price_stock(
            chains.stock(spark, *overrides), *inputs
        ).collect():
            overrides[row.row_no - 1]["lasted_price"] = row.recommended_price
            prices_by_item[row.item].append(row.recommended_price)
            reasons += [row.trigger_reason] * (row.item == "clearing")
    assert reasons[0] == "clearance" and reasons[-1] == "clearance|cannibal_capped"
    assert dict(drift_df["item", "prices"].collect()) == prices_by_item | {
        "vanishing": [0.0] * 5
    }
