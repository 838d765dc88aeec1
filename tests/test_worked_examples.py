"""Tests for reports, using synthetic retail chains small enough to verify by hand."""

import math
from datetime import date, datetime, timedelta

import pytest

import shelfprice
from shelfprice.jobs import JOBS
from shelfprice.kvi.evidence import compute_role_agreement
from shelfprice.sources import schemas
from tests import chains
from tests.support import assert_same_rows, group_rows, parametrize_jobs

WEDNESDAY = datetime(2026, 1, 7)
PRICING_RUN_SCHEMA = {
    "item": "string",
    "location": "bigint",
    "store_cluster_id": "bigint",
    "current_price": "double",
    "recommended_price": "double",
    "price_lower_bound": "double",
    "price_upper_bound": "double",
    "kvi_score": "double",
    "trigger_reason": "string",
}


def day(offset: float) -> datetime:
    return WEDNESDAY + timedelta(days=offset)


def make_sale_row(day_offset: float, units: int, price: float, **overrides) -> dict:
    sale_fields = {
        "sold_at": day(day_offset),
        "quantity": units,
        "total_net_spend_amt": units * price,
    }
    return chains.DEFAULT_SALE_ROW | sale_fields | overrides


def make_competitor_observations(*quotes: tuple[str, float, float]) -> list[tuple]:
    return [
        (n, competitor, "A", "North", day(offset), price)
        for n, (competitor, offset, price) in enumerate(quotes)
    ]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given tables, defaulting to item A in store 1."""
    default_tables = {
        "product_catalog": [{"item": "A", "division_name": "FOOD"}],
        "saved_clusters": [(1, 0, None, "North")],
        "stock_snapshot": [chains.DEFAULT_STOCK_ROW | {"row_no": 1}],
    }

    def run_job(job_name: str, options: dict | None = None, **tables):
        return JOBS[job_name](
            spark,
            chains.write_tables(tmp_path, default_tables | tables),
            **options or {},
        )

    return run_job


@pytest.fixture
def saved_run(spark, tmp_path) -> dict:
    rows = [
        ("A", 1, 0, 10, 8, 8, 12, 60, "x"),
        ("A", 2, 0, 10, 11, 9, 11, 50, "x"),
        ("B", 1, 0, 5, 5, 5, 5, 100, "x"),
        ("B", 2, 0, 7, 7, 6, 8, 0, ""),
    ]
    chains.create_df(spark, PRICING_RUN_SCHEMA, rows).write.parquet(f"{tmp_path}/run")
    return {"run_path": f"{tmp_path}/run"}


def test_price_index_uses_competitor_price_as_of_sale_time(report):
    lines = [
        make_sale_row(0, 1, 10),
        make_sale_row(1, 2, 10),
        make_sale_row(3, 1, 10),
        make_sale_row(700, 1, 10),
    ]
    observations = make_competitor_observations(("X", 1, 10), ("X", 2, 20))
    result_df = report(
        "competitor_price_index", till_lines=lines, competitor_prices=observations
    )
    expected = [
        (day(0).date(), "X", 2, 30.0, 40.0, 75.0),
        (day(700).date(), "X", 1, 10.0, 20.0, 50.0),
    ]
    assert_same_rows(result_df.drop("kvi_tier"), expected)


def test_sensitivity_fit_recovers_an_exact_demand_curve(report):
    prices = list(
        enumerate((own, competitor) for own in (1, 2, 4) for competitor in (1, 2, 3, 5))
    )
    lines = [
        make_sale_row(7 * week, 16 * competitor // own**2, own)
        for week, (own, competitor) in prices
    ]
    observations = make_competitor_observations(
        *[("X", 7 * week, competitor) for week, (_, competitor) in prices]
    )
    result_df = report(
        "competitor_sensitivity_fit", till_lines=lines, competitor_prices=observations
    )
    assert_same_rows(result_df, [("X", "FOOD", 12, -2.0, 1.0)])


def test_pilot_uplift_is_ratio_of_pilot_to_control_mean_growth(report):
    lines = [make_sale_row(-1, 1, 10, store_id=store) for store in (1, 2, 3, 4)]
    lines += [
        make_sale_row(0, units, 10, store_id=store)
        for store, units in enumerate((2, 8, 2, 2), 1)
    ]
    profiles = [
        {"store_id": n, "pilot_group": "pilot" if n < 3 else "control"}
        for n in (1, 2, 3, 4)
    ]
    result_df = report("pilot_uplift", till_lines=lines, store_profiles=profiles)
    assert_same_rows(
        result_df, [("FOOD", 2, 2, math.log(4), math.log(2), 2.0, math.log(2))]
    )


def test_elasticity_transfer_averages_over_stores_in_each_new_cluster(spark, tmp_path):
    feed = [
        (1, "A", 0, -9.0),
        (2, "A", 0, -1.0),
        (3, "A", -1, -4.0),
        (4, "B", 1, -0.1),
        (5, "B", 0, None),
    ]
    inputs = {
        "feed": (schemas.ELASTICITY_FEED_SCHEMA, feed),
        "old": (schemas.CLUSTERS_SCHEMA, [(1, 0), (2, 0), (3, 1), (4, 1)]),
        "new": (schemas.CLUSTERS_SCHEMA, [(1, 7), (2, 7), (3, 7), (4, 0), (5, 7)]),
    }
    for name, (schema, rows) in inputs.items():
        chains.create_df(spark, schema, rows).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    paths = [f"{tmp_path}/{name}.parquet" for name in [*inputs, "moved"]]
    expected = [
        ("A", 7, 4, 3, -2.0, -4.0, -1.0),
        ("B", 7, 4, 1, *[-0.1] * 3),
        ("B", 0, 1, 1, *[-0.1] * 3),
    ]
    assert_same_rows(shelfprice.transfer_elasticity_file(spark, *paths), expected)
    assert_same_rows(
        shelfprice.load_elasticities(spark, paths[-1]),
        [(*r[:2], r[4]) for r in expected],
    )


@parametrize_jobs("elasticity_cluster_transfer")
def test_transferred_coefficients_stay_within_source_range(outcome):
    assert (
        len(group_rows(outcome.rows, "tpnd", "store_cluster_id"))
        == len(outcome.rows)
        > 0
    )
    for row in outcome.rows:
        assert row.min_coeff - 1e-9 <= row.elasticity_coeff <= row.max_coeff + 1e-9
        assert 0 < row.supplied_stores <= row.cluster_stores


def test_review_rolls_up_from_store_to_chain_level(spark, saved_run):
    assert_same_rows(
        shelfprice.review_saved_run(spark, **saved_run).filter("trigger_reason = 'x'"),
        [
            ("chain", None, None, "x", 3, 2, 1, 1, 2, 2, 0.8, 1.0, 1.1),
            ("cluster", 0, None, "x", 3, 2, 1, 1, 2, 2, 0.8, 1.0, 1.1),
            ("store", 0, 1, "x", 2, 2, 0, 1, 2, 1, 0.8, 0.9, 1.0),
            ("store", 0, 2, "x", 1, 0, 1, 0, 0, 1, 1.1, 1.1, 1.1),
        ],
    )


def test_stockout_period_spans_missing_weeks_and_uses_latest_recount(report):
    counts = [(0, 5), (7, 0), (21, -1), (28, 0), (28, 3), (35, 0)]
    history = [
        (n, "A", 1, day(offset).date(), units)
        for n, (offset, units) in enumerate(counts)
    ]
    start, end, restocked, next_start = (
        day(offset).date() for offset in (7, 21, 28, 35)
    )
    expected = [
        ("A", 1, start, end, 2, 5, restocked, 21),
        ("A", 1, next_start, next_start, 1, 3, None, None),
    ]
    assert_same_rows(report("stockout_spells", stock_history=history), expected)


def test_non_kvi_margin_is_split_among_kvis_in_basket(report):
    customer_counts = {"A": 99.0, "B": 99.0, "C": 1.0}
    stock_rows = [
        chains.DEFAULT_STOCK_ROW
        | {"row_no": n, "item": item, "unique_customer": count, "top300_kvi": "Y"}
        for n, (item, count) in enumerate(customer_counts.items())
    ]
    lines = [
        make_sale_row(0, 1, price, tpnd=item)
        for item, price in zip(customer_counts, (50, 70, 100), strict=True)
    ]
    result_df = report(
        "basket_profit_attribution", stock_snapshot=stock_rows, till_lines=lines
    )
    assert_same_rows(
        result_df, [("A", 1, -10.0, 20.0, True), ("B", 1, 10.0, 20.0, False)]
    )


def test_price_recall_deduplicates_responses_and_counts_null_guess_as_incorrect(report):
    responses = [
        (0, 10.5, True),
        (0, 10.5, True),
        (1, 12.0, False),
        (2, None, None),
        (3, 9.5, True),
    ]
    survey = [
        (n, "A", 1, None, 10.0, guess, compares_prices)
        for n, guess, compares_prices in responses
    ]
    result_df = report("price_recall_by_tier", price_recall_survey=survey)
    assert_same_rows(result_df, [(0, "Long-tail", 4, 0.5, 2 / 3)])


def test_role_agreement_uses_most_frequent_label_per_item(spark):
    item_labels = [
        ("A", "Impulse "),
        ("A", "impulse"),
        ("A", "everyday"),
        ("B", "everyday"),
        ("B", "impulse"),
    ]
    labels_df = chains.create_df(
        spark,
        schemas.ROLE_LABELS_SCHEMA,
        [(n, *row) for n, row in enumerate([*item_labels, ("B", "unsure")])],
    )
    roles_df = chains.create_df(
        spark, {"item": "string", "role": "string"}, [("A", "impulse"), ("B", None)]
    )
    expected = [("impulse", "impulse", 1, 0.5), ("impulse", None, 1, 0.5)]
    assert_same_rows(compute_role_agreement(roles_df, labels_df), expected)
