"""Pricing jobs and reports over a data directory, using its saved clusters.

Reports recompute prices from the directory's stock unless given the ``run_path`` of a run that
``price_recommendations`` saved with its intermediate columns.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from shelfprice.demand.elasticity import get_latest_coefficients
from shelfprice.functions.numbers import or_zero
from shelfprice.inventory.rules import apply_rules, apply_cannibalization_guard
from shelfprice.inventory.shelf import get_unique_shelf_rows
from shelfprice.inventory.updates import merge_updates
from shelfprice.kvi.scoring import score_items
from shelfprice.kvi.signals import sales_signals
from shelfprice.policy import PRICING_DATE
from shelfprice.pricing import drift, online, optimize, paid, summary
from shelfprice.pricing.publish import PriceList, RecommendationHistory
from shelfprice.pricing.recommend import (
    PRICING_INPUTS,
    STOCK_INPUTS,
    as_recommendations,
    preview,
    price_scores,
    price_stock,
    with_prices,
)
from shelfprice.sources.files import read_elasticity_feed, read_saved, save_table
from shelfprice.sources.schemas import among
from shelfprice.sources.tables import Tables
from shelfprice.workspace import materialize, new_scratch_path


def _run_pricing(tables: Tables, run_path: str | None = None) -> DataFrame:
    if run_path:
        return read_saved(tables.spark, run_path)
    signals = sales_signals(tables.till, tables.clusters)
    elasticities = get_latest_coefficients(tables.elasticity_feed)
    return price_stock(tables.stock, signals, tables.clusters, elasticities)


def _select_pricing_columns(stock: DataFrame) -> DataFrame:
    return among(stock, STOCK_INPUTS).drop("item_name")


def price_recommendations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PRICING_DATE,
    output_path: str | None = None,
    working_path: str | None = None,
) -> DataFrame:
    """Recommend a price for every item and store, overwriting the previous run's output.

    If ``working_path`` is set, all input and intermediate columns are saved there for reports.
    """
    priced_df = _run_pricing(Tables(spark, data_dir))
    if working_path:
        priced_df = save_table(priced_df, working_path)
    return save_table(
        as_recommendations(priced_df, as_of), output_path, "recommendations"
    )


def saved_run_review(
    spark: SparkSession, data_dir: str, run_path: str | None = None
) -> DataFrame:
    """Summarize a saved run's price changes by reason at store, cluster and chain level."""
    recommendations = (
        read_saved(spark, run_path)
        if run_path
        else price_recommendations(spark, data_dir)
    )
    return summary.summarize_run(recommendations)


def recommendation_preview(
    spark: SparkSession, data_dir: str, as_of: date = PRICING_DATE
) -> DataFrame:
    """Return the first ten recommendations in stock file order, without saving anything."""
    return preview(
        as_recommendations(_run_pricing(Tables(spark, data_dir)), as_of, "row_no")
    )


def reprice_from_saved_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PRICING_DATE,
    scores_path: str | None = None,
) -> DataFrame:
    """Save start-of-day scores, then reprice after the day's stock updates without rescoring."""
    tables = Tables(spark, data_dir)
    scores = score_items(tables.stock, tables.till, tables.clusters)
    scores = save_table(scores, scores_path, "scores")
    stock = _select_pricing_columns(merge_updates(tables.stock, tables.stock_updates))
    decisions = apply_cannibalization_guard(
        materialize(apply_rules(stock), "ruled-stock")
    )
    priced_df = price_scores(
        scores, decisions, get_latest_coefficients(tables.elasticity_feed)
    )
    return as_recommendations(priced_df, as_of)


def incremental_price_changes(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    state_path: str | None = None,
) -> DataFrame:
    """Save the price changes caused by the day's stock updates and apply them to the price list.

    With a ``state_path`` the list persists, and each run reports changes since the previous run.
    """
    tables = Tables(spark, data_dir)
    signals = materialize(sales_signals(tables.till, tables.clusters), "signals")
    elasticities = get_latest_coefficients(tables.elasticity_feed)

    def price_snapshot(snapshot_df: DataFrame) -> DataFrame:
        stock = _select_pricing_columns(snapshot_df)
        return price_stock(
            stock, signals, tables.clusters, elasticities, unique_keys=True
        )

    price_list = PriceList(spark, state_path or new_scratch_path(spark, "price-list"))
    if not price_list.exists():
        price_list.reset(price_snapshot(get_unique_shelf_rows(tables.stock)))
    changes_df = price_list.changes_to(
        price_snapshot(merge_updates(tables.stock, tables.stock_updates))
    )
    saved_changes_df = save_table(changes_df, output_path, "price-changes")
    price_list.apply(saved_changes_df)
    return saved_changes_df


def recommendation_history_rerun(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PRICING_DATE,
    history_path: str | None = None,
) -> DataFrame:
    """Record two days with the default elasticity, then backfill the first using the feed."""
    tables = Tables(spark, data_dir)
    inputs_df = materialize(
        _run_pricing(tables).select(*PRICING_INPUTS), "pricing-inputs"
    )
    history = RecommendationHistory(
        spark, history_path or new_scratch_path(spark, "history")
    )
    default_priced_df = with_prices(
        inputs_df, get_latest_coefficients(read_elasticity_feed(spark, None))
    )
    history.record(default_priced_df, as_of)
    history.record(default_priced_df, as_of + timedelta(days=1))
    history.record(
        with_prices(inputs_df, get_latest_coefficients(tables.elasticity_feed)), as_of
    )
    return history.read()


def repricing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate price drift over a week of accepted recommendations."""
    tables = Tables(spark, data_dir)
    signals = sales_signals(tables.till, tables.clusters)
    elasticities = get_latest_coefficients(tables.elasticity_feed)
    return drift.price_drift(
        _select_pricing_columns(tables.stock), signals, tables.clusters, elasticities
    )


def joint_price_optimization(
    spark: SparkSession, data_dir: str, run_path: str | None = None
) -> DataFrame:
    """Optimize prices per store, offsetting KVI price cuts with increases on background items."""
    tables = Tables(spark, data_dir)
    return optimize.optimize_prices(_run_pricing(tables, run_path), tables.catalog)


def approx_paid_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate paid price percentiles for each item, for validating price bounds."""
    return paid.paid_price_bands(Tables(spark, data_dir).till)


def channel_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag items whose online prices have drifted from the same stores' shelf prices."""
    return paid.channel_gaps(Tables(spark, data_dir).till)
