"""Inventory jobs and reports that read from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfprice.demand.elasticity import get_latest_coefficients
from shelfprice.inventory import clearance, history, markdowns, quality, slow_stock
from shelfprice.inventory.rules import decide_inventory
from shelfprice.inventory.updates import StockTable
from shelfprice.policy import PRICING_DATE
from shelfprice.sources.files import save_table
from shelfprice.sources.replay import split_by_arrival, process_available_batches
from shelfprice.sources.tables import Tables
from shelfprice.workspace import materialize, new_scratch_path


def inventory_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each stock row as hold, markdown or OK, and apply the cannibalization guard."""
    return decide_inventory(Tables(spark, data_dir).stock)


def inventory_rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule overlaps per store, including how many rows used default values."""
    return markdowns.count_rule_overlaps(Tables(spark, data_dir).stock)


def marked_down_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List items marked down in any store, with store counts, maximum depth and reasons."""
    return markdowns.summarize_item_markdowns(inventory_decisions(spark, data_dir))


def subclass_price_ladders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items in each store and subclass by ascending price."""
    return markdowns.build_price_ladders(Tables(spark, data_dir).stock)


def full_price_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the full-price items each markdown could cannibalize and find the closest in price."""
    return markdowns.find_markdown_siblings(Tables(spark, data_dir).stock)


def store_local_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deep markdowns that a per-store cannibalization guard would have capped."""
    return markdowns.find_locally_uncapped_markdowns(Tables(spark, data_dir).stock)


def markdown_depth_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's markdown cost under low, standard and high depth scenarios."""
    return markdowns.compute_depth_scenarios(Tables(spark, data_dir).stock)


def clearance_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the revenue-maximizing eight-week markdown schedules for clearance and seasonal stock."""
    tables = Tables(spark, data_dir)
    return clearance.clearance_schedules(
        decide_inventory(tables.stock),
        tables.clusters,
        get_latest_coefficients(tables.elasticity_feed),
    )


def stock_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric stock columns per store for values that pricing would default or misread."""
    return quality.profile_numeric_columns(Tables(spark, data_dir).stock)


def stock_key_conflicts(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Report duplicate item-store keys, and quarantine later duplicates and rows with null keys."""
    stock = Tables(spark, data_dir).stock
    conflicts = materialize(quality.find_key_conflicts(stock), "key-conflicts")
    save_table(
        quality.get_rejected_rows(stock, conflicts), quarantine_path, "stock-quarantine"
    )
    return conflicts


def stock_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stock file, transaction log and cluster assignments per store."""
    tables = Tables(spark, data_dir)
    return quality.reconcile_stock_and_sales(tables.stock, tables.till, tables.clusters)


def stock_merge_updates(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Seed the stock table from the snapshot, merge the day's updates in batches and return it.

    With a ``state_path``, the table persists across runs and each run merges only new files.
    """
    tables = Tables(spark, data_dir)
    stock_table = StockTable(spark, state_path or new_scratch_path(spark, "stock"))
    stock_table.seed(tables.stock)
    if state_path:
        updates = Tables(spark, data_dir, streaming=True).stock_updates
        process_available_batches(
            updates, f"{state_path}/checkpoint", stock_table.merge
        )
    else:
        for batch_id, batch in enumerate(
            split_by_arrival(tables.stock_updates, "update_id")
        ):
            stock_table.merge(batch, batch_id)
    return stock_table.read()


def shelf_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price validity periods from the shelf counts."""
    return history.build_price_periods(Tables(spark, data_dir).stock_history)


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stockout periods per item and store, so low sales are not mistaken for low demand."""
    return history.stockout_spells(Tables(spark, data_dir).stock_history)


def price_cut_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a store's sales in the week before and the week after each shelf price cut."""
    tables = Tables(spark, data_dir)
    return history.measure_price_cut_response(
        history.build_price_periods(tables.stock_history), tables.till
    )


def zero_sales_detection(
    spark: SparkSession, data_dir: str, as_of: date = PRICING_DATE
) -> DataFrame:
    """Find stock unsold for four weeks, and whether the stock system noticed."""
    tables = Tables(spark, data_dir)
    return slow_stock.find_idle_stock(tables.stock, tables.till, as_of)


def season_end_excess(
    spark: SparkSession, data_dir: str, as_of: date = PRICING_DATE
) -> DataFrame:
    """Find excess stock of items whose season has ended."""
    tables = Tables(spark, data_dir)
    return slow_stock.compute_season_excess(tables.stock, tables.till, as_of)


def zero_sales_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict zero-sales incidents, including for rows that the stock system did not flag."""
    return slow_stock.zero_sales_risk(Tables(spark, data_dir).stock)
