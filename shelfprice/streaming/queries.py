"""Entry points for the streaming jobs over a data directory.

With a ``state_path``, a job stores its state tables there and each run processes only the files
that have arrived since the previous run. Without one, the job runs as a backfill into scratch
space, replaying the stored history in arrival order.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfprice.demand.elasticity import get_latest_coefficients
from shelfprice.kvi.scoring import score_stock
from shelfprice.kvi.signals import TILL_COLUMNS
from shelfprice.sources.replay import replay
from shelfprice.sources.tables import Tables
from shelfprice.streaming.alerts import CompetitorUndercuts, InventoryAlerts
from shelfprice.streaming.ingest import TillIngest
from shelfprice.streaming.job import StreamJob
from shelfprice.streaming.prices import PriceRefresh, arrivals
from shelfprice.streaming.signals import KviRefresh, RollingSignals
from shelfprice.streaming.triggers import ShareTriggers, VelocityTriggers
from shelfprice.workspace import new_scratch_path

# Streaming sources as (table name, arrival order column).
_TILL_SOURCE = ("till", "received_at")
_STOCK_UPDATES_SOURCE = ("stock_updates", "update_id")
_COMPETITOR_PRICES_SOURCE = ("competitor_prices", "observation_id")


def _run(
    job: StreamJob, tables: Tables, state_path: str | None, feed: tuple[str, str]
) -> DataFrame:
    table_name, arrival_col = feed
    if state_path:
        job.start(
            getattr(replace(tables, streaming=True), table_name)
        ).awaitTermination()
    else:
        history_df = getattr(tables, table_name).select(
            *dict.fromkeys([*job.columns, arrival_col])
        )
        replay([(history_df, arrival_col)], job.start)
    return job.result()


def stream_till_ingest(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Ingest and deduplicate till lines, quarantine invalid ones, and count both by day."""
    tables = Tables(spark, data_dir)
    state_dir = state_path or new_scratch_path(spark, "till-ingest")
    job = TillIngest(spark, state_dir)
    return _run(job, tables, state_path, _TILL_SOURCE)


def stream_rolling_signals(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Maintain four-week sales signals per item and cluster, including late-arriving lines."""
    tables = Tables(spark, data_dir)
    state_dir = state_path or new_scratch_path(spark, "rolling-signals")
    job = RollingSignals(spark, state_dir, tables.clusters)
    return _run(job, tables, state_path, _TILL_SOURCE)


def stream_kvi_refresh(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Refresh every item's KVI score and tier from the sales received so far."""
    tables = Tables(spark, data_dir)
    state_dir = state_path or new_scratch_path(spark, "kvi-refresh")
    job = KviRefresh(spark, state_dir, tables.stock, tables.clusters)
    return _run(job, tables, state_path, _TILL_SOURCE)


def stream_velocity_triggers(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Trigger a price review when an item's weekly units deviate from their recent baseline."""
    tables = Tables(spark, data_dir)
    state_dir = state_path or new_scratch_path(spark, "velocity-triggers")
    job = VelocityTriggers(spark, state_dir, tables.clusters)
    return _run(job, tables, state_path, _TILL_SOURCE)


def stream_share_triggers(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Trigger a price review when an item's share of its subclass shifts week over week."""
    tables = Tables(spark, data_dir)
    state_dir = state_path or new_scratch_path(spark, "share-triggers")
    job = ShareTriggers(spark, state_dir, tables.catalog)
    return _run(job, tables, state_path, _TILL_SOURCE)


def stream_inventory_alerts(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Raise an alert whenever a stock update starts, changes or ends a hold or markdown."""
    tables = Tables(spark, data_dir)
    state_dir = state_path or new_scratch_path(spark, "inventory-alerts")
    job = InventoryAlerts(spark, state_dir, tables.stock)
    return _run(job, tables, state_path, _STOCK_UPDATES_SOURCE)


def stream_competitor_undercuts(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Maintain the list of key value items that a competitor currently undercuts."""
    tables = Tables(spark, data_dir)
    state_dir = state_path or new_scratch_path(spark, "undercuts")
    scored_df = score_stock(tables.stock, tables.till, tables.clusters)
    job = CompetitorUndercuts(spark, state_dir, scored_df)
    return _run(job, tables, state_path, _COMPETITOR_PRICES_SOURCE)


def stream_price_refresh(
    spark: SparkSession,
    data_dir: str,
    state_path: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Refresh the published price list as till lines and stock updates arrive.

    Those two tables are read from ``feed_dir`` if it is provided.
    """
    tables = Tables(spark, data_dir)
    state_dir = state_path or new_scratch_path(spark, "price-refresh")
    elasticities_df = get_latest_coefficients(tables.elasticity_feed)
    job = PriceRefresh(spark, state_dir, tables.stock, tables.clusters, elasticities_df)

    def start_query(lines_df: DataFrame, updates_df: DataFrame) -> StreamingQuery:
        return job.start(arrivals(lines_df, updates_df))

    feeds = Tables(spark, feed_dir or data_dir, streaming=bool(state_path))
    if state_path:
        start_query(feeds.till, feeds.stock_updates).awaitTermination()
    else:
        lines_df = feeds.till.select(*TILL_COLUMNS, "received_at")
        replay(
            [(lines_df, "received_at"), (feeds.stock_updates, "update_id")], start_query
        )
    return job.result()
