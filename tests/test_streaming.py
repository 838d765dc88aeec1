"""Tests for stored tables and streaming jobs under failures, replays and out-of-order data."""

from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from shelfprice import jobs, workspace
from shelfprice.definitions import build_definition_sql
from shelfprice.inventory.shelf import get_unique_shelf_rows
from shelfprice.inventory.updates import StockTable
from shelfprice.kvi.scoring import score_stock
from shelfprice.pricing.publish import PriceList
from shelfprice.sources import keyed, schemas
from shelfprice.sources.folders import Folder
from shelfprice.sources.replay import split_by_arrival
from shelfprice.sources.tables import Tables
from shelfprice.streaming.alerts import CompetitorUndercuts, InventoryAlerts
from shelfprice.streaming.ingest import TillIngest
from shelfprice.streaming.prices import PriceRefresh, arrivals
from shelfprice.streaming.signals import KviRefresh, RollingSignals
from shelfprice.streaming.triggers import ShareTriggers, VelocityTriggers
from tests import chains
from tests.support import assert_same_rows, open_duckdb_session

COUNTS_SCHEMA = {"day": "bigint", "units": "bigint"}

# Job name -> (job class, factory for extra constructor arguments, last table written per batch).
JOBS = {
    "stream_till_ingest": (TillIngest, lambda t: [], "quarantine"),
    "stream_rolling_signals": (RollingSignals, lambda t: [t.clusters], "counts"),
    "stream_kvi_refresh": (KviRefresh, lambda t: [t.stock, t.clusters], "tier-changes"),
    "stream_velocity_triggers": (VelocityTriggers, lambda t: [t.clusters], "triggers"),
    "stream_share_triggers": (ShareTriggers, lambda t: [t.catalog], "triggers"),
    "stream_inventory_alerts": (InventoryAlerts, lambda t: [t.stock], "states"),
    "stream_competitor_undercuts": (
        CompetitorUndercuts,
        lambda t: [score_stock(t.stock, t.till, t.clusters)],
        "undercuts",
    ),
}


def make_out_of_order_batches(tables: Tables, job_class: type) -> list:
    """Return two batches with the out-of-order and duplicate records the job must tolerate."""
    if job_class is InventoryAlerts:
        return [tables.stock_updates.filter("update_id < 150"), tables.stock_updates]
    if job_class is CompetitorUndercuts:
        return tables.competitor_prices.randomSplit([1.0, 1.0], seed=1)
    if job_class is TillIngest:
        return tables.till.randomSplit([1.0, 1.0], seed=1)
    mid_period_filter = (
        "(sold_at BETWEEN '2026-01-10' AND '2026-02-20' AND line_no > 0) IS TRUE"
    )
    return [
        tables.till.filter(mid_period_filter),
        tables.till.filter(f"NOT ({mid_period_filter})"),
    ]


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_mid_batch_failure(
    spark, folders, tmp_path, monkeypatch, name
):
    tables, (job_class, make_args, last_table) = (
        Tables(spark, folders["messy"]),
        JOBS[name],
    )
    first_batch, second_batch = make_out_of_order_batches(tables, job_class)
    input_path = f"{tmp_path}/inbox"
    original_publish = Folder.publish

    def run_job():
        job = job_class(spark, f"{tmp_path}/job", *make_args(tables))
        job.start(
            spark.readStream.schema(first_batch.schema).parquet(input_path)
        ).awaitTermination()
        return job.result()

    def fail_before_last_table(folder: Folder, *content: str) -> None:
        if folder.path.endswith(f"/job/{last_table}/versions"):
            raise OSError("stopped by the test")
        original_publish(folder, *content)

    first_batch.write.parquet(input_path)
    run_job()
    second_batch.write.mode("append").parquet(input_path)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(Folder, "publish", fail_before_last_table)
        run_job()
    assert_same_rows(
        run_job(),
        open_duckdb_session(folders["messy"])
        .sql(build_definition_sql(name))
        .fetchall(),
    )


def test_running_ingest_deduplicates_and_quarantines_invalid_rows(spark, tmp_path):
    input_path = f"{tmp_path}/inbox"
    job = TillIngest(spark, f"{tmp_path}/job")
    till_df = chains.till(spark, {}, {"tpnd": None, "store_id": None})
    till_df.write.parquet(input_path)
    query = job.start(
        spark.readStream.schema(till_df.schema).parquet(input_path), every="1 second"
    )
    try:
        query.processAllAvailable()
        till_df.union(chains.till(spark, {"line_no": 2})).write.mode("append").parquet(
            input_path
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.accepted.read().select("line_no"), [(1,), (2,)])
    assert_same_rows(job.quarantine.read().select("status"), [("no_item",)])


def test_batch_without_sales_does_not_rewrite_triggers(spark, folders, tmp_path):
    tables = Tables(spark, folders["messy"])
    refund_df = chains.till(spark, {"quantity": -1})
    for job in (
        VelocityTriggers(spark, f"{tmp_path}/velocity", tables.clusters),
        ShareTriggers(spark, f"{tmp_path}/share", tables.catalog),
    ):
        job.process(tables.till, 1)
        before_df = job.result()
        job.process(refund_df, 2)
        assert sorted(job.result().inputFiles()) == sorted(before_df.inputFiles()) != []


def test_late_data_raises_and_retracts_velocity_triggers(spark, tmp_path):
    def process_batch(version: int, *sales: tuple[str, int, int]) -> list[tuple]:
        start = datetime(2026, 1, 7)
        lines = [
            {"tpnd": item, "sold_at": start + timedelta(weeks=week), "quantity": units}
            for item, week, units in sales
        ]
        job.process(chains.till(spark, *lines), version)
        return sorted(job.result().select("week_start", "units", "direction").collect())

    job = VelocityTriggers(
        spark, str(tmp_path), chains.create_df(spark, schemas.CLUSTERS_SCHEMA, [])
    )
    baseline_sales = [("A", week, 20) for week in range(4)]
    assert process_batch(1, *baseline_sales, ("A", 4, 5)) == [
        (date(2026, 2, 4), 5, "down")
    ]
    assert process_batch(2, ("A", 4, 12)) == []
    assert process_batch(3, ("B", 6, 1)) == [
        (date(2026, 2, day), 0, "down") for day in (11, 18)
    ]


def test_new_maximum_rescales_and_logs_tier_changes_for_items_without_new_sales(
    spark, tmp_path
):
    stock_df = chains.stock(
        spark, {"unique_customer": 99.0}, {"item": "B"}, {"item": "C"}
    )
    job = KviRefresh(
        spark,
        str(tmp_path),
        stock_df,
        chains.create_df(spark, schemas.CLUSTERS_SCHEMA, [(1, 0)]),
    )
    job.process(chains.till(spark, {"tpnd": "A"}), 1)
    for _ in range(2):
        job.process(chains.till(spark, *[{"tpnd": "B"}] * 10), 2)
    assert_same_rows(
        job.result()["item", "kvi_score"], [("A", 47.0), ("B", 40.0), ("C", 0.0)]
    )
    assert_same_rows(
        job.tier_changes.read().select("batch", "item", "previous_tier", "kvi_tier"),
        [
            (1, "A", "Background", "Traffic Driver"),
            (2, "A", "Traffic Driver", "Background"),
            (2, "B", "Long-tail", "Background"),
        ],
    )


def count_stored_rows(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def test_rows_written_are_bounded_by_batch_size(spark, folders, tmp_path):
    tables = Tables(spark, folders["messy"])
    updates_df = tables.stock_updates.filter("update_id < 50")
    observations_df = tables.competitor_prices.filter("observation_id < 50")
    prices_df = get_unique_shelf_rows(tables.stock).withColumn(
        "recommended_price", lit(1.0)
    )
    stock_table = StockTable(spark, f"{tmp_path}/a")
    price_list = PriceList(spark, f"{tmp_path}/b")
    alerts_job = InventoryAlerts(spark, f"{tmp_path}/c", tables.stock)
    scored_df = prices_df.withColumn("kvi_tier", lit("Super KVI"))
    undercuts_job = CompetitorUndercuts(spark, f"{tmp_path}/d", scored_df)
    stock_table.seed(tables.stock)
    price_list.reset(prices_df)
    alerts_job.process(updates_df.limit(0), 1)
    undercuts_job.process(tables.competitor_prices, 1)
    changes_df = prices_df.filter("row_no < 50").withColumn("new_price", lit(2.0))
    for n_tables, write_batch in [
        (1, lambda: stock_table.merge(updates_df, 0)),
        (1, lambda: price_list.apply(changes_df)),
        (2, lambda: alerts_job.process(updates_df, 2)),
        (2, lambda: undercuts_job.process(observations_df, 2)),
    ]:
        count_before = count_stored_rows(tmp_path)
        write_batch()
        assert 0 < count_stored_rows(tmp_path) - count_before <= 50 * n_tables


def test_upsert_compacts_change_sets_and_rewrites_base_only_when_they_outgrow_it(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_CHANGE_SETS", 2)
    table = keyed.KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["day"])
    expected = dict.fromkeys(range(20), 0)
    table.reset(0, chains.create_df(spark, COUNTS_SCHEMA, expected.items()))
    written_counts = []
    for version, days in enumerate([[1], [1, 2], range(15, 30), [3], [1]], start=1):
        count_before = count_stored_rows(tmp_path)
        table.upsert(
            version,
            chains.create_df(spark, COUNTS_SCHEMA, [(day, version) for day in days]),
        )
        written_counts.append(count_stored_rows(tmp_path) - count_before)
        expected |= dict.fromkeys(days, version)
        assert_same_rows(table.read(), expected.items())
    assert written_counts == [1, 2, 17, 1, 30]


def test_price_refresh_cleans_up_scratch_space_after_each_batch(spark, tmp_path):
    sales = [chains.DEFAULT_SALE_ROW | {"line_no": line_no} for line_no in range(10)]
    chains.till(spark, *sales).write.partitionBy("line_no").parquet(f"{tmp_path}/till")
    tables = Tables(spark, chains.write_tables(tmp_path, {}))
    till_reader = spark.readStream.schema(tables.till.schema).option(
        "maxFilesPerTrigger", 1
    )
    updates_stream = Tables(spark, tables.folder, streaming=True).stock_updates
    scratch_paths = []

    class InstrumentedPriceRefresh(PriceRefresh):
        def process(self, batch, version):
            super().process(batch, version)
            scratch_paths.append(Path(workspace.new_scratch_path(spark, "probe")))
            assert not list(scratch_paths[-1].parent.glob("ruled-stock-*"))
            scratch_paths[-1].mkdir()

    inputs = chains.stock(spark, {}), tables.clusters, tables.elasticity_feed
    job = InstrumentedPriceRefresh(spark, f"{tmp_path}/state", *inputs)
    job.start(
        arrivals(till_reader.parquet(f"{tmp_path}/till"), updates_stream)
    ).awaitTermination()
    assert len(scratch_paths) == 10 and job.result().count() == 1
    assert not any(path.parent.exists() for path in scratch_paths)


def test_split_by_arrival_returns_every_row_once_in_order(spark):
    days = [1] * 50 + list(range(2, 52))
    batches = split_by_arrival(
        chains.create_df(spark, COUNTS_SCHEMA, [(day,) for day in days]), "day", 5
    )
    assert len(batches) > 2
    assert [
        row.day for batch in batches for row in batch.orderBy("day").collect()
    ] == days


def test_shared_folder_is_read_from_config_and_required_on_a_cluster():
    def mock_yarn_session(**conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    configured_session = mock_yarn_session(
        **{workspace.SHARED_FOLDER_CONFIG_KEY: "hdfs:///checkpoints"}
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///checkpoints"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_yarn_session())
