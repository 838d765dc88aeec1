"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from shelfprice.competitors.queries import competitor_price_index
from shelfprice.inventory.rules import decide_inventory
from shelfprice.kvi.queries import item_cluster_signals
from shelfprice.operators import joins
from shelfprice.operators.ranking import first_per_key
from shelfprice.operators.running import RunningAggregate, with_running_aggregates
from shelfprice.sources.tables import Tables
from shelfprice.streaming.ingest import TillIngest
from tests import chains
from tests.support import Outcome

ROW_COUNT = 90_000

# The JVM does not JIT-compile methods above this size, which makes a stage several times slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def cramped(spark):
    """Return a session with low size thresholds so small tables are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return session


def create_skewed_df(session):
    """Create a DataFrame in which a third of the rows share one key."""
    return session.range(ROW_COUNT, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def largest_task_share(df) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return (
        max(entry["counts"].as_py() for entry in partition_ids.value_counts())
        / ROW_COUNT
    )


def get_final_plan(df) -> str:
    return Outcome.of(df).plan.split("== Initial Plan ==")[0]


def find_file_scans(table: str, *plans: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}\b.*", "\n".join(plans))


def test_competitor_prices_are_exploded_only_to_overlapping_weeks(cramped, folders):
    plan = get_final_plan(competitor_price_index(cramped, folders["messy"]))
    assert re.search(r"Generate explode\(.*sequence\(greatest\(next_day", plan)
    assert not find_file_scans("till_lines", plan)


def test_ingest_prunes_partitions_and_pushes_down_batch_time_range(
    cramped, folders, tmp_path, written_plans
):
    job = TillIngest(cramped, str(tmp_path))
    till_df = Tables(cramped, folders["messy"]).till
    job.process(till_df.filter("received_at BETWEEN '2026-01-06' AND '2026-01-12'"), 1)
    job.process(chains.till(cramped, {}), 2)
    (scan,) = find_file_scans("accepted", *written_plans)
    assert "(1 paths)" in scan and "part=2026-01-07" in scan
    assert "GreaterThanOrEqual(received_at,2026-01-07T13" in scan


def test_skew_safe_join_distributes_hot_key_unlike_plain_join(cramped):
    skewed_df = create_skewed_df(cramped)
    counts_df = skewed_df.groupBy("key").count()
    assert largest_task_share(skewed_df.join(counts_df, "key", "left")) > 1 / 3
    assert largest_task_share(joins.skew_safe_join(skewed_df, counts_df, ["key"])) < 0.1


def test_running_totals_distribute_hot_key_across_partitions(cramped):
    aggregates = {"total": RunningAggregate(F.sum, col("id"))}
    totals_df = with_running_aggregates(
        create_skewed_df(cramped), ["key"], ["id"], expr("id div 1000"), aggregates
    )
    assert largest_task_share(totals_df) < 0.1


def test_first_per_key_applies_partial_group_limit_before_shuffle(cramped):
    _, before_shuffle = get_final_plan(
        first_per_key(create_skewed_df(cramped), ["key"], "id")
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_signals_use_column_pruning_and_predicate_pushdown(spark, folders):
    plan = get_final_plan(
        item_cluster_signals(spark, folders["messy"]).drop("loyalty_share")
    )
    scan = re.search(
        r"FileScan parquet \[(transaction_uid.*?)\].*PushedFilters: \[(.*?)\]", plan
    )
    assert (
        re.sub(r"#\d+L?", "", scan[1]) == "transaction_uid,tpnd,store_id,discount_amt"
    )
    assert scan[2] == "IsNotNull(tpnd)"


def test_inventory_rules_codegen_stays_under_jit_limit(spark, folders):
    decisions_df = decide_inventory(Tables(spark, folders["messy"]).stock)
    decisions_df.collect()
    codegen_output = spark._jvm.PythonSQLUtils.explainString(
        decisions_df._jdf.queryExecution(), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
        < JIT_LIMIT_BYTES
    )
