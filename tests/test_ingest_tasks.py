"""Tests for ingesting till lines in tasks of bounded size."""

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from shelfprice.sources.replay import split_by_arrival


def test_split_by_arrival_avoids_partitioned_write(spark, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    batches = split_by_arrival(spark.range(90), "id")
    assert len(batches) == 3
    assert [
        row.id for batch_df in batches for row in sorted(batch_df.collect())
    ] == list(range(90))
