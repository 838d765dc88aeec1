"""Replay historical data through an incremental job in arrival order, as in a backfill."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from shelfprice.functions.logic import first_match
from shelfprice.session import run_concurrently
from shelfprice.sources.folders import Folder
from shelfprice.workspace import new_scratch_path, scratch_scope

BACKFILL_BATCHES = 3


def _batch_number(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    # Collect the boundaries as strings to avoid time zone conversion of local timestamps.
    boundaries = df.agg(
        percentile_approx(arrival_col, quantiles, 100).cast("array<string>")
    ).first()[0]
    dtype = df.schema[arrival_col].dataType
    upper_bounds = enumerate(
        lit(boundary).cast(dtype) for boundary in boundaries or [None]
    )
    return first_match(
        [(col(arrival_col) <= bound, i) for i, bound in upper_bounds], num_batches - 1
    )


def _write_batches(df: DataFrame, arrival_col: str, num_batches: int) -> list[Folder]:
    """Write each batch to its own scratch folder.

    Batches are filtered and written separately because a single partitioned write would force
    every task to sort its entire input.
    """
    spark = df.sparkSession
    batch_number = _batch_number(df, arrival_col, num_batches)
    staging_dir = Folder(spark, new_scratch_path(spark, "batches"))
    batches = [staging_dir.child(f"batch={i}") for i in range(num_batches)]

    def write_batch(index: int) -> bool:
        df.filter(batch_number == index).write.parquet(batches[index].path)
        return not spark.read.schema(df.schema).parquet(batches[index].path).isEmpty()

    has_rows = run_concurrently(
        spark, *[partial(write_batch, i) for i in range(num_batches)]
    )
    # Keep one batch even if the input is empty, so the job runs once and initializes its tables.
    return list(compress(batches, has_rows)) or batches[:1]


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int = BACKFILL_BATCHES
) -> list[DataFrame]:
    """Split a DataFrame into up to ``num_batches`` similarly sized batches, in arrival order."""
    reader = df.sparkSession.read.schema(df.schema)
    return [
        reader.parquet(batch.path)
        for batch in _write_batches(df, arrival_col, num_batches)
    ]


def replay(
    sources: Sequence[tuple[DataFrame, str]],
    start_query: Callable[..., StreamingQuery],
    num_batches: int = BACKFILL_BATCHES,
) -> None:
    """Replay each (DataFrame, arrival column) pair as a file stream, running the job per batch.

    ``start_query`` takes the streams and starts a query that stops once all available data is
    processed. Each run resumes from the previous run's checkpoint, like a scheduled job.
    """
    spark = sources[0][0].sparkSession
    input_dirs = [Folder(spark, new_scratch_path(spark, "inbox")) for _ in sources]
    pending_batches = [
        _write_batches(df, arrival_col, num_batches) for df, arrival_col in sources
    ]
    while any(pending_batches):
        streams = []
        for (df, _), input_dir, batches in zip(
            sources, input_dirs, pending_batches, strict=True
        ):
            if batches:
                batches.pop(0).move_into(input_dir)
            reader = spark.readStream.schema(df.schema)
            streams.append(reader.parquet(input_dir.path, recursiveFileLookup=True))
        start_query(*streams).awaitTermination()


def process_available_batches(
    stream: DataFrame, checkpoint: str, merge: Callable[[DataFrame, int], None]
) -> None:
    """Call ``merge`` with each new micro-batch and its ID, and return once caught up."""
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            merge(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(availableNow=True).start().awaitTermination()
