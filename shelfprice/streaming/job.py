"""Base class for streaming jobs, providing table storage and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfprice.sources.keyed import KeyedTable
from shelfprice.sources.schemas import Columns
from shelfprice.sources.versioned import VersionedTable
from shelfprice.workspace import scratch_scope


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in one folder on shared storage.

    Spark retries an interrupted micro-batch with the same batch ID. Each table derives its version
    from that ID and skips versions it has already committed, so writes are idempotent. A job can
    stop between any two writes and resume without losing or duplicating rows. Scratch tables are
    deleted at the end of each batch.
    """

    # Input columns to select up front, since Spark cannot prune a batch's columns in foreachBatch.
    columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def _table(
        self, name: str, schema: Columns, partition: Column | None = None
    ) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._folder}/{name}", schema, partition)

    def _keyed(
        self,
        name: str,
        schema: Columns,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
    ) -> KeyedTable:
        return KeyedTable(self._spark, f"{self._folder}/{name}", schema, keys, order_by)

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Apply a micro-batch to the job's tables as ``version``, which starts at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self._spark):
            self.process(batch, batch_id + 1)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at the ``every`` interval, e.g. "5 minutes"."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream.select(*self.columns)
            .writeStream.foreachBatch(self._take)
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
